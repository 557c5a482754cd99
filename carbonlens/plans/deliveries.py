"""Merging delivery batches into the stored deliveries.

A batch is the set of delivered cells loaded on one UTC calendar day.  A merge
reads the stored deliveries and the batches, keeps one row per cell and delivery
time, and writes the result as a new Parquet table beside the list of batches
applied so far.  Each cell's deliveries are numbered and its latest is marked, so
the fact table is read from there: the latest ``loaded_at`` wins, and distinct
times count.

That is a set union, so batches may arrive in any order, again, or in parts.  A
merge never touches the state it started from: one that fails halfway is run
again from there.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.sources.cube import CELL_KEYS, FACT_COLUMNS, numbered_deliveries


def batch_of(cells: DataFrame) -> DataFrame:
    """Delivered cells tagged with their batch: the UTC date of ``loaded_at``."""
    return cells.withColumn("batch_id", F.date_format(
        F.to_utc_timestamp(F.col("loaded_at"), F.current_timezone()), "yyyy-MM-dd"))


def _in_days(batch_ids: list[str]) -> Column:
    """Whether ``loaded_at`` lies between the first and the last day; reaches the Parquet scan."""
    last = date.fromisoformat(max(batch_ids)) + timedelta(days=1)
    return ((F.col("loaded_at") >= F.expr(f"timestamp'{min(batch_ids)} 00:00:00Z'"))
            & (F.col("loaded_at") < F.expr(f"timestamp'{last} 00:00:00Z'")))


def merge_batches(cells: DataFrame, batch_ids: list[str], target: str, stored: str | None = None) -> None:
    """Merge the named batches of ``cells`` with the state in folder ``stored`` into the new folder ``target``.

    Without ``stored`` the table starts empty.  Two different values of a cell
    with the same ``loaded_at`` count as one delivery of the greater value,
    whether they come in one merge or in several.  A named batch without rows
    is listed as applied too.
    """
    spark = cells.sparkSession
    keys = [*CELL_KEYS, "loaded_at", "value"]
    rows = (batch_of(cells.filter(_in_days(batch_ids))) if batch_ids else batch_of(cells.limit(0)))
    rows = rows.filter(F.col("batch_id").isin(batch_ids)).select(*keys)
    applied = (spark.createDataFrame([(b,) for b in batch_ids], "batch_id string")
               .withColumn("applied_at", F.current_timestamp()))
    if stored:
        rows = rows.unionByName(spark.read.parquet(f"{stored}/deliveries").select(*keys))
        applied = applied.unionByName(applied_batches(spark, stored))
    numbered_deliveries(rows).write.parquet(f"{target}/deliveries")
    applied.coalesce(1).write.parquet(f"{target}/batches")


def applied_batches(spark: SparkSession, stored: str) -> DataFrame:
    """``(batch_id, applied_at)``, one row for each time that a batch was applied."""
    return spark.read.parquet(f"{stored}/batches")


def merged_table(spark: SparkSession, stored: str) -> DataFrame:
    """The fact table: one row per cell."""
    return spark.read.parquet(f"{stored}/deliveries").filter("latest").select(*FACT_COLUMNS)


def merge_all_batches(cells: DataFrame, root: str) -> DataFrame:
    """Apply every delivery batch out of order and with repeats; return the final table.

    The batch list (one entry per delivery day) is small.  Every other batch is
    merged first, newest first; then all of them, so half are repeats.  The
    result equals the deduplicated current cube.
    """
    ids = sorted((r["batch_id"] for r in batch_of(cells).select("batch_id").distinct().collect()), reverse=True)
    merge_batches(cells, ids[::2], f"{root}/first")
    merge_batches(cells, ids, f"{root}/second", stored=f"{root}/first")
    return merged_table(cells.sparkSession, f"{root}/second")
