"""The emissions cube: from delivered cells to the current fact table.

A delivery is a set of cells ``(sector, subsector, region, municipality,
year)`` with a value and the time it was loaded.  Exact repeats occur, and a
cell may be restated later with another value; the latest delivery is
current.  The provider's subtotals are ordinary cells marked ``Alla``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The subtotal marker of the cube.
ALL = "Alla"
SERIES_KEYS: list[str] = ["sector", "subsector", "region", "municipality"]
CELL_KEYS: list[str] = [*SERIES_KEYS, "year"]
FACT_COLUMNS: list[str] = [*CELL_KEYS, "value", "loaded_at", "deliveries"]
#: Delivered cells that one task should gather at most, and the most parts that Spark shuffles without buffering rows.
TASK_CELLS, MOST_PARTS = 1 << 20, 200


def breaks_shape() -> Column:
    """A municipality row must name its region: region ``Alla`` with a real municipality is invalid."""
    return (F.col("region") == ALL) & (F.col("municipality") != ALL)


def clean_value(value: Column) -> Column:
    """NaN marks a suppressed figure, the same as null."""
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def valid_cells(cells: DataFrame) -> DataFrame:
    """Delivered cells that fit the cube's shape, with NaN read as null."""
    return (cells.filter(~breaks_shape())
            .withColumn("value", clean_value(F.col("value"))))


def quarantined_cells(cells: DataFrame) -> DataFrame:
    """Delivered cells that break the cube's shape; they are kept out of every fact table."""
    return cells.filter(breaks_shape())


def distinct_deliveries(cells: DataFrame) -> DataFrame:
    """One row per cell and delivery time: exact repeats collapsed.

    Map-side combining reduces a group of copies inside each task before
    anything is shuffled, however large the group.
    """
    return (valid_cells(cells).groupBy(*CELL_KEYS, "loaded_at")
            .agg(F.max("value").alias("value")))


def gathered_cells(cells: DataFrame, by: list[str] = SERIES_KEYS) -> DataFrame:
    """Valid cells, shuffled on ``by`` into enough parts that a task's share stays small in a large table.

    Nothing is combined before the shuffle: few cells repeat, so a table of a
    task's cells would fill its memory for little gain.
    """
    parts = min(max(cells.count() // TASK_CELLS, cells.sparkSession.sparkContext.defaultParallelism), MOST_PARTS)
    return valid_cells(cells).repartition(parts, *by)


def numbered_deliveries(cells: DataFrame, by: list[str] = SERIES_KEYS) -> DataFrame:
    """The cube's columns and ``latest`` for each distinct delivery of each cell.

    ``deliveries`` numbers a cell's deliveries from 1 by time, so the latest has
    their count.  One shuffle on ``by``, some of the cell key, and one sort.
    """
    cell = Window.partitionBy(*CELL_KEYS)
    after = F.col("_next.loaded_at")
    return (
        gathered_cells(cells, by)
        .withColumn("_next", F.lead(F.struct("loaded_at")).over(cell.orderBy("loaded_at", "value")))
        .withColumn("deliveries", F.dense_rank().over(cell.orderBy("loaded_at")).cast("bigint"))
        .filter(F.col("_next").isNull() | ~after.eqNullSafe(F.col("loaded_at")))
        .select(*FACT_COLUMNS, F.col("_next").isNull().alias("latest"))
    )


def current_cube(cells: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """The current fact table: one row per cell, the latest delivery wins.

    Two aggregations.  The first, on cell and delivery time, collapses exact
    repeats; its map-side combining means that even a group of copies holding
    a large share of all rows is reduced before anything moves.  The second,
    on the cell, takes the value of the latest delivery with ``max_by``
    (a null there is a withdrawn figure and stays null) and counts the
    distinct delivery times.  Filters on key columns applied to the result are
    pushed below both aggregations into the Parquet scan.

    ``cluster_by`` names (a subset of) the cell key to shuffle the collapsed
    rows on before the second aggregation.  A later grouping on that subset
    (one row per series, say) then reuses the partitioning, so the per-series
    step adds no shuffle.
    """
    collapsed = distinct_deliveries(cells)
    if cluster_by:
        collapsed = collapsed.repartition(*cluster_by)
    return (
        collapsed
        .groupBy(*CELL_KEYS)
        .agg(F.max_by("value", "loaded_at").alias("value"),
             F.max("loaded_at").alias("loaded_at"),
             F.count(F.lit(1)).alias("deliveries"))
    )


def deliveries_by_cell(cells: DataFrame) -> DataFrame:
    """One row per cell with ``seen``, the set of its distinct deliveries ``(loaded_at, value)``.

    One aggregation and one shuffle, before which copies are combined.  Filters
    on the result don't reach the scan, so this is for jobs that need all cells.
    """
    return (valid_cells(cells).groupBy(*CELL_KEYS)
            .agg(F.collect_set(F.struct("loaded_at", "value")).alias("seen")))


def _times(seen: Column) -> Column:
    return F.size(F.array_distinct(F.transform(seen, lambda d: d["loaded_at"])))


def whole_cube(cells: DataFrame, by: list[str] = SERIES_KEYS) -> DataFrame:
    """The rows of ``current_cube`` for jobs that need most of them: one shuffle, on ``by``, and little memory."""
    return numbered_deliveries(cells, by).filter("latest").select(*FACT_COLUMNS)


def cube_of(delivered: DataFrame, before: Column | None = None) -> DataFrame:
    """The fact table of cells with their deliveries, as it was ``before`` a time if one is given."""
    if before is not None:
        delivered = delivered.withColumn("seen", F.filter("seen", lambda d: d["loaded_at"] < before)).filter(F.size("seen") > 0)
    last = F.array_max("seen")
    return delivered.select(
        *CELL_KEYS, last["value"].alias("value"), last["loaded_at"].alias("loaded_at"),
        _times(F.col("seen")).cast("bigint").alias("deliveries"))


def latest_cells(cells: DataFrame) -> DataFrame:
    """The current cube without delivery counts, in one aggregation and one shuffle.

    Copies of a row are combined before the shuffle, so a large group of them
    does not reach one task.
    """
    return (valid_cells(cells).groupBy(*CELL_KEYS)
            .agg(F.max_by("value", "loaded_at").alias("value"), F.max("loaded_at").alias("loaded_at")))


def last_data_year(cells: DataFrame) -> Column:
    """The greatest year of the current cube, as a scalar subquery column.

    Deduplication does not change the set of years, so this reads only the
    shape columns and the year of the delivered cells.
    """
    return valid_cells(cells).select(F.max("year")).scalar()


def cube_years(cells: DataFrame) -> Column:
    """All years of the current cube, ascending, as a scalar array column."""
    return valid_cells(cells).select(F.sort_array(F.collect_set("year"))).scalar()


def last_month(cells: DataFrame) -> Column | None:
    """The start of the calendar month (UTC) of the latest delivery; None if there is none."""
    utc = F.to_utc_timestamp(F.max("loaded_at"), F.current_timezone())
    month = cells.select(F.date_format(utc, "yyyy-MM")).first()[0]
    return F.expr(f"timestamp'{month}-01 00:00:00Z'") if month else None


def before_last_month(cells: DataFrame) -> DataFrame:
    """The cells that were delivered before the calendar month (UTC) of the latest delivery."""
    start = last_month(cells)
    return cells if start is None else cells.filter(F.col("loaded_at") < start)


def emission_revisions(cells: DataFrame) -> DataFrame:
    """Cells restated at least once: first and current delivered values.

    Cells with a single delivery are left out before the others are grouped; a
    null value counts as delivered.
    """
    restated = numbered_deliveries(cells).filter((F.col("deliveries") > 1) | ~F.col("latest")).groupBy(*CELL_KEYS).agg(
        F.min_by("value", "deliveries").alias("first_value"), F.min("loaded_at").alias("first_loaded_at"),
        F.max_by("value", "deliveries").alias("last_value"), F.max("loaded_at").alias("last_loaded_at"),
        (F.max("deliveries") - 1).cast("int").alias("revisions"))
    return restated.withColumn("change", F.col("last_value") - F.col("first_value"))
