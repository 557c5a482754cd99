"""Streaming ingest of emission cube deliveries.

Delivered cells are read as a file stream.  A streaming aggregation keyed by
series (a territory's sector and subsector) keeps, in Spark's checkpointed state
store, the distinct deliveries of the series' years: one entry for many cells,
since looking entries up is what takes the time.  No watermark is used:
restatements of years long past must still be applied, so no row may be
dropped as late, and the state per series is bounded by its number of
deliveries.

The cells of each micro-batch's changed series are upserted into the fact table through
``foreachBatch``: they are written to a folder named after the batch id,
overwriting on a retry, so a batch replayed after a restart replaces its own
output instead of adding to it.  The table is the latest update of each cell
across batch folders.  Together with the checkpointed offsets and state this
gives exactly-once results after any stop and restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlens.sources.cube import CELL_KEYS, FACT_COLUMNS, SERIES_KEYS, gathered_cells, valid_cells
from carbonlens.sources.tables import SCHEMAS

FACT_UPDATE_SCHEMA = ("sector string, subsector string, region string, municipality string, "
                      "year int, value double, loaded_at timestamp, deliveries bigint, batch bigint")


def cell_state(deliveries: DataFrame) -> DataFrame:
    """The streaming aggregation: latest value, its time and the number of delivery times of each cell of a series."""
    series = (valid_cells(deliveries).groupBy(*SERIES_KEYS)
              .agg(F.collect_set(F.struct("year", "loaded_at", "value")).alias("_seen")))

    def cell(year: Column) -> Column:
        seen = F.filter("_seen", lambda d: d["year"] == year)
        last = F.array_max(seen)
        times = F.array_distinct(F.transform(seen, lambda d: d["loaded_at"]))
        return F.struct(year.alias("year"), last["value"].alias("value"), last["loaded_at"].alias("loaded_at"),
                        F.size(times).cast("bigint").alias("deliveries"))

    years = F.array_distinct(F.transform("_seen", lambda d: d["year"]))
    return series.select(*SERIES_KEYS, F.inline(F.transform(years, cell)))


def _upsert_into(updates_root: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_root}/batch={batch_id}")
    return upsert


#: Keeps state on local disk with its changes in the checkpoint, so a large cube does not fill executor memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def start_delivery_stream(spark: SparkSession, source_dir: str, table_root: str,
                          file_pattern: str | None = None, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Start the ingest stream; returns the ``StreamingQuery``.

    ``source_dir`` is a folder of delivered cells in Parquet; ``file_pattern``
    optionally restricts it to matching file names.  The checkpoint and the
    fact table's update folders live under ``table_root``, which should sit
    in the shared folder.
    """
    reader = spark.readStream.schema(SCHEMAS["emission_cells"])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = cell_state(reader.parquet(source_dir))
    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", f"{table_root}/checkpoint")
              .foreachBatch(_upsert_into(f"{table_root}/updates")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = spark.conf.get(STATE_STORE[0])
    spark.conf.set(*STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE[0], before)


def fact_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The fact table: each cell's row from its latest upsert batch."""
    updates = spark.read.schema(FACT_UPDATE_SCHEMA).parquet(f"{table_root}/updates")
    later = F.lead("batch").over(Window.partitionBy(*CELL_KEYS).orderBy("batch"))
    return gathered_cells(updates).withColumn("_later", later).filter(F.col("_later").isNull()).select(*FACT_COLUMNS)


def run_delivery_stream(spark: SparkSession, source_dir: str, table_root: str,
                        file_pattern: str | None = None) -> DataFrame:
    """Ingest everything available, wait for it, and return the fact table."""
    query = start_delivery_stream(spark, source_dir, table_root, file_pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return fact_table(spark, table_root)
