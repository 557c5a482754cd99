"""Global positions in a sort order without a single-partition window.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task.  Instead the rows are range-partitioned and sorted, each row gets
its index within its partition, the per-partition counts (one row per
partition) give each partition's offset, and position = offset + index + 1.
The sorted rows are checkpointed first so that both passes see the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.session import ensure_checkpoint_dir

# monotonically_increasing_id keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def with_global_position(df: DataFrame, order_by: str, partitions: int | None = None,
                         name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``position`` in ascending ``order_by`` order (binary string order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(order_by)).sortWithinPartitions(order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    stable = ranged.checkpoint(eager=True)
    counts = stable.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so the running sum and the broadcast are cheap.
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT)
    positioned = stable.join(F.broadcast(offsets), "_pid")
    return positioned.withColumn(name, (F.col("_offset") + index + 1).cast("int")).drop(
        "_pid", "_mid", "_offset")
