"""Rankings per group that stay balanced when one group is very large.

A window partitioned by the group key alone puts a whole group into one task.
Here rows are first spread over ``salts`` buckets per group by a hash of a
tie-free key; each bucket keeps its own top k (a window over at most its
share of the group), and a second window ranks the at most ``salts * k``
survivors per group.  The result is the exact top k.

``with_ranks`` ranks every row instead: it counts equal values first, sorts the
counts over all tasks by range, and adds up what lies before each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.session import ensure_checkpoint_dir

DEFAULT_SALTS = 16


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    salt_key: str, salts: int = DEFAULT_SALTS, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total order), ranked 1..k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts)))
    local = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_local", F.row_number().over(local))
                 .filter(F.col("_local") <= k).drop("_local", "_salt"))
    final = Window.partitionBy(group).orderBy(*order)
    return (survivors.withColumn(name, F.row_number().over(final).cast("int"))
            .filter(F.col(name) <= k))


def with_ranks(df: DataFrame, ranks: dict[str, list[str]], value: str) -> DataFrame:
    """``df`` with one rank by descending ``value`` for each entry ``name: grouping columns``.

    A rank is 1 + the number of rows of the same group with a greater value;
    equal values share it.  No task holds a whole group: the counts of distinct
    values are range-partitioned, and a window runs within one range only.
    Rows and ranges are checkpointed, so that every pass sees the same values.
    Grouping columns and ``value`` must not be null.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = rows = df.checkpoint()
    for name, groups in ranks.items():
        counts = rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
        ranges = (counts.repartitionByRange(n, *groups, F.col(value).desc())
                  .withColumn("_range", F.spark_partition_id()).checkpoint())
        inside = Window.partitionBy("_range", *groups).orderBy(F.col(value).desc())
        earlier = Window.partitionBy(*groups).orderBy("_range")
        offsets = (ranges.groupBy("_range", *groups).agg(F.sum("_n").alias("_all"))
                   .select("_range", *groups, (F.sum("_all").over(earlier) - F.col("_all")).alias("_offset")))
        found = (ranges.withColumn("_before", F.sum("_n").over(inside) - F.col("_n"))
                 .join(offsets, ["_range", *groups])
                 .select(*groups, value, (F.col("_offset") + F.col("_before") + 1).alias(name)))
        ranked = ranked.join(found, [*groups, value])
    return ranked
