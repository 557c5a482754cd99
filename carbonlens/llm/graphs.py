"""Connected components of link tables, and exact links inside candidate clusters.

Signature methods find *candidate* links cheaply.  The functions here turn them
into right components: candidate links are merged into clusters, every cluster
is resolved on the full payload of its members in one task, and the links found
there are merged into components.  A cluster too large for one task is dealt
out as pairs of blocks, so no size is dropped and no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.session import output_path


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame as a Parquet table in the shared work folder; cuts lineage and survives lost executors."""
    spark = frame.sparkSession
    path = output_path(spark, "llm", name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links (a, b)``; the component is its smallest node.

    Alternates large-star and small-star steps: each moves links towards the
    smallest neighbour, so long chains shorten geometrically.  Only minima are
    gathered per node, with map-side combining; a node with very many links
    meets them in a join that adaptive execution can split.  Every step's links
    are written to the shared folder.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b")))
                 .where("a <> b").distinct())
        links = written(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


Linked = Callable[[int, np.ndarray], np.ndarray]


def spanning_links(count: int, linked: Linked, apart: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Links that connect every component of ``count`` items.

    ``linked(i, others)`` says which of ``others`` are linked with item i.  Each
    item is compared only with those not reached before it, so a dense group
    costs about one comparison per member.
    """
    left = np.arange(count)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            item = queue.pop()
            hits = linked(item, left)
            for other in left[hits].tolist():
                yield item, other
                queue.append(other)
            left = left[~hits]


def dealt(members: DataFrame, payload: list[str], weight: str, limit: int) -> DataFrame:
    """``members`` (node, cluster, payload columns) with the task ``(cluster, low, high)`` that compares them.

    Clusters whose weights sum to more than ``limit`` are split into blocks by a
    hash of the node, and each pair of blocks is a task of its own.
    """
    sizes = members.groupBy("cluster").agg(
        F.ceil(2 * F.sum(weight) / F.lit(limit)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") <= 2, F.array(F.lit(-1)))
                      .otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (members.select("node", "cluster", *payload).join(sizes, "cluster")
            .withColumn("block", F.when(F.col("blocks") <= 2, F.lit(-1)).otherwise(block))
            .withColumn("other", other)
            .select("node", *payload, "cluster", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high")))


def resolve(members: DataFrame, payload: str, weight: str, limit: int,
            links: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Exact links ``(a, b)`` inside clusters.

    ``members`` has node, cluster, the payload column and its ``weight``.
    ``links`` receives the node and payload columns of one cluster and yields
    row positions of linked pairs that connect its components.  Clusters whose
    weights sum to more than ``limit`` are resolved by pairs of blocks.
    """
    kind = members.schema["node"].dataType

    def task(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        found = list(links(table)) if len(nodes) > 1 else []
        return pa.table({"a": pa.array([nodes[i] for i, _ in found], table.schema.field("node").type),
                         "b": pa.array([nodes[j] for _, j in found], table.schema.field("node").type)})

    out = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    return dealt(members, [payload], weight, limit).groupBy("cluster", "low", "high").applyInArrow(task, out)
