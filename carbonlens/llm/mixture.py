"""Mix sources to target weights by exact word budgets.

Each source gets a budget of words; its documents are put in a random but
repeatable order and taken until the budget is spent, whole epochs first.  The
running totals are prefix sums in two levels, over ranges of the order key and
within each range.  A source of n documents has about sqrt(n) ranges of sqrt(n)
documents, so no task ever holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.llm.graphs import written

WORD = r"[^\x20\x09-\x0D]+"
KEY_BITS = 40


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``totals (source, source_size, ...)``, one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and divide
    ``share`` of all words.  A target stops at ``most`` times its source's size;
    what it can't use goes to the others by weight.  The level at which that
    settles is found in one pass over the sources sorted by cap per weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn % len(weights) + 1)
    every = Window.partitionBy()
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(every) - before) / rest
    return (totals.withColumn("weight", weight)
            .withColumn("most", most * F.col("source_size"))
            .withColumn("ratio", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(every))
            .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
            .drop("weight", "most", "ratio", "level"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, source)`` for every row of ``documents (doc_id, text, source)``.

    ``taken`` is the number of the document's words that the mix takes, repeats
    counted.  Each source takes exactly its target, rounded down: the document
    at which a budget runs out gives only its first words.

    A null text has size 0 and gives nothing; a null source is a source of its
    own, the last.  Repeated rows count as often as they occur.  Other columns
    are not read.
    """
    key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << KEY_BITS))
    sizes = written(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                    .withColumn("key", key), "sizes")
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("ranges"))
    targets = written(source_targets(totals, weights, share, most), "targets").withColumnRenamed("source", "of")
    placed = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("range", F.floor(F.col("key") * F.col("ranges") / F.lit(float(1 << KEY_BITS)))))
    ranges = placed.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("range").alias("at"),
        (F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")).alias("offset"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    budget, whole = F.floor("target"), F.col("source_size")
    before = F.col("offset") + F.col("inside") - F.col("size")
    taken = (F.floor(budget / whole) * F.col("size")
             + F.greatest(F.lit(0), F.least(F.col("size"), budget % whole - before)))
    return (placed.withColumn("inside", F.sum("size").over(inside))
            .join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
            .select("doc_id", "size", "source_size", "target",
                    F.when(whole > 0, taken).otherwise(0).cast("bigint").alias("taken"), "source"))
