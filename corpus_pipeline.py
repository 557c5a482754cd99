"""The training-corpus pipeline: documents in, a clean and balanced mix out.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.llm.decontaminate import find_contamination
from carbonlens.llm.fuzzy_lines import remove_repeated_lines
from carbonlens.llm.graphs import written
from carbonlens.llm.jobs import quality_labels
from carbonlens.llm.minhash_forest import near_duplicates
from carbonlens.llm.mixture import mix_sources
from carbonlens.llm.quality_model import score_quality


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is not in ``rejected``; rows without doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rates more likely bad than good."""
    return _without(docs, score_quality(docs, quality_labels(spark, tables)).where("score < 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take repeated lines out of the texts; documents that consist of nothing else go."""
    clean = remove_repeated_lines(docs)
    return (clean.where(r"removed_lines = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
            .withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast("bigint"))
                        .otherwise(F.col("n_chars"))).select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group linked by a shingle similarity of 0.8 or more."""
    return _without(docs, near_duplicates(docs, percent=80, alike=0.52).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, find_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the mix takes, with ``taken``, the number of their words in it, repeats counted."""
    shares = mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("of")).agg(F.max("taken").alias("taken"))
    return docs.join(shares, F.col("doc_id").eqNullSafe(F.col("of"))).drop("of")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
