"""Runnable jobs: each applies one operator to the tables of a folder.

Every job takes ``(spark, tables)``, where ``tables`` is the folder that holds
``documents.parquet``, ``pages.parquet``, ``benchmark.parquet`` and
``labels.parquet``, and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.llm.decontaminate import find_contamination
from carbonlens.llm.fuzzy_lines import remove_repeated_lines
from carbonlens.llm.html_text import extract_main_text
from carbonlens.llm.language_id import identify_language, learn_languages
from carbonlens.llm.minhash_forest import near_duplicates
from carbonlens.llm.mixture import mix_sources
from carbonlens.llm.pseudo_likelihood import score_documents
from carbonlens.llm.quality_model import score_quality
from carbonlens.llm.quality_rules import apply_quality_rules
from carbonlens.llm.source_audit import audit_sources


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3 == 1


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the rows that are not held out."""
    documents = _table(spark, tables, "documents")
    model = learn_languages(documents.where(~held_out("doc_id")))
    return identify_language(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, five-word shingles, similarity 0.85 or more."""
    return near_duplicates(_table(spark, tables, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without lines that another place already has, and how many went."""
    documents = _table(spark, tables, "documents")
    return remove_repeated_lines(documents.select("doc_id", "text"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mix_sources(_table(spark, tables, "documents"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return find_contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def quality_labels(spark: SparkSession, tables: str) -> DataFrame:
    """``(doc_id, label)`` of the labelled documents that are not held out."""
    return _table(spark, tables, "labels").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, learned from the labels that are not held out."""
    scores = score_quality(_table(spark, tables, "documents"), quality_labels(spark, tables))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rule_filtered_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    labels = _table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    return apply_quality_rules(_table(spark, tables, "documents"), labels)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, tables, "pages"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How well each document's tokens follow from their neighbours, by a model of the whole corpus."""
    return score_documents(_table(spark, tables, "documents"))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How each source's wording differs from the other sources of its language."""
    return audit_sources(_table(spark, tables, "documents"))
