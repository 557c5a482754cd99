"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.words import slices

BUCKETS = 1 << 14
UNKNOWN = "und"
_ASCII = np.arange(128, dtype=np.uint32)
_ASCII[[i for i in range(128) if not chr(i).isalpha()]] = ord(" ")
_PLACE = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def gram_counts(text: str) -> np.ndarray:
    """Counts of the text's 1-, 2- and 3-character grams by hash bucket; case and ASCII non-letters don't count."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)
    out = np.zeros(BUCKETS, dtype=np.int64)
    value = np.zeros(len(codes), dtype=np.uint32)
    for size, factor in enumerate(_PLACE):
        if len(codes) > size:
            value = value[:len(codes) - size] + codes[size:] * factor
            out += np.bincount((value * np.uint32(0x27D4EB2F)) >> np.uint32(18), minlength=BUCKETS)
    return out


@dataclass
class LanguageModel:
    """Languages with their log prior and the log probability of every bucket."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The most probable language of each text and its posterior probability."""
        names, scores = [], []
        for text in texts:
            if not text or not self.languages or not any(map(str.isalpha, text)):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            counts = gram_counts(text)
            seen = np.flatnonzero(counts)
            odds = self.prior + counts[seen] @ self.weights[seen]
            best = int(np.argmax(odds))
            names.append(self.languages[best])
            scores.append(float(1 / np.exp(odds - odds[best]).sum()))
        return names, scores


def learn_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """A model of ``labelled (text, lang)``, counted over all its rows.

    Counts are summed in Spark; the driver gets one row per language and bucket.
    Rows with a null text or lang are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                total = sums.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                total[:-1] += gram_counts(text.as_py())
                total[-1] += 1
        for lang, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen)), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                names=["lang", "bucket", "n"])

    sums = (labelled.select("text", "lang").dropna().mapInArrow(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sums.column("lang").to_pylist()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[sums.column("bucket").to_numpy(), [place[x] for x in names]] = sums.column("n").to_numpy()
    grams = counts[:-1] + smoothing
    prior = np.log(counts[-1]) - np.log(counts[-1].sum()) if languages else counts[-1]
    return LanguageModel(languages, prior, np.log(grams) - np.log(grams.sum(axis=0)))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``documents (doc_id, text)``.

    A text that is null or has no letter, or any text when nothing was learned,
    is ``und`` with score 0.  Repeated rows are scored each; other columns are
    not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.prior, model.weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                names, scores = known.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, lang_pred string, score double")
