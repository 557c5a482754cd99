"""Document scores from a masked bidirectional language model.

Every token is predicted from the tokens on both its sides.  Tokens fall into
classes of about equal frequency; a small window network gives the probability
of the class, corpus counts that of the token within its class.  The network is
trained on all partitions at once: each trains a copy on its own documents, and
the copies are averaged after every round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.words import LOWER, TOKENS, Words, slices

BUCKETS, CLASSES = 1 << 14, 32
#: Places of the window around a masked token.
PLACES = (-2, -1, 1, 2)
WIDTH, HIDDEN = 16, 32
#: Parameters are rows of WIDTH numbers: token vectors (the last one stands beyond the text), inner and outer layer.
INNER = (len(PLACES) * WIDTH + 1) * HIDDEN // WIDTH
OUTER = (HIDDEN + 1) * CLASSES // WIDTH
ROWS = BUCKETS + 1 + INNER + OUTER

Tokens = tuple[np.ndarray, np.ndarray]


def tokens(column: pa.Array) -> Tokens:
    """Token buckets and each token's row; A-Z are lower-cased, punctuation runs are tokens."""
    words = Words(column, LOWER, TOKENS)
    return (words.hashes >> np.uint64(50)).astype(np.int32), words.rows


def contexts(token: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The window around each position ``at``; places outside the text hold BUCKETS."""
    out = np.full((len(at), len(PLACES)), BUCKETS, dtype=np.int32)
    for k, place in enumerate(PLACES):
        other = np.clip(at + place, 0, len(token) - 1)
        same = (other == at + place) & (row[other] == row[at])
        out[same, k] = token[other[same]]
    return out


def start_parameters() -> np.ndarray:
    """The parameters from which every training starts."""
    rng = np.random.default_rng(17)
    out = rng.normal(0, 0.1, (ROWS, WIDTH)).astype(np.float32)
    out[BUCKETS + 1 + INNER:] = 0
    return out


class Window:
    """The network over a parameter table, which training changes in place."""

    def __init__(self, parameters: np.ndarray):
        self.table = parameters
        self.vectors = parameters[:BUCKETS + 1]
        self.inner = parameters[BUCKETS + 1:BUCKETS + 1 + INNER].reshape(-1, HIDDEN)
        self.outer = parameters[BUCKETS + 1 + INNER:].reshape(-1, CLASSES)

    def forward(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, hidden values and log probabilities of the classes."""
        inputs = self.vectors[window].reshape(len(window), -1)
        hidden = np.tanh(inputs @ self.inner[:-1] + self.inner[-1])
        logits = hidden @ self.outer[:-1] + self.outer[-1]
        logits -= logits.max(axis=1, keepdims=True)
        return inputs, hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def train(self, window: np.ndarray, target: np.ndarray, rate: float, batch: int = 1024) -> None:
        """One pass of stochastic gradient descent."""
        for a in range(0, len(window), batch):
            near, label = window[a:a + batch], target[a:a + batch]
            inputs, hidden, scores = self.forward(near)
            error = np.exp(scores)
            error[np.arange(len(label)), label] -= 1
            error *= np.float32(rate / batch)
            back = (error @ self.outer[:-1].T) * (1 - hidden ** 2)
            slope = (back @ self.inner[:-1].T).reshape(-1, WIDTH)
            self.outer[:-1] -= hidden.T @ error
            self.outer[-1] -= error.sum(axis=0)
            self.inner[:-1] -= inputs.T @ back
            self.inner[-1] -= back.sum(axis=0)
            np.subtract.at(self.vectors, near.ravel(), slope)


def token_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of each token bucket in all rows of ``texts (text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(tokens(part.column("text"))[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, dtype=np.int64)
    out[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return out


def token_classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every bucket, and its log probability within the class."""
    smooth = counts + 0.5
    order = np.argsort(-smooth, kind="stable")
    before = np.cumsum(smooth[order]) - smooth[order]
    group = np.zeros(BUCKETS, dtype=np.int32)
    group[order] = np.minimum(before / smooth.sum() * CLASSES, CLASSES - 1).astype(np.int32)
    return group, np.log(smooth / np.bincount(group, weights=smooth, minlength=CLASSES)[group])


def train_round(texts: DataFrame, parameters: np.ndarray, group: np.ndarray, turn: int, every: int,
                rate: float) -> np.ndarray:
    """Train a copy of the parameters in each partition and return their mean, weighted by tokens seen.

    Of each text, every ``every``-th token is predicted, beginning at ``turn``.
    Copies meet in Spark, one row per parameter row.
    """
    names = [f"p{i}" for i in range(WIDTH)]
    shared = texts.sparkSession.sparkContext.broadcast((parameters, group))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, classes = shared.value
        net, seen = Window(start.copy()), 0
        for batch in batches:
            for part in slices(batch, "text"):
                token, row = tokens(part.column("text"))
                at = np.random.default_rng(turn).permutation(np.arange(turn, len(token), every))
                net.train(contexts(token, row, at), classes[token[at]], rate)
                seen += len(at)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(ROWS, dtype=np.int32)), pa.array(np.full(ROWS, seen, dtype=np.int64)),
                 *(pa.array(x.astype(np.float64) * seen) for x in net.table.T)], names=["row", "seen", *names])

    shape = ", ".join(["row int", "seen bigint", *(f"{n} double" for n in names)])
    mean = texts.select("text").mapInArrow(train, shape).groupBy("row").agg(
        *((F.sum(n) / F.sum("seen")).alias(n) for n in names)).toArrow()
    out = parameters.copy()
    if mean.num_rows:
        out[mean.column("row").to_numpy()] = np.stack([mean.column(n).to_numpy() for n in names], axis=1)
    return out


def score_documents(documents: DataFrame, every: int = 2, rate: float = 4.0) -> DataFrame:
    """``(doc_id, n_tokens, log_likelihood, score)`` for every row of ``documents (doc_id, text)``.

    ``log_likelihood`` sums the log probability of each token given its
    neighbours on both sides; ``score`` is its mean per token.  Counts cover
    every token of every document.  Training takes ``every`` rounds, each on
    another ``every``-th part of all tokens, so that each token is predicted once.

    A null or blank text has no tokens, likelihood 0 and a null score.  Repeated
    rows are scored each; other columns are not read.
    """
    group, inside = token_classes(token_counts(documents))
    parameters = start_parameters()
    for turn in range(every):
        parameters = train_round(documents, parameters, group, turn, every, rate)
    shared = documents.sparkSession.sparkContext.broadcast((parameters, group, inside.astype(np.float32)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, classes, within = shared.value
        net = Window(table)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                token, row = tokens(part.column("text"))
                total = np.zeros(part.num_rows)
                for a in range(0, len(token), 8192):
                    at = np.arange(a, min(a + 8192, len(token)))
                    scores = net.forward(contexts(token, row, at))[2]
                    found = scores[np.arange(len(at)), classes[token[at]]] + within[token[at]]
                    total += np.bincount(row[at], weights=found, minlength=len(total))
                size = np.bincount(row, minlength=part.num_rows)
                mean = pa.array(total / np.maximum(size, 1), mask=size == 0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), pa.array(total), mean],
                                                 names=["doc_id", "n_tokens", "log_likelihood", "score"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, n_tokens bigint, log_likelihood double, score double")
