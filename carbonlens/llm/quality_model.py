"""Document quality from random-indexing word vectors and a small neural network.

Every token has a sparse random index vector.  A token's word vector sums the
index vectors found around it in the whole corpus, its own included.  A
document is the mean of its tokens' vectors; a two-layer network, trained on
labelled documents, turns it into a probability that temperature scaling
calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.graphs import written
from carbonlens.llm.words import TOKENS, Words, slices

BUCKETS, WIDTH, REACH = 1 << 14, 32, 2
_rng = np.random.default_rng(41)
#: The two places and signs at which each token's index vector isn't 0.
_SPOT = _rng.integers(0, WIDTH, (2, BUCKETS))
_SIGN = _rng.choice([-1.0, 1.0], (2, BUCKETS))


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token buckets of a text column and the row bounds among them."""
    words = Words(column, blank=TOKENS)
    return (words.hashes >> np.uint64(50)).astype(np.int64), words.first


def context_sums(token: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Index vectors around each token, summed by bucket; the token itself counts twice."""
    out = np.zeros(BUCKETS * WIDTH)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for step in range(REACH + 1):
        ahead, behind = token[step:], token[:len(token) - step]
        same = row[step:] == row[:len(row) - step]
        ahead, behind = ahead[same], behind[same]
        for a, b in ((ahead, behind), (behind, ahead)):
            for spot, sign in zip(_SPOT, _SIGN):
                out += np.bincount(a * WIDTH + spot[b], weights=sign[b], minlength=len(out))
    return out.reshape(BUCKETS, WIDTH)


def learn_word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit word vectors by token bucket, summed over all rows of ``texts (text)``.

    Sums meet in Spark; the driver gets one row per bucket, whatever the corpus.
    """
    names = [f"v{i}" for i in range(WIDTH)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, WIDTH))
        for batch in batches:
            for part in slices(batch, "text"):
                total += context_sums(*tokens(part.column("text")))
        seen = np.flatnonzero(np.abs(total).sum(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), *(pa.array(total[seen, i]) for i in range(WIDTH))],
            names=["bucket", *names])

    shape = ", ".join(["bucket int", *(f"{n} double" for n in names)])
    sums = texts.select("text").mapInArrow(gather, shape).groupBy("bucket").agg(
        *(F.sum(n).alias(n) for n in names)).toArrow()
    out = np.zeros((BUCKETS, WIDTH))
    if sums.num_rows:
        out[sums.column("bucket").to_numpy()] = np.stack([sums.column(n).to_numpy() for n in names], axis=1)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def document_vectors(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``(doc_id, vector)``: mean word vector, its length and the log of the token count, as 32-bit floats."""
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                token, first = tokens(part.column("text"))
                out = np.zeros((part.num_rows, WIDTH + 2), dtype=np.float32)
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    if b > a:
                        out[i, :WIDTH] = shared.value[token[a:b]].mean(axis=0)
                out[:, WIDTH] = np.linalg.norm(out[:, :WIDTH], axis=1)
                out[:, WIDTH + 1] = np.log1p(np.diff(first))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([x.tobytes() for x in out], pa.binary())],
                    names=["doc_id", "vector"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        pool, "doc_id bigint, vector binary")


@dataclass
class Network:
    """Two layers over standardised inputs, with the temperature of the output."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        ones = np.ones((len(inputs), 1))
        hidden = np.tanh(np.hstack([(inputs - self.mean) / self.scale, ones]) @ self.inner)
        return np.hstack([hidden, ones]) @ self.outer

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def train_network(inputs: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 60,
                  batch: int = 128, rate: float = 0.005, decay: float = 1e-4) -> Network:
    """A network fitted by Adam on four fifths of the rows and calibrated on the rest.

    With one class only, or no rows, every score is the (smoothed) share of label 1.
    """
    rng = np.random.default_rng(5)
    width = inputs.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    net = Network(inputs.mean(axis=0) if len(inputs) else np.zeros(width),
                  inputs.std(axis=0) + 1e-6 if len(inputs) else np.ones(width),
                  rng.normal(0, width ** -0.5, (width + 1, hidden)), np.zeros(hidden + 1))
    net.outer[-1] = np.log(share / (1 - share))
    if len(set(labels.tolist())) < 2:
        return net
    order = rng.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    parts = [net.inner, net.outer]
    first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(epochs):
        used = rng.permutation(used)
        for start in range(0, len(used), batch):
            rows, step = used[start:start + batch], step + 1
            x = np.hstack([(inputs[rows] - net.mean) / net.scale, np.ones((len(rows), 1))])
            h = np.hstack([np.tanh(x @ net.inner), np.ones((len(rows), 1))])
            error = (1 / (1 + np.exp(-np.clip(h @ net.outer, -30, 30))) - labels[rows]) / len(rows)
            back = error[:, None] * net.outer[:-1] * (1 - h[:, :-1] ** 2)
            for part, slope, m, v in zip(parts, (x.T @ back, h.T @ error), first, second):
                slope = slope + decay * part
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                part -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits = net.logits(inputs[held])
        loss = lambda t: np.logaddexp(0, np.where(labels[held] > 0, -logits, logits) / t).mean()
        net.temperature = float(min(np.geomspace(0.5, 10, 60), key=loss))
    return net


def score_quality(documents: DataFrame, labelled: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents (doc_id, text)``.

    ``labelled (doc_id, label)`` marks documents to learn from, 1 for good and 0
    for bad.  Word vectors are counted over all documents; the network is fitted
    on at most ``most_labelled`` labelled rows, chosen by a hash of doc_id.

    Null and empty texts have an all-zero vector and are scored like others.
    Labels that are null or name no document are not used.  Repeated rows are
    scored each; other columns are not read.
    """
    vectors = written(document_vectors(documents, learn_word_vectors(documents)), "document-vectors")
    known = labelled.select("doc_id", F.col("label").cast("double").alias("label")).dropna().distinct()
    rows = (vectors.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label")
            .limit(most_labelled).select("vector", "label").toArrow())
    inputs = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.float32).reshape(-1, WIDTH + 2)
    net = train_network(inputs.astype(np.float64), rows.column("label").to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float32).reshape(-1, WIDTH + 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(net.predict(inputs.astype(np.float64)))], names=["doc_id", "score"])

    return vectors.mapInArrow(score, "doc_id bigint, score double")
