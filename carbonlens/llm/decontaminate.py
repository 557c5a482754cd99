"""Search for benchmark items inside documents.

An item is short and a document may be long, so their similarity as whole sets
says little.  Documents are therefore cut into overlapping windows in sizes
that double, and each item is sought among the windows of its own size class,
where a contained item makes up a good part of the window.  MinHash values
that a window shares with an item make the pair a candidate; the share of the
item's shingles found in the whole document decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.graphs import written
from carbonlens.llm.words import LOWER, PUNCTUATION, Words, mix, slices, windows

HASHES, SHINGLE = 32, 5
#: A window has four blocks; class c has blocks of 2**c shingles and serves items of up to three blocks.
BLOCKS, CLASSES = 4, 26
#: Filters have a fixed size of 2 MB whatever the number of items; rows they let through are checked by joins.
FILTER_BITS = 24

_rng = np.random.default_rng(31)
_FACTOR = _rng.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALT = _rng.integers(1, 2**63, (CLASSES, HASHES), dtype=np.uint64)


class Shingles:
    """The word shingles of a text column in reading order, with row bounds."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        words = Words(column, LOWER, PUNCTUATION)
        every = windows(words.hashes, SHINGLE)
        self.counts = np.maximum(words.counts - SHINGLE + 1, 0)
        inside = np.arange(len(words.hashes)) < np.repeat(words.first[:-1] + self.counts, words.counts)
        self.hashes = every[inside[:len(every)]]
        self.first = np.concatenate([[0], np.cumsum(self.counts)])


def size_class(count: int) -> int:
    """The class of windows in which an item of ``count`` shingles is sought."""
    return min(CLASSES - 1, max(0, int(np.ceil(np.log2(max(1, count) / (BLOCKS - 1))))))


def item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per item its distinct shingles (kind 0) and its MinHash keys (kind 1)."""
    for batch in batches:
        shingles = Shingles(batch.column("text"))
        ids, kinds, keys, sizes, classes = [], [], [], [], []
        for item, a, b in zip(batch.column("item_id").to_pylist(), shingles.first[:-1], shingles.first[1:]):
            own = np.unique(shingles.hashes[a:b])
            if not len(own):
                continue
            group = size_class(b - a)
            lows = (own[:, None] * _FACTOR).min(axis=0)
            keys += [own, mix(lows ^ _SALT[group])]
            kinds.append(np.repeat([0, 1], [len(own), HASHES]))
            total = len(own) + HASHES
            ids += [item] * total
            sizes.append(np.full(total, len(own)))
            classes.append(np.full(total, group))
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field("item_id").type), pa.array(np.concatenate(kinds).astype(np.int32)),
                 pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(sizes).astype(np.int64)),
                 pa.array(np.concatenate(classes).astype(np.int32))],
                names=["item_id", "kind", "key", "n_item", "class"])


def fixed_filter(items: DataFrame) -> np.ndarray:
    """Bits set for the keys of ``items``, merged in Spark into at most 2**18 words."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    rows = items.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    for word, bits in rows.toLocalIterator():
        out[word] = bits
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def document_hits(ids: pa.Array, column: pa.Array, classes: list[int], shingle_bits: np.ndarray,
                  minhash_bits: np.ndarray) -> pa.RecordBatch:
    """Keys that a document's windows (kind 1) and, for documents with any, its shingles (kind 0) share with items."""
    shingles = Shingles(column)
    shift = np.uint64(64 - FILTER_BITS)
    full = np.flatnonzero(shingles.counts)
    owners, keys = [], []
    if len(full):
        block = 1 << min(classes)
        sizes = -(-shingles.counts[full] // block)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
        starts = np.repeat(shingles.first[full], sizes) + within * block
        steps = []
        for _ in range(min(classes), max(classes) + 1):
            row = np.repeat(np.arange(len(full)), sizes)
            last = np.repeat(offsets[1:], sizes) - 1
            steps.append((full[row], last, np.flatnonzero(within % 2 == 0)))
            sizes = -(-sizes // 2)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
        for k in range(HASHES):
            lows = np.minimum.reduceat(shingles.hashes * _FACTOR[k], starts)
            for group, (row, last, halves) in enumerate(steps, min(classes)):
                if group in classes:
                    place = np.arange(len(lows))
                    pair = np.minimum(lows, lows[np.minimum(place + 1, last)])
                    window = mix(np.minimum(pair, pair[np.minimum(place + 2, last)]) ^ _SALT[group, k])
                    hit = np.flatnonzero(minhash_bits[window >> shift])
                    owners.append(row[hit])
                    keys.append(window[hit])
                lows = np.minimum.reduceat(lows, halves)
    found = np.unique(np.stack([np.concatenate(owners).astype(np.uint64), np.concatenate(keys)]), axis=1) \
        if owners else np.zeros((2, 0), np.uint64)
    chosen = np.zeros(len(shingles.counts), dtype=bool)
    chosen[found[0].astype(np.int64)] = True
    row = np.repeat(np.arange(len(chosen)), shingles.counts)
    hit = np.flatnonzero(chosen[row] & shingle_bits[shingles.hashes >> shift])
    own = np.unique(np.stack([row[hit].astype(np.uint64), shingles.hashes[hit]]), axis=1)
    rows = np.concatenate([found, own], axis=1)
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(rows[0].astype(np.int64))), pa.array(np.repeat([1, 0], [found.shape[1], own.shape[1]]).astype(np.int32)),
         pa.array(rows[1].view(np.int64))], names=["doc_id", "kind", "key"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, item_id, n_item, n_shared, containment)`` for each item found in a document.

    An item is found when at least ``percent`` in a hundred of its distinct
    five-word shingles occur in the document; case of A-Z and ASCII punctuation
    don't count.  Items of fewer than five words, null texts and rows without an
    id match nothing; repeated rows count once.  Other columns are not read.
    """
    spark = documents.sparkSession
    items = written(benchmark.where("item_id is not null").select("item_id", "text").mapInArrow(
        item_rows, f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, kind int, key bigint, "
                   "n_item bigint, class int").distinct(), "items")
    classes = sorted(r[0] for r in items.select("class").distinct().collect())
    filters = spark.sparkContext.broadcast([fixed_filter(items.where(F.col("kind") == k)) for k in (0, 1)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text") if classes else ():
                yield document_hits(part.column("doc_id"), part.column("text"), classes, *filters.value)

    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    hits = written(texts.mapInArrow(search, "doc_id bigint, kind int, key bigint"), "hits")
    both = lambda kind: hits.where(F.col("kind") == kind).drop("kind").distinct().join(
        items.where(F.col("kind") == kind).drop("kind", "class"), "key")
    candidates = both(1).select("doc_id", "item_id").distinct()
    shared = both(0).groupBy("doc_id", "item_id").agg(
        F.first("n_item").alias("n_item"), F.count("*").alias("n_shared"))
    return (shared.where(100 * F.col("n_shared") >= percent * F.col("n_item"))
            .join(candidates, ["doc_id", "item_id"])
            .withColumn("containment", F.col("n_shared") / F.col("n_item")))
