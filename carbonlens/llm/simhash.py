"""SimHash fingerprints of documents, and a search for those within a Hamming radius.

The terms of a text are its words and its pairs of neighbouring words, without
case and punctuation.  Each term's hash votes on every bit of the fingerprint,
with a weight that grows with the logarithm of its count; a bit is set where the
votes for it prevail.  The share of bits in which two fingerprints differ then
follows the angle between the texts' weighted terms.

The search cuts fingerprints into blocks.  Two fingerprints that differ in r
bits agree in all but r blocks, so with one table for each choice of the other
blocks, sorted by these, they meet under an equal key in at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.llm.words import LOWER, PUNCTUATION, Words, mix, slices, windows

#: A fingerprint has so many lanes of 64 bits, each from another mix of the term's hash.
LANES = 4
BITS = 64 * LANES
_LANE = np.random.default_rng(41).integers(1, 2**63, LANES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: What each bit of a byte votes.
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def weighted_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight (1 + log2 of the count, in steps of 1/16) of each text's distinct terms."""
    words = Words(column, LOWER, PUNCTUATION)
    rows, inside = words.rows, words.rows[1:] == words.rows[:-1]
    hashes = np.concatenate([words.hashes, windows(words.hashes, 2)[inside]])
    rows = np.concatenate([rows, rows[:-1][inside]])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))) if len(rows) else order
    counts = np.diff(np.append(first, len(rows)))
    return rows[first], hashes[first], 1 + np.round(16 * np.log2(counts)) / 16


def fingerprints(column: pa.Array) -> list[str]:
    """A fingerprint in hexadecimal digits for each text; that of a text without words is all zeros."""
    rows, hashes, weights = weighted_terms(column)
    bits = np.zeros((len(column), BITS), dtype=bool)
    for lane, factor in enumerate(_LANE):
        parts = mix(hashes * factor).astype("<u8").view(np.uint8).reshape(-1, 8)
        for k in range(8):  # votes are summed for each value of a byte, then for its bits
            cast = np.bincount(rows * 256 + parts[:, k], weights, 256 * len(column)).reshape(-1, 256)
            at = 64 * lane + 8 * k
            bits[:, at:at + 8] = cast @ _VOTES > 0
    return [row.tobytes().hex() for row in np.packbits(bits, axis=1)]


def add_fingerprints(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``documents`` with the fingerprint of each text column, under the names ``columns`` gives them.

    The text columns are left out.  A null text has the fingerprint of an empty
    one.  Equal texts have equal fingerprints, wherever they stand.  Other columns
    pass through, except one that bears a fingerprint's name.
    """
    rest = [f for f in documents.schema if f.name not in columns and f.name not in columns.values()]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                found = [pa.array(fingerprints(part.column(c)), pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in rest), *found],
                                                 names=[*(f.name for f in rest), *columns.values()])

    shape = T.StructType([*rest, *(T.StructField(name, T.StringType()) for name in columns.values())])
    return documents.select(*(f.name for f in rest), *columns).mapInArrow(sign, shape)


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    word = lambda print_, k: F.conv(F.substring(print_, 8 * k + 1, 8), 16, 10).cast("bigint")
    return reduce(lambda x, y: x + y, (F.bit_count(word(a, k).bitwiseXOR(word(b, k))) for k in range(BITS // 32)))


def likeness(a: Column, b: Column) -> Column:
    """The cosine of the angle that two fingerprints show between their texts, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * (np.pi / BITS)))


def near_fingerprints(documents: DataFrame, radius: int = 12, blocks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """All fingerprints of ``documents (doc_id, fingerprint)`` within ``radius`` bits of another.

    Returns the groups of equal fingerprints, ``(doc_id, group_id)`` with the
    smallest doc_id as the group's id, and the links between groups, ``(a, b,
    bits)`` with a < b.  So copies are never paired with each other, and no link
    is lost.  With more ``blocks`` (radius + 1 at least, which is the default)
    keys are longer and tables more.  Rows without doc_id or fingerprint are left
    out; rows that repeat a doc_id with one fingerprint are one document.
    """
    blocks = blocks or radius + 1
    if not radius < blocks <= BITS // 4:
        raise ValueError(f"blocks must be from {radius + 1} to {BITS // 4}")
    known = documents.where("doc_id is not null and fingerprint is not null").select("doc_id", "fingerprint").distinct()
    groups = known.groupBy("fingerprint").agg(F.min("doc_id").alias("group_id"))
    edges = [k * (BITS // 4) // blocks for k in range(blocks + 1)]
    piece = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(edges, edges[1:])]
    tables = F.array(*(F.concat(F.lit(f"{number}:"), *(piece[k] for k in chosen))
                       for number, chosen in enumerate(combinations(range(blocks), blocks - radius))))
    keyed = groups.select("group_id", "fingerprint", F.explode(tables).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    bits = differing_bits(F.col("a.fingerprint"), F.col("b.fingerprint"))
    links = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.group_id") < F.col("b.group_id")) & (bits <= radius))
             .select(F.col("a.group_id").alias("a"), F.col("b.group_id").alias("b"), bits.alias("bits")).distinct())
    return known.join(groups, "fingerprint").select("doc_id", "group_id"), links
