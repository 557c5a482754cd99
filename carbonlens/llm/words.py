"""Vectorised words, word hashes and shingles over Arrow text columns.

A word is a maximal run of bytes other than the ASCII blanks 0x20 and
0x09-0x0D.  UTF-8 never uses those bytes inside a character, so words are cut
and hashed on the raw column buffer with numpy, without building a Python
string per word.  Long buffers are processed in pieces of about a megabyte,
cut between words, so memory stays bounded for very long texts.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
#: The last blank of a piece is sought among so many bytes first.
NEAR = 1 << 12
#: Rows are taken from an Arrow batch in slices of about so many text bytes.
SLICE_BYTES = 4 << 20

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Blanks and ASCII punctuation, for words that ignore punctuation.
PUNCTUATION = BLANK.copy()
PUNCTUATION[[ord(c) for c in string.punctuation]] = True

#: Runs of letters, digits and other characters (1) and runs of punctuation (2) are tokens of their own.
TOKENS = np.where(PUNCTUATION, 2, 1).astype(np.uint8)
TOKENS[BLANK] = 0

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_KEPT_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, kept for the next piece."""
    if len(_KEPT_POWERS.get(base, ())) < size:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        _KEPT_POWERS[base] = np.multiply.accumulate(out)
    return _KEPT_POWERS[base]


class Texts:
    """The rows of one text column as a byte buffer with row bounds; null reads as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = pc.fill_null(column, "")
        wide = pa.types.is_large_string(column.type)
        _, offsets, data = column.buffers()
        kind = np.int64 if wide else np.int32
        self.rows = len(column)
        bounds = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + self.rows + 1] \
            if offsets is not None and self.rows else np.zeros(1, dtype=kind)
        self.bounds = bounds.astype(np.int64)
        self.data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size \
            else np.zeros(0, dtype=np.uint8)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES):
    """Consecutive slices of a batch with about ``size`` bytes of text each (one row at least)."""
    bounds = Texts(batch.column(column)).bounds
    row = 0
    while row < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
        last = min(max(last, row + 1), batch.num_rows)
        yield batch.slice(row, last - row)
        row = last


def _pieces(data: np.ndarray, first: int, last: int, blank: np.ndarray):
    """Ranges of about PIECE bytes that end after a blank, so no word is cut."""
    is_blank = blank if blank.dtype == bool else blank == 0
    while first < last:
        end = min(first + PIECE, last)
        while end < last:
            near = max(first, end - NEAR)
            if not (parts := is_blank[data[near:end]]).any():
                near, parts = first, is_blank[data[first:end]]
            if parts.any():
                end -= int(parts[::-1].argmax())
                break
            end = min(end + PIECE, last)
        yield first, end
        first = end


class Words:
    """Words of a text column: byte ranges, row bounds and 64-bit hashes.

    ``begin``/``end`` are byte positions in ``data``; ``first[r]:first[r + 1]``
    are the words of row r; ``hashes`` depend on the word's bytes alone, after
    ``fold`` (a 256-entry byte map, such as LOWER) when one is given.  ``blank``
    says which bytes part words; with a table of small numbers, 0 for blanks, a
    word also ends where the number changes.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, fold: np.ndarray | None = None,
                 blank: np.ndarray = BLANK):
        texts = Texts(column)
        self.data, bounds = texts.data, texts.bounds
        self.bounds = bounds
        table = _BYTE if fold is None else _BYTE[fold]
        begins, ends, hashes = [], [], []
        for a, b in _pieces(self.data, int(bounds[0]), int(bounds[-1]), blank):
            part = self.data[a:b]
            kind = np.zeros(b - a + 2, dtype=np.uint8)
            kind[1:-1] = ~blank[part] if blank.dtype == bool else blank[part]
            cut = bounds[np.searchsorted(bounds, a, "right"):np.searchsorted(bounds, b, "left")] - a
            changes = kind[1:] != kind[:-1]
            changes[cut] = True
            edge = np.flatnonzero(changes)
            begin, end = edge[kind[edge + 1] > 0], edge[kind[edge] > 0]
            total = np.zeros(b - a + 1, dtype=np.uint64)
            power = _powers(_BASE, max(PIECE, b - a) + 1)
            np.cumsum(table[part] * power[:b - a], out=total[1:])
            back = _powers(pow(_BASE, -1, 2**64), max(PIECE, b - a) + 1)
            hashes.append(mix((total[end] - total[begin]) * back[begin]))
            begins.append(begin + a)
            ends.append(end + a)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
        self.begin, self.end = join(begins, np.int64), join(ends, np.int64)
        self.hashes = join(hashes, np.uint64)
        self.first = np.searchsorted(self.begin, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur more than once in their row, and which have an equal one before them."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = equal
    twice[order[1:]] = equal
    twice[order[:-1]] |= equal
    return twice, later


def sequences(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``hashes[first:last]``, which depends on the order inside it."""
    power, back = _powers(_BASE, len(hashes) + 1), _powers(pow(_BASE, -1, 2**64), len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=total[1:])
    return mix((total[last] - total[first]) * back[first])


_PLACE = [np.uint64(x) for x in
          np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive word hashes."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out += hashes[k:k + count] * _PLACE[k]
    return mix(out)


def shingle_sets(words: Words, size: int = 5) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its word shingles.

    A row with fewer than ``size`` words has one shingle, its whole sequence;
    a row without words has none.
    """
    every = windows(words.hashes, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            found = np.sort(every[a:b - size + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            out.append(found[keep])
        else:
            out.append(windows(words.hashes[a:b], b - a) if b > a else every[:0])
    return out
