"""Removal of lines that repeat, exactly or nearly, within and across documents.

Lines are normalised (A-Z lower-cased, digits alike, ASCII punctuation and
spacing ignored).  Equal lines meet by grouping on a fingerprint.

Similar lines have neighbouring words in common: an edit changes two pairs of
neighbours at most.  So two lines within the allowed edits share at least one of
the rarest pairs of each, if enough of those are taken; how many follows from the
line's length.  Lines meet on these pairs, and no such link is missed.  Lines that
meet are candidates, filtered by length and by the parity of their words and then
confirmed by edit similarity one by one.  Where very many lines share a pair of
words, they are compared as a cluster, which yields links that connect the same
lines.  Each connected group of lines keeps its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.graphs import components, dealt, resolve, spanning_links, written
from carbonlens.llm.words import LOWER, PUNCTUATION, Words, mix, sequences, slices

#: Lines that share a pair of words are paired up to this number, and beyond it compared as a cluster.
FEW = 64
#: Low bits of a key hold its place in the line and the line's length, up to MOST each.
ASIDE, MOST = 20, (1 << 10) - 1
#: Bytes of lines' keys that are compared at once.
BUCKET_BYTES = 1 << 23
#: Bytes of lines of one cluster that a task compares; a line counts for CLUSTER_BYTES / 8192 more.
CLUSTER_BYTES = 1 << 25
#: Words are ranked by how often their slot of a table of so many occurs.
SLOTS, PART = 1 << 20, 1 << 12
FOLD = LOWER.copy()
FOLD[ord("0"):ord("9") + 1] = ord("0")
#: Parities of a line's words, for a closer look at candidates.
SKETCH = [f"parity{k}" for k in range(4)]
#: Lines of a cluster whose parities are compared with all others at once.
ROWS = 64
#: Marks for prints take 8 MB, whatever their number.
MARKS = 1 << 26


def edits(words: np.ndarray | int, similarity: float) -> np.ndarray:
    """The most edits that leave lines of up to ``words`` words similar."""
    return np.floor((1 - similarity) * np.asarray(words) + 1e-9).astype(np.int64)


def packed_counts(total: np.ndarray) -> pa.RecordBatch:
    """``(part, counts)``: how often words fell into each slot, in parts of PART slots."""
    parts = np.flatnonzero(total.reshape(-1, PART).any(axis=1))
    return pa.RecordBatch.from_arrays(
        [pa.array(parts.astype(np.int32)), pa.array([total[PART * k:PART * (k + 1)].astype(np.uint32).tobytes() for k in parts], pa.binary())],
        names=["part", "counts"])


def word_ranks(counts: DataFrame) -> tuple[np.ndarray, int]:
    """For each slot of word hashes, the -log2 of its share of all words; and the number of words."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.uint32).astype(np.int64) for x in table.column("counts"))
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    found = counts.groupBy("part").applyInArrow(add, "part int, counts binary").toArrow()
    total = np.zeros(SLOTS, dtype=np.int64)
    for part, sums in zip(found.column("part").to_pylist(), found.column("counts")):
        total[PART * part:PART * (part + 1)] = np.frombuffer(sums.as_buffer(), np.int64)
    size = max(int(total.sum()), 2)
    return np.round(np.maximum(np.log2(size) - np.log2(np.maximum(total, 1)), 0)).astype(np.uint8), size


def parities(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, lanes: int) -> list[np.ndarray]:
    """``lanes`` times 64 bits for each run ``hashes[first:last]``; each word flips one bit, so an edit flips two at most."""
    if not len(first):
        return [np.zeros(0, np.int64)] * lanes
    spans = np.stack([first, last], axis=1).ravel()
    bits = np.uint64(1) << (hashes >> np.uint64(20) & np.uint64(63))
    lane = hashes >> np.uint64(26) & np.uint64(lanes - 1)
    return [np.bitwise_xor.reduceat(np.append(np.where(lane == k, bits, np.uint64(0)), np.uint64(0)), spans)[::2].view(np.int64)
            for k in range(lanes)]


def keys_needed(words: np.ndarray, similarity: float, gram: int) -> np.ndarray:
    """How many of its rarest runs of ``gram`` words a line must be sought by, so that every similar line is met.

    Of the longer line's runs, all but ``gram`` for each edit are in both lines.
    The partner may be a word longer and then have one more edit.
    """
    room = edits(words, similarity)
    return gram * room + 1 + (gram - 1) * (edits(words + 1, similarity) > room)


def gram_size(min_words: int, similarity: float) -> int:
    """2 if similar lines of ``min_words`` words or more always share a pair of neighbours, else 1."""
    if similarity < 0.6:
        return 1
    words = np.arange(max(min_words, 1), max(min_words, 1) + 32)
    return 2 if np.all(keys_needed(words, similarity, 2) <= words - 1) else 1


def rare_grams(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, ranks: np.ndarray, similarity: float,
               gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and key of the rarest runs of ``gram`` words of each line ``hashes[first:last]``; up to 2^20 lines.

    A run that occurs again in its line has another key each time.  The low bits
    of a key are the line's length and the run's place, which is MOST if it occurs
    again.
    """
    count = last - first - gram + 1
    begin = np.cumsum(count) - count
    line = np.repeat(np.arange(len(first)), count)
    at = np.arange(len(line)) + (first - begin)[line]
    rank = ranks[(hashes % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64)
    code, common = hashes[at], 127 - rank[at]
    if gram == 2:
        code, common = mix(code * np.uint64(3) + hashes[at + 1]), common - rank[at + 1]
    # One number sorts by line, then rarest first, then by the run itself.
    code = line.astype(np.uint64) << np.uint64(44) | common << np.uint64(37) | code >> np.uint64(27)
    order = np.argsort(code)
    code = code[order]
    place = np.arange(len(code))
    opens = np.ones(len(code), dtype=bool)
    np.not_equal(code[1:], code[:-1], out=opens[1:])
    again = place - np.maximum.accumulate(np.where(opens, place, 0))
    kept = np.flatnonzero(place - begin[line] < keys_needed(last - first, similarity, gram)[line])
    key = (code[kept] & np.uint64((1 << 44) - 1)) | again[kept].astype(np.uint64) << np.uint64(44)
    twice = np.append(~opens[1:], False) | ~opens
    where = np.where(twice[kept], MOST, np.minimum(order[kept] - begin[line[kept]], MOST))
    size = np.minimum(last - first, MOST)[line[kept]]
    aside = (size << 10 | where).astype(np.uint64)
    return line[kept], mix(key) >> np.uint64(ASIDE) << np.uint64(ASIDE) | aside


def text_lines(column: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """Lines of ``min_words`` words or more: row, number in the text, fingerprint, all word hashes, and the line's range in them."""
    words = Words(column, FOLD, PUNCTUATION)
    start = words.bounds[0]
    breaks = start + np.flatnonzero(words.data[start:words.bounds[-1]] == 10)
    # A line's first word is the first after a break or in a text.
    first = np.unique(np.append(words.first, np.searchsorted(words.begin, breaks)))
    first = first[first < len(words.begin)]
    last = np.append(first[1:], len(words.begin))[:len(first)]
    long = last - first >= min_words
    first, last = first[long], last[long]
    prints = sequences(words.hashes, first, last) if len(first) else np.zeros(0, np.uint64)
    rows = np.searchsorted(words.first, first, side="right") - 1
    number = np.searchsorted(breaks, words.begin[first]) - np.searchsorted(breaks, words.bounds[rows])
    return rows, number, prints.view(np.int64), words.hashes, first, last


def document_lines(ids: pa.Array, column: pa.Array, min_words: int, total: np.ndarray) -> pa.RecordBatch:
    """Each long line's number, fingerprint, whether repeated in its text, number of words and parities.

    All words of the texts are added to ``total``, the counts by slot.
    """
    owner, number, prints, hashes, first, last = text_lines(column, min_words)
    total += np.bincount((hashes % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    order = np.lexsort((number, prints, owner))
    again = np.zeros(len(first), dtype=bool)
    again[order[1:]] = (prints[order[1:]] == prints[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array(prints), pa.array(again),
         pa.array((last - first).astype(np.int32)), *map(pa.array, parities(hashes, first, last, len(SKETCH)))],
        names=["doc_id", "line_no", "print", "again", "words", *SKETCH])


def packed(items: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of the bytes of ``items`` up to each of ``ends``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(items)])


def dealt_keys(column: pa.Array, min_words: int, ranks: np.ndarray, similarity: float, buckets: int) -> Iterator[pa.RecordBatch]:
    """``(bucket, keys)``: keys and fingerprints of the lines of some texts, packed by bucket of the key."""
    gram = gram_size(min_words, similarity)
    _, _, prints, hashes, first, last = text_lines(column, min_words)
    _, once = np.unique(prints, return_index=True)
    for a in range(0, len(once), 1 << 20):
        part = once[a:a + (1 << 20)]
        line, key = rare_grams(hashes, first[part], last[part], ranks, similarity, gram)
        bucket = ((key >> np.uint64(ASIDE)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        begin = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        rows = np.stack([key[order].view(np.int64), prints[part][line[order]]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(bucket[begin]), packed(rows, 16 * np.append(begin, len(rows)))],
                                         names=["bucket", "keys"])


def may_match(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines with the same key may be similar, by the low bits of their keys.

    Each edit moves a run by one word at most and changes the length by one at most.
    """
    size_a, size_b = a >> 10 & MOST, b >> 10 & MOST
    place_a, place_b = a & MOST, b & MOST
    room = edits(np.maximum(size_a, size_b), similarity)
    near = (np.abs(place_a - place_b) <= room) | (np.maximum(place_a, place_b) == MOST)
    return (np.abs(size_a - size_b) <= room) & near | (np.maximum(size_a, size_b) == MOST)


def meetings(rows: np.ndarray, similarity: float) -> pa.RecordBatch:
    """``(a, b, cluster)``: pairs of lines with an equal key that may be similar, of rows (key, line).

    Where more than FEW lines share a key, each of them is listed as ``a`` with
    the ``cluster`` instead, whose number depends on its lines alone.
    """
    rows = rows[np.argsort(rows[:, 0])]
    key = rows[:, 0] >> ASIDE
    same = key[1:] == key[:-1]
    rows = rows[np.append(same, False) | np.append(False, same)]
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0] >> ASIDE))]
    rows = rows[np.append(True, np.any(rows[1:] != rows[:-1], axis=1))[:len(rows)]]
    key = rows[:, 0] >> ASIDE
    begin = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(rows)])
    runs = np.diff(np.append(begin, len(rows)))
    node, end = rows[:, 1], np.repeat(begin + runs, runs)
    many = np.repeat(runs > FEW, runs)
    place, pairs = np.flatnonzero(~many), [np.zeros((0, 2), np.int64)]
    for step in range(1, FEW):
        place = place[place + step < end[place]]
        if not len(place):
            break
        hit = place[may_match(rows[place, 0], rows[place + step, 0], similarity)]
        pairs.append(np.stack([node[hit], node[hit + step]], axis=1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    total = np.add.reduceat(mix(node.view(np.uint64)), begin) if len(begin) else np.zeros(0, np.uint64)
    cluster = np.repeat(total.view(np.int64), runs)[many]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(pairs[:, 0], node[many])),
         pa.concat_arrays([pa.array(pairs[:, 1]), pa.nulls(len(cluster), pa.int64())]),
         pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(cluster)])], names=["a", "b", "cluster"])


def candidates(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The meetings of lines; rows come by bucket, and one bucket is held at a time."""
    held: list[np.ndarray] = []
    current = None
    for batch in batches:
        for bucket, keys in zip(batch.column("bucket").to_pylist(), batch.column("keys")):
            if bucket != current and held:
                yield meetings(np.concatenate(held), similarity)
                held = []
            current = bucket
            held.append(np.frombuffer(keys.as_buffer(), np.int64).reshape(-1, 2).copy())
    if held:
        yield meetings(np.concatenate(held), similarity)


def edit_distance(a: list, b: list) -> int:
    """Levenshtein distance in words, all of a column at once in the bits of one integer."""
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    a, b = a[same:], b[same:]
    same = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), len(b))
    a, b = a[:len(a) - same], b[:len(b) - same]
    if not b:
        return len(a)
    places: dict = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for c in b:
        same = places.get(c, 0)
        cross = same | down
        along = (((same & up) + up) ^ up) | same
        rise, fall = down | full & ~(along | up), up & along
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | full & ~(cross | rise), rise & cross
    return distance


def similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether 1 - distance / longer length >= similarity, counted in words."""
    room = edits(max(len(a), len(b)), similarity)
    if len(a) == len(b) and np.count_nonzero(a != b) <= room:
        return True
    a, b = a.tolist(), b.tolist()
    least = max(len(a), len(b)) - room  # so many words must be in both
    shared = min(sum(map(set(b).__contains__, a)), sum(map(set(a).__contains__, b)))
    return bool(shared >= least and edit_distance(a, b) <= room)


def similar_pairs(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose lines are similar."""
    for batch in batches:
        keep = [similar(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32), similarity)
                for x, y in zip(batch.column("line_a"), batch.column("line_b"))]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def cluster_links(column: pa.ChunkedArray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links between similar lines that connect all that are connected."""
    lines = [np.frombuffer(x.as_buffer(), np.uint32) for x in column]
    sizes = np.array([len(x) for x in lines])
    ends = np.cumsum(sizes)
    sketches = np.stack(parities(np.concatenate(lines).astype(np.uint64), ends - sizes, ends, len(SKETCH)))

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        room, longer = edits(np.maximum(sizes[i], sizes[others]), similarity), np.abs(sizes[i] - sizes[others])
        flips = np.bitwise_count(sketches[:, i, None] ^ sketches[:, others]).sum(axis=0, dtype=np.int64)
        found = (longer <= room) & (flips <= 2 * room - longer)
        found[found] = [similar(lines[i], lines[j], similarity) for j in others[found].tolist()]
        return found

    return spanning_links(len(lines), linked)


def with_partner(sizes: np.ndarray, sketches: np.ndarray, similarity: float) -> np.ndarray:
    """Which lines may be similar to another one, by their numbers of words and parities (a row for each lane)."""
    order = np.argsort(sizes, kind="stable")
    sizes, sketches = sizes[order].astype(np.int64), sketches[:, order]
    room = edits(sizes, similarity)
    # Lines are in order of length, so those short enough for a line's partner end where sizes - room exceeds its length.
    ends = np.searchsorted(sizes - room, sizes, side="right")
    found = np.zeros(len(sizes), dtype=bool)
    for a in range(0, len(sizes), ROWS):
        b = min(a + ROWS, len(sizes))
        end = ends[b - 1]
        flips = np.zeros((b - a, end - a), dtype=np.int16)
        for lane in sketches:
            flips += np.bitwise_count(lane[a:b, None] ^ lane[None, a:end])
        longer = sizes[None, a:end] - sizes[a:b, None]
        near = (longer <= room[a:end]) & (flips <= 2 * room[a:end] - longer)
        near &= np.arange(a, end) > np.arange(a, b)[:, None]
        found[a:b] |= near.any(axis=1)
        found[a:end] |= near.any(axis=0)
    out = np.zeros(len(sizes), dtype=bool)
    out[order] = found
    return out


def _marked(prints: DataFrame) -> np.ndarray:
    """A bit for each slot of MARKS that a print falls into."""
    slot = F.pmod("print", F.lit(MARKS))
    found = (prints.select((slot / 32768).cast("int").alias("part"), (slot % 32768).alias("bit")).distinct()
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    marks = np.zeros((MARKS // 32768, 4096), dtype=np.uint8)
    for part, bits in zip(found.column("part").to_pylist(), found.column("bits").to_pylist()):
        marks[part] = np.frombuffer(bits, dtype=np.uint8)
    return marks.ravel()


def line_words(texts: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """``(print, line)``, the word hashes of each line whose print is in ``wanted``; few other lines pass."""
    marks = _marked(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, prints, hashes, first, last = text_lines(part.column("text"), min_words)
                _, once = np.unique(prints, return_index=True)
                slot = prints[once] % MARKS
                once = once[(marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)]
                first, size = first[once], (last - first)[once]
                ends = np.append(0, np.cumsum(size))
                words = hashes[np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)].astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array(prints[once]), packed(words, 4 * ends)], names=["print", "line"])

    return texts.select("text").mapInArrow(find, "print bigint, line binary").dropDuplicates(["print"])


def possibly_in(rows: DataFrame, wanted: DataFrame, slots: int = MARKS) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose doc_id may be in ``wanted``, with all that are, and the others.

    Spares a join the shuffle of long texts that it would not change.  The ids'
    hashes mark bits in a broadcast table of ``slots`` bits (8 MB), whatever the
    number of ids.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    bucket, bit = (slot / 32768).cast("int"), slot % 32768
    marks = (wanted.select(bucket.alias("_bucket"), bit.alias("bit")).distinct()
             .groupBy("_bucket").agg(F.bitmap_construct_agg("bit").alias("_marks")))
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1, F.lit(False))
    looked_up = rows.withColumn("_bucket", bucket).join(F.broadcast(marks), "_bucket", "left")
    return looked_up.where(marked).select(*rows.columns), looked_up.where(~marked).select(*rows.columns)


def repeated_lines(documents: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, drop)``: for each document with lines to remove, their numbers from 0."""
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    sketch = ", ".join(f"{name} bigint" for name in SKETCH)
    columns = f"doc_id bigint, line_no int, print bigint, again boolean, words int, {sketch}, part int, counts binary"
    names = [column.split()[0] for column in columns.split(", ")]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def wide(rows: pa.RecordBatch) -> pa.RecordBatch:
            kinds = {"line_no": pa.int32(), "again": pa.bool_(), "words": pa.int32(), "part": pa.int32(), "counts": pa.binary()}
            return pa.RecordBatch.from_arrays(
                [rows.column(name) if name in rows.schema.names else pa.nulls(rows.num_rows, kinds.get(name, pa.int64())) for name in names],
                names=names)

        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                yield wide(document_lines(part.column("doc_id"), part.column("text"), min_words, total))
        yield wide(packed_counts(total))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield from dealt_keys(part.column("text"), min_words, ranks, similarity, buckets)

    # The texts are read once for their lines and for how often each word occurs.
    read = written(texts.mapInArrow(split, columns), "lines")
    lines = read.where("part is null").drop("part", "counts")
    ranks, size = word_ranks(read.where("part is not null").select("part", "counts"))
    buckets = 1 + 8 * size // BUCKET_BYTES  # a line has a key of 16 bytes for some two words
    once = lines.where("not again")
    distinct = written(once.groupBy("print").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.max("doc_id").alias("last_id"),
        *(F.min(name).alias(name) for name in ["words", *SKETCH])), "distinct-lines")

    met = written(texts.select("text").mapInArrow(deal, "bucket int, keys binary").repartition("bucket").sortWithinPartitions("bucket")
                  .mapInArrow(lambda batches: candidates(batches, similarity), "a bigint, b bigint, cluster bigint"), "line-meetings")
    pairs = met.where("cluster is null").select("a", "b").distinct()
    members = met.where("cluster is not null").select(F.col("a").alias("print"), "cluster").distinct()

    def with_sides(pairs: DataFrame, lines: DataFrame, columns: list[str]) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(lines.select(F.col("print").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return pairs

    room = F.floor((1 - similarity) * F.greatest("words_a", "words_b") + 1e-9)
    flips = sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH)
    pairs = written(with_sides(pairs, distinct, ["words", *SKETCH])
                    .where(flips <= 2 * room - F.abs(F.col("words_a") - F.col("words_b"))).select("a", "b"), "line-pairs")

    def partnered(table: pa.Table) -> pa.Table:
        sketches = np.stack([table.column(name).to_numpy() for name in SKETCH])
        return table.select(["node", "cluster"]).filter(pa.array(with_partner(table.column("words").to_numpy(), sketches, similarity)))

    # Most lines of a cluster share no more than a pair of words; they go before any words are gathered.
    sketched = members.join(distinct.select("print", "words", *SKETCH), "print").select(
        F.col("print").alias("node"), "cluster", "words", *SKETCH, F.lit(CLUSTER_BYTES // 8192).alias("weight"))
    members = written(dealt(sketched, ["words", *SKETCH], "weight", CLUSTER_BYTES).groupBy("cluster", "low", "high")
                      .applyInArrow(partnered, "node bigint, cluster bigint").distinct()
                      .withColumnRenamed("node", "print"), "line-clusters")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("print")).unionByName(members.select("print"))
    found = written(line_words(texts, wanted, min_words), "line-words")
    clusters = members.join(found, "print").select(
        F.col("print").alias("node"), "cluster", "line", (F.length("line") + CLUSTER_BYTES // 8192).alias("weight"))
    inside = resolve(clusters, "line", "weight", CLUSTER_BYTES, lambda table: cluster_links(table.column("line"), similarity))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return with_sides(pairs, found, ["line"]).mapInArrow(lambda batches: similar_pairs(batches, similarity), "a bigint, b bigint")

    # One pair for each line connects most groups; then only pairs between groups are left to confirm.
    first = written(confirmed(pairs.groupBy("b").agg(F.min("a").alias("a"))).unionByName(inside), "line-links")
    groups = written(components(first), "line-groups")
    apart = pairs
    for side in ("a", "b"):
        apart = apart.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}")), side, "left")
    apart = apart.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    links = first.unionByName(confirmed(apart))
    near = written(components(links).withColumnRenamed("node", "print").join(distinct.select("print", "first"), "print"), "near-lines")
    keepers = near.groupBy("component").agg(F.min(F.struct("first", "print")).alias("keeper"))
    near = near.join(keepers, "component").select(
        "print", F.col("keeper.first.doc_id").alias("keep_id"), F.col("keeper.print").alias("keep_print"))
    repeated = (distinct.join(near, "print", "left").where("first.doc_id < last_id or keep_id is not null")
                .select("print", F.coalesce("keep_id", "first.doc_id").alias("keep_id"),
                        F.coalesce("keep_print", "print").alias("keep_print")))
    later = once.join(repeated, "print").where("doc_id <> keep_id or print <> keep_print")
    return (later.select("doc_id", "line_no").unionByName(lines.where("again").select("doc_id", "line_no"))
            .groupBy("doc_id").agg(F.collect_set("line_no").alias("drop")))


def remove_repeated_lines(documents: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and ``removed_lines`` (int) added.

    A line takes part when it has ``min_words`` words or more; shorter lines
    stay.  Lines are linked when 1 - edit distance / length of their normalised
    forms, in words, is at least ``similarity``.  The occurrence kept is the first by doc_id and place.

    A null text stays null and an empty one empty; a text whose lines all go
    becomes empty.  Rows without doc_id stay as they are; rows that repeat a
    doc_id are one document.  Other columns pass through, except that a column
    named ``removed_lines`` is replaced.
    """
    found = written(repeated_lines(documents, min_words, similarity), "dropped-lines").withColumnRenamed("doc_id", "_of")
    columns = [c for c in documents.columns if c != "removed_lines"]
    rows = documents.select(*columns)
    changed, same = possibly_in(rows, found.select(F.col("_of").alias("doc_id")))
    kept = F.concat_ws("\n", F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("drop", i)))
    changed = changed.join(found, F.col("doc_id") == F.col("_of"), "left").select(
        *(F.when(F.col("drop").isNotNull(), kept).otherwise(F.col("text")).alias(c) if c == "text" else F.col(c) for c in columns),
        F.coalesce(F.size("drop"), F.lit(0)).alias("removed_lines"))
    return changed.unionByName(same.withColumn("removed_lines", F.lit(0)))
