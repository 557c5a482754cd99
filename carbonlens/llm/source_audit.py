"""How the wording of each source differs from the other sources of its language.

Texts repeat their white-space chunks ("the", "the,") far more often than they
bring new ones.  So each batch of documents is reduced to its chunks, with
their counts by source and the documents of those that few have.  Equal
chunks meet by hash, and each distinct one is cut into terms once; its terms
take over its counts and documents.  As a term is only asked whether so many
documents have it, no chunk needs to list more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.llm.graphs import written
from carbonlens.llm.words import slices

SLICE_BYTES = 32 << 20
#: What parts terms; a term is a run of letters, and any character above ASCII counts as one.
BETWEEN = r"[\x00-\x60\x7B-\x7F]+"
#: Shares are whole numbers of so many parts.
PARTS = 1_000_000_000
#: Cells of a block of terms by sources that a task holds at a time.
CELLS = 1 << 20
#: Rows of chunks that are cut together.
ROWS = 2_000_000
SHAPE = "term string, lang int, documents array<bigint>, sources array<int>, counts array<bigint>"


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else [], len(keys)).astype(np.int64)


def _gathered(names: pa.Array, langs: int, uses: tuple[np.ndarray, ...], seen: tuple[np.ndarray, np.ndarray],
              keep: int) -> pa.RecordBatch:
    """One row for each name and language, with its counts by source and its documents.

    A name in ``keep`` documents or more has -1, -2 and so on in place of so many.

    ``uses`` has key, source and count, ``seen`` key and document; a key is the
    name's place times ``langs`` plus the language.
    """
    key, source, count = uses
    width = int(source.max(initial=0)) + 1
    both = key * width + source
    if count is None:
        both = np.sort(both)
        edges = _runs(both)
        total = np.diff(edges)
    else:
        order = np.argsort(both, kind="stable")
        both = both[order]
        edges = _runs(both)
        total = np.add.reduceat(count[order], edges[:-1]) if len(both) else count
    both = both[edges[:-1]]
    rows = _runs(both // width)

    key, document = seen
    ids, place = np.unique(document, return_inverse=True)
    pairs = np.sort(key * max(len(ids), 1) + place)
    pairs = pairs[_runs(pairs)[:-1]]
    starts = _runs(pairs // max(len(ids), 1))
    sizes = np.diff(starts)
    nth = np.arange(len(pairs)) - np.repeat(starts[:-1], sizes)
    found = np.where(np.repeat(sizes, sizes) < keep, ids[pairs % max(len(ids), 1)], -1 - nth)[nth < keep]
    ends = np.append(0, np.cumsum(np.minimum(sizes, keep)))
    key = both[rows[:-1]] // width
    lists = lambda edges, values: pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values))
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(key // langs)), pa.array((key % langs).astype(np.int32)),
         lists(ends, found), lists(rows, (both % width).astype(np.int32)), lists(rows, total)],
        names=["term", "lang", "documents", "sources", "counts"])


def _places(column: pa.Array, names: list[str]) -> np.ndarray:
    return pc.index_in(column, pa.array(names, pa.string())).to_numpy().astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], langs: list[str], sources: list[str], keep: int) -> Iterator[pa.RecordBatch]:
    """The white-space chunks of each batch of texts."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            lists = pc.ascii_split_whitespace(part.column("text"))
            chunks, row = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
            full = pc.not_equal(chunks, "")
            chunks, row = chunks.filter(full).dictionary_encode(), row[full.to_numpy(zero_copy_only=False)]
            key = chunks.indices.to_numpy() * np.int64(len(langs)) + _places(part.column("lang"), langs)[row]
            yield _gathered(chunks.dictionary, len(langs), (key, _places(part.column("source"), sources)[row], None),
                            (key, part.column("document").to_numpy()[row]), keep)


def _cut(rows: list[pa.RecordBatch], langs: int, keep: int) -> pa.RecordBatch:
    """Chunks cut into terms, each distinct chunk once; terms take over counts and documents."""
    table = pa.Table.from_batches(rows).combine_chunks()
    chunk = table.column("term").combine_chunks().dictionary_encode()
    pieces = pc.split_pattern_regex(pc.ascii_lower(chunk.dictionary), BETWEEN)
    owner, terms = pc.list_parent_indices(pieces).to_numpy(), pieces.flatten()
    full = pc.not_equal(terms, "")
    owner, terms = owner[full.to_numpy(zero_copy_only=False)], terms.filter(full).dictionary_encode()
    first = np.searchsorted(owner, np.arange(len(chunk.dictionary) + 1))

    def handed(at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each item ``at`` repeated ``sizes`` times, with the repeat's number."""
        return np.repeat(at, sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    code = chunk.indices.to_numpy()
    row, nth = handed(np.arange(len(code)), np.diff(first)[code])
    key = terms.indices.to_numpy()[first[code[row]] + nth] * np.int64(langs) + table.column("lang").to_numpy()[row]

    def listed(name: str) -> tuple[np.ndarray, np.ndarray]:
        """For each item of the rows' lists, the key and the item's place."""
        edges = table.column(name).combine_chunks().offsets.to_numpy().astype(np.int64)
        owner, nth = handed(np.arange(len(row)), np.diff(edges)[row])
        return key[owner], edges[row[owner]] - edges[0] + nth

    flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy()
    uses, at = listed("sources")
    seen, document = listed("documents")
    return _gathered(terms.dictionary, langs, (uses, flat("sources")[at].astype(np.int64), flat("counts")[at]),
                     (seen, flat("documents")[document]), keep)


def _terms(batches: Iterator[pa.RecordBatch], langs: int, keep: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS:
            yield _cut(held, langs, keep)
            held = []
    if held:
        yield _cut(held, langs, keep)


def kept_terms(documents: DataFrame, langs: list[str], sources: list[str], min_documents: int) -> DataFrame:
    """``(term, lang, sources, counts)`` of terms in ``min_documents`` or more of a language's documents.

    Languages and sources are places in the given lists.  A source may occur
    several times in ``sources``; its counts add up.
    """
    texts = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")),
                             F.monotonically_increasing_id().alias("document"))
    chunks = texts.mapInArrow(lambda batches: _chunks(batches, langs, sources, min_documents), SHAPE)
    terms = chunks.repartition("term").mapInArrow(lambda batches: _terms(batches, len(langs), min_documents), SHAPE)
    every = lambda name: F.flatten(F.collect_list(name))
    return (terms.groupBy("lang", "term").agg(*(every(c).alias(c) for c in ("documents", "sources", "counts")))
            .where(F.size(F.array_distinct("documents")) >= min_documents).drop("documents"))


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(PARTS * (counts + 1) / total) by long division, exact for totals up to 9e15."""
    out, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return 1 + out


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The squared difference of two shares relative to the second, rounded down."""
    return (p - q) * (p - q) // q


def _compare(batches: Iterator[pa.RecordBatch], langs: list[str], sources: list[str],
             groups: dict[int, tuple[np.ndarray, np.ndarray, int]], top: int) -> Iterator[pa.RecordBatch]:
    """This task's part of every sum over two sources, and each source's most distinctive terms in it.

    ``groups`` has each language's sources, their totals and the number of kept terms.
    """
    sums = {lang: np.zeros((len(own), len(own)), np.int64) for lang, (own, _, _) in groups.items()}
    best: dict[tuple[int, int], pa.Table] = {}
    order = [("value", "descending"), ("item", "ascending")]
    for batch in batches:
        spoken = batch.column("lang").to_numpy()
        for lang in np.unique(spoken).tolist():
            own, totals, size = groups[lang]
            rows, step = batch.filter(pa.array(spoken == lang)), max(1, CELLS // len(own))
            for part in (rows.slice(at, step) for at in range(0, rows.num_rows, step)):
                uses = part.column("sources")
                counts = np.zeros((part.num_rows, len(own)), np.int64)
                np.add.at(counts, (pc.list_parent_indices(uses).to_numpy(), np.searchsorted(own, uses.flatten().to_numpy())),
                          part.column("counts").flatten().to_numpy())
                p = shares(counts, totals + size)
                q = shares(counts.sum(axis=1), int(totals.sum()) + size)
                for k in range(len(own)):
                    sums[lang][k] += gaps(p[:, k:k + 1], p).sum(axis=0)
                    more = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > q))
                    found = pa.table({"item": part.column("term").take(pa.array(more)), "value": gaps(p[more, k], q[more])})
                    if (lang, k) in best:
                        found = pa.concat_tables([best[lang, k], found])
                    best[lang, k] = found.take(pc.select_k_unstable(found, top, order)) if found.num_rows > top else found

    def told(lang: int, k: int, part: str, items: pa.Array, values: pa.Array) -> pa.RecordBatch:
        same = (pa.array([text] * len(items), pa.string()) for text in (langs[lang], sources[groups[lang][0][k]], part))
        return pa.RecordBatch.from_arrays([*same, items, values], names=["lang", "source", "part", "item", "value"])

    for (lang, k), found in best.items():
        yield told(lang, k, "term", *found.combine_chunks().to_batches()[0].columns) if found.num_rows else told(
            lang, k, "term", pa.array([], pa.string()), pa.array([], pa.int64()))
    for lang, pairs in sums.items():
        names = pa.array([sources[i] for i in groups[lang][0]], pa.string())
        for k in range(len(names)):
            others = np.delete(np.arange(len(names)), k)
            yield told(lang, k, "pair", names.take(pa.array(others)), pa.array(pairs[k, others]))


def audit_sources(documents: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source's wording differs, for ``documents (text, lang, source)``.

    A language keeps the terms that occur in ``min_documents`` of its documents.
    Each source and language gives every kept term a share of PARTS, from its
    occurrences plus one.  Part ``pair`` compares a source with each other source
    of its language: the sum of ``gaps`` over all kept terms.  Part ``term``
    lists the ``top`` terms that a source uses more than its language does.
    Ranks go by value, largest first, then by item in UTF-8 order.

    A null text, language or source is an empty one.  Every row is a document,
    repeated ones too.  A source without terms is compared like any other; in a
    language without kept terms all values are 0.  Other columns are not read.
    The driver lists the sources, and each task holds one number for each two
    sources of a language, which is the size of the result.
    """
    every = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct().collect()
    langs, sources = (sorted({row[k] for row in every}) for k in range(2))
    terms = written(kept_terms(documents, langs, sources, min_documents), "source-terms")
    sizes = dict(terms.groupBy("lang").count().collect())
    totals = {(row.lang, row.source): row.total for row in terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("use"))
              .groupBy("lang", F.col("use.sources").alias("source")).agg(F.sum("use.counts").alias("total")).collect()}
    groups = {}
    for lang, name in enumerate(langs):
        own = sorted(sources.index(row.source) for row in every if row.lang == name)
        groups[lang] = (np.array(own), np.array([totals.get((lang, s), 0) for s in own], np.int64), sizes.get(lang, 0))
    found = terms.mapInArrow(lambda batches: _compare(batches, langs, sources, groups, top),
                             "lang string, source string, part string, item string, value bigint")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", place)
            .unionByName(found.where("part = 'term'").withColumn("rank", place).where(F.col("rank") <= top)))
