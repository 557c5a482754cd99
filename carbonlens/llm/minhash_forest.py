"""Near-duplicate documents with an LSH forest over MinHash labels.

Every document's shingle set gets several label sequences, one per tree.  Each
tree sorts all documents by its sequence; documents with the longest common
prefix are then neighbours, wherever that prefix ends: it is short where few
documents are alike and long inside a dense region.  Neighbours whose sketches
agree well are candidates.  Candidates are merged into clusters, and links are
confirmed on the full shingle sets of each cluster's members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.graphs import components, resolve, spanning_links, written
from carbonlens.llm.words import LOWER, Words, shingle_sets, slices

TREES, DEPTH, SKETCH = 12, 6, 64
_LABEL = np.random.default_rng(23).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(ids: pa.Array, column: pa.Array, size: int) -> pa.RecordBatch:
    """Set size, set fingerprint, tree labels and sketch of each text."""
    sets = shingle_sets(Words(column, LOWER), size)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    full = np.flatnonzero(sizes)
    total = np.zeros((len(sets), 2), dtype=np.uint64)
    labels = np.zeros((len(sets), len(_LABEL)), dtype=np.uint32)
    if len(full):
        flat = np.concatenate(sets)
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        total[full, 0] = np.add.reduceat(flat, starts)
        total[full, 1] = np.bitwise_xor.reduceat(flat * _LABEL[0], starts)
        for k, factor in enumerate(_LABEL):
            labels[full, k] = np.minimum.reduceat(flat * factor, starts) >> np.uint64(16)
    sketch = (labels[:, :SKETCH] & 0xFF).astype(np.uint8)
    binary = lambda rows: pa.array([r.tobytes() for r in rows], pa.binary())
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes), pa.array(total[:, 0].view(np.int64)), pa.array(total[:, 1].view(np.int64)),
         binary(labels.astype(">u4")), binary(sketch)],
        names=["doc_id", "n_shingles", "sum_print", "xor_print", "labels", "sketch"])


def neighbours(batches: Iterator[pa.RecordBatch], reach: int, alike: float) -> Iterator[pa.RecordBatch]:
    """Pairs at most ``reach`` places apart in one tree's order whose sketches agree in a share ``alike``."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
        fixed = lambda name, width: np.frombuffer(
            b"".join(table.column(name).to_pylist()), dtype=np.uint8).reshape(-1, width)
        node = table.column("doc_id").to_numpy()
        tree = table.column("tree").to_numpy()
        label, sketch = fixed("label", 4 * DEPTH)[:, :4], fixed("sketch", SKETCH)
        new = 0 if kept is None else kept.num_rows
        a, b = [], []
        for step in range(1, reach + 1):
            later = np.arange(max(new, step), len(node))
            near = later[(tree[later] == tree[later - step]) & (label[later] == label[later - step]).all(axis=1)]
            near = near[(sketch[near] == sketch[near - step]).mean(axis=1) >= alike]
            a.append(node[near])
            b.append(node[near - step])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])
        kept = table.slice(max(0, table.num_rows - reach)).to_batches()[0] if table.num_rows else None


def set_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets with 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(codes.max()) + 1 if len(codes) else 1, dtype=bool)

    def linked(item: int, others: np.ndarray) -> np.ndarray:
        own = codes[starts[item]:starts[item + 1]]
        marked[own] = True
        n = len(own)
        able = (100 * np.minimum(sizes[others], n) >= percent * np.maximum(sizes[others], n)) & (sizes[others] > 0) & (n > 0)
        out = np.zeros(len(others), dtype=bool)
        for k in np.flatnonzero(able).tolist():
            other = others[k]
            both = int(np.count_nonzero(marked[codes[starts[other]:starts[other + 1]]]))
            out[k] = 100 * both >= percent * (n + int(sizes[other]) - both)
        marked[own] = False
        return out

    return spanning_links(len(sets), linked)


def near_duplicates(documents: DataFrame, percent: int = 85, shingle: int = 5, reach: int = 3,
                    alike: float = 0.6, task_shingles: int = 4_000_000) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents (doc_id, text)``.

    Documents are linked when the Jaccard similarity of their word-shingle sets,
    A-Z lower-cased, is at least ``percent``/100; a component is named by its
    smallest doc_id, and that document is the one kept.  Documents of equal sets
    are linked first, by grouping.  ``alike`` is the least agreement of sketches
    for a candidate, some five standard errors below the link threshold.

    A null or blank text has an empty set and stands alone, and so does a row
    without doc_id.  Rows that repeat a doc_id are one document.  Other columns
    are not read.
    """
    shape = "doc_id bigint, n_shingles bigint, sum_print bigint, xor_print bigint, labels binary, sketch binary"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield signatures(part.column("doc_id"), part.column("text"), shingle)

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    signed = written(texts.mapInArrow(sign, shape), "signatures")
    copies = ["n_shingles", "sum_print", "xor_print"]
    first = (signed.where("n_shingles > 0 and doc_id is not null")
             .groupBy(*copies).agg(F.min("doc_id").alias("first_id")))
    first = written(first, "distinct-sets")
    trees = (signed.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
             .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
             .select("doc_id", "tree", "sketch",
                     F.expr(f"substring(labels, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("label")))
    ordered = (trees.repartitionByRange("tree", "label", "doc_id").sortWithinPartitions("tree", "label", "doc_id"))
    candidates = ordered.mapInArrow(lambda batches: neighbours(batches, reach, alike), "a bigint, b bigint")
    clusters = written(components(candidates).withColumnRenamed("component", "cluster"), "clusters")
    members = (texts.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id")
               .select(F.col("doc_id").alias("node"), "cluster", "text", F.length("text").alias("weight")))

    def confirm(table: pa.Table) -> Iterator[tuple[int, int]]:
        return set_links(shingle_sets(Words(table.column("text"), LOWER), shingle), percent)

    linked = components(resolve(members, "text", "weight", 6 * task_shingles, confirm))
    named = first.join(linked.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *copies, F.coalesce("component", "first_id").alias("found"))
    component = F.coalesce("found", "doc_id")
    return signed.select("doc_id", *copies).join(named, copies, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
