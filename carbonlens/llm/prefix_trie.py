"""The prefix trie of a set of conversations, with totals of every subtree.

Conversations that begin with the same turns share those turns' nodes.  A node
is found by a fingerprint of all turns up to it: a running sum in the order of
the turns, taken inside each task, with the sums of conversations that cross
from one task to the next carried over.  Texts are hashed before they move.

Subtree totals come from parallel tree contraction.  Each round first
compresses: every chain of nodes with a single child is folded into its bottom
node by pointer doubling.  Then it rakes: all leaves hand their totals to their
parents.  A tree without chains has more leaves than inner nodes, so a few
rounds empty it, however deep it is.  Going back through the rounds, the
folded nodes get their totals from the node below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.llm.graphs import written

#: Bases of the two running sums that make up a prefix's fingerprint.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
PREFIX = ["depth", "sum0", "sum1"]


def _turn_sums(batches: Iterator[pa.RecordBatch], keep: list[str]) -> Iterator[pa.RecordBatch]:
    """Depth and running sums of sorted turns, both from the start of a conversation's rows in this task."""
    conv_before, depth_before, sums_before = None, 0, [0, 0]
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv_id").to_numpy()
        digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), dtype=np.uint64).reshape(-1, 4)
        starts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(conv))))
        depth = np.arange(len(conv)) - starts[run] + 1
        going_on = (run == 0) & (conv[0] == conv_before)
        depth[going_on] += depth_before
        columns = []
        for k, base in enumerate(BASES):
            terms = digests[:, k] * np.power(np.uint64(base), depth.astype(np.uint64))
            total = np.cumsum(terms)
            total -= (total - terms)[starts][run]
            total[going_on] += np.uint64(sums_before[k])
            columns += [total, total - terms]
            sums_before[k] = int(total[-1])
        conv_before, depth_before = conv[-1], int(depth[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(depth), *(pa.array(c.view(np.int64)) for c in columns),
             *(batch.column(c) for c in keep)],
            names=["conv_id", "depth", "sum0", "above0", "sum1", "above1", *keep])


def _carried(edges: list) -> dict[int, tuple[int, int, list[int]]]:
    """For each task whose first conversation began in an earlier one: its id, and its depth and sums so far."""
    carried, last = {}, None
    for edge in edges:
        own = [edge.last[f"sum{k}"] % 2**64 for k in range(2)]
        conv, depth = edge.last["conv_id"], edge.last["depth"]
        if last is not None and edge.first == last[0]:
            carried[edge.part] = last
            if conv == last[0]:
                own = [(s + o * pow(base, last[1], 2**64)) % 2**64 for s, o, base in zip(last[2], own, BASES)]
                depth += last[1]
        last = (conv, depth, own)
    return carried


def _moved_on(batches: Iterator[pa.RecordBatch], carried: dict) -> Iterator[pa.RecordBatch]:
    """Turns with the depth and sums of earlier tasks added."""
    for batch in batches:
        table = {name: batch.column(name) for name in batch.schema.names}
        part, conv = table["part"].to_numpy(), table["conv_id"].to_numpy()
        depth = table["depth"].to_numpy().copy()
        sums = {f"{kind}{k}": table[f"{kind}{k}"].to_numpy().view(np.uint64).copy() for kind in ("sum", "above") for k in range(2)}
        for p in np.intersect1d(part, list(carried)).tolist():
            conv_id, deeper, before = carried[p]
            rows = (part == p) & (conv == conv_id)
            depth[rows] += deeper
            for k, base in enumerate(BASES):
                for kind in ("sum", "above"):
                    own = sums[f"{kind}{k}"]
                    own[rows] = own[rows] * np.uint64(pow(base, deeper, 2**64)) + np.uint64(before[k])
        table |= {"depth": pa.array(depth)} | {name: pa.array(s.view(np.int64)) for name, s in sums.items()}
        yield pa.RecordBatch.from_arrays(list(table.values()), names=list(table))


def number_turns(turns: DataFrame, keep: dict[str, Column]) -> DataFrame:
    """Every turn's place in its conversation, with the columns ``keep``.

    Turns are ordered by ``turn``, null first, and equal ones by a hash of role
    and text.  Returns ``conv_id``, ``depth`` (from 1), the fingerprint ``sum0,
    sum1`` of the turns so far and that of the turns above, ``above0, above1``.
    A conversation of any length may spread over many tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    marked = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").alias("turn_order"), digest.alias("digest"),
        *(column.alias(name) for name, column in keep.items()))
    order = ["conv_id", "turn_order", "digest"]
    names = list(keep)
    shape = T.StructType([*(T.StructField(c, T.LongType()) for c in
                            ["conv_id", "depth", "sum0", "above0", "sum1", "above1"]),
                          *(marked.schema[c] for c in names)])
    numbered = written(
        marked.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(lambda batches: _turn_sums(batches, names), shape).withColumn("part", F.spark_partition_id()),
        "turns")
    edges = (numbered.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "sum0", "sum1")).alias("last"))
        .orderBy("part").collect())  # one row for each task that sorted
    carried = _carried(edges)
    if carried:
        numbered = numbered.mapInArrow(lambda batches: _moved_on(batches, carried), numbered.schema)
    return numbered.drop("part")


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids as comma-joined pieces, one for each run of an equal prefix in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in PREFIX])
        ids = batch.column("conv_id").to_pylist()
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        ends = np.append(starts[1:], len(ids)).tolist()
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(k[starts]) for k in keys), pa.array([ids[a] for a in starts.tolist()], pa.int64()),
             pa.array([",".join(map(str, ids[a:b])) for a, b in zip(starts.tolist(), ends)], pa.string())],
            names=[*PREFIX, "first_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each prefix's pieces, joined by commas; holds one piece at a time."""
    def row(key: tuple, state) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array([k], pa.int64()) for k in key), pa.array([state.hexdigest()])],
                                          names=[*PREFIX, "ends_sha256"])
    now, state = None, None
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in PREFIX))
        for key, piece in zip(keys, batch.column("ids")):
            if key == now:
                state.update(b",")
            else:
                if now is not None:
                    yield row(now, state)
                now, state = key, hashlib.sha256()
            state.update(piece.as_py().encode())
    if now is not None:
        yield row(now, state)


def subtree_totals(tree: DataFrame, measures: list[str]) -> DataFrame:
    """``(node, *measures)`` with each measure summed over the node's subtree.

    ``tree`` has a unique ``node``, its ``parent`` (null for a root) of the same
    type and the ``measures`` (bigint).
    """
    edges = [f"edge_{m}" for m in measures]  # what else passes from a node to its parent
    left = tree.select("node", "parent", *measures, *(F.lit(0).cast("bigint").alias(e) for e in edges))
    leaves, folds = [], []
    while True:
        below = left.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("children"), F.min("node").alias("below"), *(F.sum(e).alias(f"below_{e}") for e in edges))
        state = written(left.join(below, "node", "left"), "trie-nodes")
        if state.isEmpty():
            break
        single = F.coalesce(F.col("children") == 1, F.lit(False))
        chain = state.where(single).select(
            "node", "parent", *edges, "below", F.lit(1).cast("bigint").alias("steps"),
            *((F.col(m) + F.col(f"below_{e}")).alias(m) for m, e in zip(measures, edges)))
        moved = not chain.isEmpty()
        while moved:
            further = chain.select(F.col("node").alias("below"), F.col("below").alias("to"), F.col("steps").alias("more"),
                                   *(F.col(m).alias(f"more_{m}") for m in measures))
            chain = written(chain.join(further, "below", "left").select(
                "node", "parent", *edges, F.coalesce("to", "below").alias("below"),
                (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                *((F.col(m) + F.coalesce(f"more_{m}", F.lit(0))).alias(m) for m in measures),
                F.col("to").isNotNull().alias("moved")), "trie-chains")
            moved = not chain.where("moved").isEmpty()
            chain = chain.drop("moved")
        folds.append(chain.select("node", "below", *measures))
        tops = chain.groupBy(F.col("below").alias("node")).agg(F.max_by(F.struct(
            "parent", *((F.col(m) + F.col(e)).alias(e) for m, e in zip(measures, edges))), "steps").alias("top"))
        kept = written(state.where(~single).join(tops, "node", "left").select(
            "node", F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent")).alias("parent"), "children",
            *measures, *(F.coalesce(F.col(f"top.{e}"), F.col(e)).alias(e) for e in edges)), "trie-branches")
        leaf = kept.where("children is null")
        leaves.append(leaf.select("node", *measures))
        passed = leaf.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *(F.sum(F.col(m) + F.col(e)).alias(f"new_{m}") for m, e in zip(measures, edges)))
        left = kept.where("children is not null").join(passed, "node", "left").select(
            "node", "parent", *((F.col(m) + F.coalesce(f"new_{m}", F.lit(0))).alias(m) for m in measures), *edges)
    totals = tree.select("node", *measures).limit(0)
    for leaf, fold in zip(reversed(leaves), reversed(folds)):
        known = written(totals.unionByName(leaf), "trie-totals")
        under = known.select(F.col("node").alias("below"), *(F.col(m).alias(f"more_{m}") for m in measures))
        totals = known.unionByName(fold.join(under, "below").select(
            "node", *((F.col(m) + F.col(f"more_{m}")).alias(m) for m in measures)))
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    ``conv_id`` (the smallest that begins so) and ``depth`` (turns so far; 0 is
    the root, which all conversations share) name a node; ``parent_conv_id`` and
    depth - 1 its parent.  ``n_convs`` counts conversations that begin so,
    ``n_children`` and ``n_leaves`` the next turns and the childless nodes of the
    subtree, the node included.  ``saved_tokens`` sums over the subtree the
    bytes of each node's last text times the conversations beyond the first,
    that is, what need not be stored or computed again.  ``ends_sha256`` is the
    SHA-256 of the comma-joined ids of the conversations that end there.

    A null role or text is empty, and so is a null ``turn``, which comes first.
    Rows without conv_id belong to no conversation.  Repeated rows are repeated
    turns.  ``conversations (conv_id)`` may name conversations without turns;
    they end at the root.  Without conversations there are no nodes.  Other
    columns are not read.
    """
    rows = number_turns(turns, {"size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")})
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")))
    nothing = F.lit(0).cast("bigint")
    starts = ids.distinct().select("conv_id", *(nothing.alias(c) for c in [*PREFIX, "above0", "above1", "size"]))
    every = rows.select(*starts.columns).unionByName(starts)
    nodes = every.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.min(c).alias(c) for c in ["above0", "above1", "size"]))

    last = every.groupBy("conv_id").agg(F.max(F.struct(*PREFIX)).alias("last")).select("conv_id", "last.*")
    key = ", ".join(f"{c} bigint" for c in PREFIX)
    lists = (last.repartitionByRange(*PREFIX, "conv_id").sortWithinPartitions(*PREFIX, "conv_id")
             .mapInArrow(_id_lists, f"{key}, first_id bigint, ids string"))
    ends = (lists.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "first_id")
            .mapInArrow(_digests, f"{key}, ends_sha256 string"))
    nodes = written(nodes.join(ends, PREFIX, "left"), "trie-prefixes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("sum0").alias("above0"), F.col("sum1").alias("above1"),
                           F.col("conv_id").alias("parent_conv_id"))
    node = F.struct("conv_id", "depth").alias("node")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    named = nodes.join(parents, ["depth", "above0", "above1"], "left").select(
        node, parent.alias("parent"), "n_convs", "ends_sha256", ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    children = named.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = written(named.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", nothing))
                   .withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint")), "trie")
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    return tree.drop("n_leaves", "saved_tokens").join(totals, "node").select(
        "node.conv_id", "node.depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
