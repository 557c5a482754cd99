"""The prefix trie against a plain walk over all beginnings; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from carbonlens.llm.prefix_trie import number_turns, prefix_trie, subtree_totals

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, node int"


def walked(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node's row, from the dictionary of all beginnings."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    below, totals, rows = defaultdict(list), {}, set()
    for start in members:
        if start:
            below[start[:-1]].append(start)
    for start in sorted(members, key=len, reverse=True):
        here = members[start]
        saved = (len(here) - 1) * len(start[-1][1].encode()) if start else 0
        totals[start] = (sum(totals[x][0] for x in below[start]) or 1, saved + sum(totals[x][1] for x in below[start]))
        ends = ",".join(str(c) for c in sorted(here) if len(conversations[c]) == len(start))
        rows.add((min(here), len(start), min(members[start[:-1]]) if start else None, len(here), len(below[start]),
                  *totals[start], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def frame(spark, conversations):
    """Turns in mixed order, with columns whose names the operator uses itself."""
    rows = [(c, t, role, text, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS).repartition(5)


def test_trie_equals_the_walk_over_all_beginnings(spark):
    rng = random.Random(2)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "å", "hej hej"])) for _ in range(rng.randint(1, 7))]
                     for c in range(-5, 90)}
    conversations |= {c: conversations[3] for c in range(100, 160)}
    conversations |= {200: [("user", str(i)) for i in range(300)], 201: [("user", str(i)) for i in range(250)]}
    got = prefix_trie(frame(spark, conversations), spark.createDataFrame([(3,), (999,), (None,)], "conv_id bigint"))
    assert {tuple(r) for r in got.collect()} == walked(conversations | {999: []})
    assert got.count() == len(walked(conversations | {999: []}))


def test_nulls_repeated_turns_and_no_conversations(spark):
    rows = [(1, 0, "user", "a"), (1, None, None, None), (1, 0, "user", "a"), (None, 0, "user", "lost"), (2, 5, "", "")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    want = walked({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")]})
    assert {tuple(r) for r in prefix_trie(turns).collect()} == want
    assert prefix_trie(turns.limit(0)).count() == 0


def test_a_conversation_spread_over_tasks_keeps_its_places(spark):
    turns = [(7, t, "user", f"turn {t % 3}") for t in range(500)] + [(8, t, "user", f"turn {t % 3}") for t in range(400)]
    numbered = number_turns(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"), {}).collect()
    places = {(r.conv_id, r.depth): (r.sum0, r.sum1) for r in numbered}
    above = {(r.conv_id, r.depth): (r.above0, r.above1) for r in numbered}
    assert set(places) == {(7, d + 1) for d in range(500)} | {(8, d + 1) for d in range(400)}
    assert len(set(places.values())) == 500
    assert all(places[7, d] == places[8, d] and above[7, d + 1] == places[7, d] for d in range(1, 400))


def test_subtree_totals_of_random_trees(spark):
    rng = random.Random(4)
    parent = {0: None, 1: None} | {i: rng.choice([i - 1, i - 1, rng.randrange(i)]) for i in range(2, 300)}
    want = {i: i for i in parent}
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            want[parent[i]] += want[i]
    tree = spark.createDataFrame([(i, p, i) for i, p in parent.items()], "node bigint, parent bigint, weight bigint")
    assert {r.node: r.weight for r in subtree_totals(tree, ["weight"]).collect()} == want
