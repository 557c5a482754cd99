"""Near-duplicates, repeated lines and benchmark items against brute force; all texts are made up for the tests."""

from __future__ import annotations

import glob
import random
import re

import numpy as np
import pyarrow as pa

from corpus_pipeline import keep_one_of_each
from carbonlens.llm.decontaminate import find_contamination
from carbonlens.llm.fuzzy_lines import edit_distance, line_words, possibly_in, remove_repeated_lines, text_lines, with_partner
from carbonlens.llm.minhash_forest import near_duplicates
from carbonlens.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def frame(spark, rows, extra="kept boolean, lines int"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, None, 1) for r in rows], f"doc_id bigint, text string, {extra}")


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one two", "One TWO", invented(rng, 30_000)]
    for _ in range(12):
        words = invented(rng, 80).split()
        for edits in (0, 0, 1, 1, 2, 3, 6):
            copy = list(words)
            for place in rng.sample(range(80), edits):
                copy[place] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    rows = list(enumerate(texts)) + [(6, texts[6])]
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates(frame(spark, [*rows, (None, "no id")])).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), root[row.doc_id]), row
            assert row.kept == (row.component_id == row.doc_id)
    assert near_duplicates(frame(spark, [])).count() == 0


def test_pipeline_drops_copies_at_a_similarity_of_082(spark):
    text = invented(random.Random(10), 105)
    words = text.split()
    words[30] = words[70] = "changed"
    near = " ".join(words)
    a, b = shingles(text), shingles(near)
    assert 0.81 < len(a & b) / len(a | b) < 0.83
    kept = keep_one_of_each(spark, frame(spark, [(1, text), (2, near)]), "")
    assert [r.doc_id for r in kept.collect()] == [1]


def test_repeated_lines_keep_their_first_occurrence(spark):
    rng = random.Random(4)
    line, other = invented(rng, 60), invented(rng, 60)
    near = line.replace(line.split()[7], "changed")
    rows = [(1, f"{line}\nshort line\n{other}"), (2, f"own words of this document only\n{line.upper()}!\nshort line"),
            (3, f"{near}"), (4, f"{other} \n\n{other}\nlast"), (5, None), (6, ""), (None, line)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got[1] == (rows[0][1], 0)
    assert got[2] == ("own words of this document only\nshort line", 1)
    assert got[4] == ("\nlast", 2)
    assert got[5] == (None, 0) and got[6] == ("", 0) and got[None] == (line, 0)
    assert got[3] == ("", 1)
    assert remove_repeated_lines(frame(spark, [])).count() == 0


def test_all_lines_within_a_fifth_of_edits_are_found(spark):
    rng = random.Random(9)
    rows = []
    for size in [5, 6, 9, 10, 14, 25, 57, 120, 400] * 4:
        words = invented(rng, size).split()
        near, far = list(words), list(words)
        for place in rng.sample(range(size), size // 5):
            near[place] = "x" + invented(rng, 1)
        for place in rng.sample(range(size), size // 5 + 1):
            far[place] = "y" + invented(rng, 1)
        rows += [(len(rows) + k, " ".join(line)) for k, line in enumerate((words, near))]
        rows += [(len(rows) + k, " ".join(line)) for k, line in enumerate((far[::-1], invented(rng, size).split()))]
    got = {r.doc_id: r.removed_lines for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {i: int(i % 4 == 1) for i in range(len(rows))}


def test_lines_of_common_words_equal_brute_force(spark):
    rng = random.Random(12)
    words = invented(rng, 40).split()
    lines = [rng.choices(words, k=rng.randrange(8, 32)) for _ in range(60)]
    while len(lines) < 360:
        near = list(rng.choice(lines[:200]))
        for _ in range(len(near) // 5):
            place = rng.randrange(len(near))
            near[place:place + rng.randrange(2)] = rng.choices(words, k=rng.randrange(3))[:1]
        lines.append(near)
    lines += [[*words[:6], *rng.choices(words, k=2)] for _ in range(150)]
    root = list(range(len(lines)))
    linked = [(i, j) for j, b in enumerate(lines) for i, a in enumerate(lines[:j])
              if min(len(a), len(b)) >= 5 and 5 * edit_distance(a, b) <= max(len(a), len(b))]
    for _ in range(12):
        for i, j in linked:
            root[i] = root[j] = min(root[i], root[j])
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    got = {r.doc_id: r.removed_lines for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {i: int(root[i] != i) for i in range(len(lines))}


def test_lines_with_no_more_than_words_in_common_are_not_gathered(spark):
    rng = random.Random(14)
    common = invented(rng, 16)
    rows = [(i, f"{common} {invented(rng, 8)}") for i in range(100)]
    rows.append((100, rows[7][1][:-1] + "z"))
    folders = f"{shared_dir(spark)}/carbonlens/llm/line-words/*"
    before = set(glob.glob(folders))
    got = {r.doc_id: r.removed_lines for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {i: int(i == 100) for i in range(101)}
    [stored] = set(glob.glob(folders)) - before
    assert 2 <= spark.read.parquet(stored).count() < 50


def test_partners_by_parities_equal_brute_force():
    rng = np.random.default_rng(4)
    sizes = rng.integers(5, 60, 300)
    sketches = rng.integers(0, 1 << 20, (4, 300)) & rng.integers(0, 1 << 20, (4, 300))
    room = np.floor(0.2 * np.maximum(sizes[:, None], sizes) + 1e-9)
    longer = np.abs(sizes[:, None] - sizes)
    flips = np.bitwise_count(sketches[:, :, None] ^ sketches[:, None]).sum(axis=0, dtype=int)
    near = (longer <= room) & (flips <= 2 * room - longer) & ~np.eye(300, dtype=bool)
    assert 0 < near.any(axis=1).sum() < 300
    assert np.array_equal(with_partner(sizes, sketches, 0.8), near.any(axis=1))


def test_edit_distance_equals_the_table_method():
    rng = random.Random(5)
    for _ in range(200):
        a, b = (rng.choices("abc", k=rng.randrange(9)) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert edit_distance(a, b) == row[-1]


def test_items_are_found_inside_long_documents(spark):
    rng = random.Random(6)
    items = [(i, invented(rng, n)) for i, n in enumerate((5, 12, 30, 70, 200))] + [(8, "too short"), (9, None), (None, "x")]
    around = invented(rng, 20_000)
    rows = [(i, f"{around} {text.title()}. {invented(rng, 50)}") for i, text in items[:5]]
    half = " ".join(items[3][1].split()[:40])
    rows += [(20, half), (21, around), (22, None), (23, ""), (None, items[0][1]), (0, rows[0][1])]
    benchmark = spark.createDataFrame(items + items[:1], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in find_contamination(frame(spark, rows), benchmark).collect()}
    assert got == {(i, i): 1.0 for i in range(5)}
    assert find_contamination(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_items_of_few_words_are_all_found(spark):
    rng = random.Random(8)
    items = [(i, invented(rng, 5 + i % 4)) for i in range(200)]
    rows = [(i, f"{invented(rng, 90 + i)} {text} {invented(rng, 90)}") for i, text in items]
    found = find_contamination(frame(spark, rows), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(200)}


def test_marked_lines_include_all_that_are_wanted(spark):
    rng = random.Random(11)
    texts = [invented(rng, 6) for _ in range(3_000)]
    documents = frame(spark, enumerate(texts)).select("text")
    prints = dict(zip(texts, text_lines(pa.array(texts), 5)[2].tolist()))
    wanted = [prints[t] for t in texts[::7]]
    got = {r.print for r in line_words(documents, spark.createDataFrame([(w,) for w in wanted], "print bigint"), 5).collect()}
    assert set(wanted) <= got and len(got) < 440
    assert line_words(documents, documents.selectExpr("1L as print").limit(0), 5).count() == 0


def test_marked_ids_keep_all_wanted_rows(spark):
    wanted = spark.range(0, 30_000, 7).withColumnRenamed("id", "doc_id")
    texts = spark.range(30_000).selectExpr("id as doc_id", "'t' as text")
    kept, others = ({r.doc_id for r in part.collect()} for part in possibly_in(texts, wanted))
    assert set(range(0, 30_000, 7)) <= kept and len(kept) < 4_400 and len(kept) + len(others) == 30_000
    assert len({r.doc_id for r in possibly_in(texts, wanted, 1 << 16)[0].collect()} & set(range(0, 30_000, 7))) == 4_286
    assert [part.count() for part in possibly_in(texts, wanted.limit(0))] == [0, 30_000]
