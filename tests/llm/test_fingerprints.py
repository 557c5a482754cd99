"""SimHash fingerprints and their search against plain loops; all texts are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carbonlens.llm.simhash import BITS, add_fingerprints, fingerprints, likeness, near_fingerprints


def invented(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghåäö", k=4)) for _ in range(words))


def test_equal_texts_agree_and_likeness_follows_the_shared_part(spark):
    rng = random.Random(5)
    base, other = invented(rng, 2_000), invented(rng, 2_000)
    half = base[:len(base) // 2] + other[:len(other) // 2]
    rows = [(1, base, base, "x", None), (2, base, half, "x", 1), (3, base, other, "x", 1), (4, None, "", "x", 1),
            (None, " .\n", "word", None, 1), (1, base, base, "x", None), (6, "one", "ONE!", "x", 1)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, edited string, fingerprint string, lane int")
    found = add_fingerprints(texts, {"text": "fingerprint", "edited": "edited_fingerprint"})
    assert found.columns == ["doc_id", "lane", "fingerprint", "edited_fingerprint"]
    got = found.withColumn("near", likeness(F.col("fingerprint"), F.col("edited_fingerprint"))).collect()
    near = {r.doc_id: r.near for r in got}
    assert near[1] == near[4] == near[6] == 1 and 0.35 < near[2] < 0.65 and near[3] < 0.25
    assert len({r.fingerprint for r in got if r.doc_id in (1, 2, 3)}) == 1 and len(got) == len(rows)
    assert fingerprints(pa.array([other, base, "", None]))[1:] == [got[0].fingerprint, "0" * 64, "0" * 64]
    assert add_fingerprints(texts.limit(0), {"text": "fingerprint"}).count() == 0


@pytest.mark.parametrize("blocks", [None, 8])
def test_search_finds_every_pair_within_the_radius(spark, blocks):
    rng = random.Random(6)
    prints = []
    for _ in range(20):
        base = rng.getrandbits(BITS)
        for flips in (0, 0, 1, 3, 6, 7, 9, 20):
            prints.append(base)
            for bit in rng.sample(range(BITS), flips):
                prints[-1] ^= 1 << bit
    rows = [(i, f"{p:0{BITS // 4}x}") for i, p in enumerate(prints)]
    frame = spark.createDataFrame([*rows, rows[3], (None, rows[0][1]), (999, None)], "doc_id bigint, fingerprint string")
    groups, links = near_fingerprints(frame, 6, blocks)
    first = {p: prints.index(p) for p in prints}
    assert {tuple(r) for r in groups.collect()} == {(i, first[p]) for i, p in enumerate(prints)}
    assert groups.count() == len(prints)
    want = {(a, b, (x ^ y).bit_count()) for x, a in first.items() for y, b in first.items() if a < b and (x ^ y).bit_count() <= 6}
    got = [tuple(r) for r in links.collect()]
    assert set(got) == want and len(got) == len(want) and want
    with pytest.raises(ValueError):
        near_fingerprints(frame, 6, 6)
