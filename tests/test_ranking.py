"""The salted top-k equals a brute-force top-k, also for one very large group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carbonlens.operators.ranking import top_k_per_group


def test_top_k_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [("big", f"m{i:04d}", float(rng.randint(-50, 50))) for i in range(3000)]
    rows += [("small", f"s{i}", float(rng.randint(-5, 5))) for i in range(3)]
    rows += [("small", "s_null", None)]
    df = spark.createDataFrame(rows, "g string, name string, score double")
    got = top_k_per_group(df, "g", [F.col("score").desc_nulls_last(), F.col("name")], 5,
                          salt_key="name", salts=7).collect()
    expected = []
    for group in ("big", "small"):
        members = [r for r in rows if r[0] == group]
        members.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        expected += [(group, i + 1, r[1]) for i, r in enumerate(members[:5])]
    assert sorted((r.g, r.rank, r.name) for r in got) == sorted(expected)
