"""Wide rows gathered in one shuffle; all rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from carbonlens.operators.wide import each_row, first_row, gather


def test_gather_equals_joins_with_duplicates_and_null_keys(spark):
    a = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), (None, 4)], "name string, n int")
    b = spark.createDataFrame([(7, "x"), (5, "x"), (9, None), (6, "z")], "n int, name string")
    wide = gather({"a": a, "b": b}, "name")
    assert {r.name: (len(r.a), len(r.b)) for r in wide.collect()} == {"x": (2, 2), "y": (1, 0), "z": (0, 1)}
    rows = each_row(wide.where(F.size("a") > 0), "a", "b").select("name", F.col("a.n"), F.col("b.n").alias("m"))
    joined = a.where("name is not null").join(b.withColumnRenamed("n", "m"), "name", "left").select("name", "n", "m")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)
    assert {r.name: r.n for r in wide.select("name", first_row("b")["n"].alias("n")).collect()} == {"x": 5, "y": None, "z": 6}


def shuffles(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in line]
