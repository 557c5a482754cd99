"""Long fields, short rows and other edges of the sources; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carbonlens.functions.numbers import dash_to_int
from carbonlens.operators import facts
from carbonlens.operators.lad import lad_descent
from carbonlens.sources.csv_lines import quoted_fields
from carbonlens.sources.cube import latest_cells
from carbonlens.sources.sheets import header_rows
from tests.conftest import cells_frame

import datetime as dt


def test_quoted_fields_of_any_length(spark):
    long, quotes = "x" * 1_000_000, '""' * 10_000
    lines = [f'"{long}","b"', f'"{quotes}"', '"a ""b"" c","","d,,e"', '""""', '"a",b', '"a"x"b"', '"a', '"a",', ',"a"', ""]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in rows.select("i", quoted_fields(F.col("line")).alias("f")).collect()}
    assert got[0] == [long, "b"] and got[1] == ['"' * 10_000]
    assert got[2] == ['a "b" c', "", "d,,e"] and got[3] == ['"']
    assert all(got[i] is None for i in range(4, 10))


def test_number_beyond_64_bits_is_null(spark):
    got = spark.createDataFrame([("1e30",), ("-",), ("12.9",)], "v string").select(dash_to_int(F.col("v"))).collect()
    assert [r[0] for r in got] == [None, 0, 12]


def test_unproven_line_fails(spark):
    points = "transform(sequence(0, 11), i -> struct(i as year, double(pmod(i * i * 7, 13)) as value))"
    rows = spark.range(1).selectExpr(f"{points} as p")
    assert rows.select(lad_descent(F.col("p"))["slope"]).first()[0] is not None
    with pytest.raises(Exception, match="no line proven optimal"):
        rows.select(lad_descent(F.col("p"), F.lit(1))["slope"]).collect()


def test_latest_delivery_wins_in_one_shuffle(spark):
    t = dt.datetime
    cells = cells_frame(spark, [
        ("Alla", "Alla", "R", "A", 2020, 1.0, t(2021, 1, 1)), ("Alla", "Alla", "R", "A", 2020, 2.0, t(2022, 1, 1)),
        ("Alla", "Alla", "R", "A", 2020, 2.0, t(2022, 1, 1)), ("Alla", "Alla", "R", "A", 2021, 5.0, t(2021, 1, 1)),
        ("Alla", "Alla", "R", "A", 2021, None, t(2022, 1, 1)), ("Alla", "Alla", "R", "Alla", 2020, 9.0, t(2022, 1, 1))])
    cube = latest_cells(cells)
    assert cube._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r.year, r.value) for r in facts.municipal_totals(cube).collect()} == {(2020, 2.0), (2021, None)}
