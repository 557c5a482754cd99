"""Runs side by side, the backtest, sector drivers, rankings and the audits, on small made-up cubes."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from carbonlens.operators import audits
from carbonlens.operators.facts import sector_drivers
from carbonlens.operators.ranking import with_ranks
from carbonlens.plans.comparisons import  trend_backtest
from carbonlens.plans.outlook import municipal_outlook, regional_outlook
from carbonlens.sources.cube import latest_cells
from tests.conftest import cells_frame

OLD, NEW = datetime(2021, 12, 31, 23, 59), datetime(2023, 1, 1)


def total(name, year, value, when=OLD, region="R"):
    return ("Alla", "Alla", region, name, year, value, when)


def test_backtest_uses_only_what_a_release_knew(spark):
    rows = [total("A", 2015, 100.0), total("A", 2016, 90.0),
            total("A", 2016, 80.0, NEW), total("A", 2017, 70.0, NEW), total("A", 2018, 0.0, NEW),
            total("B", 2015, 5.0), total("B", 2016, 5.0, NEW)]
    got = {(r.release_year, r.municipality, r.year): tuple(r)[4:] for r in trend_backtest(cells_frame(spark, rows + rows)).collect()}
    assert got == {(2021, "A", 2017): (1, 80.0, 70.0, pytest.approx(100 / 7)), (2021, "A", 2018): (2, 70.0, 0.0, None)}


def test_sector_drivers(spark):
    rows = [("X", "Alla", "R", "A", 2015, 30.0, OLD), ("Y", "Alla", "R", "A", 2015, 10.0, OLD),
            ("X", "Alla", "R", "A", 2020, 10.0, OLD), ("Y", "Alla", "R", "A", 2020, 10.0, OLD),
            ("Z", "Alla", "R", "A", 2020, -20.0, OLD), ("W", "Alla", "R", "A", 2020, None, OLD),
            ("X", "part", "R", "A", 2020, 99.0, OLD), ("X", "Alla", "Alla", "Alla", 2020, 7.0, OLD)]
    got = {(r.region, r.year, r.sector): tuple(r)[4:] for r in sector_drivers(latest_cells(cells_frame(spark, rows))).collect()}
    assert got == {
        ("R", 2015, "X"): (30.0, 75.0, 1, 0.0, 0.0), ("R", 2015, "Y"): (10.0, 25.0, 2, 0.0, 0.0),
        ("R", 2020, "X"): (10.0, None, 1, -20.0, -50.0), ("R", 2020, "Y"): (10.0, None, 1, 0.0, 0.0),
        ("R", 2020, "Z"): (-20.0, None, 3, None, None), ("Alla", 2020, "X"): (7.0, 100.0, 1, None, None)}


def test_ranks_match_counting(spark):
    rng = random.Random(8)
    rows = [(rng.choice("aab"), rng.choice("xyz"), float(rng.randint(0, 40)), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, h string, v double, i int")
    for r in with_ranks(df, {"all": ["g"], "part": ["g", "h"]}, "v").collect():
        same = [s for s in rows if s[0] == r.g and s[2] > r.v]
        assert (r["all"], r.part) == (1 + len(same), 1 + sum(s[1] == r.h for s in same))


def test_release_findings(spark):
    cube = latest_cells(cells_frame(spark, [
        total("A", 2015, 1.0), total("A", 2020, None), total("B", 2015, 0.0), total("B", 2020, -1.0), total("B", 2020, 2.0, NEW),
        total("C", 2015, 4.0), total("C", 2017, 4.0)]))
    listed = spark.createDataFrame([("A",), ("B",), ("B",), ("D",), (None,)], "municipality string")
    got = sorted(tuple(r) for r in audits.release_findings(cube, listed, (2015, 2020)).collect())
    assert got == [("absent", "D", 2015), ("absent", "D", 2020), ("empty", "A", 2020), ("not_positive", "B", 2015),
                   ("unexpected_year", "Alla", 2017), ("unlisted", "C", 2015), ("unlisted", "C", 2017)]


def test_unmatched_names(spark):
    known = spark.createDataFrame([("Dals-Ed",), ("Ale",), ("A le",), ("Ale",)], "name string")
    one = spark.createDataFrame([("DALS ED",), ("DALS ED",), (None,), ("Ale",), ("ALE",)], "name string")
    got = {tuple(r) for r in audits.unmatched_names(known, {"s": one, "t": known.where(F.col("name") != "Ale")}).collect()}
    assert got == {("s", "unknown_name", "DALS ED", 2, "Dals-Ed"), ("s", "unknown_name", None, 1, None),
                   ("s", "unknown_name", "ALE", 1, None), ("s", "no_data", "Dals-Ed", 0, None),
                   ("s", "no_data", "A le", 0, None), ("t", "no_data", "Ale", 0, None)}
