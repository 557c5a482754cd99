"""LAD fits, projections, growth, net-zero dates and budgets on small inline series."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from carbonlens.functions.numbers import floor_at_zero
from carbonlens.operators import budget, trends
from carbonlens.operators.trends import OutlookParams
from carbonlens.plans import outlook
from tests.conftest import cells_frame

LOADED = dt.datetime(2024, 1, 1)
PUBLISHED = OutlookParams(current_year=2026, cutoff_year=2015, end_year=2050, reduction_rate=0.1172)


def totals_cells(spark, series: dict[str, list[tuple[int, float | None]]], region: str = "R"):
    rows = []
    for name, points in series.items():
        for year, value in points:
            rows.append(("Alla", "Alla", region, name, year, value, LOADED))
    return cells_frame(spark, rows)


ALE = [(2010, 163714.141261533), (2015, 158968.3923072), (2020, 152060.795300923),
       (2021, 158601.140801765), (2022, 143330.665747717), (2023, 136727.37178638),
       (2024, 147474.355486)]
ANEBY = [(2010, 48942.817642463), (2015, 47966.5818395879), (2020, 43131.0304818875),
         (2021, 42531.9953237409), (2022, 40880.6685106883), (2023, 42033.4493728939),
         (2024, 44919.2078539399)]


def rel(a: float, b: float, tol: float = 1e-6) -> bool:
    return math.isclose(a, b, rel_tol=tol)


def test_projection_goldens(spark):
    cells = totals_cells(spark, {"Ale": ALE})
    fits = outlook.fit_series(cells.select(F.col("region"), F.col("municipality"), "year", "value"),
                              ["region", "municipality"], 2015)
    approx = {r["year"]: r["value"] for r in
              trends.approximate_history(fits, ["region", "municipality"], 2026).collect()}
    trend = {r["year"]: r["value"] for r in
             trends.project_trend(fits, ["region", "municipality"], 2026, 2050).collect()}
    assert sorted(approx) == [2024, 2025, 2026]
    assert rel(approx[2025], 146092.836085)
    assert rel(approx[2026], 144711.316683)
    assert rel(trend[2026], 144711.316683)
    assert rel(trend[2050], 111554.851053)
    assert sorted(trend) == list(range(2026, 2051))


def _fit(spark, points, cutoff):
    df = spark.createDataFrame([("k", y, v) for y, v in points], "k string, year int, value double")
    return outlook.fit_series(df, ["k"], cutoff)


def test_series_with_outlier_before_cutoff(spark):
    values = [1000.0, 100.0, 150.0, 120.0, 130.0, 140.0, 160.0, 170.0, 180.0]
    fits = _fit(spark, list(zip(range(2017, 2026), values)), 2018)
    [fit] = fits.collect()
    assert rel(fit["slope"], 80 / 7)
    approx = {r["year"]: r["value"] for r in trends.approximate_history(fits, ["k"], 2029).collect()}
    trend = {r["year"]: r["value"] for r in trends.project_trend(fits, ["k"], 2029, 2035).collect()}
    assert rel(approx[2025], 180.0)
    assert rel(approx[2029], 225.7143, 1e-5)
    assert rel(trend[2034], 282.8571, 1e-5)


def test_straight_line_slope(spark):
    [fit] = _fit(spark, [(2000 + i, 100.0 + 10 * i) for i in range(8)], 1990).collect()
    assert rel(fit["slope"], 10.0)
    assert fit["loss"] == pytest.approx(0.0, abs=1e-9)


def test_tied_slopes_give_the_midpoint(spark):
    [fit] = _fit(spark, [(2000, 0.0), (2001, 1.0), (2002, 1.0), (2003, 0.0)], 1990).collect()
    assert fit["slope"] == pytest.approx(0.0, abs=1e-12)


def test_one_point_has_no_slope(spark):
    [fit] = _fit(spark, [(2020, 5.0)], 1990).collect()
    assert fit["slope"] is None and fit["loss"] is None
    assert fit["anchor_year"] == 2020 and fit["anchor_value"] == 5.0


def test_nulls_are_ignored_and_anchor_is_last_observation(spark):
    [fit] = _fit(spark, [(2020, 1.0), (2021, 2.0), (2022, None)], 1990).collect()
    assert rel(fit["slope"], 1.0)
    assert fit["anchor_year"] == 2021


def test_floor_and_trend_total(spark):
    df = spark.createDataFrame([(50.0, 100.0), (50.0, 200.0)], "slope double, a double")
    got = df.select(trends.trend_total(F.col("slope"), F.lit(2024), F.col("a"), 2024, 2026)
                    .alias("t")).collect()
    assert [r["t"] for r in got] == [450.0, 750.0]
    vals = spark.createDataFrame([(50.0,), (0.0,), (-50.0,), (-150.0,), (None,)], "v double")
    floored = [r[0] for r in vals.select(floor_at_zero(F.col("v"))).collect()]
    assert floored == [50.0, 0.0, 0.0, 0.0, None]


def test_growth_rate(spark):
    df = spark.createDataFrame([(1.0, 7.0), (0.0, 7.0), (1.0, -1.0), (None, 2.0)], "b double, l double")
    got = [r[0] for r in df.select(trends.growth_rate(F.col("b"), F.col("l"), 2015, F.lit(2021))).collect()]
    assert got[0] == pytest.approx(38.31, abs=0.01)
    assert got[1:] == [None, None, None]


def test_net_zero_dates(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, -1.0), (15.0, -5.0), (1e6, -1e-6)],
                               "v double, s double")
    got = [r[0] for r in df.select(trends.net_zero_date(F.col("s"), F.col("v"), F.lit(2024))).collect()]
    assert got == [None, dt.date(2026, 1, 1), dt.date(2027, 1, 1), None]


def test_carbon_law_path_and_total(spark):
    df = spark.createDataFrame([("k", 5.0)], "k string, e0 double")
    path = {r["year"]: r["value"] for r in
            budget.carbon_law_path(df, ["k"], "e0", 2025, 2040, 0.10).collect()}
    assert path[2025] == 5.0
    assert rel(path[2026], 4.5)
    assert rel(path[2040], 1.02945566)
    total = df.select(budget.carbon_law_total(F.col("e0"), 2025, 2040, 0.10)).first()[0]
    assert rel(total, sum(path.values()))


def test_budget_from_a_two_point_series(spark):
    params = OutlookParams(current_year=2025, cutoff_year=2015, end_year=2040, reduction_rate=0.10)
    cells = totals_cells(spark, {"X": [(2021, 1.0), (2022, 2.0)]})
    [row] = outlook.municipal_outlook(cells, params).collect()
    assert row["carbon_budget"] == pytest.approx(40.7349, abs=1e-4)


def test_budget_special_cases(spark):
    df = spark.createDataFrame([(-3.0,), (None,), (2.0,)], "e0 double")
    got = [r[0] for r in df.select(budget.carbon_law_total(F.col("e0"), 2026, 2050, 0.1172)).collect()]
    assert got[0] == -3.0 and got[1] is None
    flat = df.select(budget.carbon_law_total(F.col("e0"), 2026, 2050, 0.0)).collect()
    assert flat[2][0] == 50.0
    single = df.select(budget.carbon_law_total(F.col("e0"), 2050, 2050, 0.1)).collect()
    assert single[2][0] == 2.0
    with pytest.raises(ValueError):
        budget.carbon_law_total(F.col("e0"), 2026, 2050, 1.5)


def test_paris_verdicts(spark):
    df = spark.createDataFrame([(100.0, 110.0), (120.0, 110.0), (100.0, 100.0), (0.0, 0.0),
                                (None, 1.0)], "t double, b double")
    rows = df.select(budget.meets_paris_inclusive(F.col("t"), F.col("b")).alias("i"),
                     budget.meets_paris_strict(F.col("t"), F.col("b")).alias("s")).collect()
    assert [r["i"] for r in rows] == [True, False, True, True, None]
    assert [r["s"] for r in rows] == [True, False, False, False, False]
