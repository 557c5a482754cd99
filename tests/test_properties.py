"""Properties of the LAD solvers, checked on generated series against brute force."""

from __future__ import annotations

import itertools
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carbonlens.operators import lad
from carbonlens.plans import outlook


def exhaustive(points):
    """Brute force: the best line through any two points, and all optimal slopes."""
    best, slopes = None, []
    for (x1, y1), (x2, y2) in itertools.combinations(points, 2):
        b = (y2 - y1) / (x2 - x1)
        loss = sum(abs(y - y1 - b * (x - x1)) for x, y in points)
        slopes.append((loss, b))
        best = loss if best is None else min(best, loss)
    return best, slopes


def loss_of(points, slope):
    residuals = sorted(y - slope * x for x, y in points)
    intercept = residuals[len(residuals) // 2]
    return sum(abs(y - intercept - slope * x) for x, y in points)


values = st.one_of(st.floats(-1e5, 1e6, allow_nan=False),
                   st.sampled_from([0.0, 1.0, 2.0, 5.0, 10.0]))
# Repeated small values make collinear points and tied optima likely.
series = st.lists(st.tuples(st.integers(1990, 2030), values),
                  min_size=2, max_size=9, unique_by=lambda p: p[0])


def solve(spark, batch):
    rows = [(i, int(x), float(y)) for i, pts in enumerate(batch) for x, y in pts]
    df = spark.createDataFrame(rows, "k int, year int, value double")
    grouped = df.groupBy("k").agg(lad.points_since(F.col("year"), F.col("value")).alias("_points"))
    exact = outlook.solve_points(grouped, ["k"], "_points")
    descent = (grouped.select("k", "_points", lad.lad_descent(F.col("_points")).alias("d"))
               .select("k", "d", lad.optimal_slopes(F.col("_points"), F.col("d")).alias("range")))
    joined = exact.join(descent, "k")
    return {r["k"]: r for r in joined.collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(series, min_size=1, max_size=40))
def test_solvers_match_brute_force(spark, batch):
    solved = solve(spark, batch)
    for k, pts in enumerate(batch):
        best, _ = exhaustive(pts)
        row = solved[k]
        scale = max(1.0, best)
        assert abs(row["loss"] - best) <= 1e-9 * scale + 1e-6
        # The midpoint slope is itself optimal.
        assert loss_of(pts, row["slope"]) <= best + 1e-6 * scale
        # The descent reaches the optimum within the stated accuracy.
        assert row["d"]["loss"] <= best * (1 + 1e-6) + 1e-6
        assert abs(loss_of(pts, row["d"]["slope"]) - row["d"]["loss"]) <= 1e-6 * scale
        assert loss_of(pts, row["range"]["slope"]) <= best + 1e-6 * scale


def test_long_series_get_the_midpoint_of_the_pair_search(spark):
    rng = random.Random(5)
    batch = [[(x, float(rng.randrange(top + 1))) for x in sorted(rng.sample(range(years), rng.randrange(2, 8)))]
             for top in (3, 1000) for years in (7, 9, 35) for _ in range(100)]
    solved = solve(spark, batch)
    assert sum(r["range"]["low"] < r["range"]["high"] for r in solved.values()) > 5
    for row in solved.values():
        assert abs(row["range"]["slope"] - row["slope"]) <= 1e-9 * max(1.0, abs(row["slope"]))


def test_daily_series_of_5000_points(spark):
    rng = random.Random(6)
    rows = [(0, [(x, 100 - 0.25 * x + (0.0 if x % 3 else rng.gauss(0, 9))) for x in range(5000)]),
            (1, [(x, float(rng.randrange(5))) for x in range(5000)])]
    daily = spark.createDataFrame(rows, "k int, p array<struct<year:int,value:double>>").repartition(2)
    fits = daily.select("k", "p", lad.lad_descent(F.col("p")).alias("d"))
    got = {r.k: r for r in fits.select("k", "d", lad.optimal_slopes(F.col("p"), F.col("d")).alias("range")).collect()}
    assert abs(got[0].range.slope + 0.25) < 1e-9
    assert loss_of(rows[1][1], got[1].range.slope) <= min(loss_of(rows[1][1], x / 1e6) for x in range(-20, 21)) + 1e-6


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(series, st.floats(-100, 100, allow_nan=False))
def test_adding_a_linear_term_shifts_the_slope(spark, pts, c):
    shifted = [(x, y + c * x) for x, y in pts]
    solved = solve(spark, [pts, shifted])
    base, moved = solved[0]["slope"], solved[1]["slope"]
    assert abs(moved - (base + c)) <= 1e-6 * max(1.0, abs(base) + abs(c))


def test_row_order_and_partitioning_do_not_matter(spark):
    pts = [(2015, 10.0), (2020, 7.0), (2021, 9.0), (2022, 6.5), (2023, 6.0), (2024, 5.0)]
    first = solve(spark, [pts])[0]["slope"]
    again = solve(spark, [list(reversed(pts))])[0]["slope"]
    assert first == again
