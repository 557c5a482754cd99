"""Least-absolute-deviation (median regression) lines, one per series.

Spark has no grouped quantile regression, so each series is gathered once
(one shuffle on its key, bounded by its number of years) into a sorted array
of ``struct(year, value)`` points and solved inside a projection with
higher-order functions.  No Python runs per row.

Two solvers:

* :func:`pair_candidates` with :func:`pick_midpoint` scores the line
  through every pair of points.  Some
  optimal line always passes through two points, and the optimal slopes form
  an interval whose ends are such pair lines, so this finds the exact range.
  The midpoint of the smallest and largest optimal slope is returned, which
  is itself optimal.  Cost O(n^3) per series: right for short annual series.
* :func:`lad_descent` is the pivoting descent for long series: from a pivot
  point the best line through it has the weighted median of the slopes to
  the other points (weights ``|x_k - x_p|``); the point defining that median
  becomes the next pivot.  Of the points on the current line, the one about
  which a turn lowers the loss fastest is taken for either direction, so the
  walk stops only at a global optimum, also when many points are collinear.
  Cost O(n log n) per step.

:func:`optimal_slopes` starts from the descent's line and walks along the equally
good lines to both ends of their range, which gives long series the same midpoint
as the pair search.

Years are used relative to the pivot or anchor, which keeps the arithmetic
well conditioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Losses within this relative distance of the minimum count as tied.
TIE_TOLERANCE = 1e-9


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Lambdas are not subject to common-subexpression elimination, so a value
    used several times inside one would be recomputed each time; binding it
    through a one-element ``transform`` computes it once.
    """
    return F.transform(F.array(value), body)[0]


def points_since(year: Column, value: Column, cutoff: int | None = None) -> Column:
    """Aggregate: the sorted non-null ``struct(year, value)`` points of a group."""
    keep = value.isNotNull()
    if cutoff is not None:
        keep = keep & (year >= F.lit(cutoff))
    return F.sort_array(F.collect_list(F.when(keep, F.struct(year.alias("year"), value.alias("value")))))


def _line_loss(points: Column, pivot: Column, slope: Column) -> Column:
    """Sum of |y - y_p - slope * (x - x_p)| over the points."""
    return F.aggregate(
        points, F.lit(0.0),
        lambda acc, q: acc + F.abs(q["value"] - pivot["value"] - slope * (q["year"] - pivot["year"])))


def pair_candidates(points: Column) -> Column:
    """Every line through two points, as ``struct(slope, loss)``."""
    n = F.size(points)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.sequence(i + 1, n - 1),
                              lambda j: F.struct(i.alias("i"), j.alias("j")))))
    slopes = F.transform(pairs, lambda p: F.struct(
        p["i"].alias("i"),
        ((points[p["j"]]["value"] - points[p["i"]]["value"])
         / (points[p["j"]]["year"] - points[p["i"]]["year"])).alias("slope")))
    scored = F.transform(slopes, lambda c: F.struct(
        c["slope"].alias("slope"),
        _line_loss(points, points[c["i"]], c["slope"]).alias("loss")))
    return F.when(n >= 2, scored)


def pick_midpoint(candidates: Column, points: Column, tolerance: float = TIE_TOLERANCE) -> Column:
    """``struct(slope, loss)``: the minimal loss and the midpoint of the optimal slopes.

    Candidates within ``tolerance`` of the minimum (relative, with a floor
    proportional to the data's magnitude for fits that are exact) are ties.
    """
    best = F.array_min(F.transform(candidates, lambda c: c["loss"]))
    scale = F.aggregate(points, F.lit(0.0), lambda acc, q: acc + F.abs(q["value"]))

    def choose(b: Column) -> Column:
        limit = b + F.greatest(F.abs(b) * F.lit(tolerance), scale * F.lit(1e-12))

        def midpoint(optimal: Column) -> Column:
            slope = (F.array_min(optimal) + F.array_max(optimal)) / 2.0
            return F.struct(slope.alias("slope"), b.alias("loss"))

        optimal = F.transform(F.filter(candidates, lambda c: c["loss"] <= limit),
                              lambda c: c["slope"])
        return let(optimal, midpoint)

    return let(best, choose)


def anchor(points: Column) -> Column:
    """The last point of a sorted series, or null for an empty one."""
    return F.when(F.size(points) >= 1, points[F.size(points) - 1])


def _weighted_median_step(points: Column, pivot_index: Column) -> Column:
    """The best line through one pivot: ``struct(next_pivot, slope, loss)``."""
    n = F.size(points)
    pivot = points[pivot_index]
    others = F.filter(
        F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.struct(
            F.when(k == pivot_index, F.lit(0.0)).otherwise(
                (points[k]["value"] - pivot["value"])
                / F.when(k == pivot_index, F.lit(1)).otherwise(points[k]["year"] - pivot["year"])
            ).alias("slope"),
            F.abs(points[k]["year"] - pivot["year"]).cast("double").alias("weight"),
            k.alias("k"))),
        lambda s: s["k"] != pivot_index)

    def median_of(ordered: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("cum"), F.lit(-1).alias("k"), F.lit(0.0).alias("slope"))

        def walk_to(half: Column) -> Column:
            def step(acc: Column, s: Column) -> Column:
                cum = acc["cum"] + s["weight"]
                reached = (acc["k"] < 0) & (cum >= half)
                return F.struct(cum.alias("cum"),
                                F.when(reached, s["k"]).otherwise(acc["k"]).alias("k"),
                                F.when(reached, s["slope"]).otherwise(acc["slope"]).alias("slope"))
            return F.aggregate(ordered, start, step)

        total = F.aggregate(ordered, F.lit(0.0), lambda acc, s: acc + s["weight"])
        return let(total / 2.0, walk_to)

    def scored(walk: Column) -> Column:
        loss = _line_loss(points, pivot, walk["slope"])
        return F.struct(walk["k"].alias("pivot"), walk["slope"].alias("slope"), loss.alias("loss"))

    return let(let(F.array_sort(others), median_of), scored)


def _on_line_tolerance(points: Column) -> Column:
    """How far from a line a point may lie, by rounding, and still count as on it."""
    return 1e-9 * (1.0 + F.aggregate(points, F.lit(0.0), lambda acc, q: F.greatest(acc, F.abs(q["value"]))))


def _turning_points(points: Column, pivot_index: Column, slope: Column, tolerance: Column) -> Column:
    """``struct(up, down)``: the points about which to turn a line so that its loss grows least.

    Turned upwards about place t, the loss changes at a rate that is convex in
    t, with breaks at the points on the line.  Its minimum is the one whose rank
    balances the points above the line against those below.
    """
    pivot = points[pivot_index]
    sides = F.transform(F.sequence(F.lit(0), F.size(points) - 1), lambda k: let(
        points[k]["value"] - pivot["value"] - slope * (points[k]["year"] - pivot["year"]),
        lambda off: F.struct(k.alias("k"), F.when(F.abs(off) > tolerance, F.signum(off)).otherwise(0.0).alias("side"))))

    def choose(sides: Column) -> Column:
        surplus = F.aggregate(sides, F.lit(0.0), lambda acc, s: acc + s["side"])
        on_line = F.filter(sides, lambda s: s["side"] == 0)

        def at(balance: Column) -> Column:
            return let(on_line, lambda on: on[F.least(F.size(on) - 1, F.greatest(
                F.lit(0), (F.ceil((F.size(on) - balance) / 2) - 1).cast("int")))]["k"])

        return F.struct(at(surplus).alias("up"), at(-surplus).alias("down"))

    return let(sides, choose)


def lad_descent(points: Column, max_steps: Column | None = None) -> Column:
    """``struct(slope, loss)`` by pivoting descent; null with fewer than two points.

    Each step turns the current line, upwards and downwards, about the point
    on it that promises most, and moves to the better line if it lowers the
    loss.  A line that neither turn improves is a global optimum, degenerate
    (collinear) cases included.  A series for which that isn't shown within
    the step limit fails the job and is printed; no unproven slope is returned.
    """
    n = F.size(points)
    steps = max_steps if max_steps is not None else 4 * n + 16

    def walk(tolerance: Column) -> Column:
        start = let(_weighted_median_step(points, (n / 2).cast("int")), lambda first: F.struct(
            first["pivot"].alias("pivot"), first["slope"].alias("slope"), first["loss"].alias("loss"),
            F.lit(False).alias("done")))

        def advance(state: Column, _step: Column) -> Column:
            pivots = let(_turning_points(points, state["pivot"], state["slope"], tolerance),
                         lambda t: F.array_distinct(F.array(t["up"], t["down"])))
            tried = F.transform(pivots, lambda k: let(_weighted_median_step(points, k), lambda st: F.struct(
                st["loss"].alias("loss"), st["pivot"].alias("pivot"), st["slope"].alias("slope"))))

            def decide(best: Column) -> Column:
                improved = best["loss"] < state["loss"] - F.abs(state["loss"]) * F.lit(1e-12)
                moved = F.struct(best["pivot"].alias("pivot"), best["slope"].alias("slope"),
                                 best["loss"].alias("loss"), F.lit(False).alias("done"))
                stay = F.struct(state["pivot"].alias("pivot"), state["slope"].alias("slope"),
                                state["loss"].alias("loss"), F.lit(True).alias("done"))
                return F.when(improved, moved).otherwise(stay)

            return F.when(state["done"], state).otherwise(let(F.array_min(tried), decide))

        return F.aggregate(F.sequence(F.lit(1), steps), start, advance)

    def proven(final: Column) -> Column:
        line = F.struct(final["slope"].alias("slope"), final["loss"].alias("loss"))
        unproven = F.raise_error(F.concat(F.lit("no line proven optimal within the step limit for "), F.to_json(points)))
        return F.when(final["done"], line).otherwise(unproven.cast(line_type))

    line_type = "struct<slope:double,loss:double>"
    return F.when(n >= 2, let(let(_on_line_tolerance(points), walk), proven))


def _slope_range_through(points: Column, pivot_index: Column) -> Column:
    """The best slopes of lines through one pivot: ``struct(low, high)``, each with the point ``k`` that ends it."""
    n = F.size(points)
    pivot = points[pivot_index]
    others = F.transform(
        F.filter(F.sequence(F.lit(0), n - 1), lambda k: k != pivot_index),
        lambda k: F.struct(
            ((points[k]["value"] - pivot["value"]) / (points[k]["year"] - pivot["year"])).alias("slope"),
            k.alias("k"), F.abs(points[k]["year"] - pivot["year"]).cast("double").alias("weight")))

    def ends(ordered: Column) -> Column:
        half = F.aggregate(ordered, F.lit(0.0), lambda acc, s: acc + s["weight"]) / 2.0
        unset = F.lit(None).cast("struct<slope:double,k:int>")

        def walk_to(half: Column) -> Column:
            def step(acc: Column, s: Column) -> Column:
                cum = acc["cum"] + s["weight"]
                here = F.struct(s["slope"].alias("slope"), s["k"].alias("k"))
                return F.struct(cum.alias("cum"),
                                F.coalesce(acc["low"], F.when(cum >= half, here)).alias("low"),
                                F.coalesce(acc["high"], F.when(cum > half, here)).alias("high"))
            return F.aggregate(ordered, F.struct(F.lit(0.0).alias("cum"), unset.alias("low"), unset.alias("high")), step)

        return let(half, walk_to)

    return let(F.array_sort(others), ends)


def optimal_slopes(points: Column, line: Column) -> Column:
    """``struct(slope, low, high)``: the range of all optimal slopes and its midpoint, for long series.

    ``line`` is the column that holds :func:`lad_descent` of the points, from an
    earlier select.

    The optimal lines form a convex region whose edges are turns about one
    point.  From the descent's line, each step turns about the best point on the
    line as far as the loss stays minimal; where none turns it further, the end
    of the range is reached.  Null with fewer than two points.
    """
    n = F.size(points)
    span = points[n - 1]["year"] - points[0]["year"]

    def end_of(given: Column, side: str) -> Column:
        slope, tolerance = given["slope"], given["tolerance"]
        sign, turn_about = (1.0, "up") if side == "high" else (-1.0, "down")
        offsets = F.array_sort(F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.struct(
            (points[k]["value"] - slope * (points[k]["year"] - points[0]["year"])).alias("offset"), k.alias("k"))))
        start = let(offsets, lambda o: F.struct(
            slope.alias("slope"), o[F.floor((n - 1) / 2).cast("int")]["k"].alias("k"), F.lit(False).alias("done")))

        def turn(state: Column, _step: Column) -> Column:
            pivot = let(_turning_points(points, state["k"], state["slope"], tolerance), lambda t: t[turn_about])

            def decide(reached: Column) -> Column:
                gain = sign * (reached["slope"] - state["slope"])
                further = gain > 1e-12 * F.abs(state["slope"]) + 1e-3 * tolerance / span
                return F.struct(F.when(further, reached["slope"]).otherwise(state["slope"]).alias("slope"),
                                F.when(further, reached["k"]).otherwise(state["k"]).alias("k"), (~further).alias("done"))

            return F.when(state["done"], state).otherwise(
                let(let(pivot, lambda k: _slope_range_through(points, k)), lambda r: let(r[side], decide)))

        return F.aggregate(F.sequence(F.lit(0), n), start, turn)["slope"]

    given = F.struct(line["slope"].alias("slope"), _on_line_tolerance(points).alias("tolerance"))
    ends = let(given, lambda g: F.struct(end_of(g, "low").alias("low"), end_of(g, "high").alias("high")))
    return F.when(n >= 2, let(ends, lambda e: F.struct(
        ((e["low"] + e["high"]) / 2.0).alias("slope"), e["low"].alias("low"), e["high"].alias("high"))))
