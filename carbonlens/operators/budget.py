"""Carbon budgets: a path falling by a fixed rate, its total, and the Paris verdicts.

The path starts at the baseline ``E0`` in the current year and falls by the
rate ``r`` each year: ``E0 * (1 - r)^(t - C)``.  Its sum over ``n`` years has
the closed form ``E0 * (1 - (1 - r)^n) / r``, so the budget needs no loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.numbers import floor_at_zero, round_half_even
from carbonlens.operators.trends import year_range


def _check_rate(rate: float) -> None:
    if not 0.0 <= rate <= 1.0:
        raise ValueError(f"reduction rate must lie in [0, 1], got {rate}")


def carbon_law_total(baseline: Column, current_year: int, end_year: int, rate: float) -> Column:
    """The carbon budget: the sum of the path from the current year to the end year.

    ``n = end - current + 1``.  ``r = 0`` gives ``n * E0``; a negative baseline
    or ``n <= 1`` gives ``E0``; a null baseline gives null.
    """
    _check_rate(rate)
    n = end_year - current_year + 1
    if n <= 1:
        return baseline
    factor = float(n) if rate == 0.0 else (1.0 - (1.0 - rate) ** n) / rate
    return F.when(baseline < 0, baseline).otherwise(baseline * F.lit(factor))


def carbon_law_path(baselines: DataFrame, keys: list[str], baseline: str,
                    current_year: int, end_year: int, rate: float) -> DataFrame:
    """One row per year of the path; the first year is the unreduced baseline."""
    _check_rate(rate)
    rows = baselines.filter(F.col(baseline).isNotNull()).select(
        *keys, F.col(baseline).alias("_e0"),
        F.explode(year_range(F.lit(current_year), F.lit(end_year))).alias("year"))
    reduced = F.col("_e0") * F.pow(F.lit(1.0 - rate), (F.col("year") - current_year).cast("double"))
    value = F.when(F.col("year") == current_year, F.col("_e0")).otherwise(floor_at_zero(reduced))
    return rows.select(*keys, "year", value.alias("value"))


def meets_paris_inclusive(trend_total: Column, budget: Column) -> Column:
    """``trend <= budget`` on unrounded values; null when either is null."""
    return trend_total <= budget


def meets_paris_strict(trend_total: Column, budget: Column, decimals: int = 2) -> Column:
    """Published verdict: rounded trend / rounded budget < 1, false when the budget rounds to 0.

    Never null, and false on equality (including 0 and 0).
    """
    trend = round_half_even(trend_total, decimals)
    cap = round_half_even(budget, decimals)
    verdict = F.when(cap != 0, (trend / F.when(cap != 0, cap)) < 1)
    return F.coalesce(verdict, F.lit(False))


def needed_cut(first: Column, remaining: Column, years: Column, steps: int = 40) -> Column:
    """The smallest yearly cut that keeps ``years`` years of emissions within ``remaining``.

    The first year emits ``first`` whatever the cut; each later year emits the
    share 1 - cut of the one before.  Found by halving ``steps`` times.  Null if
    the first year alone is too much, or a value is null.
    """
    def too_small(cut: Column) -> Column:
        return first * (1 - F.pow(1 - cut, years)) / cut > remaining

    def halve(span: Column, _step: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        return F.struct(F.when(too_small(middle), middle).otherwise(span["low"]).alias("low"),
                        F.when(too_small(middle), span["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve)["high"]
    return F.when(first * years <= remaining, 0.0).when(first <= remaining, found)
