"""Per-series time-series scores over a fitted, anchored trend line.

A fit is a row with ``slope``, ``anchor_year`` and ``anchor_value``: the LAD
line shifted to pass through the series' last observation, so that

    L(t) = max(0, anchor_value + slope * (t - anchor_year)).

Everything here is a column expression over such rows or an ``explode`` of a
bounded year range, so it runs in the projection that follows the single
per-series aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.numbers import floor_at_zero

# Seconds in the fixed 365-day year used to place a net-zero date.
SECONDS_PER_YEAR = 31_536_000


@dataclass(frozen=True)
class OutlookParams:
    """Parameters of an outlook.  The current year is always given, never read from a clock."""

    current_year: int
    cutoff_year: int = 2015
    end_year: int = 2050
    reduction_rate: float = 0.1172
    base_year: int = 2015


def line_at(slope: Column, anchor_year: Column, anchor_value: Column, year: Column) -> Column:
    """The anchored line at ``year``, floored at zero; null when the slope is null."""
    return floor_at_zero(anchor_value + slope * (year - anchor_year))


def trend_total(slope: Column, anchor_year: Column, anchor_value: Column,
                current_year: int, end_year: int) -> Column:
    """Sum of the floored line from the current year through the end year, inclusive."""
    if current_year > end_year:
        return F.when(slope.isNotNull(), F.lit(0.0))
    years = F.sequence(F.lit(current_year), F.lit(end_year))
    total = F.aggregate(years, F.lit(0.0),
                        lambda acc, t: acc + line_at(slope, anchor_year, anchor_value, t))
    return F.when(slope.isNotNull(), total)


def year_range(first: Column, last: Column) -> Column:
    """Years ``first..last`` inclusive; empty when ``first > last`` (``sequence`` would count down)."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def fitted_years(slope: Column, first: Column, last: Column) -> Column:
    """Years ``first..last`` for a series with a slope, else none.

    Series without a slope are dropped by exploding an empty range rather
    than by a filter: a filter on ``slope`` would be pushed below the fit's
    projection and make the optimiser repeat the whole fit inside it.
    """
    return F.when(slope.isNotNull(), year_range(first, last)).otherwise(F.array().cast("array<int>"))


def approximate_history(fits: DataFrame, keys: list[str], current_year: int) -> DataFrame:
    """Years from each series' last observation to the current year along its line."""
    slope = F.col("slope")
    rows = fits.select(
        *keys, "slope", "anchor_year", "anchor_value",
        F.explode(fitted_years(slope, F.col("anchor_year"), F.lit(current_year))).alias("year"))
    return rows.select(*keys, "year", line_at(F.col("slope"), F.col("anchor_year"),
                                              F.col("anchor_value"), F.col("year")).alias("value"))


def project_trend(fits: DataFrame, keys: list[str], current_year: int, end_year: int) -> DataFrame:
    """Years from the current year to the end year along each series' line."""
    slope = F.col("slope")
    rows = fits.select(
        *keys, "slope", "anchor_year", "anchor_value",
        F.explode(fitted_years(slope, F.lit(current_year), F.lit(end_year))).alias("year"))
    return rows.select(*keys, "year", line_at(F.col("slope"), F.col("anchor_year"),
                                              F.col("anchor_value"), F.col("year")).alias("value"))


def growth_rate(base_value: Column, last_value: Column, base_year: int, last_year: Column) -> Column:
    """Compound annual growth in percent between two endpoint values.

    Null when an endpoint is missing, the base is 0, the ratio is negative or
    the last year is not after the base year.
    """
    span = last_year - F.lit(base_year)
    ok = (base_value.isNotNull() & last_value.isNotNull() & (base_value != 0) & (span > 0))
    ratio = F.when(ok, last_value / base_value)
    return F.when(ok & (ratio >= 0),
                  F.lit(100.0) * (F.pow(ratio, F.lit(1.0) / span.cast("double")) - 1))


def net_zero_date(slope: Column, start_value: Column, start_year: Column) -> Column:
    """The date a falling line from ``(start_year, start_value)`` reaches zero.

    ``t = start_year - start_value / slope``; the date is 1 January of
    ``floor(t)`` plus the fraction of a 365-day year, truncated to whole
    seconds and then to the day.  Null unless the slope is negative, and when
    the year falls outside 1..9999 (tested before any integer cast).
    """
    falling = slope.isNotNull() & start_value.isNotNull() & (slope < 0)
    t = F.when(falling, start_year.cast("double") - start_value / slope)
    in_range = (t >= 1.0) & (t < 10000.0)
    year = F.floor(t)
    seconds = F.floor((t - year) * F.lit(float(SECONDS_PER_YEAR)))
    days = F.floor(seconds / 86400)
    return F.when(falling & in_range,
                  F.date_add(F.make_date(year.cast("int"), F.lit(1), F.lit(1)), days.cast("int")))
