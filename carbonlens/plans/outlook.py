"""Climate outlooks: fit every series once and derive all scores from the fit.

Each series (a municipality, a region, or a municipality's sector) is
gathered by one aggregation on its key.  The LAD fit, projections, growth
rate, net-zero date, budget and verdicts are then expressions over that one
row, so the whole outlook costs a single shuffle whatever the number of
series.  The last data year of the cube enters as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.operators import budget, lad, trends
from carbonlens.operators.facts import municipal_totals, region_members, regional_totals, sector_rows
from carbonlens.operators.trends import OutlookParams
from carbonlens.sources.cube import CELL_KEYS, current_cube, distinct_deliveries, last_data_year

MUNICIPALITY_KEYS = ["region", "municipality"]
REGION_KEYS = ["region"]
SENSITIVITY_CUTOFFS = (2000, 2005, 2010, 2015, 2020)


def fit_series(series: DataFrame, keys: list[str], cutoff_year: int) -> DataFrame:
    """One row per series: the exact LAD fit since the cutoff and the full history map.

    Columns: keys, ``slope``, ``loss``, ``n_points``, ``anchor_year``,
    ``anchor_value`` and ``history`` (year -> value, nulls kept).
    """
    grouped = series.groupBy(*keys).agg(
        lad.points_since(F.col("year"), F.col("value"), cutoff_year).alias("_points"),
        F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("history"))
    return solve_points(grouped, keys, "_points", extra=["history"])


def solve_points(grouped: DataFrame, keys: list[str], points: str,
                 extra: list[str] | None = None) -> DataFrame:
    """Exact LAD over a column of sorted points, in staged projections.

    The candidate lines are computed in their own projection so that the
    optimiser does not inline (and repeat) them in each consumer.
    """
    extra = extra or []
    staged = grouped.select(*keys, *extra, points,
                            lad.pair_candidates(F.col(points)).alias("_cands"))
    picked = staged.select(*keys, *extra, points,
                           lad.pick_midpoint(F.col("_cands"), F.col(points)).alias("_fit"))
    return picked.select(
        *keys,
        F.col("_fit.slope").alias("slope"),
        F.col("_fit.loss").alias("loss"),
        F.size(points).cast("int").alias("n_points"),
        lad.anchor(F.col(points))["year"].alias("anchor_year"),
        lad.anchor(F.col(points))["value"].alias("anchor_value"),
        *extra)


def score_fits(fits: DataFrame, keys: list[str], params: OutlookParams, last_year: Column,
               with_net_zero: bool = True) -> DataFrame:
    """Trend total, growth rate, net-zero date, budget and verdict for each fit."""
    slope, a_year, a_value = F.col("slope"), F.col("anchor_year"), F.col("anchor_value")
    history = F.col("history")
    observed_last = history[last_year]
    start = F.coalesce(observed_last, a_value + slope * (last_year - a_year))
    baseline = trends.line_at(slope, a_year, a_value, F.lit(params.current_year))
    columns = [
        *keys, slope, a_year, a_value,
        trends.trend_total(slope, a_year, a_value, params.current_year,
                           params.end_year).alias("trend_total"),
        trends.growth_rate(history[F.lit(params.base_year)], observed_last,
                           params.base_year, last_year).alias("change_percent"),
    ]
    if with_net_zero:
        columns.append(trends.net_zero_date(slope, start, last_year).alias("net_zero_date"))
    columns += [baseline.alias("budget_baseline"), "history"]
    scored = fits.select(*columns)
    scored = scored.withColumn("carbon_budget", budget.carbon_law_total(
        F.col("budget_baseline"), params.current_year, params.end_year, params.reduction_rate))
    return scored.withColumn("meets_paris", budget.meets_paris_inclusive(
        F.col("trend_total"), F.col("carbon_budget")))


MUNICIPAL_OUTLOOK_COLUMNS = [
    "region", "municipality", "slope", "anchor_year", "anchor_value", "trend_total",
    "change_percent", "net_zero_date", "budget_baseline", "carbon_budget", "meets_paris"]
REGIONAL_OUTLOOK_COLUMNS = [
    "region", "slope", "anchor_year", "anchor_value", "trend_total", "change_percent",
    "budget_baseline", "carbon_budget", "meets_paris", "municipalities"]


def municipal_outlook_full(cube: DataFrame, params: OutlookParams, last_year: Column) -> DataFrame:
    """Municipal outlook over a current cube, with the ``history`` map kept for publishing."""
    fits = fit_series(municipal_totals(cube), MUNICIPALITY_KEYS, params.cutoff_year)
    return score_fits(fits, MUNICIPALITY_KEYS, params, last_year)


def municipal_outlook(cells: DataFrame, params: OutlookParams) -> DataFrame:
    """Per municipality: slope, trend total, growth, net-zero date, budget, verdict.

    Deduplication is clustered on the municipality, so the cube and the
    per-series fit share one shuffle.
    """
    cube = current_cube(cells, MUNICIPALITY_KEYS)
    return municipal_outlook_full(cube, params, last_data_year(cells)).select(
        *MUNICIPAL_OUTLOOK_COLUMNS)


def regional_outlook_full(cube: DataFrame, params: OutlookParams, last_year: Column,
                          all_cells: DataFrame | None = None) -> DataFrame:
    """Regional outlook, fitted afresh on the provider's regional subtotals.

    ``all_cells`` names the regions' members if ``cube`` holds subtotals only.
    """
    fits = fit_series(regional_totals(cube), REGION_KEYS, params.cutoff_year)
    scored = score_fits(fits, REGION_KEYS, params, last_year, with_net_zero=False)
    members = region_members(cube if all_cells is None else all_cells).select("region", "municipalities")
    empty = F.array().cast("array<string>")
    return (scored.join(members, "region", "left")
            .withColumn("municipalities", F.coalesce("municipalities", empty)))


def regional_outlook(cells: DataFrame, params: OutlookParams) -> DataFrame:
    return regional_outlook_full(current_cube(cells), params, last_data_year(cells)).select(
        *REGIONAL_OUTLOOK_COLUMNS)


def lad_trend(cells: DataFrame, cutoff_year: int = 2015) -> DataFrame:
    """The LAD slope of each municipality's totals since the cutoff, with its anchor."""
    totals = municipal_totals(current_cube(cells, MUNICIPALITY_KEYS))
    fits = fit_series(totals, MUNICIPALITY_KEYS, cutoff_year)
    return fits.filter(F.col("n_points") >= 1).select(
        "region", "municipality", "slope", "anchor_year", "anchor_value", "n_points", "loss")


def lad_trend_full_history(cells: DataFrame) -> DataFrame:
    """LAD over every year of each municipality's totals: the midpoint of the optimal slopes, for series of any length."""
    totals = municipal_totals(current_cube(cells, MUNICIPALITY_KEYS))
    grouped = totals.groupBy(*MUNICIPALITY_KEYS).agg(
        lad.points_since(F.col("year"), F.col("value")).alias("_points"))
    solved = grouped.filter(F.size("_points") >= 2).select(
        *MUNICIPALITY_KEYS, F.size("_points").cast("int").alias("n_points"), "_points",
        lad.lad_descent(F.col("_points")).alias("_fit"))
    return solved.select(*MUNICIPALITY_KEYS, lad.optimal_slopes(F.col("_points"), F.col("_fit"))["slope"].alias("slope"),
                         F.col("_fit.loss").alias("loss"), "n_points")


def trend_cutoff_sensitivity(cells: DataFrame, params: OutlookParams,
                             cutoffs: tuple[int, ...] = SENSITIVITY_CUTOFFS) -> DataFrame:
    """Slope and trend total of each municipality for several fit-window cutoffs.

    The series is gathered once; each cutoff filters its points in a
    projection, so the extra cutoffs cost no extra shuffle.
    """
    totals = municipal_totals(current_cube(cells, MUNICIPALITY_KEYS))
    grouped = totals.groupBy(*MUNICIPALITY_KEYS).agg(
        lad.points_since(F.col("year"), F.col("value")).alias("_all"))
    per_cutoff = grouped.select(
        *MUNICIPALITY_KEYS, "_all",
        F.explode(F.array(*[F.lit(c) for c in cutoffs])).alias("cutoff"))
    windowed = per_cutoff.select(
        *MUNICIPALITY_KEYS, "cutoff",
        F.filter("_all", lambda p: p["year"] >= F.col("cutoff")).alias("_points"))
    windowed = windowed.filter(F.size("_points") >= 1)
    fits = solve_points(windowed, [*MUNICIPALITY_KEYS, "cutoff"], "_points")
    return fits.select(
        *MUNICIPALITY_KEYS, F.col("cutoff").cast("int").alias("cutoff"), "slope", "n_points",
        trends.trend_total(F.col("slope"), F.col("anchor_year"), F.col("anchor_value"),
                           params.current_year, params.end_year).alias("trend_total"))


def sector_trends(cells: DataFrame, params: OutlookParams, level: str = "municipality") -> DataFrame:
    """Each territory's sector series projected along its own anchored LAD line.

    ``level`` is ``municipality`` (keys region, municipality, sector) or
    ``region`` (keys region, sector, fitted on the provider's regional sector
    subtotals).  Series without two non-null points have no slope and give no
    rows, so the sector rows are fitted directly, without first filling the
    full grid.
    """
    territory = MUNICIPALITY_KEYS if level == "municipality" else REGION_KEYS
    keys = [*territory, "sector"]
    rows = sector_rows(current_cube(cells, territory), level).select(*keys, "year", "value")
    grouped = rows.groupBy(*keys).agg(
        lad.points_since(F.col("year"), F.col("value"), params.cutoff_year).alias("_points"))
    fits = solve_points(grouped.filter(F.size("_points") >= 2), keys, "_points")
    projected = fits.select(
        *keys, "slope", "anchor_year", "anchor_value",
        F.explode(trends.fitted_years(F.col("slope"), F.lit(params.current_year),
                                      F.lit(params.end_year))).alias("year"))
    return projected.select(
        *keys, "year",
        trends.line_at(F.col("slope"), F.col("anchor_year"), F.col("anchor_value"),
                       F.col("year")).alias("value"),
        "slope")


def revision_impact(cells: DataFrame, params: OutlookParams) -> DataFrame:
    """How restatements moved each municipality's trend and net-zero date.

    Exact repeats are collapsed first; then each total cell's first delivered
    value and its current value are taken in one aggregation clustered on the
    municipality, so the per-series step reuses that shuffle.  Both series
    are fitted and scored the same way.
    ``restated_cells`` counts total cells whose current value differs from
    the first one delivered.
    """
    totals = (distinct_deliveries(cells)
              .filter((F.col("sector") == "Alla") & (F.col("subsector") == "Alla")
                      & (F.col("region") != "Alla") & (F.col("municipality") != "Alla"))
              .repartition(*MUNICIPALITY_KEYS))
    per_cell = totals.groupBy(*CELL_KEYS).agg(
        F.min_by("value", "loaded_at").alias("first_value"),
        F.max_by("value", "loaded_at").alias("current_value"))
    grouped = per_cell.groupBy(*MUNICIPALITY_KEYS).agg(
        lad.points_since(F.col("year"), F.col("first_value"), params.cutoff_year).alias("_first"),
        lad.points_since(F.col("year"), F.col("current_value"), params.cutoff_year).alias("_current"),
        F.map_from_entries(F.collect_list(F.struct("year", "first_value"))).alias("_first_history"),
        F.map_from_entries(F.collect_list(F.struct("year", "current_value"))).alias("_current_history"),
        F.count(F.when(~F.col("first_value").eqNullSafe(F.col("current_value")), 1))
        .cast("int").alias("restated_cells"))
    last = last_data_year(cells)
    first = solve_points(grouped, MUNICIPALITY_KEYS, "_first",
                         extra=["_current", "_first_history", "_current_history", "restated_cells"])
    first = first.select(*MUNICIPALITY_KEYS, "_current", "_current_history", "restated_cells",
                         F.col("slope").alias("first_slope"),
                         trends.net_zero_date(
                             F.col("slope"),
                             F.coalesce(F.col("_first_history")[last],
                                        F.col("anchor_value") + F.col("slope") * (last - F.col("anchor_year"))),
                             last).alias("first_net_zero_date"))
    both = solve_points(first, MUNICIPALITY_KEYS, "_current",
                        extra=["_current_history", "restated_cells", "first_slope",
                               "first_net_zero_date"])
    current_zero = trends.net_zero_date(
        F.col("slope"),
        F.coalesce(F.col("_current_history")[last],
                   F.col("anchor_value") + F.col("slope") * (last - F.col("anchor_year"))),
        last)
    return both.select(
        *MUNICIPALITY_KEYS, "first_slope", F.col("slope").alias("current_slope"),
        (F.col("slope") - F.col("first_slope")).alias("slope_change"),
        "first_net_zero_date", current_zero.alias("current_net_zero_date"), "restated_cells")
