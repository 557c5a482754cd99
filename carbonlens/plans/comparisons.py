"""Outlooks side by side: for several runs, against the past, and between municipalities."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.numbers import round_half_even
from carbonlens.operators import budget, indicators, lad, trends
from carbonlens.operators.facts import municipal_totals
from carbonlens.operators.indicators import first_by_name
from carbonlens.operators.ranking import with_ranks
from carbonlens.operators.trends import OutlookParams
from carbonlens.operators.wide import each_row, first_row, gather
from carbonlens.plans.outlook import MUNICIPALITY_KEYS, fit_series, municipal_outlook_full, score_fits, solve_points
from carbonlens.sources.cube import ALL, CELL_KEYS, current_cube, last_data_year, valid_cells


@dataclass(frozen=True)
class Run:
    """One outlook to compute: its years and rate, and how its figures are shown."""

    name: str
    params: OutlookParams
    decimals: int = 3
    percent: bool = True


def outlook_runs(cells: DataFrame, sheet_rows: DataFrame, runs: list[Run]) -> DataFrame:
    """The municipal and regional outlooks of every run; regions have municipality ``Alla``.

    ``car_change`` is the municipality's change in the share of rechargeable
    cars, from percentages or fractions as the run asks.  The verdict compares
    unrounded totals; then every figure is rounded to the run's decimals.

    A region's own totals form one more series of that region, so one grouping
    serves both levels.  The runs differ only above that shuffle, which Spark
    computes once and reuses.
    """
    cube = current_cube(cells, MUNICIPALITY_KEYS)
    series = (cube.filter((F.col("sector") == ALL) & (F.col("subsector") == ALL) & (F.col("region") != ALL))
              .groupBy(*MUNICIPALITY_KEYS)
              .agg(lad.points_since(F.col("year"), F.col("value")).alias("_all"),
                   F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("history")))
    last_year = last_data_year(cells)
    measures = ["slope", "trend_total", "change_percent", "carbon_budget"]

    def outlook(run: Run) -> DataFrame:
        window = series.select(*MUNICIPALITY_KEYS, "history", F.filter(
            "_all", lambda p: p["year"] >= run.params.cutoff_year).alias("_points"))
        scored = score_fits(solve_points(window, MUNICIPALITY_KEYS, "_points", extra=["history"]),
                            MUNICIPALITY_KEYS, run.params, last_year, with_net_zero=False)
        cars = (indicators.ev_change_rate(sheet_rows, run.percent).filter(F.col("name") != ALL)
                .select(F.col("name").alias("municipality"), F.col("change_rate").alias("car_change")))

        def shown(column: str) -> Column:
            return round_half_even(F.col(column), run.decimals).alias(column)

        return scored.join(cars, "municipality", "left").select(
            F.lit(run.name).alias("run"), *MUNICIPALITY_KEYS, *[shown(m) for m in measures],
            "meets_paris", shown("car_change"))

    return reduce(DataFrame.unionByName, [outlook(run) for run in runs])


def _utc_year(time: Column) -> Column:
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")))


def trend_backtest(cells: DataFrame, cutoff_year: int = 2015) -> DataFrame:
    """What the trend method would have predicted in earlier release years, against today's totals.

    A release year is a year (UTC) in which cells were loaded; its trend is
    fitted on what had been loaded by its end.  Returns ``release_year, region,
    municipality, year, horizon, predicted, actual, error_percent`` for every
    year after the fit's last observation that has a total today.

    Each cell keeps one value per year it was loaded in, valid until the next
    such year.  Those rows are repeated for the releases they were valid in, so
    the work grows with cells times releases, and all steps share one shuffle
    on the municipality.
    """
    releases = cells.select(F.sort_array(F.collect_set(_utc_year(F.col("loaded_at"))))).scalar()
    loaded = (municipal_totals_loaded(cells)
              .groupBy(*MUNICIPALITY_KEYS, "year")
              .agg(F.sort_array(F.collect_list(F.struct("release", "value"))).alias("_versions"))
              .withColumn("_releases", releases))
    as_of = loaded.select(*MUNICIPALITY_KEYS, "year", "_versions", F.explode(F.filter(
        "_releases", lambda r: r >= F.col("_versions")[0]["release"])).alias("release_year"))
    valid = as_of.select(*MUNICIPALITY_KEYS, "release_year", "year", F.element_at(F.filter(
        "_versions", lambda v: v["release"] <= F.col("release_year")), -1)["value"].alias("value"))
    keys = [*MUNICIPALITY_KEYS, "release_year"]
    grouped = valid.groupBy(*keys).agg(
        lad.points_since(F.col("year"), F.col("value"), cutoff_year).alias("_points"))
    fits = solve_points(grouped.filter(F.size("_points") >= 2), keys, "_points")
    today = loaded.select(*MUNICIPALITY_KEYS, "year",
                          F.element_at("_versions", -1)["value"].alias("actual")).filter("actual is not null")
    predicted = trends.line_at(F.col("slope"), F.col("anchor_year"), F.col("anchor_value"), F.col("year"))
    compared = (fits.join(today, MUNICIPALITY_KEYS).filter(F.col("year") > F.col("anchor_year"))
                .select(*keys, "year", (F.col("year") - F.col("anchor_year")).cast("int").alias("horizon"),
                        predicted.alias("predicted"), "actual"))
    error = F.when(F.col("actual") != 0, 100 * (F.col("predicted") - F.col("actual")) / F.col("actual"))
    return compared.select("release_year", *MUNICIPALITY_KEYS, "year", "horizon", "predicted", "actual",
                           error.alias("error_percent"))


def municipal_totals_loaded(cells: DataFrame) -> DataFrame:
    """Municipal totals by the year they were loaded in: the latest value of each such year.

    ``region, municipality, year, release, value``, clustered on the municipality.
    """
    by_release = (valid_cells(cells).withColumn("release", _utc_year(F.col("loaded_at")))
                  .groupBy(*CELL_KEYS, "release").agg(F.max_by("value", "loaded_at").alias("value")))
    totals = by_release.filter((F.col("sector") == ALL) & (F.col("subsector") == ALL)
                               & (F.col("region") != ALL) & (F.col("municipality") != ALL))
    return totals.select(*MUNICIPALITY_KEYS, "year", "release", "value").repartition(*MUNICIPALITY_KEYS)


def indicator_rankings(cells: DataFrame, cube: DataFrame, sheet_rows: DataFrame, csv_lines: DataFrame,
                       base_year: int = 2015) -> DataFrame:
    """Every municipality's place on each numeric indicator, in the country and in its region.

    ``indicator, region, municipality, value, position, region_position,
    compared``.  Place 1 has the greatest value and equal values share a place;
    missing values take none.  ``compared`` counts the municipalities with a value.
    """
    history = F.map_from_entries(F.collect_list(F.struct("year", "value")))
    last_year = last_data_year(cells)
    municipalities = (municipal_totals(cube).groupBy(*MUNICIPALITY_KEYS).agg(history.alias("_history"))
                      .select(*MUNICIPALITY_KEYS, trends.growth_rate(
                          F.col("_history")[F.lit(base_year)], F.col("_history")[last_year], base_year, last_year)
                          .alias("historicalEmissionChangePercent")))

    def side(rows: DataFrame, order: str, value: str, name: str) -> DataFrame:
        return first_by_name(rows, "name", order, [value]).select(
            F.col("name").alias("municipality"), F.col(value).cast("double").alias(name))

    of_municipality = F.col("level") == "municipality"
    sides = [
        indicators.ev_change_rate(sheet_rows).select(
            F.col("name").alias("municipality"), F.col("change_rate").alias("electricCarChangePercent")),
        side(indicators.bike_metres_per_capita(sheet_rows), "row_no", "metres_per_capita", "bicycleMetrePerCapita"),
        side(indicators.consumption_per_capita(sheet_rows, cube).filter(of_municipality), "row_no",
             "tonnes_per_capita", "totalConsumptionEmission"),
        side(indicators.ev_per_charge_point(csv_lines).filter(of_municipality), "line_no",
             "ev_per_point", "electricVehiclePerChargePoints"),
        side(indicators.procurement_score(sheet_rows), "row_no", "score", "procurementScore"),
    ]
    wide = reduce(lambda left, right: left.join(right, "municipality", "left"), sides, municipalities)
    names = [c for c in wide.columns if c not in MUNICIPALITY_KEYS]
    values = wide.unpivot(MUNICIPALITY_KEYS, names, "indicator", "value").filter("value is not null")
    ranked = with_ranks(values, {"position": ["indicator"], "region_position": ["indicator", "region"]}, "value")
    compared = ranked.groupBy("indicator").agg(F.count(F.lit(1)).alias("compared"))
    return ranked.join(F.broadcast(compared), "indicator").select(
        "indicator", *MUNICIPALITY_KEYS, "value", "position", "region_position", "compared")


def cost_of_delay(cells: DataFrame, params: OutlookParams) -> DataFrame:
    """The yearly cut each territory needs to keep its carbon budget, by the year it starts.

    ``region, municipality, start_year, emitted, remaining, needed_percent``;
    regions have municipality ``Alla``.  Until it starts, a territory follows its
    trend.  ``remaining`` is negative once that has overspent the budget, and
    ``needed_percent`` null when no cut is enough.

    A region's own totals are one more series of that region, so one grouping and
    one fit serve both levels.
    """
    cube = current_cube(cells, MUNICIPALITY_KEYS)
    totals = cube.filter((F.col("sector") == ALL) & (F.col("subsector") == ALL) & (F.col("region") != ALL)).select(
        *MUNICIPALITY_KEYS, "year", "value")
    scored = score_fits(fit_series(totals, MUNICIPALITY_KEYS, params.cutoff_year), MUNICIPALITY_KEYS, params,
                        last_data_year(cells), with_net_zero=False)
    line = [F.col("slope"), F.col("anchor_year"), F.col("anchor_value")]
    first, last = F.lit(params.current_year), F.lit(params.end_year)
    starts = scored.select(*MUNICIPALITY_KEYS, *line, "carbon_budget",
                           F.explode(trends.fitted_years(line[0], first, last)).alias("start_year"))
    emitted = F.aggregate(trends.year_range(first, F.col("start_year") - 1), F.lit(0.0),
                          lambda total, year: total + trends.line_at(*line, year))
    staged = starts.select(*MUNICIPALITY_KEYS, "start_year", trends.line_at(*line, F.col("start_year")).alias("level"),
                           emitted.alias("emitted"), (F.col("carbon_budget") - emitted).alias("remaining"))
    cut = budget.needed_cut(F.col("level"), F.col("remaining"), last - F.col("start_year") + 1)
    return staged.select(*MUNICIPALITY_KEYS, "start_year", "emitted", "remaining", (100 * cut).alias("needed_percent"))


#: What the climate-plan sheet says where a municipality has no plan.
NO_PLAN = "Saknas"


def policy_comparison(cells: DataFrame, sheet_rows: DataFrame, csv_lines: DataFrame, params: OutlookParams) -> DataFrame:
    """How emissions develop in municipalities grouped by who governs them and what they do.

    ``grouping, group, municipalities, emissions, median_change_percent,
    meets_paris_percent`` for four groupings: each governing party, the chairing
    party, the procurement score, and whether there is a climate plan.  A
    municipality governed by several parties counts in the group of each; one
    without an entry is in the group ``none``.  Emissions are those of the last
    data year.
    """
    last_year = last_data_year(cells)
    outlook = municipal_outlook_full(current_cube(cells, MUNICIPALITY_KEYS), params, last_year).select(
        *MUNICIPALITY_KEYS, "change_percent", "meets_paris", F.col("history")[last_year].alias("emissions"))
    sides = {name: side for name, side in indicators.indicator_sides(sheet_rows, csv_lines).items()
             if name in ("ruling", "procurement", "survey", "plans")}
    rows = each_row(gather({"outlook": outlook} | sides, "municipality").filter(F.size("outlook") > 0), "outlook")

    ruling, none = first_row("ruling"), F.lit("none")
    parties = F.array_distinct(F.coalesce(ruling["rule"], F.array().cast("array<string>")))
    link = lambda plan: F.trim(F.coalesce(plan["link"], F.lit("")))
    planned = F.exists("plans", lambda plan: ~link(plan).isin("", NO_PLAN))

    def group(grouping: str, value: Column) -> Column:
        return F.struct(F.lit(grouping).alias("grouping"), value.alias("group"))

    groups = F.concat(
        F.transform(F.when(F.size(parties) > 0, parties).otherwise(F.array(none)), lambda party: group("governing_party", party)),
        F.array(group("chair_party", F.coalesce(F.nullif(ruling["kso"], F.lit("")), none)),
                group("procurement_score", F.coalesce(indicators.procurement_points(first_row("procurement")).cast("string"), none)),
                group("climate_plan", F.when(planned, "yes").otherwise("no"))))
    grouped = rows.select("outlook.*", F.explode(groups).alias("of")).groupBy("of.grouping", "of.group")
    return grouped.agg(F.count("*").alias("municipalities"), F.sum("emissions").alias("emissions"),
                       F.median("change_percent").alias("median_change_percent"),
                       (100 * F.avg(F.col("meets_paris").cast("double"))).alias("meets_paris_percent"))
