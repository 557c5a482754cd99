"""Published documents: nested profiles and sector breakdowns per territory.

Documents are built as one row per territory with ``map`` and ``array``
columns.  Year-keyed series come from the per-series row of the outlook
(no explode and re-collect), and every side indicator is reduced to one row
per name (its first sheet row) before it is left-joined, so each territory
yields exactly one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.functions.numbers import round_half_even
from carbonlens.functions.text import region_display_name, strip_suffix
from carbonlens.operators import budget, emblems, indicators, territories, trends
from carbonlens.operators.facts import COUNTRY, LEVEL_MUNICIPALITY, LEVEL_NATIONAL, LEVEL_REGION, sector_rows
from carbonlens.operators.indicators import first_by_name
from carbonlens.operators.trends import OutlookParams
from carbonlens.operators.wide import each_row, first_row, gather
from carbonlens.plans.outlook import municipal_outlook_full, regional_outlook_full

MUNICIPALITY_DECIMALS = 3
DEFAULT_DECIMALS = 2

MUNICIPALITY_PROFILE_SCHEMA = (
    "name string, logoUrl string, region string, emissions map<string,double>, "
    "totalTrend double, totalCarbonLaw double, approximatedHistoricalEmission map<string,double>, "
    "trend map<string,double>, emissionsSlope double, historicalEmissionChangePercent double, "
    "hitNetZero date, electricCarChangePercent double, climatePlanLink string, "
    "climatePlanYear string, climatePlanComment string, bicycleMetrePerCapita double, "
    "totalConsumptionEmission double, electricVehiclePerChargePoints double, "
    "procurementScore int, procurementLink string, politicalRule array<string>, "
    "politicalKSO string")
REGION_PROFILE_SCHEMA = (
    "region string, logoUrl string, emissions map<string,double>, totalTrend double, "
    "totalCarbonLaw double, approximatedHistoricalEmission map<string,double>, "
    "trend map<string,double>, emissionsSlope double, historicalEmissionChangePercent double, "
    "meetsParis boolean, municipalities array<string>, electricVehiclePerChargePoints double, "
    "totalConsumptionEmission double")
NATIONAL_PROFILE_SCHEMA = (
    "country string, logoUrl string, territorialFossilEmissions map<string,double>, "
    "biogenicEmissions map<string,double>, consumptionAbroadEmissions map<string,double>, "
    "exportOfOilProductsEmissions map<string,double>, eCommerceEmissions map<string,double>")
SECTOR_DOCUMENT_SCHEMA = "level string, name string, sectors map<string,map<string,double>>"

# Field names of the national document and the categories they show.
NATIONAL_SERIES_FIELDS: dict[str, str] = {
    "territorialFossilEmissions": "fossil",
    "biogenicEmissions": "biogenic",
    "consumptionAbroadEmissions": "consumption",
    "exportOfOilProductsEmissions": "export_of_oil_products",
    "eCommerceEmissions": "e_commerce",
}


def _year_map(years: Column, value_at, decimals: int) -> Column:
    """``map<string,double>`` from an array of years and a function of the year."""
    entries = F.transform(years, lambda y: F.struct(
        y.cast("string").alias("key"), round_half_even(value_at(y), decimals).alias("value")))
    return F.map_from_entries(entries)


def series_maps(params: OutlookParams, years: Column, decimals: int) -> list[Column]:
    """The three year-keyed series of a profile, from a scored outlook row."""
    slope, a_year, a_value = F.col("slope"), F.col("anchor_year"), F.col("anchor_value")
    history = F.col("history")

    def line(y: Column) -> Column:
        return trends.line_at(slope, a_year, a_value, y)

    empty = F.array().cast("array<int>")
    approx_years = F.when(slope.isNotNull(), trends.year_range(a_year, F.lit(params.current_year)))
    trend_years = F.when(slope.isNotNull(),
                         trends.year_range(F.lit(params.current_year), F.lit(params.end_year)))
    return [
        _year_map(years, lambda y: history[y], decimals).alias("emissions"),
        _year_map(F.coalesce(approx_years, empty), line, decimals).alias("approximatedHistoricalEmission"),
        _year_map(F.coalesce(trend_years, empty), line, decimals).alias("trend"),
    ]


def _years_of(cube: DataFrame) -> Column:
    return cube.select(F.sort_array(F.collect_set("year"))).scalar()


def municipality_profiles(cube: DataFrame, sheet_rows: DataFrame, csv_lines: DataFrame,
                          params: OutlookParams, last_year: Column,
                          decimals: int = MUNICIPALITY_DECIMALS, percent: bool = True,
                          all_cells: DataFrame | None = None) -> DataFrame:
    """One profile per municipality that has a consumption row of level municipality.

    ``percent`` says whether the change in electric cars is computed from
    percentages or fractions.  ``all_cells`` gives the years if ``cube`` holds
    subtotals only.
    """
    years = _years_of(cube if all_cells is None else all_cells)
    sides = {
        "outlook": municipal_outlook_full(cube, params, last_year),
        "emblem": territories.emblem_table(csv_lines, "municipality").withColumnRenamed("name", "municipality"),
    } | indicators.indicator_sides(sheet_rows, csv_lines, percent)
    rows = each_row(gather(sides, "municipality").filter((F.size("outlook") > 0) & (F.size("consumption") > 0)), "outlook")
    first = {side: first_row(side) for side in ("cars", "charging", "paths", "consumption", "procurement", "ruling", "plans")}
    fallback = territories.emblem_table(csv_lines, "municipality").select(F.col("name").alias("_short"), F.col("url").alias("_short_url"))
    doc = rows.select(
        F.col("municipality").alias("name"), "outlook.*", first["cars"]["change_rate"].alias("change_rate"),
        first["charging"]["ev_per_point"].alias("ev_per_point"),
        indicators.metres_per_capita(first["paths"]).alias("metres_per_capita"),
        first["consumption"]["tonnes"].alias("tonnes_per_capita"),
        indicators.procurement_points(first["procurement"]).alias("score"), first["procurement"]["link"].alias("link"),
        first["ruling"]["rule"].alias("rule"), first["ruling"]["kso"].alias("kso"),
        first["plans"]["link"].alias("plan_link"), first["plans"]["adopted"].alias("adopted"),
        first["plans"]["comment"].alias("comment"), "emblem", strip_suffix(F.col("municipality")).alias("_short"),
    ).join(fallback, "_short", "left").withColumn(
        "url", F.when(F.size("emblem") > 0, F.col("emblem")[0]["url"]).otherwise(F.col("_short_url")))
    doc = doc.withColumn("_years", years)
    years = F.col("_years")

    def r(c: str) -> Column:
        return round_half_even(F.col(c), decimals)

    return doc.select(
        "name", F.col("url").alias("logoUrl"), "region",
        *series_maps(params, years, decimals)[:1],
        r("trend_total").alias("totalTrend"), r("carbon_budget").alias("totalCarbonLaw"),
        *series_maps(params, years, decimals)[1:],
        r("slope").alias("emissionsSlope"),
        r("change_percent").alias("historicalEmissionChangePercent"),
        F.col("net_zero_date").alias("hitNetZero"),
        r("change_rate").alias("electricCarChangePercent"),
        F.col("plan_link").alias("climatePlanLink"), F.col("adopted").alias("climatePlanYear"),
        F.col("comment").alias("climatePlanComment"),
        r("metres_per_capita").alias("bicycleMetrePerCapita"),
        r("tonnes_per_capita").alias("totalConsumptionEmission"),
        r("ev_per_point").alias("electricVehiclePerChargePoints"),
        F.col("score").alias("procurementScore"), F.col("link").alias("procurementLink"),
        F.col("rule").alias("politicalRule"), F.col("kso").alias("politicalKSO"))


def region_profiles(cube: DataFrame, sheet_rows: DataFrame, csv_lines: DataFrame,
                    params: OutlookParams, last_year: Column,
                    decimals: int = DEFAULT_DECIMALS, all_cells: DataFrame | None = None) -> DataFrame:
    """One profile per region, with the strict Paris verdict on rounded totals.

    ``all_cells`` gives the years and the names of territories if ``cube`` holds
    subtotals only.
    """
    all_cells = cube if all_cells is None else all_cells
    outlook = regional_outlook_full(cube, params, last_year, all_cells)
    years = _years_of(all_cells)
    ev = first_by_name(indicators.ev_per_charge_point(csv_lines).filter(F.col("level") == "region"),
                       "name", "line_no", ["ev_per_point"]).withColumnRenamed("name", "_display")
    consumption = first_by_name(
        indicators.consumption_per_capita(sheet_rows, all_cells).filter(F.col("level") == "county"),
        "name", "row_no", ["tonnes_per_capita"]).withColumnRenamed("name", "region")
    logos = territories.lookup_exact(outlook.select("region"), csv_lines)
    doc = (outlook.withColumn("_display", region_display_name(F.col("region")))
           .join(ev, "_display", "left").join(consumption, "region", "left")
           .join(logos, "region", "left"))
    doc = doc.withColumn("_years", years)
    years = F.col("_years")

    def r(c: str) -> Column:
        return round_half_even(F.col(c), decimals)

    maps = series_maps(params, years, decimals)
    return doc.select(
        F.col("_display").alias("region"), F.col("url").alias("logoUrl"), maps[0],
        r("trend_total").alias("totalTrend"), r("carbon_budget").alias("totalCarbonLaw"),
        maps[1], maps[2],
        r("slope").alias("emissionsSlope"),
        r("change_percent").alias("historicalEmissionChangePercent"),
        budget.meets_paris_strict(F.col("trend_total"), F.col("carbon_budget"), decimals)
        .alias("meetsParis"),
        "municipalities",
        r("ev_per_point").alias("electricVehiclePerChargePoints"),
        r("tonnes_per_capita").alias("totalConsumptionEmission"))


def national_profile(sheet_rows: DataFrame, responses: DataFrame, claims: DataFrame,
                     redirects: DataFrame, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """The national profile: five category series and the country emblem."""
    values = indicators.category_values(sheet_rows)
    aggs = []
    for field, category in NATIONAL_SERIES_FIELDS.items():
        entries = F.collect_list(F.when(F.col("category") == category, F.struct(
            F.col("year").cast("string").alias("key"),
            round_half_even(F.col("value"), decimals).alias("value"))))
        aggs.append(F.map_from_entries(F.array_sort(entries)).alias(field))
    profile = values.groupBy("country").agg(*aggs)
    logo = (emblems.resolve_emblem(responses.filter(F.col("name") == COUNTRY), claims, redirects)
            .select(F.col("name").alias("country"), F.col("url").alias("logoUrl")))
    return profile.join(logo, "country", "left").select(
        "country", "logoUrl", *NATIONAL_SERIES_FIELDS)


def sector_documents(cube: DataFrame, level: str, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Year -> sector -> value per territory of one level, on the level's full grid.

    The level's years and sectors are scalar subqueries (bounded by years and
    sectors).  Each territory's cells are gathered once; per year, a map of
    every sector with null values is merged with that year's cells by
    ``map_zip_with`` (hash-matched string keys, the sectors' order kept), so
    missing cells are null entries.
    """
    rows = sector_rows(cube, level)
    years = rows.select(F.sort_array(F.collect_set("year"))).scalar()
    sectors = rows.select(F.sort_array(F.collect_set("sector"))).scalar()
    cells = (rows.groupBy("name").agg(F.collect_list(F.struct("year", "sector", "value")).alias("_cells"))
             .withColumn("_years", years).withColumn("_sectors", sectors))
    years, sectors = F.col("_years"), F.col("_sectors")
    blank = F.map_from_arrays(sectors, F.array_repeat(F.lit(None).cast("double"), F.size(sectors)))

    def sectors_of(year: Column) -> Column:
        own = F.map_from_entries(F.transform(
            F.filter(F.col("_cells"), lambda c: c["year"] == year),
            lambda c: F.struct(c["sector"], round_half_even(c["value"], decimals))))
        return F.map_zip_with(blank, own, lambda k, empty, value: value)

    nested = F.map_from_entries(F.transform(years, lambda y: F.struct(
        y.cast("string").alias("key"), sectors_of(y).alias("value"))))
    return cells.select(F.lit(level).alias("level"), "name", nested.alias("sectors"))


SECTOR_LEVELS = (LEVEL_MUNICIPALITY, LEVEL_REGION, LEVEL_NATIONAL)


def published_values(documents: DataFrame, name: str) -> DataFrame:
    """``(name, path, value)`` of every double in nested documents, nulls included.

    ``path`` joins the field and its map keys by ``/``, as in ``trend/2030``.
    """
    def entries(path: Column, value: Column, kind: T.DataType) -> Column | None:
        if isinstance(kind, T.DoubleType):
            return F.array(F.struct(path.alias("path"), value.alias("value")))
        if not isinstance(kind, T.MapType):
            return None
        return F.flatten(F.transform(F.map_entries(value), lambda e: entries(
            F.concat_ws("/", path, e["key"]), e["value"], kind.valueType)))

    found = (entries(F.lit(f.name), F.col(f.name), f.dataType) for f in documents.schema)
    nothing = F.array().cast("array<struct<path:string,value:double>>")
    every = F.concat(*(F.coalesce(c, nothing) for c in found if c is not None))
    return documents.select(F.col(name).alias("name"), F.explode(every).alias("at")).select("name", "at.path", "at.value")


def document_changes(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """``(name, status, fields)`` of every document that differs between two published states.

    A document of one state only is ``added`` or ``removed``; of others that are
    ``changed``, ``fields`` lists the top-level fields with another value, in
    code-point order.  Two nulls are equal; a null map entry differs from none.
    """
    def comparable(value: Column, kind: T.DataType) -> Column:
        if not isinstance(kind, T.MapType):
            return value
        return F.array_sort(F.transform(F.map_entries(value), lambda e: F.struct(
            e["key"].alias("key"), comparable(e["value"], kind.valueType).alias("value"))))

    def state(documents: DataFrame, side: str) -> DataFrame:
        values = (comparable(F.col(f.name), f.dataType).alias(f.name) for f in documents.schema)
        return documents.select(F.col(name).alias("name"), F.struct(*values).alias(side))

    differs = (F.when(~F.col("old")[f].eqNullSafe(F.col("new")[f]), F.lit(f)) for f in sorted(before.columns))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return (state(before, "old").join(state(after, "new"), "name", "full")
            .select("name", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                    .otherwise("changed").alias("status"),
                    F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>")).alias("fields"))
            .filter((F.col("status") != "changed") | (F.size("fields") > 0)))
