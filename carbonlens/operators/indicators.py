"""Side indicators per territory, from sheet grids and CSV lines.

Each indicator is a narrow table keyed by a cleaned name, ready to be
left-joined onto the territory list.  All cleaning is expressions over the
sheet's data rows; joins are equi-joins on names, which adaptive execution
turns into broadcasts when the right side turns out small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions import text
from carbonlens.functions.numbers import coerce_number, dash_to_int, decimal_number, integer_number
from carbonlens.operators.facts import municipal_totals
from carbonlens.operators.wide import each_row, first_row, gather
from carbonlens.sources import sheets
from carbonlens.sources.csv_lines import read_charge_point_csv
from carbonlens.sources.cube import ALL
from carbonlens.sources.sheets import cell

# --- consumption -----------------------------------------------------------

CONSUMPTION = "consumption"
CONSUMPTION_LEVEL_CELL = 5


def coerce_number_rows(sheet_rows: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Consumption per person as numbers: ``row_no, name, raw, number``."""
    rows = sheets.data_rows(sheet_rows, CONSUMPTION)
    return rows.select("row_no", cell(0).alias("name"), cell(1).alias("raw"),
                       coerce_number(cell(1), zero_fill).alias("number"))


def cube_municipalities(cube: DataFrame) -> DataFrame:
    """Distinct municipality names of the cube (``name``)."""
    return (cube.filter((F.col("municipality") != ALL) & (F.col("region") != ALL))
            .select(F.col("municipality").alias("name")).distinct())


def cube_regions(cube: DataFrame) -> DataFrame:
    """Distinct region names of the cube (``name``)."""
    return cube.filter(F.col("region") != ALL).select(F.col("region").alias("name")).distinct()


def consumption_names(sheet_rows: DataFrame) -> DataFrame:
    """Names of the consumption rows of level municipality: ``row_no, name``."""
    return sheets.data_rows(sheet_rows, CONSUMPTION).filter(
        cell(CONSUMPTION_LEVEL_CELL) == "municipality").select("row_no", cell(0).alias("name"))


def known_territories(sheet_rows: DataFrame, cube: DataFrame) -> DataFrame:
    """Consumption rows of level municipality that name a municipality of the cube."""
    return consumption_names(sheet_rows).join(cube_municipalities(cube), "name", "left_semi").select("row_no", "name")


def consumption_per_capita(sheet_rows: DataFrame, cube: DataFrame) -> DataFrame:
    """Tonnes per inhabitant for known municipalities and regions.

    ``row_no, level, name, tonnes_per_capita``; level is ``municipality`` or
    ``county``.  Rows naming neither a cube municipality nor a cube region (for
    their level) are dropped, by semi-joins.
    """
    rows = sheets.data_rows(sheet_rows, CONSUMPTION).select(
        "row_no", cell(CONSUMPTION_LEVEL_CELL).alias("level"), cell(0).alias("name"),
        (coerce_number(cell(1)) / 1000.0).alias("tonnes_per_capita"))
    municipal = rows.filter(F.col("level") == "municipality").join(
        cube_municipalities(cube), "name", "left_semi")
    county = rows.filter(F.col("level") == "county").join(cube_regions(cube), "name", "left_semi")
    return municipal.unionByName(county).select("row_no", "level", "name", "tonnes_per_capita")


# --- cycle paths and population --------------------------------------------

CYCLE_PATHS = "cycle_paths"
POPULATION = "population"


def dash_to_int_rows(sheet_rows: DataFrame) -> DataFrame:
    """Cycle-path metres as whole numbers: ``row_no, name, private_m, municipal_m, state_m``."""
    rows = sheets.data_rows(sheet_rows, CYCLE_PATHS)
    return rows.select("row_no", cell(0).alias("name"),
                       dash_to_int(cell(1)).alias("private_m"),
                       dash_to_int(cell(2)).alias("municipal_m"),
                       dash_to_int(cell(3)).alias("state_m"))


def apply_aliases_rows(sheet_rows: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Cycle-path names with known alternative spellings replaced: ``row_no, raw, name``."""
    mapping = text.CYCLE_PATH_ALIASES if aliases is None else aliases
    rows = sheets.data_rows(sheet_rows, CYCLE_PATHS)
    return rows.select("row_no", cell(0).alias("raw"),
                       text.apply_aliases(cell(0), mapping).alias("name"))


def strip_code_prefix_rows(sheet_rows: DataFrame) -> DataFrame:
    """Population labels split into code and name: ``row_no, label, code, name, population``."""
    rows = sheets.data_rows(sheet_rows, POPULATION)
    return rows.select("row_no", cell(0).alias("label"),
                       text.code_prefix(cell(0)).alias("code"),
                       text.strip_code_prefix(cell(0)).alias("name"),
                       integer_number(cell(1)).alias("population"))


def first_by_name(df: DataFrame, name: str, order: str, values: list[str]) -> DataFrame:
    """One row per name: the values of its row with the lowest ``order``."""
    latest = F.min(F.struct(F.col(order), *[F.col(v) for v in values]))
    return (df.groupBy(name).agg(latest.alias("_first"))
            .select(name, *[F.col(f"_first.{v}").alias(v) for v in values]))


def cycle_path_metres(sheet_rows: DataFrame) -> DataFrame:
    """Metres of cycle path of all three kinds: ``row_no, name, metres``."""
    return dash_to_int_rows(sheet_rows).select(
        "row_no", text.apply_aliases(F.col("name")).alias("name"),
        (F.col("private_m") + F.col("municipal_m") + F.col("state_m")).alias("metres"))


def bike_metres_per_capita(sheet_rows: DataFrame) -> DataFrame:
    """Metres of cycle path per inhabitant: ``row_no, name, metres, population, metres_per_capita``."""
    metres = cycle_path_metres(sheet_rows)
    population = first_by_name(strip_code_prefix_rows(sheet_rows), "name", "row_no", ["population"])
    joined = metres.join(population, "name", "left")
    ratio = F.when(F.col("population") != 0, F.col("metres") / F.col("population"))
    return joined.select("row_no", "name", "metres", "population",
                         ratio.alias("metres_per_capita"))


# --- electric cars ---------------------------------------------------------

EV_SHARE_HISTORY = "ev_share_history"
EV_REGISTRATIONS = "ev_registrations"
EV_HISTORY_YEARS = (2015, 2024)
EV_COUNT_YEAR = 2025


def ev_share_history(sheet_rows: DataFrame, to_percent: bool = True) -> DataFrame:
    """Stored yearly shares per municipality: ``name, year, share``."""
    rows = sheet_rows.filter(F.col("source") == EV_SHARE_HISTORY)
    years = (sheets.year_cells(sheets.data_rows(rows), sheets.header_rows(rows))
             .filter(F.col("year").between(*EV_HISTORY_YEARS)))
    share = decimal_number(F.col("value"))
    if to_percent:
        share = share * 100.0
    return years.select(F.col("label").alias("name"), "year", share.alias("share"))


def ev_share_from_counts(sheet_rows: DataFrame, to_percent: bool = True) -> DataFrame:
    """The counted share of rechargeable cars: ``row_no, name, year, share``.

    ``(electric + plug-in hybrid) / total``; a non-numeric count of either kind
    counts as 0, and a missing or zero total gives null.
    """
    rows = sheets.data_rows(sheet_rows, EV_REGISTRATIONS)
    electric = F.coalesce(decimal_number(cell(1)), F.lit(0.0))
    hybrid = F.coalesce(decimal_number(cell(2)), F.lit(0.0))
    total = decimal_number(cell(3))
    share = F.when(total != 0, (electric + hybrid) / total)
    if to_percent:
        share = share * 100.0
    return rows.select("row_no", text.strip_ws(cell(0)).alias("name"),
                       F.lit(EV_COUNT_YEAR).alias("year"), share.alias("share"))


def _ols(points: DataFrame, key: str, expected: int | None = None) -> DataFrame:
    """Least-squares slope of share on year per key; null if any share is null."""
    complete = F.count("share") == F.count(F.lit(1))
    if expected is not None:
        complete = complete & (F.count(F.lit(1)) == expected)
    enough = F.count(F.lit(1)) >= 2
    slope = F.regr_slope(F.col("share"), F.col("year").cast("double"))
    return points.groupBy(key).agg(F.when(complete & enough, slope).alias("slope"))


def ols_slope(sheet_rows: DataFrame) -> DataFrame:
    """Least-squares slope of each municipality's stored share on year: ``name, slope``."""
    return _ols(ev_share_history(sheet_rows), "name")


def ev_change_rate(sheet_rows: DataFrame, to_percent: bool = True) -> DataFrame:
    """Slope of the share over the stored years plus the counted year: ``name, change_rate``.

    The counted share is matched on the trimmed name (lowest row if several);
    without it, or with any missing share, the rate is null.

    A least-squares slope needs only sums over its points.  So stored years are
    summed while they are grouped by name, and the counted year, which arrives in
    the same grouping, is added to the sums.
    """
    stored = ev_share_history(sheet_rows, to_percent).withColumn("row_no", F.lit(None).cast("bigint"))
    counted = ev_share_from_counts(sheet_rows, to_percent).filter(F.col("name").isNotNull())
    is_stored = F.col("row_no").isNull()
    # Years are counted from the last one, which keeps the sums small.
    x = F.when(is_stored, (F.col("year") - EV_COUNT_YEAR).cast("double"))
    y = F.when(is_stored, F.col("share"))
    sums = stored.unionByName(counted.select(*stored.columns)).groupBy("name").agg(
        F.count(x).alias("n"), F.count(y).alias("filled"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * y).alias("xy"), F.sum(x * x).alias("xx"),
        F.min(F.when(~is_stored, F.struct("row_no", "share"))).alias("counted")).filter(F.col("n") > 0)
    n = F.col("n") + 1  # the counted year has x = 0 and adds its share to y alone
    total = F.col("y") + F.col("counted.share")
    slope = (n * F.col("xy") - F.col("x") * total) / (n * F.col("xx") - F.col("x") * F.col("x"))
    complete = (F.col("filled") == F.col("n")) & (n == EV_HISTORY_YEARS[1] - EV_HISTORY_YEARS[0] + 2)
    return sums.select("name", F.when(complete, slope).alias("change_rate"))


def ev_per_charge_point(csv_lines: DataFrame) -> DataFrame:
    """Rechargeable vehicles per public charge point: ``level, line_no, name, ev_per_point``."""
    rows = read_charge_point_csv(csv_lines)
    name = F.when(F.col("level") == "region", text.region_display_name(F.col("name"))).otherwise(
        text.title_case_name(F.col("name")))
    ratio = F.when(F.col("points") != 0, F.col("vehicles") / F.col("points"))
    return rows.select("level", "line_no", name.alias("name"), ratio.alias("ev_per_point"))


def title_case_rows(csv_lines: DataFrame) -> DataFrame:
    rows = read_charge_point_csv(csv_lines).filter(F.col("level") == "municipality")
    return rows.select("line_no", F.col("name").alias("raw"),
                       text.title_case_name(F.col("name")).alias("name"))


def region_display_rows(csv_lines: DataFrame) -> DataFrame:
    rows = read_charge_point_csv(csv_lines).filter(F.col("level") == "region")
    return rows.select("line_no", F.col("name").alias("raw"),
                       text.region_display_name(F.col("name")).alias("name"))


# --- procurement -----------------------------------------------------------

PROCUREMENT_LINKS = "procurement_links"
PROCUREMENT_SURVEY = "procurement_survey"


def blank_to_null_rows(sheet_rows: DataFrame) -> DataFrame:
    """Procurement evidence links, empty ones as null: ``row_no, name, link``."""
    rows = sheets.data_rows(sheet_rows, PROCUREMENT_LINKS)
    return rows.select("row_no", cell(0).alias("name"), text.blank_to_null(cell(1)).alias("link"))


def procurement_score(sheet_rows: DataFrame) -> DataFrame:
    """0-2 per link row: 2 with an evidence link, else 1 with a positive survey answer.

    The survey is reduced to one flag per canonical name before the join, so a
    name answered many times cannot multiply link rows.
    """
    links = blank_to_null_rows(sheet_rows)
    survey = sheets.data_rows(sheet_rows, PROCUREMENT_SURVEY).select(
        text.canonical_name(cell(0)).alias("name"), decimal_number(cell(1)).alias("outcome"))
    positive = survey.groupBy("name").agg(
        F.max(F.coalesce(F.col("outcome") > 0, F.lit(False))).alias("_positive"))
    joined = links.join(positive, "name", "left")
    score = (F.when(F.col("link").isNotNull(), 2)
             .when(F.coalesce(F.col("_positive"), F.lit(False)), 1).otherwise(0))
    return joined.select("row_no", "name", "link", score.cast("int").alias("score"))


# --- names on the plan, survey and political sheets ------------------------

CLIMATE_PLANS = "climate_plans"
POLITICAL_RULE = "political_rule"
# Political-rule sheet: region, name, chairing party, then party columns in
# the order SD, M, KD, L, C, MP, S, V, and finally "other parties".
POLITICAL_NAME_CELL = 1
POLITICAL_KSO_CELL = 2
POLITICAL_PARTY_CELLS = tuple(range(3, 12))
POLITICAL_OTHER_CELL = 11


def canonical_name_rows(sheet_rows: DataFrame) -> DataFrame:
    """Canonical first-cell names of the plan and survey sheets: ``source, row_no, raw, name``."""
    rows = sheets.data_rows(sheet_rows.filter(
        F.col("source").isin(CLIMATE_PLANS, PROCUREMENT_SURVEY)))
    return rows.select("source", "row_no", cell(0).alias("raw"),
                       text.canonical_name(cell(0)).alias("name"))


def canonical_name_genitive_rows(sheet_rows: DataFrame) -> DataFrame:
    """Canonical names of the political-rule sheet: ``row_no, raw, name``."""
    rows = sheets.data_rows(sheet_rows, POLITICAL_RULE)
    raw = cell(POLITICAL_NAME_CELL)
    return rows.select("row_no", raw.alias("raw"), text.canonical_name_genitive(raw).alias("name"))


def split_list_rows(sheet_rows: DataFrame) -> DataFrame:
    """The "other parties" cell as a clean list: ``row_no, raw, parties``."""
    rows = sheets.data_rows(sheet_rows, POLITICAL_RULE)
    raw = cell(POLITICAL_OTHER_CELL)
    return rows.select("row_no", raw.alias("raw"), text.split_list(raw).alias("parties"))


def governing_coalition(sheet_rows: DataFrame) -> DataFrame:
    """Governing parties in the fixed party order and the chairing party: ``row_no, name, rule, kso``."""
    rows = sheets.data_rows(sheet_rows, POLITICAL_RULE)
    joined = F.concat_ws(",", *[cell(i) for i in POLITICAL_PARTY_CELLS])
    return rows.select(
        "row_no",
        text.canonical_name_genitive(cell(POLITICAL_NAME_CELL)).alias("name"),
        text.split_list(joined).alias("rule"),
        F.coalesce(cell(POLITICAL_KSO_CELL), F.lit("")).alias("kso"))


# Climate-plan sheet: name, plan link, adoption year, comment, status, board, review.
PLAN_CELLS = {"link": 1, "adopted": 2, "comment": 3, "cred": 6}


def plan_rows(sheet_rows: DataFrame) -> DataFrame:
    """Climate-plan rows keyed by canonical name: ``row_no, name, link, adopted, comment, cred``."""
    rows = sheets.data_rows(sheet_rows, CLIMATE_PLANS)
    return rows.select("row_no", text.canonical_name(cell(0)).alias("name"),
                       *[cell(i).alias(k) for k, i in PLAN_CELLS.items()])


def climate_plans(sheet_rows: DataFrame, cube: DataFrame) -> DataFrame:
    """Every municipality with each of its plan rows, or one row of nulls."""
    municipalities = municipal_totals(cube).select("region", "municipality").distinct()
    plans = plan_rows(sheet_rows).withColumnRenamed("name", "municipality")
    joined = municipalities.join(plans, "municipality", "left")
    return joined.select("region", "municipality", "link", "adopted", "comment", "cred")


# --- national categories ---------------------------------------------------

# National variables and their category names.
NATIONAL_CATEGORIES: dict[str, str] = {
    "Terr_CO2e_foss": "fossil",
    "Terr_CO2e_bio": "biogenic",
    "Kons_utlandet": "consumption",
    "Export av oljeprodukter": "export_of_oil_products",
}
ECOMMERCE_CATEGORY = "e_commerce"
TOTAL_CATEGORY = "total"


def category_values(sheet_rows: DataFrame) -> DataFrame:
    """The five national categories by year: ``country, category, year, value``."""
    series = sheets.load_national_series(sheet_rows)
    pairs = [x for k, v in NATIONAL_CATEGORIES.items() for x in (F.lit(k), F.lit(v))]
    category = F.when(F.col("source") == sheets.ECOMMERCE_SOURCE, F.lit(ECOMMERCE_CATEGORY)) \
        .otherwise(F.create_map(*pairs)[F.col("variable")])
    return (series.select(F.lit(sheets.ECOMMERCE_COUNTRY).alias("country"),
                          category.alias("category"), "year", "value")
            .filter(F.col("category").isNotNull()))


def yearly_totals(sheet_rows: DataFrame) -> DataFrame:
    """Sum per year of whichever categories have a value: ``year, total, n_categories``."""
    return (category_values(sheet_rows).groupBy("year")
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
                 F.count("value").cast("int").alias("n_categories")))


def national_categories(sheet_rows: DataFrame) -> DataFrame:
    """The five categories and a ``total`` category per year."""
    values = category_values(sheet_rows)
    totals = yearly_totals(sheet_rows).select(
        F.lit(sheets.ECOMMERCE_COUNTRY).alias("country"), F.lit(TOTAL_CATEGORY).alias("category"),
        "year", F.col("total").alias("value"))
    return values.unionByName(totals)


# --- the wide indicator row ------------------------------------------------


def indicator_sides(sheet_rows: DataFrame, csv_lines: DataFrame, percent: bool = True) -> dict[str, DataFrame]:
    """The narrow tables behind the indicators, each keyed by ``municipality``.

    Population and survey stay tables of their own here: the same grouping that
    brings a municipality's indicators together also brings what they divide by
    or are scored with.  ``percent`` says whether car shares are percentages or
    fractions.
    """
    sheet = sheets.data_rows
    tables = {
        "cars": ev_change_rate(sheet_rows, percent),
        "charging": ev_per_charge_point(csv_lines).filter(F.col("level") == "municipality").select("line_no", "name", "ev_per_point"),
        "paths": cycle_path_metres(sheet_rows),
        "people": strip_code_prefix_rows(sheet_rows).select("row_no", "name", "population"),
        "consumption": sheet(sheet_rows, CONSUMPTION).filter(cell(CONSUMPTION_LEVEL_CELL) == "municipality").select(
            "row_no", cell(0).alias("name"), (coerce_number(cell(1)) / 1000.0).alias("tonnes")),
        "procurement": blank_to_null_rows(sheet_rows),
        "survey": sheet(sheet_rows, PROCUREMENT_SURVEY).select(
            text.canonical_name(cell(0)).alias("name"), decimal_number(cell(1)).alias("outcome")),
        "ruling": governing_coalition(sheet_rows),
        "plans": plan_rows(sheet_rows),
    }
    return {name: table.withColumnRenamed("name", "municipality") for name, table in tables.items()}


def metres_per_capita(paths: Column) -> Column:
    """Metres of a row of ``paths`` per inhabitant, by the first row of ``people``."""
    people = first_row("people")["population"]
    return F.when(people != 0, paths["metres"] / people)


def procurement_points(row: Column) -> Column:
    """The score of a row of ``procurement``, given the answers in ``survey``; null without a row."""
    positive = F.exists("survey", lambda answer: F.coalesce(answer["outcome"] > 0, F.lit(False)))
    return F.when(row.isNotNull(), F.when(row["link"].isNotNull(), 2).when(positive, 1).otherwise(0)).cast("int")


def enrich_territories(sheet_rows: DataFrame, csv_lines: DataFrame, cube: DataFrame) -> DataFrame:
    """One wide indicator row per municipality, left-joining every indicator by name.

    All tables meet in one grouping by name.  Duplicate names on a side multiply
    rows; null names never match.
    """
    sides = {"places": municipal_totals(cube).select("municipality", "region")} | indicator_sides(sheet_rows, csv_lines)
    wide = gather(sides, "municipality").withColumn("places", F.array_distinct("places")).filter(F.size("places") > 0)
    rows = each_row(wide, "places", "cars", "charging", "paths", "consumption", "procurement", "ruling", "plans")
    return rows.select(
        "places.region", "municipality", "cars.change_rate", "charging.ev_per_point",
        metres_per_capita(F.col("paths")).alias("metres_per_capita"), F.col("consumption.tonnes").alias("tonnes_per_capita"),
        procurement_points(F.col("procurement")).alias("score"), "procurement.link", "ruling.rule", "ruling.kso",
        F.col("plans.link").alias("plan_link"), F.col("plans.adopted").alias("plan_year"))
