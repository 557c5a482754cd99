"""Reference SQL (DuckDB) for the side indicators, the CSV lines and the name cleaners."""

from carbonlens.operators.facts_sql import MUNICIPAL_TOTALS_SQL
from carbonlens.sources.cube_sql import CURRENT_CUBE_SQL
from carbonlens.sources.sheets_sql import (
    DATA_ROWS_SQL,
    INGEST_SHEET_SOURCES_SQL,
    LOAD_NATIONAL_SERIES_SQL,
    data_rows,
    decimal,
    integer,
    strip_ws,
)

PROTECTED = ("Alingsås", "Bengtsfors", "Bollnäs", "Borås", "Degerfors", "Grums", "Hagfors",
             "Hofors", "Hällefors", "Höganäs", "Kramfors", "Munkfors", "Mönsterås",
             "Robertsfors", "Sotenäs", "Storfors", "Strängnäs", "Torsås", "Tranås",
             "Vännäs", "Västerås")
_PROTECTED_LIST = ", ".join(f"'{n}'" for n in PROTECTED)
_PROTECTED_FULL = ", ".join(
    f"'{n} stad'" if n in ("Borås", "Västerås") else f"'{n} kommun'" for n in PROTECTED)


def canonical(expr: str) -> str:
    t = strip_ws(expr)
    return (f"(CASE WHEN {t} = 'Falu kommun' THEN 'Falun' "
            f"WHEN {t} = 'Region Gotland (kommun)' THEN 'Gotland' "
            f"WHEN {t} IN ({_PROTECTED_FULL}) THEN regexp_replace({t}, ' (kommun|stad)$', '') "
            f"ELSE regexp_replace({t}, 's? kommun|s? stad', '', 'g') END)")


def canonical_genitive(expr: str) -> str:
    bare = f"replace(replace({expr}, ' kommun', ''), ' stad', '')"
    return (f"(CASE WHEN {expr} = 'Falu kommun' THEN 'Falun' "
            f"WHEN {expr} = 'Region Gotland (kommun)' THEN 'Gotland' "
            f"WHEN {expr} = 'Stockholms stad' THEN 'Stockholm' "
            f"WHEN suffix({bare}, 's') AND {bare} NOT IN ({_PROTECTED_LIST}) "
            f"THEN left({bare}, length({bare}) - 1) ELSE {bare} END)")


def title_case(expr: str) -> str:
    s = strip_ws(expr)
    return (f"array_to_string(list_transform(range(1, length({s}) + 1), lambda i: "
            f"CASE WHEN i = 1 OR NOT regexp_matches(substring({s}, i - 1, 1), '\\p{{L}}') "
            f"THEN upper(substring({s}, i, 1)) ELSE lower(substring({s}, i, 1)) END), '')")


def region_display(expr: str) -> str:
    return f"regexp_replace({title_case(expr)}, ' Län$', ' län')"


def split_list(expr: str) -> str:
    pieces = f"list_transform(string_split({expr}, ','), lambda x: {strip_ws('x')})"
    return f"coalesce(list_filter({pieces}, lambda x: x <> ''), CAST([] AS VARCHAR[]))"


CUBE_MUNICIPALITIES_SQL = (f"SELECT DISTINCT municipality AS name FROM ({CURRENT_CUBE_SQL}) c "
                           f"WHERE municipality <> 'Alla' AND region <> 'Alla'")
CUBE_REGIONS_SQL = f"SELECT DISTINCT region AS name FROM ({CURRENT_CUBE_SQL}) c WHERE region <> 'Alla'"

COERCE_NUMBER_SQL = f"""
SELECT row_no, cells[1] AS name, cells[2] AS raw, {decimal('cells[2]')} AS number
FROM ({data_rows('consumption')}) d
"""

DASH_TO_INT_SQL = f"""
SELECT row_no, cells[1] AS name,
       {", ".join(f"CASE WHEN cells[{i}] = '-' THEN 0 ELSE CAST(trunc({decimal(f'cells[{i}]')}) AS BIGINT) END AS {c}"
                  for i, c in [(2, 'private_m'), (3, 'municipal_m'), (4, 'state_m')])}
FROM ({data_rows('cycle_paths')}) d
"""

_ALIAS = ("CASE {x} WHEN 'Malung' THEN 'Malung-Sälen' WHEN 'Upplands-Väsby' THEN 'Upplands Väsby' "
          "ELSE {x} END")

APPLY_ALIASES_SQL = f"""
SELECT row_no, cells[1] AS raw, {_ALIAS.format(x='cells[1]')} AS name
FROM ({data_rows('cycle_paths')}) d
"""

BLANK_TO_NULL_SQL = f"""
SELECT row_no, cells[1] AS name, nullif(cells[2], '') AS link FROM ({data_rows('procurement_links')}) d
"""

SPLIT_LIST_SQL = f"""
SELECT row_no, cells[12] AS raw, {split_list('cells[12]')} AS parties
FROM ({data_rows('political_rule')}) d
"""

STRIP_CODE_PREFIX_SQL = f"""
SELECT row_no, cells[1] AS label, nullif(regexp_extract(cells[1], '^([0-9]+)', 1), '') AS code,
       regexp_replace(cells[1], '^[0-9]+ ?', '') AS name, {integer('cells[2]')} AS population
FROM ({data_rows('population')}) d
"""

CANONICAL_NAME_SQL = f"""
SELECT source, row_no, cells[1] AS raw, {canonical('cells[1]')} AS name
FROM ({DATA_ROWS_SQL}) d WHERE source IN ('climate_plans', 'procurement_survey')
"""

CANONICAL_NAME_GENITIVE_SQL = f"""
SELECT row_no, cells[2] AS raw, {canonical_genitive('cells[2]')} AS name
FROM ({data_rows('political_rule')}) d
"""

GOVERNING_COALITION_SQL = f"""
SELECT row_no, {canonical_genitive('cells[2]')} AS name,
       {split_list("concat_ws(',', " + ", ".join(f"cells[{i}]" for i in range(4, 13)) + ")")} AS rule,
       coalesce(cells[3], '') AS kso
FROM ({data_rows('political_rule')}) d
"""

PROCUREMENT_SCORE_SQL = f"""
WITH links AS (SELECT row_no, cells[1] AS name, nullif(cells[2], '') AS link
               FROM ({data_rows('procurement_links')}) d),
survey AS (SELECT {canonical('cells[1]')} AS name, {decimal('cells[2]')} AS outcome
           FROM ({data_rows('procurement_survey')}) d),
positive AS (SELECT name, bool_or(coalesce(outcome > 0, false)) AS positive
             FROM survey GROUP BY name)
SELECT l.row_no, l.name, l.link,
       CAST(CASE WHEN l.link IS NOT NULL THEN 2 WHEN coalesce(p.positive, false) THEN 1 ELSE 0 END
            AS INTEGER) AS score
FROM links l LEFT JOIN positive p ON p.name = l.name
"""

PLAN_ROWS_SQL = f"""
SELECT row_no, {canonical('cells[1]')} AS name, cells[2] AS link, cells[3] AS adopted,
       cells[4] AS comment, cells[7] AS cred
FROM ({data_rows('climate_plans')}) d
"""

CLIMATE_PLANS_SQL = f"""
SELECT m.region, m.municipality, p.link, p.adopted, p.comment, p.cred
FROM (SELECT DISTINCT region, municipality FROM ({MUNICIPAL_TOTALS_SQL}) t) m
LEFT JOIN ({PLAN_ROWS_SQL}) p ON p.name = m.municipality
"""

_CATEGORY = ("CASE WHEN source = 'ecommerce' THEN 'e_commerce' "
             "WHEN variable = 'Terr_CO2e_foss' THEN 'fossil' "
             "WHEN variable = 'Terr_CO2e_bio' THEN 'biogenic' "
             "WHEN variable = 'Kons_utlandet' THEN 'consumption' "
             "WHEN variable = 'Export av oljeprodukter' THEN 'export_of_oil_products' END")

CATEGORY_VALUES_SQL = f"""
SELECT 'Sverige' AS country, category, year, value
FROM (SELECT {_CATEGORY} AS category, year, value FROM ({LOAD_NATIONAL_SERIES_SQL}) s) c
WHERE category IS NOT NULL
"""

YEARLY_TOTALS_SQL = f"""
SELECT year, coalesce(sum(value), 0.0) AS total, CAST(count(value) AS INTEGER) AS n_categories
FROM ({CATEGORY_VALUES_SQL}) c GROUP BY year
"""

NATIONAL_CATEGORIES_SQL = f"""
SELECT * FROM ({CATEGORY_VALUES_SQL}) c
UNION ALL
SELECT 'Sverige' AS country, 'total' AS category, year, total AS value FROM ({YEARLY_TOTALS_SQL}) t
"""

EV_SHARE_HISTORY_SQL = f"""
SELECT l.value AS name, CAST(n."column" AS INTEGER) AS year, {decimal('n.value')} * 100 AS share
FROM ({INGEST_SHEET_SOURCES_SQL}) n
JOIN ({INGEST_SHEET_SOURCES_SQL}) l ON l.source = n.source AND l.row_no = n.row_no AND l.position = 0
WHERE n.source = 'ev_share_history' AND regexp_full_match(n."column", '[0-9]{{4}}')
  AND CAST(n."column" AS INTEGER) BETWEEN 2015 AND 2024
"""

EV_SHARE_FROM_COUNTS_SQL = f"""
SELECT row_no, {strip_ws('cells[1]')} AS name, 2025 AS year,
       CASE WHEN {decimal('cells[4]')} <> 0
            THEN (coalesce({decimal('cells[2]')}, 0.0) + coalesce({decimal('cells[3]')}, 0.0))
                 / {decimal('cells[4]')} * 100 END AS share
FROM ({data_rows('ev_registrations')}) d
"""

OLS_SLOPE_SQL = f"""
SELECT name, CASE WHEN count(share) = count(*) AND count(*) >= 2
                  THEN regr_slope(share, year) END AS slope
FROM ({EV_SHARE_HISTORY_SQL}) h GROUP BY name
"""

EV_CHANGE_RATE_SQL = f"""
WITH history AS ({EV_SHARE_HISTORY_SQL}),
counted AS (SELECT name, arg_min_null(share, row_no) AS share, 2025 AS year
            FROM ({EV_SHARE_FROM_COUNTS_SQL}) c GROUP BY name),
names AS (SELECT DISTINCT name FROM history),
points AS (SELECT name, year, share FROM history
           UNION ALL SELECT c.name, c.year, c.share FROM counted c JOIN names USING (name))
SELECT n.name, r.change_rate
FROM names n LEFT JOIN (
    SELECT name, CASE WHEN count(share) = count(*) AND count(*) = 11
                      THEN regr_slope(share, year) END AS change_rate
    FROM points GROUP BY name) r USING (name)
"""

_CHARGE_FIELDS = "regexp_extract_all(line, '\"((?:[^\"]|\"\")*)\"', 1)"

READ_CHARGE_POINT_CSV_SQL = f"""
WITH lines AS (
    SELECT CASE file WHEN 'charge_points_municipality.csv' THEN 'municipality' ELSE 'region' END AS level,
           line_no, regexp_replace(line, '^' || chr(65279), '') AS line
    FROM csv_lines
    WHERE file IN ('charge_points_municipality.csv', 'charge_points_region.csv') AND line_no > 0),
parsed AS (
    SELECT level, line_no,
           list_transform({_CHARGE_FIELDS}, lambda f: replace(f, '\"\"', '\"')) AS fields,
           regexp_full_match(line, '\"(?:[^\"]|\"\")*\"(?:,\"(?:[^\"]|\"\")*\")*') AS quoted
    FROM lines)
SELECT level, line_no, fields[1] AS name, {integer('fields[4]')} AS vehicles,
       {integer('fields[6]')} AS points
FROM parsed WHERE quoted AND len(fields) = 12
"""

EV_PER_CHARGE_POINT_SQL = f"""
SELECT level, line_no,
       CASE WHEN level = 'region' THEN {region_display('name')} ELSE {title_case('name')} END AS name,
       CASE WHEN points <> 0 THEN vehicles / points END AS ev_per_point
FROM ({READ_CHARGE_POINT_CSV_SQL}) c
"""

TITLE_CASE_NAME_SQL = f"""
SELECT line_no, name AS raw, {title_case('name')} AS name
FROM ({READ_CHARGE_POINT_CSV_SQL}) c WHERE level = 'municipality'
"""

REGION_DISPLAY_NAME_SQL = f"""
SELECT line_no, name AS raw, {region_display('name')} AS name
FROM ({READ_CHARGE_POINT_CSV_SQL}) c WHERE level = 'region'
"""

BIKE_METRES_PER_CAPITA_SQL = f"""
WITH metres AS (
    SELECT row_no, {_ALIAS.format(x='name')} AS name, private_m + municipal_m + state_m AS metres
    FROM ({DASH_TO_INT_SQL}) d),
population AS (SELECT name, arg_min_null(population, row_no) AS population
               FROM ({STRIP_CODE_PREFIX_SQL}) p GROUP BY name)
SELECT m.row_no, m.name, m.metres, p.population,
       CASE WHEN p.population <> 0 THEN m.metres / p.population END AS metres_per_capita
FROM metres m LEFT JOIN population p USING (name)
"""

CONSUMPTION_PER_CAPITA_SQL = f"""
WITH rows AS (SELECT row_no, cells[6] AS level, cells[1] AS name,
                     {decimal('cells[2]')} / 1000 AS tonnes_per_capita
              FROM ({data_rows('consumption')}) d)
SELECT * FROM rows WHERE level = 'municipality' AND name IN ({CUBE_MUNICIPALITIES_SQL})
UNION ALL
SELECT * FROM rows WHERE level = 'county' AND name IN ({CUBE_REGIONS_SQL})
"""

KNOWN_TERRITORIES_SQL = f"""
SELECT row_no, cells[1] AS name FROM ({data_rows('consumption')}) d
WHERE cells[6] = 'municipality' AND cells[1] IN ({CUBE_MUNICIPALITIES_SQL})
"""

ENRICH_TERRITORIES_SQL = f"""
SELECT b.region, b.municipality, ev.change_rate, cp.ev_per_point, bike.metres_per_capita,
       co.tonnes_per_capita, pr.score, pr.link, gc.rule, gc.kso,
       pl.link AS plan_link, pl.adopted AS plan_year
FROM (SELECT DISTINCT region, municipality FROM ({MUNICIPAL_TOTALS_SQL}) t) b
LEFT JOIN ({EV_CHANGE_RATE_SQL}) ev ON ev.name = b.municipality
LEFT JOIN (SELECT * FROM ({EV_PER_CHARGE_POINT_SQL}) e WHERE level = 'municipality') cp
       ON cp.name = b.municipality
LEFT JOIN ({BIKE_METRES_PER_CAPITA_SQL}) bike ON bike.name = b.municipality
LEFT JOIN (SELECT * FROM ({CONSUMPTION_PER_CAPITA_SQL}) c WHERE level = 'municipality') co
       ON co.name = b.municipality
LEFT JOIN ({PROCUREMENT_SCORE_SQL}) pr ON pr.name = b.municipality
LEFT JOIN ({GOVERNING_COALITION_SQL}) gc ON gc.name = b.municipality
LEFT JOIN ({PLAN_ROWS_SQL}) pl ON pl.name = b.municipality
"""

PER_CAPITA_EMISSIONS_SQL = f"""
WITH population AS (SELECT name, arg_min_null(population, row_no) AS population
                    FROM ({STRIP_CODE_PREFIX_SQL}) p GROUP BY name)
SELECT t.region, t.municipality, t.year, t.value, p.population,
       CASE WHEN p.population <> 0 THEN t.value / p.population END AS tonnes_per_inhabitant
FROM ({MUNICIPAL_TOTALS_SQL}) t LEFT JOIN population p ON p.name = t.municipality
"""
