"""Reference SQL (DuckDB) for trends, budgets and outlooks.

The LAD slope is written as an exhaustive search over point pairs: the line
through each pair is scored by its sum of absolute deviations, and the
midpoint of the smallest and largest optimal slopes is returned.
"""

from carbonlens.operators.facts_sql import (
    MUNICIPAL_SECTOR_ROWS_SQL,
    MUNICIPAL_TOTALS_SQL,
    REGION_MEMBERS_SQL,
    REGIONAL_SUBTOTALS_SQL,
)
from carbonlens.sources.cube_sql import CURRENT_CUBE_SQL, VALID_CELLS_SQL

CURRENT_YEAR = 2026
END_YEAR = 2050
CUTOFF_YEAR = 2015
BASE_YEAR = 2015
RATE = 0.1172

LAST_DATA_YEAR_SQL = f"(SELECT max(year) FROM ({CURRENT_CUBE_SQL}) cube_years)"


def lad_sql(points: str, keys: list[str]) -> str:
    """LAD fit per series of ``points`` (columns: keys, year, value; non-null values).

    Returns keys, slope, loss, n_points, anchor_year, anchor_value.
    """
    k = ", ".join(keys)
    same = " AND ".join(f"a.{c} = b.{c}" for c in keys)
    same_q = " AND ".join(f"p.{c} = q.{c}" for c in keys)
    pk = ", ".join(f"p.{c}" for c in keys)
    return f"""
WITH pts AS ({points}),
pairs AS (
    SELECT {", ".join(f"a.{c}" for c in keys)}, a.year AS y1, b.year AS y2, a.value AS v1,
           (b.value - a.value) / (b.year - a.year) AS slope
    FROM pts a JOIN pts b ON {same} AND a.year < b.year),
losses AS (
    SELECT {pk}, p.y1, p.y2, p.slope,
           sum(abs(q.value - p.v1 - p.slope * (q.year - p.y1))) AS loss
    FROM pairs p JOIN pts q ON {same_q}
    GROUP BY {pk}, p.y1, p.y2, p.slope),
best AS (SELECT {k}, min(loss) AS min_loss FROM losses GROUP BY {k}),
series AS (
    SELECT {k}, sum(abs(value)) AS scale, count(*) AS n,
           max(year) AS anchor_year, arg_max(value, year) AS anchor_value
    FROM pts GROUP BY {k}),
optimal AS (
    SELECT {", ".join(f"l.{c}" for c in keys)}, (min(l.slope) + max(l.slope)) / 2 AS slope
    FROM losses l JOIN best b USING ({k}) JOIN series s USING ({k})
    WHERE l.loss <= b.min_loss + greatest(abs(b.min_loss) * 1e-9, s.scale * 1e-12)
    GROUP BY {", ".join(f"l.{c}" for c in keys)})
SELECT {k}, o.slope, b.min_loss AS loss, CAST(s.n AS INTEGER) AS n_points,
       CAST(s.anchor_year AS INTEGER) AS anchor_year, s.anchor_value
FROM series s LEFT JOIN optimal o USING ({k}) LEFT JOIN best b USING ({k})
"""


def _line(t: str) -> str:
    x = f"(f.anchor_value + f.slope * ({t} - f.anchor_year))"
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} < 0 THEN 0.0 ELSE {x} END)"


MUNICIPAL_POINTS_SQL = (f"SELECT region, municipality, year, value FROM ({MUNICIPAL_TOTALS_SQL}) t "
                        f"WHERE year >= {CUTOFF_YEAR} AND value IS NOT NULL")
MUNICIPAL_FIT_SQL = lad_sql(MUNICIPAL_POINTS_SQL, ["region", "municipality"])

FIT_WINDOW_SQL = f"""
SELECT region, municipality, year, value, {LAST_DATA_YEAR_SQL} AS last_data_year
FROM ({MUNICIPAL_POINTS_SQL}) p
"""

LAD_TREND_SQL = f"""
SELECT region, municipality, slope, anchor_year, anchor_value, n_points, loss
FROM ({MUNICIPAL_FIT_SQL}) f
"""

APPROXIMATE_HISTORY_SQL = f"""
SELECT f.region, f.municipality, CAST(t.year AS INTEGER) AS year, {_line('t.year')} AS value
FROM ({MUNICIPAL_FIT_SQL}) f
JOIN range({CURRENT_YEAR - 200}, {CURRENT_YEAR + 1}) t(year)
  ON t.year >= f.anchor_year AND t.year <= {CURRENT_YEAR}
WHERE f.slope IS NOT NULL
"""

PROJECT_TREND_SQL = f"""
SELECT f.region, f.municipality, CAST(t.year AS INTEGER) AS year, {_line('t.year')} AS value
FROM ({MUNICIPAL_FIT_SQL}) f CROSS JOIN range({CURRENT_YEAR}, {END_YEAR + 1}) t(year)
WHERE f.slope IS NOT NULL
"""


def trend_total_sql(fit: str, keys: list[str]) -> str:
    k = ", ".join(f"f.{c}" for c in keys)
    return f"""
SELECT {k}, CASE WHEN max(f.slope) IS NULL THEN NULL ELSE sum({_line('t.year')}) END AS trend_total
FROM ({fit}) f CROSS JOIN range({CURRENT_YEAR}, {END_YEAR + 1}) t(year)
GROUP BY {k}
"""


TREND_TOTAL_SQL = trend_total_sql(MUNICIPAL_FIT_SQL, ["region", "municipality"])


def observed_sql(totals: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""
SELECT {k},
       max(CASE WHEN year = {BASE_YEAR} THEN value END) AS y_base,
       max(CASE WHEN year = {LAST_DATA_YEAR_SQL} THEN value END) AS y_last,
       max(CASE WHEN year = {CURRENT_YEAR} THEN value END) AS y_current
FROM ({totals}) t GROUP BY {k}
"""


def growth_sql(prefix: str = "o") -> str:
    d = f"({LAST_DATA_YEAR_SQL} - {BASE_YEAR})"
    ok = (f"{prefix}.y_base IS NOT NULL AND {prefix}.y_last IS NOT NULL AND {prefix}.y_base <> 0 "
          f"AND {d} > 0 AND {prefix}.y_last / {prefix}.y_base >= 0")
    return (f"CASE WHEN {ok} THEN 100 * (pow({prefix}.y_last / {prefix}.y_base, 1.0 / {d}) - 1) "
            f"END")


GROWTH_RATE_SQL = f"""
SELECT region, municipality, {growth_sql()} AS change_percent
FROM ({observed_sql(MUNICIPAL_TOTALS_SQL, ["region", "municipality"])}) o
"""


def net_zero_sql() -> str:
    d = LAST_DATA_YEAR_SQL
    e0 = f"coalesce(o.y_last, f.anchor_value + f.slope * ({d} - f.anchor_year))"
    t = f"({d} - {e0} / f.slope)"
    ok = f"f.slope < 0 AND {e0} IS NOT NULL AND {t} >= 1 AND {t} < 10000"
    days = f"CAST(floor(floor(({t} - floor({t})) * 31536000) / 86400) AS INTEGER)"
    return f"CASE WHEN {ok} THEN make_date(CAST(floor({t}) AS INTEGER), 1, 1) + {days} END"


_MUNICIPAL_OBSERVED = observed_sql(MUNICIPAL_TOTALS_SQL, ["region", "municipality"])

NET_ZERO_DATE_SQL = f"""
SELECT f.region, f.municipality, {net_zero_sql()} AS net_zero_date
FROM ({MUNICIPAL_FIT_SQL}) f JOIN ({_MUNICIPAL_OBSERVED}) o USING (region, municipality)
"""

_FACTOR = f"((1 - pow(1 - {RATE}, {END_YEAR - CURRENT_YEAR + 1})) / {RATE})"


def budget_sql(e0: str) -> str:
    return f"CASE WHEN {e0} IS NULL THEN NULL WHEN {e0} < 0 THEN {e0} ELSE {e0} * {_FACTOR} END"


BUDGET_BASELINE_SQL = f"""
SELECT o.region, o.municipality,
       coalesce(CASE WHEN f.slope IS NOT NULL AND f.anchor_year <= {CURRENT_YEAR}
                     THEN {_line(str(CURRENT_YEAR))} END, o.y_current) AS baseline
FROM ({_MUNICIPAL_OBSERVED}) o LEFT JOIN ({MUNICIPAL_FIT_SQL}) f USING (region, municipality)
"""

CARBON_LAW_TOTAL_SQL = f"""
SELECT region, municipality, {budget_sql('baseline')} AS carbon_budget
FROM ({BUDGET_BASELINE_SQL}) b
"""

CARBON_LAW_PATH_SQL = f"""
SELECT b.region, b.municipality, CAST(t.year AS INTEGER) AS year,
       CASE WHEN t.year = {CURRENT_YEAR} THEN b.baseline
            WHEN b.baseline * pow(1 - {RATE}, t.year - {CURRENT_YEAR}) < 0 THEN 0.0
            ELSE b.baseline * pow(1 - {RATE}, t.year - {CURRENT_YEAR}) END AS value
FROM ({BUDGET_BASELINE_SQL}) b CROSS JOIN range({CURRENT_YEAR}, {END_YEAR + 1}) t(year)
WHERE b.baseline IS NOT NULL
"""


def outlook_sql(totals: str, keys: list[str], with_net_zero: bool) -> str:
    points = (f"SELECT {', '.join(keys)}, year, value FROM ({totals}) t "
              f"WHERE year >= {CUTOFF_YEAR} AND value IS NOT NULL")
    base = f"SELECT DISTINCT {', '.join(keys)} FROM ({totals}) t"
    k = ", ".join(keys)
    fit = lad_sql(points, keys)
    baseline = f"CASE WHEN f.slope IS NOT NULL THEN {_line(str(CURRENT_YEAR))} END"
    net_zero = f", {net_zero_sql()} AS net_zero_date" if with_net_zero else ""
    return f"""
WITH base AS ({base}),
fit AS ({fit}),
observed AS ({observed_sql(totals, keys)}),
totals AS ({trend_total_sql("SELECT * FROM fit", keys)}),
scored AS (
    SELECT {", ".join(f"b.{c}" for c in keys)}, f.slope, f.anchor_year, f.anchor_value,
           tt.trend_total, {growth_sql()} AS change_percent{net_zero},
           {baseline} AS budget_baseline
    FROM base b
    LEFT JOIN fit f USING ({k})
    LEFT JOIN observed o USING ({k})
    LEFT JOIN totals tt USING ({k}))
SELECT *, {budget_sql('budget_baseline')} AS carbon_budget,
       trend_total <= {budget_sql('budget_baseline')} AS meets_paris
FROM scored
"""


MUNICIPAL_OUTLOOK_SQL = f"""
SELECT region, municipality, slope, anchor_year, anchor_value, trend_total, change_percent,
       net_zero_date, budget_baseline, carbon_budget, meets_paris
FROM ({outlook_sql(MUNICIPAL_TOTALS_SQL, ["region", "municipality"], True)}) o
"""

REGIONAL_OUTLOOK_SQL = f"""
SELECT o.region, slope, anchor_year, anchor_value, trend_total, change_percent,
       budget_baseline, carbon_budget, meets_paris,
       coalesce(m.municipalities, CAST([] AS VARCHAR[])) AS municipalities
FROM ({outlook_sql(REGIONAL_SUBTOTALS_SQL, ["region"], False)}) o
LEFT JOIN ({REGION_MEMBERS_SQL}) m USING (region)
"""

MEETS_PARIS_SQL = f"""
SELECT region, municipality, trend_total <= carbon_budget AS inclusive,
       coalesce(round_even(carbon_budget * 100, 0) / 100 <> 0
                AND (round_even(trend_total * 100, 0) / 100)
                    / nullif(round_even(carbon_budget * 100, 0) / 100, 0) < 1, false) AS strict
FROM ({MUNICIPAL_OUTLOOK_SQL}) o
"""

SORT_BY_NAME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY municipality) AS INTEGER) AS position, municipality, region
FROM ({MUNICIPAL_OUTLOOK_SQL}) o
"""

_CUTOFFS = "(VALUES (2000), (2005), (2010), (2015), (2020)) c(cutoff)"

TREND_CUTOFF_SENSITIVITY_SQL = f"""
WITH fit AS ({lad_sql(
    f"SELECT t.region, t.municipality, CAST(c.cutoff AS INTEGER) AS cutoff, t.year, t.value "
    f"FROM ({MUNICIPAL_TOTALS_SQL}) t JOIN {_CUTOFFS} ON t.year >= c.cutoff "
    f"WHERE t.value IS NOT NULL",
    ["region", "municipality", "cutoff"])})
SELECT f.region, f.municipality, f.cutoff, f.slope, f.n_points, tt.trend_total
FROM fit f JOIN ({trend_total_sql("SELECT * FROM fit", ["region", "municipality", "cutoff"])}) tt
  USING (region, municipality, cutoff)
"""

SECTOR_TRENDS_SQL = f"""
WITH fit AS ({lad_sql(
    f"SELECT region, municipality, sector, year, value FROM ({MUNICIPAL_SECTOR_ROWS_SQL}) s "
    f"WHERE year >= {CUTOFF_YEAR} AND value IS NOT NULL",
    ["region", "municipality", "sector"])})
SELECT f.region, f.municipality, f.sector, CAST(t.year AS INTEGER) AS year,
       {_line('t.year')} AS value, f.slope
FROM fit f CROSS JOIN range({CURRENT_YEAR}, {END_YEAR + 1}) t(year)
WHERE f.slope IS NOT NULL
"""

REGIONAL_SECTOR_TRENDS_SQL = f"""
WITH fit AS ({lad_sql(
    f"SELECT region, sector, year, value FROM ({CURRENT_CUBE_SQL}) c "
    f"WHERE sector <> 'Alla' AND subsector = 'Alla' AND region <> 'Alla' AND municipality = 'Alla' "
    f"AND year >= {CUTOFF_YEAR} AND value IS NOT NULL",
    ["region", "sector"])})
SELECT f.region, f.sector, CAST(t.year AS INTEGER) AS year, {_line('t.year')} AS value, f.slope
FROM fit f CROSS JOIN range({CURRENT_YEAR}, {END_YEAR + 1}) t(year)
WHERE f.slope IS NOT NULL
"""

BUDGET_GAP_RANKING_SQL = f"""
SELECT region, CAST(rank AS INTEGER) AS rank, municipality, trend_total, carbon_budget, gap
FROM (
    SELECT region, municipality, trend_total, carbon_budget, trend_total - carbon_budget AS gap,
           row_number() OVER (PARTITION BY region
                              ORDER BY trend_total - carbon_budget DESC NULLS LAST, municipality) AS rank
    FROM ({MUNICIPAL_OUTLOOK_SQL}) o
) ranked
WHERE rank <= 5 AND gap > 0
"""

_REVISED_TOTALS_SQL = f"""
SELECT region, municipality, year,
       arg_min_null(value, loaded_at) AS first_value, arg_max_null(value, loaded_at) AS current_value
FROM ({VALID_CELLS_SQL}) v
WHERE sector = 'Alla' AND subsector = 'Alla' AND region <> 'Alla' AND municipality <> 'Alla'
GROUP BY region, municipality, year
"""


def _revision_side(column: str) -> str:
    points = (f"SELECT region, municipality, year, {column} AS value FROM ({_REVISED_TOTALS_SQL}) r "
              f"WHERE year >= {CUTOFF_YEAR} AND {column} IS NOT NULL")
    observed = (f"SELECT region, municipality, max(CASE WHEN year = {LAST_DATA_YEAR_SQL} "
                f"THEN {column} END) AS y_last FROM ({_REVISED_TOTALS_SQL}) r GROUP BY region, municipality")
    return f"""
SELECT f.region, f.municipality, f.slope, {net_zero_sql()} AS net_zero_date
FROM ({lad_sql(points, ["region", "municipality"])}) f
JOIN ({observed}) o USING (region, municipality)
"""


REVISION_IMPACT_SQL = f"""
WITH base AS (
    SELECT region, municipality,
           CAST(count(CASE WHEN first_value IS DISTINCT FROM current_value THEN 1 END) AS INTEGER)
               AS restated_cells
    FROM ({_REVISED_TOTALS_SQL}) r GROUP BY region, municipality),
first AS ({_revision_side("first_value")}),
current AS ({_revision_side("current_value")})
SELECT b.region, b.municipality, f.slope AS first_slope, c.slope AS current_slope,
       c.slope - f.slope AS slope_change, f.net_zero_date AS first_net_zero_date,
       c.net_zero_date AS current_net_zero_date, b.restated_cells
FROM base b LEFT JOIN first f USING (region, municipality) LEFT JOIN current c USING (region, municipality)
"""
