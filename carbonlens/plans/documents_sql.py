"""Reference SQL (DuckDB) for the sector documents and the national profile."""

from carbonlens.operators.emblems_sql import RESOLVE_EMBLEM_SQL
from carbonlens.operators.facts_sql import MUNICIPAL_TOTALS_SQL, REGIONAL_SUBTOTALS_SQL
from carbonlens.operators.indicators_sql import CATEGORY_VALUES_SQL, CONSUMPTION_PER_CAPITA_SQL
from carbonlens.sources.cube_sql import CURRENT_CUBE_SQL


def _rounded(expr: str, decimals: int = 2) -> str:
    return f"round_even({expr} * {10 ** decimals}, 0) / {10 ** decimals}"


PUBLISH_SECTOR_DOCUMENTS_SQL = f"""
WITH cube AS ({CURRENT_CUBE_SQL}),
sector_rows AS (
    SELECT 'municipality' AS level, municipality AS name, year, sector, value FROM cube
    WHERE sector <> 'Alla' AND subsector = 'Alla' AND region <> 'Alla' AND municipality <> 'Alla'
    UNION ALL
    SELECT 'region', region, year, sector, value FROM cube
    WHERE sector <> 'Alla' AND subsector = 'Alla' AND region <> 'Alla' AND municipality = 'Alla'
    UNION ALL
    SELECT 'national', 'Sverige', year, sector, value FROM cube
    WHERE sector <> 'Alla' AND subsector = 'Alla' AND region = 'Alla' AND municipality = 'Alla'),
names AS (SELECT DISTINCT level, name FROM sector_rows),
years AS (SELECT DISTINCT level, year FROM sector_rows),
sectors AS (SELECT DISTINCT level, sector FROM sector_rows),
grid AS (
    SELECT n.level, n.name, y.year, s.sector, r.value
    FROM names n JOIN years y ON y.level = n.level JOIN sectors s ON s.level = n.level
    LEFT JOIN sector_rows r ON r.level = n.level AND r.name = n.name AND r.year = y.year
                           AND r.sector = s.sector),
per_year AS (
    SELECT level, name, year,
           map_from_entries(list(struct_pack(k := sector, v := {_rounded('value')}) ORDER BY sector))
               AS by_sector
    FROM grid GROUP BY level, name, year)
SELECT level, name,
       map_from_entries(list(struct_pack(k := CAST(year AS VARCHAR), v := by_sector) ORDER BY year))
           AS sectors
FROM per_year GROUP BY level, name
"""


def _series(category: str) -> str:
    return (f"map_from_entries(list(struct_pack(k := CAST(year AS VARCHAR), v := {_rounded('value')}) "
            f"ORDER BY year) FILTER (WHERE category = '{category}'))")


PUBLISH_NATIONAL_PROFILE_SQL = f"""
WITH c AS ({CATEGORY_VALUES_SQL}),
logo AS (SELECT url FROM ({RESOLVE_EMBLEM_SQL}) r WHERE name = 'Sverige')
SELECT 'Sverige' AS country, (SELECT max(url) FROM logo) AS logoUrl,
       {_series('fossil')} AS territorialFossilEmissions,
       {_series('biogenic')} AS biogenicEmissions,
       {_series('consumption')} AS consumptionAbroadEmissions,
       {_series('export_of_oil_products')} AS exportOfOilProductsEmissions,
       {_series('e_commerce')} AS eCommerceEmissions
FROM c
"""

_SECTOR_NAMES = f"""
SELECT level, count(*) AS documents FROM (
    SELECT DISTINCT level, name FROM ({PUBLISH_SECTOR_DOCUMENTS_SQL}) d) n GROUP BY level
"""

PUBLISH_ALL_LEVELS_SQL = f"""
SELECT 'municipality' AS level, 'profile' AS kind, 3 AS decimals, count(*) AS documents
FROM (SELECT DISTINCT region, municipality FROM ({MUNICIPAL_TOTALS_SQL}) t) m
WHERE m.municipality IN (SELECT name FROM ({CONSUMPTION_PER_CAPITA_SQL}) c WHERE level = 'municipality')
UNION ALL
SELECT 'region', 'profile', 2, count(DISTINCT region) FROM ({REGIONAL_SUBTOTALS_SQL}) r
UNION ALL
SELECT 'national', 'profile', 2, count(*) FROM ({PUBLISH_NATIONAL_PROFILE_SQL}) p
UNION ALL
SELECT level, 'sectors', 2, documents FROM ({_SECTOR_NAMES}) s
"""
