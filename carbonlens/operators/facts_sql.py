"""Reference SQL (DuckDB) for selections from the current cube."""

from carbonlens.sources.cube_sql import CURRENT_CUBE_SQL

MUNICIPAL_TOTALS_SQL = f"""
SELECT region, municipality, year, value FROM ({CURRENT_CUBE_SQL}) cube
WHERE sector = 'Alla' AND subsector = 'Alla' AND region <> 'Alla' AND municipality <> 'Alla'
"""

REGION_MEMBERS_SQL = f"""
SELECT region, list_sort(list(DISTINCT municipality)) AS municipalities,
       CAST(count(DISTINCT municipality) AS INTEGER) AS member_count
FROM ({CURRENT_CUBE_SQL}) cube
WHERE region <> 'Alla' AND municipality <> 'Alla'
GROUP BY region
"""

REGIONAL_SUBTOTALS_SQL = f"""
SELECT region, year, value FROM ({CURRENT_CUBE_SQL}) cube
WHERE sector = 'Alla' AND subsector = 'Alla' AND region <> 'Alla' AND municipality = 'Alla'
"""

REGIONAL_TOTALS_SQL = f"""
SELECT t.region, t.year, t.value,
       coalesce(m.municipalities, CAST([] AS VARCHAR[])) AS municipalities
FROM ({REGIONAL_SUBTOTALS_SQL}) t
LEFT JOIN ({REGION_MEMBERS_SQL}) m USING (region)
"""

NATIONAL_TOTALS_SQL = f"""
SELECT 'Sverige' AS country, 'Sweden' AS country_en, year, value FROM ({CURRENT_CUBE_SQL}) cube
WHERE sector = 'Alla' AND subsector = 'Alla' AND region = 'Alla' AND municipality = 'Alla'
"""

MUNICIPAL_SECTOR_ROWS_SQL = f"""
SELECT region, municipality, year, sector, value FROM ({CURRENT_CUBE_SQL}) cube
WHERE sector <> 'Alla' AND subsector = 'Alla' AND region <> 'Alla' AND municipality <> 'Alla'
"""

MUNICIPAL_SECTORS_SQL = f"""
WITH s AS ({MUNICIPAL_SECTOR_ROWS_SQL}),
     territories AS (SELECT DISTINCT region, municipality FROM s),
     grid AS (SELECT DISTINCT year, sector FROM s)
SELECT t.region, t.municipality, g.year, g.sector, s.value
FROM territories t CROSS JOIN grid g
LEFT JOIN s ON s.region = t.region AND s.municipality = t.municipality
           AND s.year = g.year AND s.sector = g.sector
"""

REGIONAL_SECTORS_SQL = f"""
WITH s AS (
    SELECT region, year, sector, value FROM ({CURRENT_CUBE_SQL}) cube
    WHERE sector <> 'Alla' AND subsector = 'Alla' AND region <> 'Alla' AND municipality = 'Alla'),
     territories AS (SELECT DISTINCT region FROM s),
     grid AS (SELECT DISTINCT year, sector FROM s)
SELECT t.region, g.year, g.sector, s.value
FROM territories t CROSS JOIN grid g
LEFT JOIN s ON s.region = t.region AND s.year = g.year AND s.sector = g.sector
"""

NATIONAL_SECTORS_SQL = f"""
WITH s AS (
    SELECT year, sector, value FROM ({CURRENT_CUBE_SQL}) cube
    WHERE sector <> 'Alla' AND subsector = 'Alla' AND region = 'Alla' AND municipality = 'Alla'),
     grid AS (SELECT DISTINCT year, sector FROM s)
SELECT 'Sverige' AS country, g.year, g.sector, s.value
FROM grid g LEFT JOIN s ON s.year = g.year AND s.sector = g.sector
"""

FLOOR_AT_ZERO_SQL = f"""
SELECT sector, subsector, region, municipality, year,
       CASE WHEN value IS NULL THEN NULL WHEN value < 0 THEN 0.0 ELSE value END AS value
FROM ({CURRENT_CUBE_SQL}) cube
"""

ROUND_MEASURES_SQL = f"""
SELECT region, municipality, year, sector, round_even(value * 100, 0) / 100 AS value_rounded
FROM ({MUNICIPAL_SECTORS_SQL}) grid
"""

SUBTOTAL_CONSISTENCY_SQL = f"""
WITH cube AS ({CURRENT_CUBE_SQL}),
sectors AS (
    SELECT region, municipality, year, 'sector' AS kind, sector,
           max(CASE WHEN subsector = 'Alla' THEN value END) AS provided,
           sum(CASE WHEN subsector <> 'Alla' THEN value END) AS parts,
           CAST(count(CASE WHEN subsector <> 'Alla' THEN value END) AS INTEGER) AS n_parts,
           bool_or(subsector = 'Alla') AS has_subtotal
    FROM cube WHERE sector <> 'Alla'
    GROUP BY region, municipality, year, sector),
totals AS (
    SELECT region, municipality, year, 'total' AS kind, 'Alla' AS sector,
           max(CASE WHEN sector = 'Alla' THEN value END) AS provided,
           sum(CASE WHEN sector <> 'Alla' THEN value END) AS parts,
           CAST(count(CASE WHEN sector <> 'Alla' THEN value END) AS INTEGER) AS n_parts,
           bool_or(sector = 'Alla') AS has_subtotal
    FROM cube WHERE subsector = 'Alla'
    GROUP BY region, municipality, year)
SELECT region, municipality, year, kind, sector, provided, parts, n_parts,
       round_even((provided - parts) * 100, 0) / 100 AS gap
FROM (SELECT * FROM sectors UNION ALL SELECT * FROM totals) both_kinds
WHERE has_subtotal
"""
