"""Reference SQL (DuckDB) for the cube jobs, over a view ``emission_cells``.

Each constant states in plain SQL what the matching job returns; the tests
compare the Spark job with it.  Fragments are composed into full statements.
"""

# Delivered cells that fit the cube's shape, NaN read as null, exact repeats once.
VALID_CELLS_SQL = """
SELECT DISTINCT sector, subsector, region, municipality, year,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
FROM emission_cells
WHERE NOT (region = 'Alla' AND municipality <> 'Alla')
"""

# The current cube: the latest delivery of each cell and its number of delivery times.
CURRENT_CUBE_SQL = f"""
SELECT sector, subsector, region, municipality, year,
       arg_max_null(value, loaded_at) AS value, max(loaded_at) AS loaded_at,
       count(*) AS deliveries
FROM ({VALID_CELLS_SQL}) valid
GROUP BY sector, subsector, region, municipality, year
"""

INGEST_EMISSION_CUBE_SQL = f"SELECT * FROM ({CURRENT_CUBE_SQL}) cube"

EMISSION_REVISIONS_SQL = f"""
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY sector, subsector, region, municipality, year
                              ORDER BY loaded_at) AS first_rank,
           row_number() OVER (PARTITION BY sector, subsector, region, municipality, year
                              ORDER BY loaded_at DESC) AS last_rank,
           count(*) OVER (PARTITION BY sector, subsector, region, municipality, year) AS n
    FROM ({VALID_CELLS_SQL}) valid
)
SELECT f.sector, f.subsector, f.region, f.municipality, f.year,
       f.value AS first_value, f.loaded_at AS first_loaded_at,
       l.value AS last_value, l.loaded_at AS last_loaded_at,
       CAST(f.n - 1 AS INTEGER) AS revisions, l.value - f.value AS change
FROM ranked f
JOIN ranked l USING (sector, subsector, region, municipality, year)
WHERE f.first_rank = 1 AND l.last_rank = 1 AND f.n >= 2
"""
