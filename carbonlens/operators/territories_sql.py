"""Reference SQL (DuckDB) for the territory dimension, emblem lookups and search ranking."""

from carbonlens.operators.indicators_sql import CUBE_REGIONS_SQL, CUBE_MUNICIPALITIES_SQL
from carbonlens.sources.sheets_sql import data_rows, strip_ws

TERRITORY_HIERARCHY_SQL = f"""
WITH numbered AS (SELECT * FROM territory_codes WHERE regexp_full_match(code, '[0-9]+')),
regions AS (SELECT code AS prefix, arg_min_null(name, row_no) AS region
            FROM numbered WHERE length(code) = 2 GROUP BY code)
SELECT m.code, {strip_ws('m.name')} AS municipality, r.region
FROM numbered m JOIN regions r ON r.prefix = substring(m.code, 1, 2)
WHERE length(m.code) > 2
"""

DISTINCT_REGIONS_SQL = f"SELECT DISTINCT region FROM ({TERRITORY_HIERARCHY_SQL}) h"

_EMBLEM_MUNICIPALITY = """
SELECT line_no, split_part(line, ',', 1) AS name,
       regexp_extract(line, '^[^,]*,[^,]*,[^,]*,(.*)$', 1) AS url
FROM csv_lines WHERE file = 'emblems_municipality.csv' AND line_no > 0
"""

_EMBLEM_REGION = """
SELECT line_no, split_part(line, ',', 1) AS name, regexp_extract(line, '^[^,]*,(.*)$', 1) AS url
FROM csv_lines WHERE file = 'emblems_region.csv' AND line_no > 0
"""

_SUFFIX_AT_END = "(s kommun|s stad| kommun| stad)$"

LOOKUP_WITH_FALLBACK_SQL = f"""
WITH emblems AS (SELECT name, nullif(arg_min_null(url, line_no), '') AS url
                 FROM ({_EMBLEM_MUNICIPALITY}) e GROUP BY name),
names AS (
    SELECT DISTINCT name FROM (
        SELECT name FROM ({CUBE_MUNICIPALITIES_SQL}) m
        UNION ALL SELECT cells[2] AS name FROM ({data_rows('political_rule')}) p) n
    WHERE name IS NOT NULL)
SELECT n.name,
       CASE WHEN x.name IS NOT NULL THEN 'exact' WHEN f.name IS NOT NULL THEN 'fallback'
            ELSE 'none' END AS match,
       CASE WHEN x.name IS NOT NULL THEN x.url ELSE f.url END AS url
FROM names n
LEFT JOIN emblems x ON x.name = n.name
LEFT JOIN emblems f ON f.name = {strip_ws(f"regexp_replace(n.name, '{_SUFFIX_AT_END}', '')")}
"""

LOOKUP_EXACT_SQL = f"""
WITH emblems AS (SELECT name, nullif(arg_min_null(url, line_no), '') AS url
                 FROM ({_EMBLEM_REGION}) e GROUP BY name)
SELECT r.name AS region, e.url FROM ({CUBE_REGIONS_SQL}) r LEFT JOIN emblems e ON e.name = r.name
"""

SEARCH_HITS_SQL = """
WITH responses AS (SELECT DISTINCT name, body FROM search_responses WHERE json_valid(body)),
hits AS (
    SELECT name, from_json(json_extract(body, '$.search'), '[{"id": "VARCHAR", "label": "VARCHAR"}]') AS h
    FROM responses)
SELECT name, position, hit.id AS entity_id, coalesce(hit.label, '') AS label
FROM (SELECT name, CAST(generate_subscripts(h, 1) - 1 AS INTEGER) AS position, unnest(h) AS hit
      FROM hits) exploded
"""


def normalized(expr: str) -> str:
    inner = f"regexp_replace({strip_ws(expr)}, '(?i)(s kommun|s stad| kommun| stad| municipality)$', '')"
    return strip_ws(inner)


NORMALIZE_LABEL_SQL = f"""
SELECT name, position, entity_id, label, {normalized('label')} AS normalized
FROM ({SEARCH_HITS_SQL}) h
"""

RANK_CANDIDATES_SQL = f"""
WITH tiered AS (
    SELECT name, position, entity_id, label,
           CASE WHEN (lower(label) LIKE '%kommun%' OR lower(label) LIKE '%municipality%')
                     AND {normalized('label')} = {normalized('name')} THEN 1
                WHEN lower(label) LIKE '%kommun%' OR lower(label) LIKE '%municipality%' THEN 2
                WHEN {normalized('label')} = {normalized('name')} THEN 3 ELSE 4 END AS tier
    FROM ({SEARCH_HITS_SQL}) h)
SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY tier, position) AS INTEGER) AS rank,
       CAST(tier AS INTEGER) AS tier, entity_id, label
FROM tiered
"""
