"""Reference SQL (DuckDB) for emblem claims, resolution and coverage."""

from carbonlens.operators.territories_sql import RANK_CANDIDATES_SQL, TERRITORY_HIERARCHY_SQL

_STATEMENTS = """'[{"mainsnak": {"datavalue": {"value": "VARCHAR"}}}]'"""


def _values(prop: str) -> str:
    statements = f"from_json(json_extract(claims, '$.{prop}'), {_STATEMENTS})"
    return f"list_transform({statements}, lambda s: replace(s.mainsnak.datavalue.value, ' ', '_'))"


PICK_IMAGE_CLAIM_SQL = f"""
WITH parsed AS (
    SELECT entity_id, json_extract(body, '$.entities."' || entity_id || '".claims') AS claims
    FROM claim_responses WHERE json_valid(body)),
props AS (
    SELECT entity_id, {_values('P94')} AS p94, {_values('P154')} AS p154, {_values('P18')} AS p18
    FROM parsed WHERE claims IS NOT NULL AND json_type(claims) = 'OBJECT'),
chosen AS (
    SELECT entity_id, p94, p154, p18,
           CASE WHEN coalesce(len(p94), 0) > 0 THEN 'P94'
                WHEN coalesce(len(p154), 0) > 0 THEN 'P154'
                WHEN coalesce(len(p18), 0) > 0 THEN 'P18' END AS property
    FROM props)
SELECT entity_id, property,
       CASE property
           WHEN 'P94' THEN list_filter(p94, lambda v: v IS NOT NULL)[1]
           WHEN 'P154' THEN list_filter(p154, lambda v: v IS NOT NULL)[1]
           WHEN 'P18' THEN list_filter(p18, lambda v: v IS NOT NULL
                AND (contains(lower(v), 'vapen') OR contains(lower(v), 'coat_of_arms')))[1]
       END AS file
FROM chosen
"""

RESOLVE_EMBLEM_SQL = f"""
WITH ranked AS ({RANK_CANDIDATES_SQL}),
files AS (SELECT entity_id, file FROM ({PICK_IMAGE_CLAIM_SQL}) c WHERE file IS NOT NULL),
winners AS (
    SELECT r.name, arg_min(struct_pack(entity_id := r.entity_id, file := f.file), r.rank) AS w
    FROM ranked r JOIN files f ON f.entity_id = r.entity_id GROUP BY r.name),
chosen AS (
    SELECT n.name, w.w.entity_id AS entity_id, w.w.file AS file
    FROM (SELECT DISTINCT name FROM search_responses) n LEFT JOIN winners w ON w.name = n.name),
requested AS (
    SELECT *, CASE WHEN file IS NOT NULL THEN 'https://media.example.org/redirect/file/'
                   || replace(url_encode(file), '%2F', '/') END AS request
    FROM chosen)
SELECT q.name, q.entity_id, q.file, coalesce(d.final_url, q.request) AS url
FROM requested q LEFT JOIN redirects d ON d.request_url = q.request
"""

REFRESH_EMBLEM_TABLES_SQL = f"""
WITH h AS ({TERRITORY_HIERARCHY_SQL}),
territories AS (
    SELECT 'municipality' AS level, municipality AS name, code, region FROM h
    UNION ALL
    SELECT DISTINCT 'region' AS level, region AS name, CAST(NULL AS VARCHAR) AS code,
           CAST(NULL AS VARCHAR) AS region FROM h)
SELECT t.level, t.name, t.code, t.region, r.url
FROM territories t LEFT JOIN ({RESOLVE_EMBLEM_SQL}) r ON r.name = t.name
"""

EMBLEM_COVERAGE_SQL = f"""
SELECT level, count(*) AS territories, count(url) AS found, count(*) - count(url) AS not_found
FROM ({REFRESH_EMBLEM_TABLES_SQL}) rows GROUP BY level
"""
