"""Reference SQL (DuckDB) for sheet grids, over a view ``sheet_rows``."""

# Unicode white space (as Python's str.strip sees it), for RE2 patterns.
WS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
# A plain decimal number, for full matches.
DECIMAL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def strip_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def decimal(expr: str) -> str:
    """The text as a double when it is a plain decimal number, else null."""
    s = strip_ws(expr)
    return f"(CASE WHEN regexp_full_match({s}, '{DECIMAL}') THEN CAST({s} AS DOUBLE) END)"


def integer(expr: str) -> str:
    s = strip_ws(expr)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN CAST({s} AS BIGINT) END)"


HEADER_ROW_SQL = """(CASE source WHEN 'national_series' THEN 4 WHEN 'ecommerce' THEN 5
    WHEN 'ev_share_history' THEN 2 WHEN 'ev_registrations' THEN 3 WHEN 'population' THEN 2
    WHEN 'climate_plans' THEN 1 ELSE 0 END)"""

DISTINCT_SHEET_ROWS_SQL = "SELECT DISTINCT source, row_no, cells FROM sheet_rows"

DATA_ROWS_SQL = f"""
SELECT source, row_no, cells FROM ({DISTINCT_SHEET_ROWS_SQL}) r
WHERE row_no > {HEADER_ROW_SQL}
  AND NOT (source = 'ev_registrations' AND row_no IN (4, 5, 6))
  AND NOT (source = 'cycle_paths' AND row_no IN (1, 2))
  AND (source <> 'population' OR coalesce(regexp_matches(cells[1], '^[0-9]'), false))
  AND (source NOT IN ('national_series', 'ecommerce')
       OR (cells[1] IS NOT NULL AND len(list_filter(cells[2:], lambda x: x IS NOT NULL)) > 0))
"""

HEADERS_SQL = f"""
SELECT source, cells AS header FROM ({DISTINCT_SHEET_ROWS_SQL}) r
WHERE row_no = {HEADER_ROW_SQL}
"""


def data_rows(source: str) -> str:
    return f"SELECT row_no, cells FROM ({DATA_ROWS_SQL}) d WHERE source = '{source}'"


INGEST_SHEET_SOURCES_SQL = f"""
WITH cells AS (
    SELECT source, row_no, generate_subscripts(cells, 1) - 1 AS position,
           unnest(cells) AS value
    FROM ({DATA_ROWS_SQL}) d)
SELECT c.source, c.row_no, CAST(c.position AS INTEGER) AS position,
       CASE WHEN h.header[c.position + 1] IS NULL OR h.header[c.position + 1] = ''
            THEN 'col' || c.position ELSE h.header[c.position + 1] END AS "column",
       c.value
FROM cells c JOIN ({HEADERS_SQL}) h USING (source)
"""

NATIONAL_YEAR_CELLS_SQL = f"""
SELECT source, row_no, position, variable, CAST("column" AS INTEGER) AS year, raw,
       CASE WHEN compact IS NULL OR compact = '' THEN NULL ELSE CAST(compact AS DOUBLE) END AS value
FROM (
    SELECT n.source, n.row_no, n.position, n."column", n.value AS raw,
           regexp_replace(n.value, '{WS}+', '', 'g') AS compact, l.value AS variable
    FROM ({INGEST_SHEET_SOURCES_SQL}) n
    JOIN ({INGEST_SHEET_SOURCES_SQL}) l
      ON l.source = n.source AND l.row_no = n.row_no AND l.position = 0
    WHERE n.source IN ('national_series', 'ecommerce')
      AND regexp_full_match(n."column", '[0-9]{{4}}')
) y
WHERE (source = 'national_series' AND year BETWEEN 1990 AND 2024)
   OR (source = 'ecommerce' AND year BETWEEN 2020 AND 2025 AND variable = 'Sverige')
"""

LOAD_NATIONAL_SERIES_SQL = f"SELECT source, variable, year, value FROM ({NATIONAL_YEAR_CELLS_SQL}) y"

PARSE_SPACED_NUMBER_SQL = (
    f"SELECT source, row_no, CAST(position AS INTEGER) AS position, raw, value "
    f"FROM ({NATIONAL_YEAR_CELLS_SQL}) y")
