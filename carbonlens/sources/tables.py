"""Fixed schemas for the landed input tables and a reader for them.

Inputs arrive as Parquet tables in one folder, one table per name.  Reading
with a fixed schema keeps column types stable when a delivery adds years or
cells, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed tables and their column types.
SCHEMAS: dict[str, str] = {
    "emission_cells": (
        "sector string, subsector string, region string, municipality string, "
        "year int, value double, loaded_at timestamp"
    ),
    "territory_codes": "row_no bigint, code string, name string",
    "sheet_rows": "source string, row_no bigint, cells array<string>",
    "csv_lines": "file string, line_no bigint, line string",
    "search_responses": "name string, body string",
    "claim_responses": "entity_id string, body string",
    "redirects": "request_url string, final_url string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
