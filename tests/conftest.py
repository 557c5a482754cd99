"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders is named by
the environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("emission_cells", "territory_codes", "sheet_rows", "csv_lines",
          "search_responses", "claim_responses", "redirects")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .appName("carbonlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="carbonlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf001}/{table}.parquet'")
    yield con
    con.close()


CUBE_SCHEMA = ("sector string, subsector string, region string, municipality string, "
               "year int, value double, loaded_at timestamp")


def cells_frame(spark: SparkSession, rows: list[tuple]):
    """A small emission_cells frame from (sector, subsector, region, municipality, year, value, loaded_at)."""
    return spark.createDataFrame(rows, CUBE_SCHEMA)


def sheet_frame(spark: SparkSession, rows: list[tuple]):
    """A small sheet_rows frame from (source, row_no, cells)."""
    return spark.createDataFrame(rows, "source string, row_no bigint, cells array<string>")
