"""The code list's hierarchy and the national totals, on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from carbonlens.operators.facts import national_totals
from carbonlens.operators.territories import distinct_regions, territory_hierarchy
from carbonlens.sources.cube import current_cube
from tests.conftest import cells_frame

# Codes, territories and values below are made up for the tests.
CODES = [(1, "Code", "Name"), (2, "01", "North"), (3, "0101", " Aby "), (4, "0102", "Bro"),
         (5, "02", "South"), (6, "0201", "Dal"), (7, "03", "Empty"), (8, None, "Note")]


def codes_frame(spark, rows):
    return spark.createDataFrame(rows, "row_no bigint, code string, name string")


def test_each_municipality_gets_the_region_of_its_prefix(spark):
    codes = codes_frame(spark, CODES)
    assert sorted(map(tuple, territory_hierarchy(codes).collect())) == [
        ("0101", "Aby", "North"), ("0102", "Bro", "North"), ("0201", "Dal", "South")]
    assert sorted(r.region for r in distinct_regions(codes).collect()) == ["North", "South"]
    with pytest.raises(Exception, match="no region row for municipality code 0901"):
        territory_hierarchy(codes_frame(spark, [*CODES, (9, "0901", "Lost")])).collect()


def test_national_totals_are_the_current_subtotal_rows(spark):
    first, later = dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
    cells = cells_frame(spark, [
        ("Alla", "Alla", "Alla", "Alla", 2020, 50.0, first), ("Alla", "Alla", "Alla", "Alla", 2020, 48.0, later),
        ("Alla", "Alla", "Alla", "Alla", 2021, 45.0, first), ("Alla", "Alla", "Alla", "Alla", 2021, None, later),
        ("Transport", "Alla", "Alla", "Alla", 2020, 9.0, later), ("Alla", "Alla", "North", "Alla", 2020, 7.0, later)])
    got = national_totals(current_cube(cells)).orderBy("year").collect()
    assert [(r.year, r.value) for r in got] == [(2020, 48.0), (2021, None)]
