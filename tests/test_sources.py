"""Loading a wide cube sheet and CSV files from disk."""

from __future__ import annotations

import os
import tempfile

import pytest

from carbonlens.sources.csv_lines import read_csv_table
from carbonlens.sources.sheets import wide_workbook_facts

# Sheet rows and CSV contents below are made up for the tests.


WORKBOOK = [
    (0, ["Utsläpp"]),
    (5, [None, None, None, None, "2015", "Anm.", "2020"]),
    (6, ["Huvudsektor", "Undersektor", "Kommun", "Län", "ton", "", "ton"]),
    (7, ["Alla", "Alla", "Ale ", "Norrlän", "1 0", "x", "12.5"]),
    (8, ["Alla", "Alla", "Alla", "Norrlän", "NaN"]),
]


def test_wide_workbook_becomes_facts(spark):
    sheet = spark.createDataFrame(WORKBOOK, "row_no bigint, cells array<string>")
    got = sorted(tuple(r) for r in wide_workbook_facts(sheet).collect())
    assert got == sorted([("Alla", "Alla", "Norrlän", "Ale ", 2015, None), ("Alla", "Alla", "Norrlän", "Ale ", 2020, 12.5),
                          ("Alla", "Alla", "Norrlän", "Alla", 2015, None), ("Alla", "Alla", "Norrlän", "Alla", 2020, None)],
                         key=lambda r: r[:5])


def test_wide_workbook_without_a_label_heading_fails(spark):
    rows = [(n, ["Huvudsektor", "Undersektor", "Ort", "Län"] if n == 6 else cells) for n, cells in WORKBOOK]
    with pytest.raises(ValueError, match="Kommun"):
        wide_workbook_facts(spark.createDataFrame(rows, "row_no bigint, cells array<string>"))


def test_read_csv_table_with_byte_order_mark(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "points.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write('\ufeff"","Antal laddbara fordon","Antal laddpunkter"\n')
        out.write('"DALS-ED","100","4"\n"Q ""X""","1","2"\n')
    rows = read_csv_table(spark, path, ["name", "vehicles", "points"]).collect()
    assert [tuple(r) for r in rows] == [("DALS-ED", "100", "4"), ('Q "X"', "1", "2")]


def test_wide_workbook_reads_numbers_by_one_expression(spark):
    def expressions(years):
        rows = [(5, [None] * 4 + years), (6, ["Huvudsektor", "Undersektor", "Län", "Kommun"]),
                (7, ["Transport", "Alla", "R", "Ale", *("1.5" for _ in years)])]
        facts = wide_workbook_facts(spark.createDataFrame(rows, "row_no bigint, cells array<string>"))
        return facts._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")

    assert expressions(["2020"]) == expressions(["2020", "2021", "2022"])
