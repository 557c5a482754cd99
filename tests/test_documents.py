"""Published documents: nesting, null entries, rounding and the JSON round trip."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from carbonlens.plans import documents
from carbonlens.plans.documents import document_changes
from carbonlens.sources import writers
from carbonlens.sources.cube import current_cube
from tests.conftest import cells_frame

LOADED = dt.datetime(2024, 1, 1)

# Territories and values below are made up for the tests.


def sector_cells(spark):
    return cells_frame(spark, [
        ("Transport", "Alla", "R", "Ale", 2020, 41873.2516, LOADED),
        ("Industri", "Alla", "R", "Ale", 2020, None, LOADED),
        ("Industri", "Alla", "R", "Bro", 2021, 2.675, LOADED),
        ("Industri", "Personbilar", "R", "Bro", 2021, 9.0, LOADED),
        ("Transport", "Alla", "R", "Alla", 2020, 7.0, LOADED),
        ("Transport", "Alla", "Alla", "Alla", 2020, 70.0, LOADED),
    ])


def test_sector_documents_fill_the_grid(spark):
    cube = current_cube(sector_cells(spark))
    docs = {r.name: r.sectors for r in documents.sector_documents(cube, "municipality").collect()}
    assert docs["Ale"] == {"2020": {"Industri": None, "Transport": 41873.25},
                           "2021": {"Industri": None, "Transport": None}}
    assert docs["Bro"]["2021"] == {"Industri": 2.68, "Transport": None}
    national = documents.sector_documents(cube, "national").collect()
    assert [(r.name, r.sectors) for r in national] == [("Sverige", {"2020": {"Transport": 70.0}})]
    three = documents.sector_documents(cube, "municipality", decimals=3).collect()
    assert {r.name: r.sectors["2020"]["Transport"] for r in three}["Ale"] == 41873.252


def test_json_lines_round_trip_keeps_nulls_and_text(spark):
    df = spark.createDataFrame(
        [("Åby", {"2020": None, "2021": 1.5}, dt.date(2130, 9, 30), ["S", "M"], None)],
        "name string, emissions map<string,double>, hitNetZero date, politicalRule array<string>, "
        "logoUrl string")
    root = tempfile.mkdtemp(prefix="publish-test-")
    schema = ("name string, emissions map<string,double>, hitNetZero date, "
              "politicalRule array<string>, logoUrl string")
    [written] = writers.publish(spark, root, {"profiles": (df, ["name"], schema)})
    assert written.documents == 1
    files = [f for f in os.listdir(written.path) if f.endswith(".json")]
    text = "".join(open(os.path.join(written.path, f), encoding="utf-8").read() for f in files)
    doc = json.loads(text.strip().splitlines()[0])
    assert doc == {"name": "Åby", "emissions": {"2020": None, "2021": 1.5},
                   "hitNetZero": "2130-09-30", "politicalRule": ["S", "M"], "logoUrl": None}
    back = writers.read_json_lines(spark, written.path, schema).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]
    assert writers.latest_path(spark, root, "profiles") == written.path
    [again] = writers.publish(spark, root, {"profiles": (df.withColumn("name", F.lit("Öby")), ["name"], schema)})
    assert writers.latest_path(spark, root, "profiles") == again.path != written.path


def test_document_changes(spark):
    schema = "name string, total double, trend map<string,double>, sectors map<string,map<string,double>>"
    same = ("same", None, {"2020": 1.0, "2021": None}, {"2020": {"a": 1.0, "b": None}})
    before = [same, ("gone", 1.0, None, None), ("null entry", 1.0, {"2020": None}, {"2020": {"a": None}}),
              ("number", 1.0, {"2020": 1.0}, None), ("to null", 2.0, {}, {"2020": {"a": 1.0}})]
    after = [("same", None, {"2021": None, "2020": 1.0}, {"2020": {"b": None, "a": 1.0}}), ("new", 1.0, None, None),
             ("null entry", 1.0, {}, {"2020": {}}), ("number", 1.5, {"2020": 1.0}, None), ("to null", None, {}, {"2020": {"a": 2.0}})]
    got = document_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), "name").collect()
    assert {r.name: (r.status, r.fields) for r in got} == {
        "gone": ("removed", []), "new": ("added", []), "null entry": ("changed", ["sectors", "trend"]),
        "number": ("changed", ["total"]), "to null": ("changed", ["sectors", "total"])}
    assert len(got) == 5
