"""Territory dimension, emblem lookups, search ranking and claim selection."""

from __future__ import annotations

import json

import pytest

from carbonlens.operators import territories

# Search responses, claims, redirects and emblem lines below are made up for the tests.


def responses(spark, items):
    return spark.createDataFrame(items, "name string, body string")


def search_body(hits):
    return json.dumps({"search": [{"id": i, "label": label, "description": "d"} for i, label in hits]})


def claims_body(entity, claims):
    return json.dumps({"entities": {entity: {"id": entity, "claims": claims}}})


def statement(value=None):
    snak = {"snaktype": "value"}
    if value is not None:
        snak["datavalue"] = {"value": value, "type": "string"}
    return {"mainsnak": snak}


def test_territory_hierarchy(spark):
    codes = spark.createDataFrame([
        (0, None, "Regionala indelningar"), (4, "Kod", "Namn"),
        (6, "01", "Stockholms län"), (7, "01", "Stockholm county"),
        (8, "0114", " Upplands Väsby "),
    ], "row_no bigint, code string, name string")
    [row] = territories.territory_hierarchy(codes).collect()
    assert (row.code, row.municipality, row.region) == ("0114", "Upplands Väsby", "Stockholms län")
    orphan = codes.unionByName(spark.createDataFrame([(9, "0299", "Ingen")], codes.schema))
    with pytest.raises(Exception, match="no region row for municipality code 0299"):
        territories.territory_hierarchy(orphan).collect()


def test_lookups(spark):
    lines = spark.createDataFrame([
        ("emblems_municipality.csv", 0, "Kommun,Kod,Län,coatOfArms"),
        ("emblems_municipality.csv", 1, "Lund,1281,Skåne län,"),
        ("emblems_municipality.csv", 2, "Lund,1281,Skåne län,https://x/lund2.svg"),
        ("emblems_municipality.csv", 3, "Ekby,1,L,https://x/ekby.svg"),
        ("emblems_region.csv", 0, "Län,coatOfArms"),
        ("emblems_region.csv", 1, "Skåne län,https://x/sk,ane.svg"),
    ], "file string, line_no bigint, line string")
    names = spark.createDataFrame([("Lund",), ("Lunds kommun",), ("Ekbys kommun",), ("Okänd",)], "name string")
    got = {r.name: (r.match, r.url) for r in territories.lookup_with_fallback(names, lines).collect()}
    assert got == {"Lund": ("exact", None), "Lunds kommun": ("fallback", None),
                   "Ekbys kommun": ("fallback", "https://x/ekby.svg"), "Okänd": ("none", None)}
    regions = spark.createDataFrame([("Skåne län",), ("Annat län",)], "region string")
    got = {r.region: r.url for r in territories.lookup_exact(regions, lines).collect()}
    assert got == {"Skåne län": "https://x/sk,ane.svg", "Annat län": None}
