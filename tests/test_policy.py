"""Budgets when cuts start late, policy groups, publishing settings and hand-written levels; all rows are made up for the tests."""

from __future__ import annotations

import csv
import glob
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from carbonlens.operators import facts
from carbonlens.operators.budget import needed_cut
from carbonlens.operators.ordering import with_global_position
from carbonlens.operators.trends import OutlookParams
from carbonlens.plans import comparisons, outlook
from carbonlens.sources.cube import current_cube
from tests.conftest import cells_frame

AT, LATER = datetime(2024, 1, 1), datetime(2025, 1, 1)
PARAMS = OutlookParams(current_year=2026)


def totals(region: str, municipality: str, values: dict[int, float | None], at: datetime = AT) -> list[tuple]:
    return [("Alla", "Alla", region, municipality, year, value, at) for year, value in values.items()]


def test_needed_cut_is_the_smallest_that_is_enough(spark):
    cases = [(100.0, 1000.0, 5), (100.0, 500.0, 5), (100.0, 499.0, 5), (100.0, 250.0, 25), (100.0, 100.0, 9), (100.0, 99.0, 9),
             (0.0, 0.0, 3), (0.0, -1.0, 3), (None, 1.0, 3), (100.0, 60.0, 1)]
    rows = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i int, first double, remaining double, years int")
    cuts = [r.cut for r in rows.select("i", needed_cut(F.col("first"), F.col("remaining"), F.col("years")).alias("cut")).orderBy("i").collect()]
    assert cuts[0] == cuts[1] == cuts[6] == 0 and cuts[5] is cuts[7] is cuts[8] is cuts[9] is None
    for (first, remaining, years), cut in zip(cases[2:5], cuts[2:5]):
        emitted = lambda r: sum(first * (1 - r) ** k for k in range(years))
        assert emitted(cut) <= remaining * (1 + 1e-9) and emitted(cut - 1e-6) > remaining


def test_waiting_costs_a_steeper_cut(spark):
    flat = dict.fromkeys(range(2015, 2025), 10.0)
    cells = cells_frame(spark, totals("Länet", "Ale", flat) + totals("Länet", "Alla", dict.fromkeys(flat, 50.0))
                        + totals("Länet", "Ny", {2024: 1.0}))
    rows = {(r.municipality, r.start_year): r for r in comparisons.cost_of_delay(cells, PARAMS).collect()}
    assert set(rows) == {(name, year) for name in ("Ale", "Alla") for year in range(2026, 2051)}
    assert rows["Ale", 2026].needed_percent == pytest.approx(11.72, abs=1e-5)
    assert rows["Alla", 2030].emitted == pytest.approx(200)
    budget = sum(10 * (1 - 0.1172) ** k for k in range(25))
    cut = rows["Ale", 2030].needed_percent / 100
    assert 40 + sum(10 * (1 - cut) ** k for k in range(21)) == pytest.approx(budget, abs=1e-4)
    assert rows["Ale", 2050].needed_percent is None and rows["Ale", 2050].remaining == pytest.approx(budget - 240)


def test_regions_by_their_own_subtotals(spark):
    cells = cells_frame(spark, totals("Norr", "Alla", {2020: 5.0, 2021: 7.0}) + totals("Norr", "Alla", {2021: 9.0}, LATER)
                        + totals("Norr", "Bo", {2020: 1.0}) + totals("Norr", "Ale", {2020: 1.0}) + totals("Tomt", "Alla", {2020: 3.0, 2021: None})
                        + totals("Alla", "Alla", {2021: 99.0}))
    cube = current_cube(cells)
    got = facts.with_members(facts.regional_totals(cube), facts.region_members(cube)).collect()
    assert {(r.region, r.year): (r.value, r.municipalities) for r in got} == {
        ("Norr", 2020): (5.0, ["Ale", "Bo"]), ("Norr", 2021): (9.0, ["Ale", "Bo"]), ("Tomt", 2020): (3.0, []), ("Tomt", 2021): (None, [])}
    assert {r.year: r.value for r in facts.national_totals(cube).collect()} == {2021: 99.0}
    rows = {r.region: r for r in outlook.regional_outlook(cells, PARAMS).collect()}
    assert rows["Norr"].slope == pytest.approx(4) and rows["Norr"].municipalities == ["Ale", "Bo"]
    assert rows["Tomt"].slope is None and rows["Tomt"].municipalities == []


def test_sector_grids_fill_pairs_that_another_territory_has(spark):
    rows = [("Transport", "Alla", "Norr", "Bo", 2020, 1.0, AT), ("Transport", "Alla", "Norr", "Bo", 2021, None, AT),
            ("Jordbruk", "Alla", "Norr", "Ale", 2021, 4.0, AT), ("Jordbruk", "Åker", "Norr", "Ale", 2020, 9.0, AT),
            ("Transport", "Alla", "Norr", "Alla", 2020, 2.0, AT), ("Jordbruk", "Alla", "Syd", "Alla", 2020, 3.0, AT),
            ("Jordbruk", "Alla", "Alla", "Alla", 2020, None, AT)]
    cube = current_cube(cells_frame(spark, rows))
    municipal = {(r.municipality, r.sector, r.year): r.value for r in facts.municipal_sectors(cube).collect()}
    assert municipal == {("Bo", "Transport", 2020): 1.0, ("Bo", "Transport", 2021): None, ("Bo", "Jordbruk", 2021): None,
                         ("Ale", "Transport", 2020): None, ("Ale", "Transport", 2021): None, ("Ale", "Jordbruk", 2021): 4.0}
    assert {(r.region, r.sector, r.year): r.value for r in facts.regional_sectors(cube).collect()} == {
        ("Norr", "Transport", 2020): 2.0, ("Norr", "Jordbruk", 2020): None, ("Syd", "Transport", 2020): None, ("Syd", "Jordbruk", 2020): 3.0}
    assert {(r.sector, r.year): r.value for r in facts.national_sectors(cube).collect()} == {("Jordbruk", 2020): None}


def test_names_sort_by_code_point_over_partitions(spark):
    names = ["Öckerö", "Ale", "ale", "Ängelholm", "Åre", "Zorn", "Bo", "Åre"]
    rows = with_global_position(spark.createDataFrame([(n,) for n in names], "name string").repartition(4), "name", 3).collect()
    assert [r.name for r in sorted(rows, key=lambda r: r.position)] == sorted(names)
    assert sorted(r.position for r in rows) == list(range(1, 9))
