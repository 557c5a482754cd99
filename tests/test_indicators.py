"""Sheet promotion and side indicators on small inline grids."""

from __future__ import annotations

import datetime as dt

import pytest

from carbonlens.operators import indicators
from carbonlens.sources import sheets
from carbonlens.sources.csv_lines import charge_point_quarantine, read_charge_point_csv
from tests.conftest import cells_frame, sheet_frame

EV_SHARES = [2.64385692, 1.28865979, 1.64383562, 5.02873563, 7.08860759, 27.33812950,
             41.72767204, 55.61719834, 54.90566038, 48.86128364]

# Sheet rows, CSV lines and names below are made up for the tests.


def test_header_promotion(spark):
    rows = sheet_frame(spark, [
        ("cycle_paths", 0, ["Kommun", "Enskild", None, ""]),
        ("cycle_paths", 1, [None, "meter", "meter", "meter"]),
        ("cycle_paths", 2, [None, None, None, None]),
        ("cycle_paths", 10, ["Ale", "1.5", "-", "x\ny", "extra"]),
        ("cycle_paths", 10, ["Ale", "1.5", "-", "x\ny", "extra"]),
        ("population", 2, [None, "2025M12"]),
        ("population", 5, ["1440 Ale", "32620"]),
        ("population", 99, ["Källa: statistik", None]),
    ])
    named = sheets.named_cells(rows).orderBy("source", "row_no", "position").collect()
    assert [(r.source, r.row_no, r.position, r.column, r.value) for r in named] == [
        ("cycle_paths", 10, 0, "Kommun", "Ale"),
        ("cycle_paths", 10, 1, "Enskild", "1.5"),
        ("cycle_paths", 10, 2, "col2", "-"),
        ("cycle_paths", 10, 3, "col3", "x\ny"),
        ("cycle_paths", 10, 4, "col4", "extra"),
        ("population", 5, 0, "col0", "1440 Ale"),
        ("population", 5, 1, "2025M12", "32620"),
    ]


def test_missing_header_fails(spark):
    rows = sheet_frame(spark, [("ecommerce", 7, ["Sverige", "1"])])
    with pytest.raises(Exception, match="no header row: ecommerce"):
        sheets.named_cells(rows).collect()


def national_rows(spark):
    return sheet_frame(spark, [
        ("national_series", 4, ["Variabel", "2020", "2021", "2000"]),
        ("national_series", 5, ["Terr_CO2e_foss", "1 000", "1100", None]),
        ("national_series", 6, ["Terr_CO2e_bio", "200", "210", None]),
        ("national_series", 7, ["Kons_utlandet", "300", "310", "500"]),
        ("national_series", 8, ["Annat", "9", "9", "9"]),
        ("national_series", 9, ["Källa", None, None, None]),
        ("ecommerce", 5, ["Land", "2020", "2025"]),
        ("ecommerce", 6, ["Norden", "5", "5"]),
        ("ecommerce", 7, ["Sverige", None, "7 5"]),
    ])


def test_national_categories_and_totals(spark):
    totals = {r.year: (r.total, r.n_categories)
              for r in indicators.yearly_totals(national_rows(spark)).collect()}
    assert totals == {2020: (1500.0, 3), 2021: (1620.0, 3), 2000: (500.0, 1), 2025: (75.0, 1)}
    cats = {(r.category, r.year): r.value for r in indicators.national_categories(national_rows(spark)).collect()}
    assert cats[("fossil", 2020)] == 1000.0
    assert cats[("e_commerce", 2020)] is None
    assert cats[("total", 2025)] == 75.0
    assert ("Annat", 2020) not in cats


def test_unparsable_national_cell_fails(spark):
    rows = sheet_frame(spark, [("national_series", 4, ["Variabel", "1990"]),
                               ("national_series", 5, ["Terr_CO2e_foss", "12 abc"])])
    with pytest.raises(Exception, match="row 5 column 1990"):
        sheets.load_national_series(rows).collect()


def test_charge_points(spark):
    lines = spark.createDataFrame([
        ("charge_points_municipality.csv", 0, '\ufeff"","a","b","Antal laddbara fordon","c","Antal laddpunkter","d","e","f","g","h","i"'),
        ("charge_points_municipality.csv", 1, '"BJURHOLM","1","2","48","3","0","0","0","0","0","0","0"'),
        ("charge_points_municipality.csv", 2, '"DALS-ED","1","2","100","3","4","0","0","0","0","0","0"'),
        ("charge_points_municipality.csv", 3, '"SHORT","1","2"'),
        ("charge_points_municipality.csv", 4, '"Q ""X""","1","2","x","3","4","0","0","0","0","0","0"'),
        ("charge_points_region.csv", 1, '"VÄSTRA GÖTALANDS LÄN","1","2","30","3","10","0","0","0","0","0","0"'),
    ], "file string, line_no bigint, line string")
    parsed = {(r.level, r.line_no): (r.name, r.vehicles, r.points)
              for r in read_charge_point_csv(lines).collect()}
    assert parsed[("municipality", 1)] == ("BJURHOLM", 48, 0)
    assert parsed[("municipality", 4)] == ('Q "X"', None, 4)
    assert parsed[("region", 1)] == ("VÄSTRA GÖTALANDS LÄN", 30, 10)
    assert ("municipality", 3) not in parsed
    assert [r.line_no for r in charge_point_quarantine(lines).collect()] == [3]
    ratios = {r.name: r.ev_per_point for r in indicators.ev_per_charge_point(lines).collect()}
    assert ratios["Bjurholm"] is None
    assert ratios["Dals-Ed"] == 25.0
    assert ratios["Västra Götalands län"] == 3.0


def test_bike_metres_per_capita(spark):
    rows = sheet_frame(spark, [
        ("cycle_paths", 0, ["Kommun", "Enskild", "Kommunal", "Statlig", "Totalt"]),
        ("cycle_paths", 3, ["Ale", "90000.9", "3000.5", "659.19", None]),
        ("cycle_paths", 4, ["Malung", "-", "-", "10", None]),
        ("cycle_paths", 5, ["Tomt", "1", "", "1", None]),
        ("population", 2, [None, "2025M12"]),
        ("population", 3, ["1440 Ale", "32620"]),
        ("population", 4, ["2023 Malung-Sälen", "0"]),
    ])
    got = {r.name: (r.metres, r.population, r.metres_per_capita)
           for r in indicators.bike_metres_per_capita(rows).collect()}
    assert got["Ale"] == (93659, 32620, pytest.approx(93659 / 32620, rel=1e-4))
    assert got["Malung-Sälen"] == (10, 0, None)
    assert got["Tomt"] == (None, None, None)


def cube(spark):
    loaded = dt.datetime(2024, 1, 1)
    return cells_frame(spark, [
        ("Alla", "Alla", "Norrlän", "Ale", 2020, 1.0, loaded),
        ("Alla", "Alla", "Norrlän", "Alla", 2020, 1.0, loaded),
    ])


def test_consumption_per_capita(spark):
    from carbonlens.sources.cube import current_cube
    rows = sheet_frame(spark, [
        ("consumption", 0, ["kommunnamn", "Total_emissions_per_capita", "a", "b", "c", "Level"]),
        ("consumption", 1, ["Ale", "5314.5", None, None, None, "municipality"]),
        ("consumption", 2, ["Norrlän", "NaN", None, None, None, "county"]),
        ("consumption", 3, ["Okänd", "1", None, None, None, "municipality"]),
        ("consumption", 4, ["Ale", "1", None, None, None, "county"]),
    ])
    got = {(r.level, r.name): r.tonnes_per_capita
           for r in indicators.consumption_per_capita(rows, current_cube(cube(spark))).collect()}
    assert got == {("municipality", "Ale"): pytest.approx(5.3145), ("county", "Norrlän"): None}


def test_procurement_score(spark):
    # Made-up links and survey answers for the test.
    rows = sheet_frame(spark, [
        ("procurement_links", 0, ["Kommun", "Länk\nKlimat\nkrav"]),
        ("procurement_links", 1, ["Ale", "https://example.org/a.pdf"]),
        ("procurement_links", 2, ["Bro", ""]),
        ("procurement_links", 3, ["Ekby", None]),
        ("procurement_survey", 0, ["ORG_NAMN", "BINÄRT_UTFALL"]),
        ("procurement_survey", 1, ["Ales kommun", "0"]),
        ("procurement_survey", 2, ["Bros kommun", "0"]),
        ("procurement_survey", 3, ["Ekbys kommun", "1"]),
        ("procurement_survey", 4, ["Ekby kommun", None]),
    ])
    got = {r.name: (r.link, r.score) for r in indicators.procurement_score(rows).collect()}
    assert got == {"Ale": ("https://example.org/a.pdf", 2), "Bro": (None, 0), "Ekby": (None, 1)}


def test_governing_coalition(spark):
    header = [None, None, "Parti KSO", "SD 2022", "M 2022", "KD 2022", "L 2022", "C 2022",
              "MP 2022", "S 2022", "V 2022", "Annat parti, ange vilket eller vilka"]
    rows = sheet_frame(spark, [
        ("political_rule", 0, header),
        ("political_rule", 1, ["Län", "Hofors kommun", None, "SD", None, "KD", None, None, None,
                               "S", None, " Lokalpartiet,, Bygdelistan "]),
        ("political_rule", 2, ["Län", "Ekbys kommun", "M", None, "M", None, None, None, None,
                               None, None, None]),
    ])
    got = {r.name: (r.rule, r.kso) for r in indicators.governing_coalition(rows).collect()}
    assert got == {"Hofors": (["SD", "KD", "S", "Lokalpartiet", "Bygdelistan"], ""),
                   "Ekby": (["M"], "M")}


def test_named_cell_query_keeps_values(spark):
    rows = sheet_frame(spark, [("procurement_links", 0, ["Kommun", "Länk"]),
                               ("procurement_links", 1, ["Ale", " "])])
    [row] = indicators.blank_to_null_rows(rows).collect()
    assert row.link == " "
