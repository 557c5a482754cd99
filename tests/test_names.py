"""Name cleaners and number readers as column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carbonlens.functions import numbers, text

# Names below are made up or generic examples for the tests.


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_canonical_name(spark):
    got = apply(spark, text.canonical_name, [
        "  Ekbys kommun ", "Björkås kommun", "Hofors kommun", "Borås stad", "Västerås stad",
        "Falu kommun", "Region Gotland (kommun)", "Stockholms stad", "Upplands Väsby kommun",
        "Rönnvik", None, "Lund "])
    assert got == ["Ekby", "Björkå", "Hofors", "Borås", "Västerås", "Falun", "Gotland",
                   "Stockholm", "Upplands Väsby", "Rönnvik", None, "Lund"]


def test_canonical_name_genitive(spark):
    got = apply(spark, text.canonical_name_genitive, [
        "Upplands Väsby kommun", "Stockholms stad", "Hofors kommun", "Falu kommun",
        "Ekbys kommun", "Västerås stad", " Ekby kommun", None])
    assert got == ["Upplands Väsby", "Stockholm", "Hofors", "Falun", "Ekby", "Västerås",
                   " Ekby", None]


def test_normalize_label(spark):
    got = apply(spark, text.normalize_label, [
        "Borås stad", "Ekbys kommun", "Habo KOMMUN", " Håbo Municipality ", "Stad", None])
    assert got == ["Borå", "Ekby", "Habo", "Håbo", "Stad", None]


def test_title_case_and_region_display(spark):
    got = apply(spark, text.title_case_name, ["DALS-ED", "MALUNG-SÄLEN", " NORRA ÅSBY ", "ÖR2AB"])
    assert got == ["Dals-Ed", "Malung-Sälen", "Norra Åsby", "Ör2Ab"]
    regions = apply(spark, text.region_display_name, ["VÄSTRA GÖTALANDS LÄN", None, "LÄNSBYGD"])
    assert regions == ["Västra Götalands län", None, "Länsbygd"]


def test_aliases_blank_and_lists(spark):
    assert apply(spark, text.apply_aliases, ["Malung", "Upplands-Väsby", "Malung ", None]) == [
        "Malung-Sälen", "Upplands Väsby", "Malung ", None]
    assert apply(spark, text.blank_to_null, ["", " ", "x", None]) == [None, " ", "x", None]
    assert apply(spark, text.split_list, ["V,, S , ,MP,C,,Lokalpartiet", None, " , "]) == [
        ["V", "S", "MP", "C", "Lokalpartiet"], [], []]


def test_code_prefix(spark):
    assert apply(spark, text.code_prefix, ["0114 Upplands Väsby", "Källa", None]) == ["0114", None, None]
    assert apply(spark, text.strip_code_prefix, ["11000000001 Vallkaholm", "12 A B"]) == [
        "Vallkaholm", "A B"]


def test_suffix_fallback(spark):
    assert apply(spark, text.strip_suffix, ["Lunds kommun", "Lund stad ", "Lund"]) == [
        "Lund", "Lund stad", "Lund"]


def test_number_readers(spark):
    assert apply(spark, numbers.decimal_number, [" 12.5 ", "1e3", "NaN", "Infinity", "1.5d", "", None, "-", "x"]) == [
        12.5, 1000.0, None, None, None, None, None, None, None]
    assert apply(spark, numbers.dash_to_int, ["-", "35507.75", "-12.9", "", None, "abc"]) == [
        0, 35507, -12, None, None, None]
    assert apply(spark, numbers.integer_number, ["14839", " 7 ", "1.0", None]) == [14839, 7, None, None]
    assert apply(spark, lambda c: numbers.coerce_number(c, zero_fill=True), ["NaN", "3"]) == [0.0, 3.0]


def test_spaced_numbers(spark):
    assert apply(spark, numbers.parse_spaced_number, ["71 260 000", "-40 961 065", " ", None, "1.5"]) == [
        71260000.0, -40961065.0, None, None, 1.5]
    with pytest.raises(Exception, match="unparsable number 'abc'"):
        apply(spark, lambda c: numbers.parse_spaced_number(c, F.lit("cell A1")), ["abc"])


def test_round_half_even(spark):
    got = apply(spark, lambda c: numbers.round_half_even(c, 2), [2.675, 2.665, 0.125, None], "double")
    assert got == [2.68, 2.66, 0.12, None]
    assert apply(spark, lambda c: numbers.round_half_even(c, 2), [41873.2516], "double") == [41873.25]
