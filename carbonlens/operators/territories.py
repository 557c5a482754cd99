"""The territory dimension and name lookups.

The code list gives each municipality code the region named by its two-digit
prefix.  Region codes have two digits, so there are at most 100 of them: the
region side is broadcast with that bound.  Emblem lookups pick the first
matching line of an emblem table, by exact name or by the name without its
legal suffix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.functions import text
from carbonlens.operators.indicators import POLITICAL_NAME_CELL, POLITICAL_RULE, cube_municipalities, cube_regions
from carbonlens.sources import sheets
from carbonlens.sources.csv_lines import emblem_rows
from carbonlens.sources.sheets import cell

REGION_CODE_LENGTH = 2


def territory_hierarchy(codes: DataFrame) -> DataFrame:
    """Municipalities with their region: ``code, municipality, region``.

    Rows whose code is not all digits (the preamble) are ignored.  A
    municipality whose prefix names no region fails the job with its code.
    """
    numbered = codes.filter(F.col("code").rlike(r"\A[0-9]+\z"))
    regions = (numbered.filter(F.length("code") == REGION_CODE_LENGTH)
               .groupBy("code").agg(F.min_by("name", "row_no").alias("region"))
               .select(F.col("code").alias("_prefix"), "region", F.lit(True).alias("_matched")))
    municipalities = numbered.filter(F.length("code") > REGION_CODE_LENGTH).select(
        "code", text.strip_ws(F.col("name")).alias("municipality"),
        F.substring("code", 1, REGION_CODE_LENGTH).alias("_prefix"))
    joined = municipalities.join(F.broadcast(regions), "_prefix", "left")
    missing = F.raise_error(F.concat(F.lit("no region row for municipality code "), F.col("code")))
    region = F.when(F.col("_matched"), F.col("region")).otherwise(missing.cast("string"))
    return joined.select("code", "municipality", region.alias("region"))


def distinct_regions(codes: DataFrame) -> DataFrame:
    """Distinct region names assigned to at least one municipality."""
    return territory_hierarchy(codes).select("region").distinct()


def _first_line(rows: DataFrame) -> DataFrame:
    """One row per emblem name: the URL of its lowest line, blank as null."""
    return (rows.groupBy("name").agg(F.min_by("url", "line_no").alias("url"))
            .withColumn("url", text.blank_to_null(F.col("url"))))


def lookup_names(sheet_rows: DataFrame, cube: DataFrame) -> DataFrame:
    """Names to look emblems up for: cube municipalities and raw political-sheet names."""
    political = sheets.data_rows(sheet_rows, POLITICAL_RULE).select(
        cell(POLITICAL_NAME_CELL).alias("name"))
    return (cube_municipalities(cube).unionByName(political)
            .filter(F.col("name").isNotNull()).distinct())


def emblem_table(csv_lines: DataFrame, level: str) -> DataFrame:
    """``name, url`` of a level's emblem lines; the first line of a name counts."""
    return _first_line(emblem_rows(csv_lines, level))


def lookup_with_fallback(names: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Municipality emblem per name: exact name first, else the name without its suffix.

    ``name, match, url``; ``match`` is ``exact``, ``fallback`` or ``none``.
    The fallback is taken only when no line matches exactly, not when the
    exact line's URL is blank.
    """
    table = emblem_table(csv_lines, "municipality")
    exact = table.select(F.col("name"), F.lit(True).alias("_exact"), F.col("url").alias("_exact_url"))
    fallback = table.select(F.col("name").alias("_fallback_name"),
                            F.lit(True).alias("_fallback"), F.col("url").alias("_fallback_url"))
    keyed = names.select("name", text.strip_suffix(F.col("name")).alias("_fallback_name"))
    joined = keyed.join(exact, "name", "left").join(fallback, "_fallback_name", "left")
    match = (F.when(F.col("_exact"), F.lit("exact"))
             .when(F.col("_fallback"), F.lit("fallback")).otherwise(F.lit("none")))
    url = F.when(F.col("_exact"), F.col("_exact_url")).otherwise(F.col("_fallback_url"))
    return joined.select("name", match.alias("match"), url.alias("url"))


def lookup_exact(regions: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Region emblem by exact name: ``region, url``; the first matching line wins."""
    table = emblem_table(csv_lines, "region").withColumnRenamed("name", "region")
    return regions.join(table, "region", "left").select("region", "url")


def cube_region_names(cube: DataFrame) -> DataFrame:
    return cube_regions(cube).withColumnRenamed("name", "region")
