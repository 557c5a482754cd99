"""CSV files landed as lines: ``(file, line_no, line)``.

Parsing lines with expressions, rather than handing files to a CSV reader,
keeps the line number of every record (so "the first line wins" is
well defined) and lets malformed lines be quarantined instead of silently
shifted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.numbers import integer_number

CHARGE_POINT_FILES: dict[str, str] = {
    "charge_points_municipality.csv": "municipality",
    "charge_points_region.csv": "region",
}
CHARGE_POINT_FIELDS = 12
# Zero-based field positions: territory name, rechargeable vehicles, charge points.
NAME_FIELD, VEHICLES_FIELD, POINTS_FIELD = 0, 3, 5

EMBLEM_MUNICIPALITY_FILE = "emblems_municipality.csv"
EMBLEM_REGION_FILE = "emblems_region.csv"

BYTE_ORDER_MARK = "\ufeff"
# A run between two quotes.  A doubled quote inside a field ends one run and begins the next.
_QUOTED_RUN = r'"([^"]*+)"'
# Stand for the quotes around runs while a line is cut; lines that hold them are malformed.
_OPEN, _CLOSE = "\u0002", "\u0003"


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, r"\A" + BYTE_ORDER_MARK, "")


def quoted_fields(line: Column) -> Column:
    """The fields of a fully quoted CSV line, unquoted; null unless every field is quoted."""
    shape = F.regexp_replace(line, _QUOTED_RUN, "q")
    plain = F.length(F.replace(F.regexp_replace(line, _QUOTED_RUN, ""), F.lit(","), F.lit(""))) == 0
    whole = plain & ~shape.rlike(r"\A,|,,|,\z|\A\z") & ~line.rlike(f"[{_OPEN}{_CLOSE}]")
    runs = F.regexp_replace(line, _QUOTED_RUN, f"{_OPEN}$1{_CLOSE}")
    joined = F.replace(runs, F.lit(_CLOSE + _OPEN), F.lit('"'))
    inner = F.substring(joined, F.lit(2), F.length(joined) - 2)
    return F.when(whole, F.split(inner, f"{_CLOSE},{_OPEN}"))


def _charge_point_lines(csv_lines: DataFrame) -> DataFrame:
    files = list(CHARGE_POINT_FILES)
    level = F.create_map(*[x for f, lv in CHARGE_POINT_FILES.items() for x in (F.lit(f), F.lit(lv))])
    return (csv_lines.filter(F.col("file").isin(files) & (F.col("line_no") > 0))
            .select(level[F.col("file")].alias("level"), "line_no",
                    quoted_fields(strip_bom(F.col("line"))).alias("fields"), "line"))


def read_charge_point_csv(csv_lines: DataFrame) -> DataFrame:
    """Vehicles and charge points per territory from the two charge-point files.

    ``level, line_no, name, vehicles, points``; line 0 is the header.  Lines
    without exactly 12 quoted fields are left to :func:`charge_point_quarantine`.
    """
    lines = _charge_point_lines(csv_lines)
    ok = lines.filter(F.size("fields") == CHARGE_POINT_FIELDS)
    fields = F.col("fields")
    return ok.select("level", "line_no",
                     fields[NAME_FIELD].alias("name"),
                     integer_number(fields[VEHICLES_FIELD]).alias("vehicles"),
                     integer_number(fields[POINTS_FIELD]).alias("points"))


def charge_point_quarantine(csv_lines: DataFrame) -> DataFrame:
    """Charge-point lines with a wrong field count or broken quoting."""
    lines = _charge_point_lines(csv_lines)
    bad = F.coalesce(F.size("fields") != CHARGE_POINT_FIELDS, F.lit(True))
    return lines.filter(bad).select("level", "line_no", "line")


def charge_point_header(csv_lines: DataFrame) -> DataFrame:
    """The header of each charge-point file, the byte-order mark removed and the blank first name filled."""
    heads = csv_lines.filter(F.col("file").isin(list(CHARGE_POINT_FILES)) & (F.col("line_no") == 0))
    fields = quoted_fields(strip_bom(F.col("line")))
    named = F.transform(fields, lambda f, i: F.when((i == 0) & (f == ""), F.lit("name")).otherwise(f))
    return heads.select("file", named.alias("columns"))


def emblem_rows(csv_lines: DataFrame, level: str) -> DataFrame:
    """Data lines of an emblem table.

    Municipality file: ``line_no, name, code, region, url`` split on commas.
    Region file: ``line_no, name, url`` split at the first comma.
    """
    if level == "municipality":
        rows = csv_lines.filter((F.col("file") == EMBLEM_MUNICIPALITY_FILE) & (F.col("line_no") > 0))
        parts = F.split(F.col("line"), ",", 4)
        return rows.select("line_no",
                           F.try_element_at(parts, F.lit(1)).alias("name"),
                           F.try_element_at(parts, F.lit(2)).alias("code"),
                           F.try_element_at(parts, F.lit(3)).alias("region"),
                           F.try_element_at(parts, F.lit(4)).alias("url"))
    if level == "region":
        rows = csv_lines.filter((F.col("file") == EMBLEM_REGION_FILE) & (F.col("line_no") > 0))
        parts = F.split(F.col("line"), ",", 2)
        return rows.select("line_no",
                           F.try_element_at(parts, F.lit(1)).alias("name"),
                           F.try_element_at(parts, F.lit(2)).alias("url"))
    raise ValueError(f"unknown level {level!r}")


def read_csv_table(spark, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV file with a header line, naming the columns by position.

    All fields are read as text (numbers are parsed by the operators that use
    them); a blank first header, as written by spreadsheet exports, gets the
    first given name; a byte-order mark in front of the first header is
    removed by the reader.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).option("header", "true").option("quote", '"')
            .option("escape", '"').option("encoding", "UTF-8").csv(path))
