"""Spreadsheet grids: promote headers and keep only data rows.

Sheets land as rows of cell texts, ``(source, row_no, cells)``, with a
preamble above the header, unit rows below it and footers at the end.  The
layout of each source is a small table of parameters, so every sheet is
handled by the same vectorised filters at once.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions.numbers import coerce_number, parse_spaced_number

# The zero-based sheet row that holds each source's header; other sources use row 0.
HEADER_ROWS: dict[str, int] = {
    "national_series": 4,
    "ecommerce": 5,
    "ev_share_history": 2,
    "ev_registrations": 3,
    "population": 2,
    "climate_plans": 1,
}
DEFAULT_HEADER_ROW = 0
# Unit rows directly below the header, which carry no data.
UNIT_ROWS: dict[str, tuple[int, ...]] = {
    "ev_registrations": (4, 5, 6),
    "cycle_paths": (1, 2),
}
# Sources whose data rows must start with a digit (code-prefixed labels).
DIGIT_LABEL_SOURCES: tuple[str, ...] = ("population",)
# Sources whose data rows need a label and at least one value.
LABELLED_VALUE_SOURCES: tuple[str, ...] = ("national_series", "ecommerce")


def _lookup(mapping: Mapping[str, int], key: Column, default: int) -> Column:
    pairs: list[Column] = []
    for name, row in mapping.items():
        pairs.extend([F.lit(name), F.lit(row)])
    return F.coalesce(F.create_map(*pairs)[key], F.lit(default))


def header_row_of(source: Column, header_rows: Mapping[str, int] = HEADER_ROWS) -> Column:
    """The header row number of each row's source."""
    return _lookup(header_rows, source, DEFAULT_HEADER_ROW).cast("bigint")


def cell(index: int, cells: str = "cells") -> Column:
    """The cell at a zero-based position, null when the row is shorter."""
    return F.try_element_at(F.col(cells), F.lit(index + 1))


def distinct_rows(sheet_rows: DataFrame) -> DataFrame:
    """Repeated ``(source, row_no)`` rows are copies; keep one."""
    return sheet_rows.dropDuplicates(["source", "row_no"])


def _is_unit_row(source: Column, row_no: Column) -> Column:
    test = F.lit(False)
    for name, rows in UNIT_ROWS.items():
        test = test | ((source == name) & row_no.isin(list(rows)))
    return test


def data_rows(sheet_rows: DataFrame, source: str | None = None) -> DataFrame:
    """Data rows of every source (or of one): below the header, no unit rows or footers."""
    rows = sheet_rows if source is None else sheet_rows.filter(F.col("source") == source)
    rows = distinct_rows(rows)
    src, row_no = F.col("source"), F.col("row_no")
    keep = (row_no > header_row_of(src)) & ~_is_unit_row(src, row_no)
    first = cell(0)
    digit_label = F.coalesce(first.rlike(r"\A[0-9]"), F.lit(False))
    later = F.slice(F.col("cells"), 2, F.greatest(F.size("cells") - 1, F.lit(0)))
    has_value = F.exists(later, lambda c: c.isNotNull())
    keep = keep & (~src.isin(list(DIGIT_LABEL_SOURCES)) | digit_label)
    keep = keep & (~src.isin(list(LABELLED_VALUE_SOURCES)) | (first.isNotNull() & has_value))
    return rows.filter(keep).select("source", "row_no", "cells")


def header_rows(sheet_rows: DataFrame) -> DataFrame:
    """``(source, header)``: each source's header cells; a source without a header row fails the job."""
    header = F.when(F.col("row_no") == header_row_of(F.col("source")), F.col("cells"))
    missing = F.raise_error(F.concat(F.lit("sheet source has no header row: "), F.col("source")))
    return (sheet_rows.groupBy("source").agg(F.first(header, ignorenulls=True).alias("header"))
            .select("source", F.coalesce("header", missing.cast("array<string>")).alias("header")))


def year_cells(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Cells under four-digit headers: ``source, row_no, position, label, year, value``.

    Each data row gives one output row per year of its header, with null where
    the row is shorter; ``label`` is the row's first cell.
    """
    years = F.filter(F.transform("header", lambda text, i: F.struct(i.alias("position"), text.alias("text"))),
                     lambda h: F.coalesce(h["text"].rlike(r"\A[0-9]{4}\z"), F.lit(False)))
    return (rows.join(F.broadcast(headers), "source")
            .select("source", "row_no", "cells", F.explode(years).alias("at"))
            .select("source", "row_no", F.col("at.position").alias("position"), cell(0).alias("label"),
                    F.col("at.text").cast("int").alias("year"),
                    F.try_element_at("cells", F.col("at.position") + 1).alias("value")))


def named_cells(sheet_rows: DataFrame, source: str | None = None) -> DataFrame:
    """One row per data cell: ``source, row_no, position, column, value``.

    ``column`` is the header text at the cell's position, or ``col<position>``
    where the header cell is null, empty or missing.  The header table has one
    row per source, so it is broadcast.  A source without a header row fails
    the job with its name.
    """
    rows = data_rows(sheet_rows, source)
    headers = header_rows(sheet_rows if source is None
                          else sheet_rows.filter(F.col("source") == source))
    joined = rows.join(F.broadcast(headers), "source", "left")
    exploded = joined.select("source", "row_no", "header",
                              F.posexplode_outer("cells").alias("position", "value"))
    exploded = exploded.filter(F.col("position").isNotNull())
    name = F.try_element_at(F.col("header"), F.col("position") + 1)
    column = F.when(name.isNull() | (name == ""),
                    F.concat(F.lit("col"), F.col("position").cast("string"))).otherwise(name)
    return exploded.select("source", "row_no", F.col("position").cast("int").alias("position"),
                           column.alias("column"), "value")


# National sheet: variable rows, year columns 1990-2024.  E-commerce sheet:
# country rows, year columns 2020-2025, of which only the country's own row counts.
NATIONAL_SOURCE = "national_series"
ECOMMERCE_SOURCE = "ecommerce"
NATIONAL_YEARS = (1990, 2024)
ECOMMERCE_YEARS = (2020, 2025)
ECOMMERCE_COUNTRY = "Sverige"


def national_year_cells(sheet_rows: DataFrame) -> DataFrame:
    """Year cells of the national and e-commerce sheets, parsed.

    ``source, row_no, position, variable, year, raw, value``.  Space-grouped
    numbers are parsed; a cell that does not parse fails the job, naming its
    source, row and column.
    """
    rows = sheet_rows.filter(F.col("source").isin(NATIONAL_SOURCE, ECOMMERCE_SOURCE))
    years = year_cells(data_rows(rows), header_rows(rows)).withColumnRenamed("label", "variable")
    in_range = (
        ((F.col("source") == NATIONAL_SOURCE) & F.col("year").between(*NATIONAL_YEARS))
        | ((F.col("source") == ECOMMERCE_SOURCE) & F.col("year").between(*ECOMMERCE_YEARS)))
    years = years.filter(in_range & ((F.col("source") == NATIONAL_SOURCE)
                                     | (F.col("variable") == ECOMMERCE_COUNTRY)))
    where = F.concat_ws(" ", F.lit("source"), F.col("source"), F.lit("row"),
                        F.col("row_no").cast("string"), F.lit("column"), F.col("year").cast("string"))
    return years.select("source", "row_no", "position", "variable", "year",
                        F.col("value").alias("raw"),
                        parse_spaced_number(F.col("value"), where).alias("value"))


def load_national_series(sheet_rows: DataFrame) -> DataFrame:
    """National values per variable and year: ``source, variable, year, value``."""
    return national_year_cells(sheet_rows).select("source", "variable", "year", "value")


# Headings of the label columns of the provider's wide workbook and the fact columns they fill.
CUBE_LABELS: dict[str, str] = {
    "Huvudsektor": "sector",
    "Undersektor": "subsector",
    "Län": "region",
    "Kommun": "municipality",
}
# The workbook's heading takes two rows: years in the first, labels in the second.
CUBE_YEAR_ROW = 5
CUBE_LABEL_ROW = 6


def wide_workbook_facts(sheet: DataFrame, labels: Mapping[str, str] = CUBE_LABELS,
                        year_row: int = CUBE_YEAR_ROW, label_row: int = CUBE_LABEL_ROW) -> DataFrame:
    """Cube cells from the provider's wide workbook: one column per year becomes one row per year.

    ``sheet`` has ``row_no`` and ``cells``.  The first columns, as many as there
    are labels, take their headings from ``label_row``, the others from
    ``year_row``; of those, four digits name a year and anything else is
    ignored.  A missing label heading raises ValueError.  A cell that is not a
    number, or is missing in a short row, gives null.  Only the two heading
    rows reach the driver.  Numbers are read after a row is split up, by one
    expression for all years.  Returns ``sector, subsector, region,
    municipality, year, value``.
    """
    heading = {r.row_no: r.cells for r in sheet.filter(F.col("row_no").isin(year_row, label_row))
               .select("row_no", "cells").distinct().collect()}
    names = (heading.get(label_row) or [])[:len(labels)]
    missing = [label for label in labels if label not in names]
    if missing:
        raise ValueError(f"the workbook lacks the headings {', '.join(missing)}")
    years = [(i, text) for i, text in enumerate(heading.get(year_row) or [])
             if i >= len(labels) and text and re.fullmatch("[0-9]{4}", text)]
    cells = F.array(*[F.struct(F.lit(int(text)).alias("year"), cell(i).alias("text"))
                      for i, text in years]).cast("array<struct<year:int,text:string>>")
    return (sheet.filter(F.col("row_no") > max(year_row, label_row))
            .select(*[cell(names.index(label)).alias(column) for label, column in labels.items()],
                    F.explode(cells).alias("_at"))
            .select(*labels.values(), "_at.year", coerce_number(F.col("_at.text")).alias("value")))
