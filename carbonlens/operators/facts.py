"""Selections from the current cube: totals, sector rows and full sector grids.

The provider's subtotals are selected, never recomputed: a region's total is
its own subtotal row, not the sum of its municipalities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.functions.numbers import round_half_even
from carbonlens.sources.cube import ALL

COUNTRY = "Sverige"
COUNTRY_EN = "Sweden"

LEVEL_MUNICIPALITY = "municipality"
LEVEL_REGION = "region"
LEVEL_NATIONAL = "national"


def _is(column: str) -> Column:
    return F.col(column) == ALL


def _not(column: str) -> Column:
    return F.col(column) != ALL


def municipal_totals(cube: DataFrame) -> DataFrame:
    """Each municipality's total per year: sector and subsector both ``Alla``."""
    return (cube.filter(_is("sector") & _is("subsector") & _not("region") & _not("municipality"))
            .select("region", "municipality", "year", "value"))


def regional_totals(cube: DataFrame) -> DataFrame:
    """Each region's own subtotal row per year."""
    return (cube.filter(_is("sector") & _is("subsector") & _not("region") & _is("municipality"))
            .select("region", "year", "value"))


def national_totals(cube: DataFrame) -> DataFrame:
    """The country's subtotal row per year, labelled in Swedish and English."""
    return (cube.filter(_is("sector") & _is("subsector") & _is("region") & _is("municipality"))
            .select(F.lit(COUNTRY).alias("country"), F.lit(COUNTRY_EN).alias("country_en"),
                    "year", "value"))


def region_members(cube: DataFrame) -> DataFrame:
    """Sorted distinct municipalities of each region, in code-point order.

    The distinct pairs are formed first (with map-side combining), so the
    per-region list is bounded by the number of municipalities of the region,
    however many rows it has.
    """
    pairs = (cube.filter(_not("region") & _not("municipality"))
             .select("region", "municipality").distinct())
    return (pairs.groupBy("region")
            .agg(F.sort_array(F.collect_list("municipality")).alias("municipalities"))
            .select("region", "municipalities",
                    F.size("municipalities").cast("int").alias("member_count")))


def with_members(totals: DataFrame, members: DataFrame) -> DataFrame:
    """Attach each region's member list, an empty list when it has none."""
    empty = F.array().cast("array<string>")
    return (totals.join(members.select("region", "municipalities"), "region", "left")
            .withColumn("municipalities", F.coalesce("municipalities", empty)))


def sector_rows(cube: DataFrame, level: str) -> DataFrame:
    """Main-sector rows (subsector ``Alla``) of one level, with a ``name`` column."""
    sector = _not("sector") & _is("subsector")
    if level == LEVEL_MUNICIPALITY:
        rows = cube.filter(sector & _not("region") & _not("municipality"))
        name = F.col("municipality")
    elif level == LEVEL_REGION:
        rows = cube.filter(sector & _not("region") & _is("municipality"))
        name = F.col("region")
    elif level == LEVEL_NATIONAL:
        rows = cube.filter(sector & _is("region") & _is("municipality"))
        name = F.lit(COUNTRY)
    else:
        raise ValueError(f"unknown level {level!r}")
    return rows.select("region", "municipality", name.alias("name"), "year", "sector", "value")


def grid_cells(rows: DataFrame) -> Column:
    """All (year, sector) pairs of a set of sector rows, as a scalar array column.

    Its size is bounded by years times sectors and does not grow with the
    number of territories.
    """
    return rows.select(F.sort_array(F.collect_set(F.struct("year", "sector")))).scalar()


def _cell_key(year: Column, sector: Column) -> Column:
    return F.concat(year.cast("string"), F.lit("\u0001"), sector)


def fill_sector_grid(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Give every territory a row for every (year, sector) pair of its level.

    One aggregation per territory collects its cells; the shared pair list is
    a scalar subquery (bounded by years times sectors).  A map of all pairs
    with null values is merged with the territory's own cells by
    ``map_zip_with``, which matches string keys by hashing and keeps the
    pair list's order, so missing cells come out as nulls.
    """
    cells = grid_cells(rows)
    per_territory = (rows.groupBy(*keys)
                     .agg(F.collect_list(F.struct("year", "sector", "value")).alias("_cells"))
                     .withColumn("_grid", cells))
    grid = F.col("_grid")
    empty = F.map_from_arrays(
        F.transform(grid, lambda g: _cell_key(g["year"], g["sector"])),
        F.array_repeat(F.lit(None).cast("double"), F.size(grid)))
    own = F.map_from_entries(F.transform(
        F.col("_cells"), lambda c: F.struct(_cell_key(c["year"], c["sector"]), c["value"])))
    values = F.map_values(F.map_zip_with(empty, own, lambda k, blank, value: value))
    exploded = per_territory.select(*keys, F.explode(F.arrays_zip(
        grid.alias("cell"), values.alias("value"))).alias("_entry"))
    return exploded.select(
        *keys,
        F.col("_entry.cell.year").alias("year"),
        F.col("_entry.cell.sector").alias("sector"),
        F.col("_entry.value").alias("value"),
    )


def municipal_sectors(cube: DataFrame) -> DataFrame:
    rows = sector_rows(cube, LEVEL_MUNICIPALITY)
    return fill_sector_grid(rows, ["region", "municipality"]).select(
        "region", "municipality", "year", "sector", "value")


def regional_sectors(cube: DataFrame) -> DataFrame:
    rows = sector_rows(cube, LEVEL_REGION)
    return fill_sector_grid(rows, ["region"]).select("region", "year", "sector", "value")


def national_sectors(cube: DataFrame) -> DataFrame:
    rows = sector_rows(cube, LEVEL_NATIONAL)
    return fill_sector_grid(rows, ["name"]).select(
        F.col("name").alias("country"), "year", "sector", "value")


def subtotal_consistency(cube: DataFrame) -> DataFrame:
    """Compare the provider's subtotals with the sums of their parts.

    Cells are summed up by sector, then the sectors by territory and year.  The
    cube is clustered on (region, municipality, year), which serves both
    groupings: one scan, and one shuffle besides the cube's own.
    """
    is_sub, is_total = F.col("is_sub"), _is("sector")
    keys = ["region", "municipality", "year"]
    per_sector = (
        cube.select(*keys, "sector", _is("subsector").alias("is_sub"), "value")
        .repartition(*keys).groupBy(*keys, "sector")
        .agg(F.max(is_sub.cast("int")).alias("_has"),
             F.max(F.when(is_sub, F.col("value"))).alias("provided"),
             F.sum(F.when(~is_sub, F.col("value"))).alias("parts"),
             F.count(F.when(~is_sub, F.col("value"))).cast("int").alias("n_parts"))
        .filter(F.col("_has") == 1)
    )
    sector_value = F.when(~is_total, F.col("provided"))
    both = (per_sector.groupBy(*keys)
            .agg(F.collect_list(F.struct("sector", "provided", "parts", "n_parts")).alias("_rows"),
                 F.sum(sector_value).alias("_parts"), F.count(sector_value).cast("int").alias("_n_parts"))
            .select(*keys, "_parts", "_n_parts", F.inline("_rows")))
    return both.select(
        *keys, F.when(is_total, "total").otherwise("sector").alias("kind"), "sector", "provided",
        F.when(is_total, F.col("_parts")).otherwise(F.col("parts")).alias("parts"),
        F.when(is_total, F.col("_n_parts")).otherwise(F.col("n_parts")).alias("n_parts"),
    ).withColumn("gap", round_half_even(F.col("provided") - F.col("parts"), 2) + F.lit(0.0))  # no negative zero


def sector_drivers(cube: DataFrame, base_year: int = 2015) -> DataFrame:
    """Each sector's share of its territory's emissions, and its part in their change since the base year.

    Municipalities, regions (municipality ``Alla``) and the country (both
    ``Alla``), each from the provider's own sector rows.  ``position`` 1 is the
    largest sector of the year and ties share a position; ``change`` is against
    the base year, ``contribution_percent`` is that change in percent of the
    territory's base-year sum.  Null where a base value is missing or a sum is 0.

    All windows hold one territory's rows at most, so a cube clustered on the
    territory needs no further shuffle.
    """
    territory = ["region", "municipality"]
    value = F.col("value")
    in_base = F.when(F.col("year") == base_year, value)
    year = Window.partitionBy(*territory, "year")
    rows = (cube.filter(_not("sector") & _is("subsector") & value.isNotNull())
            .select(*territory, "year", "sector", "value",
                    F.sum("value").over(year).alias("_sum"),
                    F.rank().over(year.orderBy(value.desc())).alias("position"),
                    F.max(in_base).over(Window.partitionBy(*territory, "sector")).alias("_base"),
                    F.sum(in_base).over(Window.partitionBy(*territory)).alias("_base_sum")))
    change = value - F.col("_base")
    return rows.select(
        *territory, "year", "sector", "value",
        F.when(F.col("_sum") != 0, 100 * value / F.col("_sum")).alias("share_percent"),
        F.col("position").cast("int").alias("position"), change.alias("change"),
        F.when(F.col("_base_sum") != 0, 100 * change / F.col("_base_sum")).alias("contribution_percent"))
