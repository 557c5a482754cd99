"""Checks before publication: gaps in the totals and names that fail to join.

Both audits compare a set of names that should be there with the names that
are, by one outer join per audit on pre-aggregated names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.operators.facts import municipal_totals
from carbonlens.sources.cube import ALL

# Years of the totals that a release must hold.
EXPECTED_YEARS = (1990, 2000, 2005, 2010, 2015, 2020, 2021, 2022, 2023, 2024)


def release_findings(cube: DataFrame, hierarchy: DataFrame,
                     expected_years: tuple[int, ...] = EXPECTED_YEARS) -> DataFrame:
    """What stands against publishing the municipal totals: ``finding, municipality, year``.

    For each municipality listed in ``hierarchy`` and each expected year:
    ``absent`` without a total row, ``empty`` with a null total,
    ``not_positive`` with a total of 0 or less.  ``unlisted`` marks totals of
    municipalities that are not listed, and ``unexpected_year`` (municipality
    ``Alla``) a year of the cube that is not expected.  No rows: the release passes.

    Each municipality's years are gathered into arrays, bounded by the number
    of years, and compared there, so no grid of names and years is joined.
    """
    expected = F.array(*[F.lit(y) for y in expected_years])
    none = F.array().cast("array<int>")
    listed = (hierarchy.select("municipality").filter(F.col("municipality").isNotNull()).distinct()
              .withColumn("_listed", F.lit(True)))
    reported = municipal_totals(cube).groupBy("municipality").agg(
        F.collect_set("year").alias("_years"),
        F.collect_set(F.when(F.col("value").isNull(), F.col("year"))).alias("_empty"),
        F.collect_set(F.when(F.col("value") <= 0, F.col("year"))).alias("_low"))

    def found(name: str, years: Column) -> Column:
        return F.transform(years, lambda y: F.struct(F.lit(name).alias("finding"), y.alias("year")))

    of_listed = F.concat(
        found("absent", F.array_except(expected, F.coalesce("_years", none))),
        found("empty", F.array_intersect(expected, F.coalesce("_empty", none))),
        found("not_positive", F.array_intersect(expected, F.coalesce("_low", none))))
    findings = (reported.join(listed, "municipality", "full")
                .select("municipality", F.explode(F.when(F.col("_listed"), of_listed)
                                                  .otherwise(found("unlisted", F.col("_years")))).alias("_f"))
                .select("_f.finding", "municipality", "_f.year"))
    unexpected = (cube.select("year").distinct().filter(~F.col("year").isin(*expected_years))
                  .select(F.lit("unexpected_year").alias("finding"), F.lit(ALL).alias("municipality"), "year"))
    return findings.unionByName(unexpected)


def _folded(name: Column) -> Column:
    """A name without case, hyphens and white space."""
    return F.lower(F.regexp_replace(name, r"(?U)[\s-]", ""))


def unmatched_names(municipalities: DataFrame, names: dict[str, DataFrame]) -> DataFrame:
    """Names that match no municipality, and municipalities that a source does not name.

    ``municipalities`` has a column ``name``; ``names`` maps each source to a
    DataFrame with a column ``name``, one row per row of the source.  Returns
    ``source, finding, name, n_rows, likely``: ``unknown_name`` with the number
    of rows that bear it and the one municipality it equals apart from case,
    hyphens and white space, if there is exactly one; ``no_data`` for a
    municipality that the source lacks.  A null name is an unknown name.
    """
    borne = None
    for source, rows in names.items():
        tagged = rows.select(F.lit(source).alias("source"), "name")
        borne = tagged if borne is None else borne.unionByName(tagged)
    known = municipalities.select("name").filter(F.col("name").isNotNull()).distinct()
    counted = borne.groupBy("source", "name").agg(F.count(F.lit(1)).alias("n_rows"))
    wanted = known.select(F.explode(F.array(*[F.lit(s) for s in names])).alias("source"), "name",
                          F.lit(True).alias("_known"))
    both = (counted.join(wanted, ["source", "name"], "full")
            .filter(F.col("_known").isNull() | F.col("n_rows").isNull()))
    spellings = (known.groupBy(_folded(F.col("name")).alias("_folded"))
                 .agg(F.min("name").alias("_likely"), F.count(F.lit(1)).alias("_n"))
                 .filter(F.col("_n") == 1))
    unknown = F.col("_known").isNull()
    return (both.withColumn("_folded", F.when(unknown, _folded(F.col("name"))))
            .join(spellings, "_folded", "left")
            .select("source", F.when(unknown, "unknown_name").otherwise("no_data").alias("finding"), "name",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), F.col("_likely").alias("likely")))
