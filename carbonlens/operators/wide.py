"""Wide rows from many narrow tables in one shuffle.

Joining n tables one after another on the same key moves each of them, and a
key that repeats in several tables multiplies rows before the last join.  Here
the rows of all tables are put under each other, each in a column of its own,
and grouped by the key once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gather(sides: dict[str, DataFrame], key: str) -> DataFrame:
    """One row per value of ``key``, with an array of each side's rows under the side's name.

    A row is a struct of the side's other columns; a side without rows for the
    key has an empty array.  Rows whose key is null match nothing and are left
    out.
    """
    kinds = {name: side.drop(key).schema for name, side in sides.items()}

    def tagged(name: str, side: DataFrame) -> DataFrame:
        row = F.struct(*(F.col(f"`{c}`") for c in side.columns if c != key))
        return side.where(F.col(key).isNotNull()).select(
            key, *((row if other == name else F.lit(None).cast(kind)).alias(other) for other, kind in kinds.items()))

    rows = reduce(DataFrame.unionByName, (tagged(name, side) for name, side in sides.items()))
    return rows.groupBy(key).agg(*(F.collect_list(name).alias(name) for name in sides))


def each_row(df: DataFrame, *sides: str) -> DataFrame:
    """A row for every combination of the named sides' rows; an empty side gives null."""
    for side in sides:
        df = df.withColumn(side, F.explode_outer(side))
    return df


def first_row(side: str) -> Column:
    """The side's smallest row, that is, the one with the lowest first column; null without rows."""
    return F.array_min(side)
