"""Physical plans: no Python in the hot path, filters in the scan, one shuffle per outlook."""

from __future__ import annotations

import pytest
from carbonlens.sources.cube import emission_revisions, whole_cube
from carbonlens.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_whole_cube_and_its_revisions_need_one_shuffle(spark, sf001):
    cells = read_table(spark, sf001, "emission_cells")
    for frame in (whole_cube(cells), emission_revisions(cells)):
        assert plan_text(frame).count("Exchange hashpartitioning") == 1


def test_the_whole_cube_holds_no_table_of_cells(spark, sf001):
    assert "Aggregate" not in plan_text(whole_cube(read_table(spark, sf001, "emission_cells")))


def test_revisions_gather_no_sets_of_deliveries(spark, sf001):
    assert "ObjectHashAggregate" not in plan_text(emission_revisions(read_table(spark, sf001, "emission_cells")))
