"""Delivery merges and the streaming ingest end in the batch ingest's fact table."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from carbonlens.plans.deliveries import applied_batches, batch_of, merge_all_batches, merge_batches, merged_table
from carbonlens.sources.cube import FACT_COLUMNS, current_cube
from carbonlens.streaming.deliveries import fact_table, run_delivery_stream, start_delivery_stream
from carbonlens.testing import diff_rows
from tests.conftest import cells_frame

NAN = float("nan")

# Deliveries below are made up for the tests.


def deliveries(spark):
    """Restatements, repeats, NaN, a withdrawn figure, late years and a shape-breaking row."""
    t = dt.datetime
    rows = [
        ("Alla", "Alla", "R", "A", 2020, 10.0, t(2022, 6, 15, 6)),
        ("Alla", "Alla", "R", "A", 2020, 10.0, t(2022, 6, 15, 6)),
        ("Alla", "Alla", "R", "A", 2020, 12.0, t(2024, 3, 1, 9)),
        ("Alla", "Alla", "R", "A", 2021, 5.0, t(2022, 6, 15, 6)),
        ("Alla", "Alla", "R", "A", 2021, None, t(2025, 1, 2, 23, 59, 59)),
        ("Alla", "Alla", "R", "A", 1990, NAN, t(2022, 6, 15, 7)),
        ("Alla", "Alla", "R", "A", 1990, 3.0, t(2021, 1, 1)),
        ("X", "Alla", "R", "Alla", 2022, -1.5, t(2023, 6, 1)),
        ("X", "Alla", "R", "Alla", 2022, -1.0, t(2023, 6, 1, 1)),
        ("X", "Alla", "R", "Alla", 2022, -2.0, t(2023, 6, 2)),
        ("Alla", "Alla", "Alla", "B", 2020, 1.0, t(2023, 6, 2)),
    ]
    return cells_frame(spark, rows)


def expected(spark):
    return [tuple(r) for r in current_cube(deliveries(spark)).select(*FACT_COLUMNS).collect()]


def test_merge_in_any_order_with_repeats(spark):
    cells = deliveries(spark)
    ids = sorted(r.batch_id for r in batch_of(cells).select("batch_id").distinct().collect())
    rng = random.Random(7)
    root, state, listed = tempfile.mkdtemp(prefix="merge-test-"), None, []
    rounds = [rng.sample(ids, k=max(1, len(ids) // 2)) for _ in range(3)] + [[], ids, ids[:1]]
    for number, chosen in enumerate(rounds):
        merge_batches(cells, chosen, f"{root}/{number}", stored=state)
        state = f"{root}/{number}"
        listed += chosen
    assert not diff_rows([tuple(r) for r in merged_table(spark, state).collect()], expected(spark))
    assert sorted(r.batch_id for r in applied_batches(spark, state).collect()) == sorted(listed)


def test_the_fact_table_is_read_from_the_merged_state_without_a_shuffle(spark):
    root = tempfile.mkdtemp(prefix="merge-test-")
    merge_batches(deliveries(spark), ["2022-06-15", "2024-03-01"], root)
    table = merged_table(spark, root)
    assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
    assert (12.0, 2) in {(r.value, r.deliveries) for r in table.collect()}


def test_merge_job_equals_ingest(spark):
    root = tempfile.mkdtemp(prefix="merge-job-")
    got = [tuple(r) for r in merge_all_batches(deliveries(spark), root).collect()]
    assert not diff_rows(got, expected(spark))


def test_stream_restart_without_loss_or_double_count(spark):
    source = tempfile.mkdtemp(prefix="stream-source-")
    table = tempfile.mkdtemp(prefix="stream-table-")
    rows = deliveries(spark).collect()
    first, second = rows[:6], rows[6:] + rows[:2]
    schema = deliveries(spark).schema
    spark.createDataFrame(first, schema).write.mode("append").parquet(source)
    run_delivery_stream(spark, source, table)
    spark.createDataFrame(second, schema).write.mode("append").parquet(source)
    commits = os.path.join(table, "checkpoint", "commits")
    markers = sorted(int(n) for n in os.listdir(commits) if n.isdigit())
    # Forget the last commit so that its batch runs again after the restart.
    for name in (str(markers[-1]), f".{markers[-1]}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run_delivery_stream(spark, source, table)
    got = [tuple(r) for r in fact_table(spark, table).select(*FACT_COLUMNS).collect()]
    assert not diff_rows(got, expected(spark))


def test_stream_keeps_one_state_entry_for_each_series(spark):
    source, table = tempfile.mkdtemp(prefix="stream-source-"), tempfile.mkdtemp(prefix="stream-table-")
    deliveries(spark).write.mode("append").parquet(source)
    query = start_delivery_stream(spark, source, table)
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 2
    assert not diff_rows([tuple(r) for r in fact_table(spark, table).collect()], expected(spark))


def test_rows_that_arrive_later_on_a_merged_day_are_kept(spark):
    t = dt.datetime
    early = [("Alla", "Alla", "R", "A", 2020, 10.0, t(2024, 3, 1, 8)),
             ("Alla", "Alla", "R", "C", 2020, 1.0, t(2024, 3, 1, 8))]
    late = [("Alla", "Alla", "R", "A", 2020, 11.0, t(2024, 3, 1, 16)),
            ("Alla", "Alla", "R", "B", 2020, 7.0, t(2024, 3, 1, 16)),
            ("Alla", "Alla", "R", "C", 2020, 2.0, t(2024, 3, 1, 8))]
    root = tempfile.mkdtemp(prefix="merge-test-")
    merge_batches(cells_frame(spark, early), ["2024-03-01"], f"{root}/a")
    merge_batches(cells_frame(spark, late), ["2024-03-01"], f"{root}/b", stored=f"{root}/a")
    assert sorted((r.municipality, r.value, r.deliveries) for r in merged_table(spark, f"{root}/b").collect()) == [
        ("A", 11.0, 2), ("B", 7.0, 1), ("C", 2.0, 1)]
