"""Jobs that end in a table: what they write is what they return, and reruns replace it."""

from __future__ import annotations

from eventide.operators.gap_sessions import gap_sessions
from eventide.plans import ingest, log_sessions, logs, rooms
from eventide.sources import tables
from pyspark.sql import functions as F


def same_rows(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_results_are_written_where_asked(spark, small_dir, scratch_dir):
    for job in (rooms.room_avg_table, logs.log_sliding_members, log_sessions.log_early_sessions):
        path = f"{scratch_dir}/{job.__name__}"
        for _ in range(2):
            got = job(spark, small_dir, output_path=path)
            assert got.count() > 0 and same_rows(tables.read_table(spark, path), got)


def test_rejected_readings_are_kept_apart(spark, odd_dir, scratch_dir):
    clean, rejected = f"{scratch_dir}/clean", f"{scratch_dir}/rejected"
    for _ in range(2):
        got = ingest.readings_ingest(spark, odd_dir, clean, rejected)
    assert same_rows(tables.read_table(spark, clean), got)
    assert same_rows(tables.read_table(spark, rejected), ingest.readings_quarantine(spark, odd_dir))


def test_a_group_without_new_rows_ends_empty(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "log_id long, pane string")
    path = f"{scratch_dir}/panes"
    tables.replace_groups(rows, path, rows.select("log_id"))
    left = tables.replace_groups(rows.filter("log_id = 2"), path, rows.select("log_id").filter("log_id < 3"))
    assert sorted(left.collect()) == [(2, "b"), (3, "c")]


def test_sessions_of_a_hot_and_of_a_null_key(spark):
    rows = spark.range(60_000).selectExpr("if(id % 3 = 0, null, 1) as k", "id div 100 + if(id >= 30000, 50, 0) as t")
    got = gap_sessions(rows, keys=["k"], ts_ms="t", gap_ms=7, sums={"n": F.count("*")})
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, 0, 299, 20_000), (1, 350, 649, 20_000), (None, 0, 299, 10_000), (None, 350, 649, 10_000)], key=str
    )
    plan = got._jdf.queryExecution().executedPlan().toString()
    # Rows are added up before they are put in order, and then only joined with the totals of their own block.
    assert plan.index("Window") < plan.index("partial_min")
    assert all("_sblk" in line for line in plan.splitlines() if "Join " in line)
