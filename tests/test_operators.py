"""Unit tests of the building blocks: conversion, labels, scans, tables, synthetic feed."""

from __future__ import annotations

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions.celsius import to_celsius
from eventide.functions.labels import record_label, window_text
from eventide.operators.gap_sessions import assign_sessions, gap_sessions
from eventide.operators.scans import running
from eventide.plans import log_sessions, rooms, synthetic
from eventide.sources import schemas, tables
from eventide.sources.synthetic import synthetic_feed
from tests.conftest import assert_frames_match, duck


def test_celsius_uses_the_jobs_factor(spark):
    got = spark.range(1).select(to_celsius(F.lit(212.0)).alias("c")).first()["c"]
    assert abs(got - 100.08) < 1e-9


def test_record_labels(spark):
    df = spark.createDataFrame(
        # Made-up records: a plain one, a flagged one, one without a value or flag.
        [("a", 2, False), ("c", 6, True), (None, 7, None)],
        "value string, ts long, last boolean",
    )
    labels = [r[0] for r in df.select(record_label(F.col("value"), F.col("ts"), F.col("last"))).collect()]
    assert labels == ["MyRecord(a,2)", "MyRecord(c,6,last=true)", "MyRecord(null,7)"]
    text = spark.range(1).select(window_text(F.lit(30), F.lit(39))).first()[0]
    assert text == "TimeWindow{start=30, end=39}"


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=1, max_size=60),
    st.integers(1, 7),
)
def test_running_max_equals_cumulative_max(spark, rows, block):
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    pdf["seq"] = range(len(pdf))
    shuffled = pdf.sample(frac=1.0, random_state=random.randint(0, 99))
    df = spark.createDataFrame(shuffled).withColumn("blk", F.floor(F.col("seq") / block))
    got = running(df, partition_by=["k"], block="blk", order_by=["seq"], value="v",
                  how="max", name="m").toPandas().sort_values("seq")
    want = pdf.groupby("k")["v"].transform(lambda s: s.shift(1).cummax())
    assert [None if pd.isna(x) else int(x) for x in got["m"]] == [
        None if pd.isna(x) else int(x) for x in want
    ]


def test_gap_sessions_touching_records_merge(spark):
    df = spark.createDataFrame(
        [(1, 1, 1), (1, 7, 2), (1, 4, 3), (1, 20, 4), (2, 5, 5), (2, 8, 6)],
        "k int, t long, id long",
    )
    got = assign_sessions(df, keys=["k"], ts_ms="t", gap_ms=3, block_ms=5, tiebreak=["id"])
    starts = {r["id"]: r["session_start_ms"] for r in got.collect()}
    assert starts == {1: 1, 3: 1, 2: 1, 4: 20, 5: 5, 6: 5}


def test_merge_by_key_is_idempotent(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    tables.merge_by_key(first, path, ["id"])
    again = spark.createDataFrame([(2, "b"), (3, "c")], "id long, v string")
    tables.merge_by_key(again, path, ["id"])
    once = tables.read_table(spark, path).toPandas()
    tables.merge_by_key(again, path, ["id"])
    twice = tables.read_table(spark, path).toPandas()
    assert_frames_match(once, twice)
    assert sorted(once["id"]) == [1, 2, 3]


def test_backfill_merge_removes_stale_rows(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/averages"
    stale = rooms.room_avg_backfill(spark, small_dir).limit(5).withColumn("n_readings", F.lit(0))
    bogus = stale.withColumn("location", F.lit("no-such-room"))
    tables.write_table(stale.unionByName(bogus), path)
    rooms.room_avg_backfill_merge(spark, small_dir, table_path=path)
    got = rooms.room_avg_backfill_merge(spark, small_dir, table_path=path).toPandas()
    assert_frames_match(got, duck(small_dir, rooms.ROOM_AVG_BACKFILL_SQL))


def test_pane_table_replaces_each_log(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/panes"
    panes = log_sessions.log_panes_merge(spark, small_dir)
    other = panes.limit(3).withColumn("log_id", F.lit(-7).cast("bigint"))
    tables.write_table(panes.limit(10).unionByName(other), path)
    log_sessions.log_panes_merge(spark, small_dir, table_path=path)
    got = log_sessions.log_panes_merge(spark, small_dir, table_path=path).toPandas()
    assert len(got) == panes.count() + 3
    assert not got.duplicated(["log_id", "key", "pane_no"]).any()


def test_synthetic_feed_is_repeatable_and_complete(spark, small_dir):
    configs = pd.read_parquet(f"{small_dir}/sim_configs.parquet")
    first = synthetic.synthetic_readings(spark, small_dir).toPandas()
    assert len(first) == int((configs["num_rooms"] * configs["ticks"]).sum())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = synthetic.synthetic_readings(spark, small_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert_frames_match(first, second, rel=0.0)
    avgs = synthetic.synthetic_room_avg(spark, small_dir).toPandas()
    assert_frames_match(
        avgs[["config_id", "location", "w_start", "n_readings"]],
        duck(small_dir, synthetic.SYNTHETIC_WINDOW_COUNTS_SQL),
    )
    means = first.groupby("config_id")["temp"].mean()
    for row in configs.itertuples():
        assert abs(means[row.config_id] - row.mean_f) < 6 * row.std_f + 1


def test_window_apply_sees_whole_windows(spark, small_dir):
    got = log_sessions.log_window_apply(spark, small_dir).toPandas()
    want = log_sessions.log_global_sessions(spark, small_dir).toPandas()
    assert sorted(got["line"]) == sorted(want["line"])


def test_synthetic_feed_is_spread_over_tasks(spark):
    configs = [(1, 70.0, 5.0, 2.0, 3, 0, 100, 1_000, 9), (2, 60.0, 5.0, 2.0, 40, 0, 5, 1_000, 9)]
    feed = synthetic_feed(spark.createDataFrame(configs, schemas.SIM_CONFIGS), chunk_rows=50)
    tasks = feed.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 500
    assert len(tasks) >= 6  # the first setting alone has six chunks
    assert feed.select("config_id", "location", "time").distinct().count() == 500


def test_synthetic_averages_do_not_depend_on_the_tasks(spark, scratch_dir):
    rows = [(1, 70.0, 5.0, 2.0, 3, 500, 700_000, 1_000, 9)]
    spark.createDataFrame(rows, schemas.SIM_CONFIGS).write.parquet(f"{scratch_dir}/sim_configs.parquet")
    feed = synthetic.synthetic_readings(spark, scratch_dir)
    assert feed.select(F.spark_partition_id()).distinct().count() == 3  # 2.1 million readings
    averages = synthetic.synthetic_room_avg(spark, scratch_dir)
    found = averages.groupBy("location").agg(F.count("*").alias("n"), F.sum("n_readings").alias("readings")).collect()
    assert {(r["n"], r["readings"]) for r in found} == {(233_334, 700_000)}


def test_copies_are_dropped_where_sessions_are_found(spark):
    rows = spark.createDataFrame([(1, i, 3 * i) for i in range(40)] * 2 + [(1, 99, 500), (None, 1, 7)], "k int, id int, t long")
    options = dict(keys=["k"], ts_ms="t", gap_ms=4, sums={"n": F.count("*")}, copies=["id"], block_pieces=2)
    got = gap_sessions(rows, **options)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 0, 117, 40), (1, 500, 500, 1), (None, 7, 7, 1)]
