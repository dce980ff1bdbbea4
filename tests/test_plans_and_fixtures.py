"""Plan shapes, the tumbling-average fixture and properties of the session jobs."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from eventide.plans import log_sessions, logs, rooms
from tests.conftest import ms
from tests.logs_builder import frame, log_rows, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_aggregates_stay_in_the_jvm(spark, small_dir):
    for job in (rooms.room_avg_table, rooms.room_sliding_avg, rooms.all_rooms_sliding_avg):
        plan = _plan(getattr(job, "__wrapped__", job)(spark, small_dir))  # without the write
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "SinglePartition" not in plan
        assert "PushedFilters: [IsNotNull(location), IsNotNull(time), IsNotNull(temp)]" in plan


def test_key_skew_is_partial_aggregation_in_the_jvm(spark, small_dir):
    plan = _plan(logs.log_key_skew(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan
    assert "Cartesian" not in plan and "NestedLoopJoin" not in plan
    assert "partial_min" in plan and "partial_sum" in plan


def test_session_jobs_use_only_batched_python(spark, small_dir):
    plan = _plan(log_sessions.log_sessions_late(spark, small_dir))
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan


def test_tumbling_average_fixture(spark, scratch_dir):
    # Made-up readings: three in one window, one in the next, one in another room.
    rows = pd.DataFrame(
        {
            "reading_id": [1, 2, 3, 4, 5, 5],
            "location": ["room-0", "room-0", "room-0", "room-0", "room-1", "room-1"],
            "temp": [68.0, 70.0, 72.0, 50.0, 212.0, 212.0],
            "time": [3000, 4000, 5999, 6000, 3000, 3000],
            "received_at": pd.to_datetime([3.1, 4.1, 6.0, 6.1, 3.2, 3.2], unit="s", utc=True),
        }
    )
    os.makedirs(scratch_dir, exist_ok=True)
    rows.to_parquet(f"{scratch_dir}/readings.parquet", index=False)
    got = rooms.room_avg_table(spark, scratch_dir).toPandas()
    got = {(r.location, int(ms(pd.Series([r.wStart])).iloc[0])): r.avgTempC for r in got.itertuples()}
    want = {("room-0", 3000): 21.128, ("room-0", 6000): 10.008, ("room-1", 3000): 100.08}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9
    ends = rooms.room_avg_end_stamped(spark, scratch_dir).toPandas()
    assert sorted(ends["time"]) == [6000, 6000, 9000]


def test_final_watermark_only_equals_batch_sessions(spark, small_dir, scratch_dir):
    raw = pd.read_parquet(f"{small_dir}/arrival_log.parquet", dtype_backend="numpy_nullable")
    records = raw[raw["wm_ts"].isna()].copy()
    records.to_parquet(f"{scratch_dir}/arrival_log.parquet", index=False)
    late = log_sessions.log_sessions_late(spark, scratch_dir).toPandas()
    batch = logs.log_keyed_sessions(spark, scratch_dir).toPandas()
    key = ["log_id", "key", "window_start", "window_end", "n_rows"]
    assert late[key].sort_values(key).values.tolist() == batch[key].sort_values(key).values.tolist()


def test_new_rows_sum_to_kept_rows(spark, small_dir):
    panes = log_sessions.log_early_sessions(spark, small_dir).toPandas()
    counts = log_sessions.log_pane_counts(spark, small_dir).toPandas()
    assert panes["n_new"].sum() == counts["n_kept"].sum()


def test_completion_predicate_is_a_column(spark, scratch_dir):
    tables = write_tables(scratch_dir, log_rows("a@2 b@4 c@6 W12 W30"))
    got = log_sessions.early_panes(
        spark, tables, early_when=F.col("value") == F.lit("b")
    ).toPandas().sort_values("pane_no")
    # Both the request at 4 and the deadline at 10 fire at W12; the deadline
    # finds no new rows, so the session has only its early pane.
    assert list(got["pane"]) == ["early"]
    assert list(got["fire_ts_ms"]) == [4]
    assert list(got["n_rows"]) == [3]


def test_room_sessions_split_simple_matches(spark, small_dir):
    from eventide.plans import room_sessions

    plain = room_sessions.room_sessions_late(spark, small_dir).toPandas()
    split = room_sessions.room_sessions_late(spark, small_dir, split_simple=True).toPandas()
    key = ["location", "session_start", "session_end", "n_readings"]
    assert plain[key].sort_values(key).values.tolist() == split[key].sort_values(key).values.tolist()
    merged = plain.merge(split, on=key)
    assert ((merged["avg_temp_c_x"] - merged["avg_temp_c_y"]).abs() < 1e-9).all()


def test_key_skew_ties_nulls_and_copies(spark, scratch_dir):
    # Log 1: keys 2 and 5 tie on three records, so the smaller key wins; keys 5
    # and 7 tie on a two-record session, so key 5's wins. A copied element
    # counts once. Log 2: the null key ties with key 9 and loses to it.
    rows = (
        log_rows("a@1 b@3 c@20", log_id=1, key=5, first_seq=1)
        + log_rows("a@1 b@100 c@200", log_id=1, key=2, first_seq=10)
        + log_rows("a@50 b@52", log_id=1, key=7, first_seq=20)
        + log_rows("a@50", log_id=1, key=7, first_seq=20)
        + log_rows("a@1 b@2 c@3 d@4", log_id=2, key=0, first_seq=1)
        + log_rows("a@10 b@30 c@50 d@70", log_id=2, key=9, first_seq=10)
    )
    df = frame(rows)
    df["key"] = df["key"].astype("Int32")
    df.loc[(df["log_id"] == 2) & (df["key"] == 0), "key"] = pd.NA
    tables = os.path.join(scratch_dir, "skew")
    os.makedirs(tables)
    df.to_parquet(os.path.join(tables, "arrival_log.parquet"), index=False)

    got = logs.log_key_skew(spark, tables).toPandas().set_index("log_id")
    one, two = got.loc[1], got.loc[2]
    assert (one.n_records, one.n_keys, one.top_key, one.top_key_records) == (8, 3, 2, 3)
    assert one.top_key_share == pytest.approx(3 / 8)
    assert (one.biggest_session_key, one.biggest_session_records) == (5, 2)
    assert one.biggest_session_start == pd.Timestamp("1970-01-01 00:00:00.001")
    assert one.biggest_session_end == pd.Timestamp("1970-01-01 00:00:00.008")
    assert (two.n_records, two.n_keys, two.top_key, two.top_key_records) == (8, 1, 9, 4)
    assert pd.isna(two.biggest_session_key)  # the null key's single session of four
    assert two.biggest_session_records == 4


@pytest.mark.parametrize("which", ["small", "odd"])
def test_window_members_in_arrival_order(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    raw = pd.read_parquet(f"{tables}/readings.parquet").dropna(subset=["location", "time", "temp"]).drop_duplicates("reading_id")
    want = {}
    for r in raw.sort_values(["received_at", "reading_id"]).itertuples():
        want.setdefault((r.location, int(r.time) // 3000 * 3000), []).append((r.reading_id, r.temp, int(r.time)))
    got = rooms.room_window_members(spark, tables).toPandas()
    starts, ends = ms(got["window_start"]), ms(got["window_end"])
    assert (ends - starts == 3000).all() and (got["n_members"] == got["members"].map(len)).all()
    found = {(room, start): [tuple(m.values()) for m in members] for room, start, members in zip(got["location"], starts, got["members"])}
    assert found == want


def test_the_final_watermark_keeps_microseconds(spark, scratch_dir):
    rows = log_rows("a@5 W5")
    rows[1]["wm_ts"] += pd.Timedelta(microseconds=7)
    got = logs.log_summary(spark, write_tables(scratch_dir, rows)).toPandas()
    assert got["final_wm"][0].microsecond == 5_007 and got["ends_flushed"][0]


def _exchanges(rows) -> int:
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_sliding_averages_shuffle_each_reading_once(spark, scratch_dir):
    hour = 3_600_000
    rows = [(1, "attic", 50.0, hour - 1), (1, "attic", 50.0, hour - 1), (2, "attic", 70.0, hour + 1), (3, "attic", 90.0, hour + 5_000)]
    frame = spark.createDataFrame(rows, "reading_id long, location string, temp double, time long")
    frame.withColumn("received_at", F.timestamp_millis("time")).write.parquet(f"{scratch_dir}/readings.parquet")
    got = rooms.room_sliding_avg(spark, scratch_dir)
    assert _exchanges(got) == 1
    counts = got.select(F.unix_millis("window_start") - hour, "n_readings").collect()
    assert sorted(map(tuple, counts)) == [(-10_000, 1), (-5_000, 2), (0, 2), (5_000, 1)]
