"""Stream jobs: final results equal the batch jobs, across a stop and restart."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.functions.celsius import to_celsius
from eventide.plans import log_sessions, logs
from eventide.streaming import log_replay, open_sessions
from tests.conftest import assert_frames_match
from tests.logs_builder import frame


def _land(folder: str, parts: list[pd.DataFrame], start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start=start):
        part.to_parquet(os.path.join(folder, f"{i:04d}.parquet"), index=False)


def _log_parts(tables: str, n: int) -> list[pd.DataFrame]:
    raw = pd.read_parquet(f"{tables}/arrival_log.parquet", dtype_backend="numpy_nullable")
    raw = raw.sort_values(["log_id", "seq"]).reset_index(drop=True)
    lo = raw.groupby("log_id")["seq"].transform("min")
    hi = raw.groupby("log_id")["seq"].transform("max")
    part = ((raw["seq"] - lo) * n // (hi - lo + 1)).astype(int)
    return [raw[part == i].reset_index(drop=True) for i in range(n)]


def _run_log_job(spark, job, parts, base):
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    half = len(parts) // 2
    _land(landing, parts[:half])
    log_replay.run_log_stream(spark, job, landing, out, ckpt).awaitTermination()
    first = log_replay.read_output(spark, out).count()
    _land(landing, parts[half:], start=half)
    log_replay.run_log_stream(spark, job, landing, out, ckpt).awaitTermination()
    log_replay.finish_logs(spark, job, out)
    return first, log_replay.read_output(spark, out)


def test_log_session_stream_equals_batch_after_restart(spark, small_dir, scratch_dir):
    parts = _log_parts(small_dir, 4)
    first, rows = _run_log_job(spark, log_replay.SessionJob(5, emit="sessions"), parts, scratch_dir)
    got = log_replay.session_rows(rows).toPandas()
    assert 0 < first < len(got)
    assert_frames_match(got, log_sessions.log_sessions_late(spark, small_dir).toPandas())


def test_log_early_stream_equals_batch_after_restart(spark, odd_dir, scratch_dir):
    parts = _log_parts(odd_dir, 4)
    _first, rows = _run_log_job(spark, log_replay.SessionJob(5, early=True), parts, scratch_dir)
    got = log_replay.pane_rows(rows).toPandas()
    assert_frames_match(got, log_sessions.log_early_sessions(spark, odd_dir).toPandas())


@pytest.mark.parametrize("asks", ["last", "value in ('a', 'b', 'c') and key > 1"])
def test_log_lines_stream_equals_batch_for_any_condition(spark, odd_dir, scratch_dir, asks):
    asks = F.expr(asks)
    job = log_replay.SessionJob(5, early=True, pane_prefix=log_sessions.EARLY_LINE_PREFIX, early_when=asks)
    _first, rows = _run_log_job(spark, job, _log_parts(odd_dir, 4), scratch_dir)
    got = log_replay.pane_rows(rows, lines=True).toPandas()
    want = log_sessions.early_panes(spark, odd_dir, lines=True, early_when=asks)
    want = want.withColumn("fire_ts", F.timestamp_millis("fire_ts_ms")).select(*got.columns).toPandas()
    assert (want["pane"] == "early").any()
    assert_frames_match(got, want)


def test_log_sliding_stream_equals_batch(spark, small_dir, scratch_dir):
    parts = _log_parts(small_dir, 3)
    _first, rows = _run_log_job(spark, log_replay.SlidingJob(10, 5), parts, scratch_dir)
    got = log_replay.window_rows(rows).toPandas()
    assert_frames_match(got, logs.log_sliding_members(spark, small_dir).toPandas())


@pytest.mark.parametrize("job", [log_replay.SessionJob(5, emit="sessions"), log_replay.SlidingJob(10, 10)])
def test_log_elements_behind_later_ones_or_a_far_marker_are_kept(spark, scratch_dir, job):
    """A made-up log: its second file holds earlier elements, a repeated one, and records after a marker of 2200."""
    record = lambda seq, ms: dict(log_id=1, seq=seq, key=1, value="a", ts=pd.Timestamp(ms, unit="ms", tz="UTC"), last=None, wm_ts=None)
    far = pd.Timestamp("2200-01-01", tz="UTC")
    marker = dict(log_id=1, seq=11, key=0, value=None, ts=None, last=None, wm_ts=far)
    after = dict(record(12, 0), ts=far + pd.Timedelta(milliseconds=20))
    parts = [frame([record(10, 1_000)]), frame([record(3, 1_001), record(10, 1_000), marker, after, record(13, 1_002)])]
    _first, rows = _run_log_job(spark, job, parts, scratch_dir)
    assert sorted(r.n_rows for r in rows.collect()) == [1, 2]
    assert [r.n_rows for r in log_replay.read_late(spark, f"{scratch_dir}/out").collect()] == [1]


def _feed_parts(tables: str, n: int) -> list[pd.DataFrame]:
    raw = pd.read_parquet(f"{tables}/readings.parquet", dtype_backend="numpy_nullable")
    raw = raw.sort_values(["received_at", "reading_id"])
    raw = raw.reset_index(drop=True)
    return [raw.iloc[i * len(raw) // n:(i + 1) * len(raw) // n] for i in range(n)]


def _with_mean(rows, start: str, count: str):
    return rows.select(
        "location",
        F.timestamp_millis("window_start_ms").alias(start),
        F.col("n").alias(count),
        to_celsius(F.col("total") / F.col("n")).alias("avg_temp_c"),
    ).toPandas()


def _readings(*rows: tuple[int, int, str]) -> pd.DataFrame:
    """Made-up readings of one room: id, event time in ms, time of arrival."""
    ids, times, arrivals = zip(*rows)
    frame = pd.DataFrame({"reading_id": ids, "location": "attic", "temp": 50.0, "time": times})
    return frame.assign(received_at=pd.to_datetime(list(arrivals), utc=True).astype("datetime64[us, UTC]"))


def test_records_in_order_are_added_up_before_the_walk(spark):
    rows = spark.range(500).selectExpr(
        "'attic' as location", "0L as _group", "true as _new", "id as seq", "id * 100 as ts_ms", "id * 100 + 1000 as _end",
        "(id - 1) * 100 as wm_ms", "50000L as clock_ms", "0L as n_rows", "2L as units",
    )
    found = open_sessions._merge_runs(rows, ["location", "_group"], ["seq"], 1_000).orderBy("_run").collect()
    assert [(r.ts_ms, r._end, r.n_rows, r.units) for r in found] == [(0, 1_000, 1, 2), (100, 50_900, 499, 998)]
