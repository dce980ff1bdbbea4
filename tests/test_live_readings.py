"""Live jobs over room readings equal the batch jobs, wherever the feed is cut, stopped and repeated."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.plans import rooms
from eventide.streaming import live_table, live_windows
from tests.conftest import assert_frames_match, duck

BACKFILL_SQL = rooms.ROOM_AVG_BACKFILL_SQL.replace("FROM readings", "FROM live_readings")


def _read(tables: str) -> pd.DataFrame:
    raw = pd.read_parquet(f"{tables}/live_readings.parquet", dtype_backend="numpy_nullable")
    return raw.sort_values(["received_at", "reading_id"]).reset_index(drop=True)


def _land(folder: str, name: str, rows: pd.DataFrame) -> None:
    os.makedirs(folder, exist_ok=True)
    rows.to_parquet(f"{folder}/{name}.parquet", index=False)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_live_table_equals_a_backfill_after_every_batch(spark, small_dir, odd_dir, scratch_dir, monkeypatch, which):
    monkeypatch.setattr(live_table, "MOST_ID_FOLDERS", 2)
    raw = _read(small_dir if which == "small" else odd_dir)
    shuffled = raw.sample(frac=1, random_state=3)
    thirds = [shuffled.iloc[i::3] for i in range(3)]
    # The second delivery repeats part of the first, and the last one all that came before.
    deliveries = [thirds[0], pd.concat([thirds[0].head(200), thirds[1]]), thirds[2], raw]
    landing, table, progress = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/progress"
    for i, rows in enumerate(deliveries):
        _land(landing, str(i), rows)
        live_table.run_live_averages(spark, landing, table, progress).awaitTermination()
        _land(f"{scratch_dir}/{i}/live_readings.parquet", "all", pd.concat(deliveries[: i + 1]))
        for other in ("readings", "arrival_log", "sim_configs"):
            os.symlink(f"{small_dir}/{other}.parquet", f"{scratch_dir}/{i}/{other}.parquet")
        got = live_table.read_live_averages(spark, table).toPandas()
        assert_frames_match(got, duck_folder(f"{scratch_dir}/{i}", BACKFILL_SQL))


def duck_folder(tables: str, sql: str) -> pd.DataFrame:
    return duck(tables, sql.replace("FROM live_readings", f"FROM read_parquet('{tables}/live_readings.parquet/*.parquet')"))


def test_a_backlog_of_many_files_is_taken_in_together(spark, small_dir, scratch_dir, monkeypatch):
    raw = _read(small_dir)
    for i in range(5):
        _land(f"{scratch_dir}/live_readings.parquet", str(i), raw.iloc[i::5])
    numbers = []
    add = live_table.add_readings
    monkeypatch.setattr(live_table, "add_readings", lambda rows, number, *where: (numbers.append(number), add(rows, number, *where)))
    got = live_table.room_avg_live_table(spark, scratch_dir).toPandas()
    assert numbers == [0]
    assert_frames_match(got, duck(small_dir, BACKFILL_SQL))


def test_a_batch_that_is_run_again_changes_nothing(spark, small_dir, scratch_dir):
    readings = spark.read.parquet(f"{small_dir}/live_readings.parquet").where("location is not null and time is not null and temp is not null")
    first, second = readings.where("reading_id % 2 = 0"), readings.where("reading_id % 2 = 1")
    for number, rows in [(0, first), (1, second), (1, second), (2, first)]:
        live_table.add_readings(rows, number, scratch_dir, 3_000)
    assert_frames_match(live_table.read_live_averages(spark, scratch_dir).toPandas(), duck(small_dir, BACKFILL_SQL))


STATEMENT = rooms.ROOM_AVG_STATEMENT.format(view="room_temps", size="3 seconds")


def _run_windows(spark, step, raw: pd.DataFrame, cuts: list[int], base: str, schema: str) -> pd.DataFrame:
    for i, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(raw)])):
        # Each delivery begins with the last readings of the one before.
        _land(f"{base}/landing", f"{i:02d}", raw.iloc[max(0, start - 5) : end])
        live_windows.run_live_windows(spark, step, f"{base}/landing", f"{base}/out", f"{base}/progress").awaitTermination()
    live_windows.finish_live_windows(spark, step, f"{base}/out")
    return live_windows.read_results(spark, f"{base}/out", schema).toPandas()


def rows_by_size(key: tuple, members: pd.DataFrame) -> pd.DataFrame | None:
    """No row for a window with one reading, else one for each reading but the first."""
    rest = members.iloc[1:]
    return pd.DataFrame({"location": key[0], "time": rest["time"], "place": range(1, len(members))})


def test_a_finished_feed_takes_no_more_readings(spark, small_dir, scratch_dir):
    step = live_windows.with_statement(STATEMENT)
    raw = _read(small_dir)
    _run_windows(spark, step, raw.head(50), [], scratch_dir, "wStart timestamp, location string, avgTempC double")
    _land(f"{scratch_dir}/landing", "more", raw.tail(50))
    with pytest.raises(Exception, match="has been finished"):
        live_windows.run_live_windows(
            spark, step, f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/progress"
        ).awaitTermination()
