"""Reporting sessions of each room: readings separated by silences of over ten minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.celsius import exact_sum, to_celsius
from eventide.operators.gap_sessions import gap_sessions
from eventide.plans.common import raw_readings
from eventide.plans.rooms import VALID_READINGS_SQL
from eventide.sources.readings import is_valid

REPORT_GAP_MS = 600_000
# Time blocks for the session scans: wide against the gap, small against a week.
SESSION_BLOCK_MS = 6 * 3_600_000
# The same in gaps, for sessions that ignore arrival order.
BLOCK_GAPS = SESSION_BLOCK_MS // REPORT_GAP_MS


def reporting_sessions(
    spark: SparkSession, tables_dir: str, gap_ms: int = REPORT_GAP_MS
) -> DataFrame:
    """Sessions per room, ignoring arrival order: count, bounds (ms) and Celsius mean."""
    sessions = gap_sessions(
        raw_readings(spark, tables_dir).where(is_valid()),
        keys=["location"],
        ts_ms="time",
        gap_ms=gap_ms,
        sums={"n_readings": F.count("*"), "sum_f": exact_sum("temp")},
        copies=["reading_id"],
        block_pieces=BLOCK_GAPS,
    )
    mean = F.col("sum_f").cast("double") / F.col("n_readings")
    return sessions.select(
        "location", "session_start_ms", "last_ms", "n_readings", to_celsius(mean).alias("avg_temp_c")
    )


def room_reporting_sessions(
    spark: SparkSession, tables_dir: str, gap_ms: int = REPORT_GAP_MS
) -> DataFrame:
    return reporting_sessions(spark, tables_dir, gap_ms).select(
        "location",
        F.timestamp_millis("session_start_ms").alias("session_start"),
        F.timestamp_millis(F.col("last_ms") + F.lit(gap_ms)).alias("session_end"),
        "n_readings",
        "avg_temp_c",
    )


# Sessions by the classic gap rule: a new session when the step exceeds the gap.
ROOM_SESSIONS_SQL = f"""
WITH {VALID_READINGS_SQL}, g AS (
  SELECT *, CASE WHEN lag(time) OVER (PARTITION BY location ORDER BY time, reading_id) IS NULL
                   OR time - lag(time) OVER (PARTITION BY location ORDER BY time, reading_id) > 600000
                 THEN 1 ELSE 0 END AS is_new
  FROM valid),
s AS (SELECT *, sum(is_new) OVER (PARTITION BY location ORDER BY time, reading_id) AS sid FROM g)"""

ROOM_REPORTING_SESSIONS_SQL = f"""
{ROOM_SESSIONS_SQL}
SELECT location, make_timestamp(min(time) * 1000) AS session_start,
       make_timestamp((max(time) + 600000) * 1000) AS session_end,
       count(*) AS n_readings, (avg(temp) - 32) * 0.556 AS avg_temp_c
FROM s GROUP BY location, sid
"""


def room_outages(spark: SparkSession, tables_dir: str, gap_ms: int = REPORT_GAP_MS) -> DataFrame:
    """Silent stretches between consecutive reporting sessions of each room."""
    in_time = Window.partitionBy("location").orderBy("session_start_ms")
    with_prev = reporting_sessions(spark, tables_dir, gap_ms).withColumn(
        "prev_last_ms", F.lag("last_ms").over(in_time)
    )
    return with_prev.where(F.col("prev_last_ms").isNotNull()).select(
        "location",
        F.timestamp_millis("prev_last_ms").alias("silent_from"),
        F.timestamp_millis("session_start_ms").alias("silent_to"),
        (F.col("session_start_ms") - F.col("prev_last_ms")).alias("duration_ms"),
    )


ROOM_OUTAGES_SQL = f"""
{ROOM_SESSIONS_SQL}, b AS (
  SELECT location, min(time) AS first_ms, max(time) AS last_ms FROM s GROUP BY location, sid),
o AS (SELECT *, lag(last_ms) OVER (PARTITION BY location ORDER BY first_ms) AS prev_last FROM b)
SELECT location, make_timestamp(prev_last * 1000) AS silent_from,
       make_timestamp(first_ms * 1000) AS silent_to, first_ms - prev_last AS duration_ms
FROM o WHERE prev_last IS NOT NULL
"""


def room_sessions_late(
    spark: SparkSession,
    tables_dir: str,
    gap_ms: int = REPORT_GAP_MS,
    n_blocks: int | None = None,
    split_simple: bool = False,
) -> DataFrame:
    """Reporting sessions as a zero-delay stream closes them.

    Readings are handled in arrival order with the feed watermark they saw;
    a session closed before a late reading arrives stays closed, and a
    reading whose merged session is already closed is dropped.
    ``split_simple`` answers sessions the watermark cannot split in Spark.
    """
    from eventide.operators import session_panes as sp
    from eventide.operators.watermarks import arrival_blocks
    from eventide.plans.common import arrival_block_count
    from eventide.plans.room_lateness import readings_with_watermark

    from eventide.session import materialize

    # The watermark scan feeds two more scans; write it once instead of
    # recomputing it for each of their branches.
    recs = materialize(readings_with_watermark(spark, tables_dir, n_blocks=n_blocks).select(
        "location",
        "reading_id",
        F.unix_micros("received_at").alias("recv_us"),
        F.col("time").alias("ts_ms"),
        "wm_ms",
        "temp",
    ))
    rows = sp.track_sessions(
        arrival_blocks(recs, arrival_us="recv_us", n_blocks=arrival_block_count(recs)),
        keys=["location"],
        order_by=["recv_us", "reading_id"],
        seq_col="reading_id",
        amount_col="temp",
        gap_ms=gap_ms,
        exact_order=False,
        outputs=[sp.SESSIONS],
        component_block_ms=SESSION_BLOCK_MS,
        arrival_block=F.col("arrival_block"),
        split_simple=split_simple,
    )
    return rows.where(F.col("out") == sp.SESSIONS).select(
        "location",
        F.timestamp_millis("window_start_ms").alias("session_start"),
        F.timestamp_millis("window_end_ms").alias("session_end"),
        F.col("n_rows").alias("n_readings"),
        to_celsius(F.col("total") / F.col("n_rows")).alias("avg_temp_c"),
    )
