"""Jobs over the live readings: corrected results for late readings, and the cost of a watermark delay.

Each reading sees the zero-delay watermark of the whole feed on arrival, as in
``room_lateness``. Here a short window holds several readings of a room, some
of which come after the window's result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.celsius import to_celsius
from eventide.operators.lateness import pair_is_late
from eventide.operators.places import placed
from eventide.operators.scans import running, running_many
from eventide.operators.watermarks import arrival_blocks
from eventide.operators.windows import with_tumbling
from eventide.plans.common import arrival_block_count
from eventide.plans.room_lateness import readings_with_watermark
from eventide.plans.rooms import TUMBLE_MS, VALID_READINGS_SQL
from eventide.session import materialize
from eventide.sources import tables

LIVE_TABLE = "live_readings"
ALLOWED_LATENESS_MS = 60_000
# Late readings of a window are put in order in blocks of this much arrival time.
LATE_BLOCK_US = 1_000_000
DELAYS_MS = (0, 100, 500, 1_000, 5_000, 30_000, 60_000, 300_000, 900_000)


def room_late_pane_updates(
    spark: SparkSession, tables_dir: str, window_ms: int = TUMBLE_MS, lateness_ms: int = ALLOWED_LATENESS_MS
) -> DataFrame:
    """Averages per room and window: one on time, then a corrected one for each late reading.

    A late reading is taken in until the watermark passes the window's last
    instant by ``lateness_ms``. The readings that came in time are added up
    first, so only late ones are put in order, in blocks of arrival time.
    """
    pairs = with_tumbling(readings_with_watermark(spark, tables_dir, table=LIVE_TABLE), "time", window_ms)
    taken = pairs.where(~pair_is_late(F.col("wm_ms"), F.col("window_end_ms"), lateness_ms))
    late = pair_is_late(F.col("wm_ms"), F.col("window_end_ms"))
    degrees = F.col("temp").cast("decimal(28,6)")
    window = ["location", "window_start_ms", "window_end_ms"]
    on_time = taken.where(~late).groupBy(*window).agg(F.count("*").alias("n"), F.sum(degrees).alias("degrees"))
    updates = taken.where(late).select(
        *window, F.lit(1).cast("bigint").alias("n"), degrees.alias("degrees"), F.unix_micros("received_at").alias("arrived"),
        "reading_id", "wm_ms",
    )
    panes = running_many(
        updates.unionByName(on_time, allowMissingColumns=True).withColumn(
            "block", F.coalesce(F.floor(F.col("arrived") / LATE_BLOCK_US), F.lit(-(1 << 62)))
        ),
        partition_by=window,
        block="block",
        order_by=["arrived", "reading_id"],
        aggregates=[("n", "sum", "n_rows"), ("degrees", "sum", "total"), (F.lit(1), "sum", "pane_no")],
        inclusive=True,
    )
    is_late = F.col("arrived").isNotNull()
    return panes.select(
        "location",
        F.timestamp_millis("window_start_ms").alias("w_start"),
        F.col("pane_no").cast("bigint").alias("pane_no"),
        F.when(is_late, "late").otherwise("on_time").alias("pane"),
        F.timestamp_millis(F.when(is_late, F.col("wm_ms")).otherwise(F.col("window_end_ms") - 1)).alias("fire_ts"),
        "n_rows",
        to_celsius(F.col("total").cast("double") / F.col("n_rows")).alias("avg_temp_c"),
    )


# Each live reading with its watermark on arrival and the last instant of its window.
LIVE_WINDOWS_SQL = f"""
WITH {VALID_READINGS_SQL.replace("FROM readings", f"FROM {LIVE_TABLE}")}, w AS (
  SELECT *, time - ((time % 3000) + 3000) % 3000 AS ws,
         time - ((time % 3000) + 3000) % 3000 + 2999 AS last_ms,
         max(time) OVER (ORDER BY received_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_ms
  FROM valid)"""

ROOM_LATE_PANE_UPDATES_SQL = f"""
{LIVE_WINDOWS_SQL}, t AS (
  SELECT *, coalesce(last_ms <= wm_ms, false) AS late FROM w WHERE NOT coalesce(last_ms + 60000 <= wm_ms, false)),
r AS (
  SELECT *, count(*) OVER up_to AS n, avg(temp) OVER up_to AS mean,
         row_number() OVER (PARTITION BY location, ws, late ORDER BY received_at DESC, reading_id DESC) AS from_end,
         count(*) FILTER (WHERE late) OVER up_to AS n_late, bool_or(NOT late) OVER (PARTITION BY location, ws) AS has_on_time
  FROM t WINDOW up_to AS (PARTITION BY location, ws ORDER BY late, received_at, reading_id ROWS UNBOUNDED PRECEDING))
SELECT location, make_timestamp(ws * 1000) AS w_start, n_late + has_on_time::BIGINT AS pane_no,
       CASE WHEN late THEN 'late' ELSE 'on_time' END AS pane,
       make_timestamp(CASE WHEN late THEN wm_ms ELSE last_ms END * 1000) AS fire_ts,
       n AS n_rows, (mean - 32) * 0.556 AS avg_temp_c
FROM r WHERE late OR from_end = 1
"""


def watermark_delay_report(
    spark: SparkSession, tables_dir: str, delays_ms: Sequence[int] = DELAYS_MS, window_ms: int = TUMBLE_MS
) -> DataFrame:
    """For each watermark delay, the readings and windows that a live average would lose.

    A reading's ``slack`` is the longest delay that still loses it, so one pass
    answers all delays: a window loses readings at delays up to its largest
    slack, and all of them at delays up to its smallest.
    """
    pairs = with_tumbling(readings_with_watermark(spark, tables_dir, table=LIVE_TABLE), "time", window_ms)
    slack = F.coalesce(F.col("wm_ms") - F.col("window_end_ms") + 1, F.lit(-1))
    lost = F.array(*[F.count(F.when(slack >= delay, 1)) for delay in delays_ms])
    windows = pairs.groupBy("location", "window_start_ms").agg(
        F.count("*").alias("n"), lost.alias("lost"), F.min(slack).alias("least"), F.max(slack).alias("most")
    )

    def totals(place: int, delay: int):
        short = (F.col("most") >= delay) & (F.col("least") < delay)
        return F.struct(
            F.lit(delay).cast("bigint").alias("delay_ms"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_readings"),
            F.coalesce(F.sum(F.col("lost")[place]), F.lit(0)).alias("n_lost"),
            F.count("*").alias("n_windows"),
            F.count(F.when(short, 1)).alias("n_windows_short"),
            F.count(F.when(F.col("least") >= delay, 1)).alias("n_windows_lost"),
        )

    return windows.agg(F.array(*[totals(*d) for d in enumerate(delays_ms)]).alias("rows")).select(F.inline("rows"))


WATERMARK_DELAY_REPORT_SQL = f"""
{LIVE_WINDOWS_SQL}, d AS (SELECT unnest([{", ".join(map(str, DELAYS_MS))}])::BIGINT AS delay_ms),
g AS (
  SELECT delay_ms, location, ws, count(*) AS n, count(*) FILTER (WHERE last_ms <= wm_ms - delay_ms) AS lost
  FROM w, d GROUP BY delay_ms, location, ws)
SELECT delay_ms, sum(n)::BIGINT AS n_readings, sum(lost)::BIGINT AS n_lost, count(*) AS n_windows,
       count(*) FILTER (WHERE lost > 0 AND lost < n) AS n_windows_short, count(*) FILTER (WHERE lost = n) AS n_windows_lost
FROM g GROUP BY delay_ms
"""


@tables.written
def feed_replay_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live readings as one arrival log, so that the jobs over arrival logs can replay the feed.

    Each reading is a record under its room's number. A reading that is later
    than all before it is followed by a marker with its time, so that the log
    has the same watermark at each record as the feed.
    """
    readings = materialize(readings_with_watermark(spark, tables_dir, table=LIVE_TABLE))
    rooms = placed(readings.select(F.lit(0).alias("all"), "location").distinct(), within=["all"], by=["location"])
    blocked = arrival_blocks(
        readings.withColumn("arrived", F.unix_micros("received_at")).withColumn(
            "elements", F.when(F.col("wm_ms").isNull() | (F.col("time") > F.col("wm_ms")), 2).otherwise(1)
        ),
        arrival_us="arrived", n_blocks=arrival_block_count(readings), name="block",
    )
    numbered = running(
        blocked, partition_by=[], block="block", order_by=["arrived", "reading_id"], value="elements", how="sum", name="before"
    )
    time = F.timestamp_millis("time")
    nothing = F.lit(None)
    record = F.struct(
        (F.col("before") + 1).alias("seq"), (F.col("place") + 1).cast("int").alias("key"), F.col("reading_id").cast("string").alias("value"),
        time.alias("ts"), F.lit(False).alias("last"), nothing.cast("timestamp").alias("wm_ts"),
    )
    marker = F.struct(
        (F.col("before") + 2).alias("seq"), F.lit(0).alias("key"), nothing.cast("string").alias("value"),
        nothing.cast("timestamp").alias("ts"), nothing.cast("boolean").alias("last"), time.alias("wm_ts"),
    )
    elements = F.when(F.col("elements") == 2, F.array(record, marker)).otherwise(F.array(record))
    return numbered.join(rooms.select("location", "place"), "location").select(elements.alias("elements")).select(
        F.lit(1).cast("bigint").alias("log_id"), F.inline("elements")
    )


FEED_REPLAY_LOG_SQL = f"""
{LIVE_WINDOWS_SQL}, n AS (SELECT *, dense_rank() OVER (ORDER BY location) AS room, wm_ms IS NULL OR time > wm_ms AS rises FROM w),
e AS (
  SELECT received_at, reading_id, 0 AS part, room::INT AS key, reading_id::VARCHAR AS value,
         make_timestamp(time * 1000) AS ts, false AS last, NULL::TIMESTAMP AS wm_ts FROM n
  UNION ALL
  SELECT received_at, reading_id, 1, 0, NULL, NULL, NULL, make_timestamp(time * 1000) FROM n WHERE rises)
SELECT 1::BIGINT AS log_id, row_number() OVER (ORDER BY received_at, reading_id, part) AS seq, key, value, ts, last, wm_ts FROM e
"""
