"""Per-room window jobs over the readings table.

All jobs use valid readings only: distinct ``reading_id`` with location,
time and temperature present. Locations are compared exactly as sent.
Windows are epoch-aligned and half-open; averages are taken in Fahrenheit
and converted after, ``(mean - 32) * 0.556``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.celsius import exact_mean, exact_sum, to_celsius
from eventide.functions.time import floor_to
from eventide.operators.windows import apply_to_windows, sorted_members, with_sliding, with_tumbling
from eventide.plans.common import raw_readings, valid
from eventide.sources import tables
from eventide.sources.readings import is_valid, readings_as_table

TUMBLE_MS = 3_000
SLIDE_SIZE_MS = 10_000
SLIDE_EVERY_MS = 5_000
# Sliding windows of a room that start in one such block of time are worked out by one task.
SLIDE_BLOCK_MS = 3_600_000

# Valid distinct readings, for the DuckDB statements below.
VALID_READINGS_SQL = """
valid AS (
  SELECT DISTINCT reading_id, location, temp, time, received_at
  FROM readings
  WHERE location IS NOT NULL AND time IS NOT NULL AND temp IS NOT NULL
)"""


def _ms_window(size_ms: int) -> str:
    return f"{size_ms} milliseconds"


@tables.written
def room_avg_table(spark: SparkSession, tables_dir: str, window_ms: int = TUMBLE_MS) -> DataFrame:
    """Celsius average per room and tumbling window, stamped with the window start.

    The table form: readings exposed as (location, tempF, rowtime), grouped
    by location and Spark's tumbling ``window`` on rowtime.
    """
    table = readings_as_table(valid(spark, tables_dir))
    return table.groupBy("location", F.window("rowtime", _ms_window(window_ms))).agg(
        to_celsius(exact_mean("tempF")).alias("avgTempC")
    ).select(F.col("window.start").alias("wStart"), "location", "avgTempC")


ROOM_AVG_TABLE_SQL = f"""
WITH {VALID_READINGS_SQL}
SELECT make_timestamp((time - ((time % 3000) + 3000) % 3000) * 1000) AS wStart,
       location,
       (avg(temp) - 32) * 0.556 AS avgTempC
FROM valid GROUP BY 1, 2
"""

# The SQL form of the same job, over the named view of the readings. The sum
# is exact (decimal) so the statement gives the same bits as the table form.
ROOM_AVG_STATEMENT = """
SELECT window.start AS wStart,
       location,
       (CAST(sum(CAST(tempF AS DECIMAL(28,6))) AS DOUBLE) / count(tempF) - 32) * 0.556 AS avgTempC
FROM {view}
GROUP BY location, window(rowtime, '{size}')
"""


def room_avg_sql(
    spark: SparkSession, tables_dir: str, window_ms: int = TUMBLE_MS, view: str = "room_temps"
) -> DataFrame:
    """The tumbling average answered by a SQL statement over a named view."""
    readings_as_table(valid(spark, tables_dir)).createOrReplaceTempView(view)
    return spark.sql(ROOM_AVG_STATEMENT.format(view=view, size=_ms_window(window_ms)))


@tables.written
def room_avg_end_stamped(
    spark: SparkSession,
    tables_dir: str,
    window_ms: int = TUMBLE_MS,
) -> DataFrame:
    """(location, temp, time): the Celsius mean stamped with the window end in ms."""
    return (
        with_tumbling(valid(spark, tables_dir), "time", window_ms)
        .groupBy("location", "window_end_ms")
        .agg(to_celsius(exact_mean("temp")).alias("temp"))
        .select("location", "temp", F.col("window_end_ms").alias("time"))
    )


ROOM_AVG_END_STAMPED_SQL = f"""
WITH {VALID_READINGS_SQL}
SELECT location, (avg(temp) - 32) * 0.556 AS temp,
       time - ((time % 3000) + 3000) % 3000 + 3000 AS time
FROM valid GROUP BY location, 3
"""


def room_window_stats(spark: SparkSession, tables_dir: str, window_ms: int = TUMBLE_MS) -> DataFrame:
    """Count, Fahrenheit sum and Celsius mean per room and tumbling window."""
    stats = (
        with_tumbling(valid(spark, tables_dir), "time", window_ms)
        .groupBy("location", "window_start_ms", "window_end_ms")
        .agg(F.count("*").alias("n_readings"), exact_sum("temp").alias("_sum"))
    )
    sum_f = F.col("_sum").cast("double")
    return stats.select(
        "location",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "n_readings",
        sum_f.alias("sum_temp_f"),
        to_celsius(sum_f / F.col("n_readings")).alias("avg_temp_c"),
    )


ROOM_WINDOW_STATS_SQL = f"""
WITH {VALID_READINGS_SQL}, w AS (
  SELECT *, time - ((time % 3000) + 3000) % 3000 AS ws FROM valid)
SELECT location, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 3000) * 1000) AS window_end,
       count(*) AS n_readings, sum(temp) AS sum_temp_f,
       (sum(temp) / count(*) - 32) * 0.556 AS avg_temp_c
FROM w GROUP BY location, ws
"""


def room_sliding_avg(
    spark: SparkSession,
    tables_dir: str,
    size_ms: int = SLIDE_SIZE_MS,
    slide_ms: int = SLIDE_EVERY_MS,
) -> DataFrame:
    """Celsius averages per room over sliding windows; each reading counts in two.

    Copies of a reading have the same room and time. So each reading is sent
    once to the block of time that holds its windows (twice at a block's edge),
    where its copies are dropped and its windows added up.
    """
    block = lambda start_ms: F.floor(start_ms / F.lit(SLIDE_BLOCK_MS))
    last_start = floor_to(F.col("time"), slide_ms)
    blocks = F.sequence(block(last_start - F.lit(size_ms - slide_ms)), block(last_start))
    readings = (
        raw_readings(spark, tables_dir)
        .where(is_valid())
        .select("reading_id", "location", "temp", "time", F.explode(blocks).alias("_block"))
        .repartition("location", "_block")
        .dropDuplicates(["location", "_block", "reading_id"])
    )
    return (
        with_sliding(readings, "time", size_ms, slide_ms)
        .where(block(F.col("window_start_ms")) == F.col("_block"))
        .groupBy("location", "_block", "window_start_ms", "window_end_ms")
        .agg(F.count("*").alias("n_readings"), to_celsius(exact_mean("temp")).alias("avg_temp_c"))
        .select(
            "location",
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis("window_end_ms").alias("window_end"),
            "n_readings",
            "avg_temp_c",
        )
    )


_SLIDING_PAIRS_SQL = """
pairs AS (
  SELECT v.*, time - ((time % 5000) + 5000) % 5000 - o AS ws
  FROM valid v, (VALUES (0), (5000)) AS t(o))"""

ROOM_SLIDING_AVG_SQL = f"""
WITH {VALID_READINGS_SQL}, {_SLIDING_PAIRS_SQL}
SELECT location, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS n_readings, (avg(temp) - 32) * 0.556 AS avg_temp_c
FROM pairs GROUP BY location, ws
"""


def all_rooms_sliding_avg(
    spark: SparkSession,
    tables_dir: str,
    size_ms: int = SLIDE_SIZE_MS,
    slide_ms: int = SLIDE_EVERY_MS,
) -> DataFrame:
    """The non-keyed sliding aggregate: every room feeds the same windows."""
    return (
        with_sliding(valid(spark, tables_dir), "time", size_ms, slide_ms)
        .groupBy("window_start_ms", "window_end_ms")
        .agg(
            F.count("*").alias("n_readings"),
            F.countDistinct("location").alias("n_rooms"),
            to_celsius(exact_mean("temp")).alias("avg_temp_c"),
        )
        .select(
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis("window_end_ms").alias("window_end"),
            "n_readings",
            "n_rooms",
            "avg_temp_c",
        )
    )


ALL_ROOMS_SLIDING_AVG_SQL = f"""
WITH {VALID_READINGS_SQL}, {_SLIDING_PAIRS_SQL}
SELECT make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS n_readings, count(DISTINCT location) AS n_rooms,
       (avg(temp) - 32) * 0.556 AS avg_temp_c
FROM pairs GROUP BY ws
"""


def all_rooms_tumbling_avg(
    spark: SparkSession, tables_dir: str, window_ms: int = TUMBLE_MS
) -> DataFrame:
    """The non-keyed tumbling aggregate over all rooms."""
    return (
        with_tumbling(valid(spark, tables_dir), "time", window_ms)
        .groupBy("window_start_ms")
        .agg(F.count("*").alias("n_readings"), to_celsius(exact_mean("temp")).alias("avgTempC"))
        .select(F.timestamp_millis("window_start_ms").alias("wStart"), "n_readings", "avgTempC")
    )


ALL_ROOMS_TUMBLING_AVG_SQL = f"""
WITH {VALID_READINGS_SQL}
SELECT make_timestamp((time - ((time % 3000) + 3000) % 3000) * 1000) AS wStart,
       count(*) AS n_readings, (avg(temp) - 32) * 0.556 AS avgTempC
FROM valid GROUP BY 1
"""


def room_window_members(
    spark: SparkSession, tables_dir: str, window_ms: int = TUMBLE_MS
) -> DataFrame:
    """Members of each room's tumbling window in arrival order, as a window function sees them."""
    return (
        with_tumbling(valid(spark, tables_dir), "time", window_ms)
        .groupBy("location", "window_start_ms", "window_end_ms")
        .agg(sorted_members(["received_at", "reading_id"], ["reading_id", "temp", "time"]).alias("members"))
        .select(
            "location",
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis("window_end_ms").alias("window_end"),
            "members",
            F.size("members").cast("bigint").alias("n_members"),
        )
    )


def average_stamped_with_end(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
    """The window function of the stream job: one Celsius mean per window, at its end."""
    location, _start_ms, end_ms = key
    mean_f = members["temp"].sum() / len(members)
    return pd.DataFrame(
        {"location": [location], "temp": [(mean_f - 32.0) * 0.556], "time": [end_ms]}
    )


AVERAGE_STAMPED_WITH_END_SCHEMA = "location string, temp double, time bigint"


def averages_stamped_with_end(windows: pd.DataFrame) -> pd.DataFrame:
    """Batched form of ``average_stamped_with_end`` over many whole windows."""
    grouped = windows.groupby(["location", "window_end_ms"], sort=False, dropna=False)["temp"]
    out = grouped.agg(["sum", "count"]).reset_index()
    return pd.DataFrame(
        {
            "location": out["location"],
            "temp": (out["sum"] / out["count"] - 32.0) * 0.556,
            "time": out["window_end_ms"].astype("int64"),
        }
    )


def room_window_apply(
    spark: SparkSession,
    tables_dir: str,
    func=averages_stamped_with_end,
    schema: str = AVERAGE_STAMPED_WITH_END_SCHEMA,
    window_ms: int = TUMBLE_MS,
    batched: bool = True,
) -> DataFrame:
    """Run a user function over each room's tumbling window.

    The function gets ``(location, window_start_ms, window_end_ms)`` and all
    members (reading_id, temp, time, received_at) in arrival order, and may
    return any number of rows; a ``batched`` function gets many whole windows
    at once. The default is the stream job's average, batched.
    """
    members = with_tumbling(valid(spark, tables_dir), "time", window_ms).select(
        "location", "window_start_ms", "window_end_ms", "reading_id", "temp", "time", "received_at"
    )
    return apply_to_windows(
        members,
        ["location", "window_start_ms", "window_end_ms"],
        ["received_at", "reading_id"],
        func,
        schema,
        batched=batched,
    )


def room_avg_backfill(spark: SparkSession, tables_dir: str, window_ms: int = TUMBLE_MS) -> DataFrame:
    """Per-room tumbling averages over all stored readings; nothing dropped as late."""
    return (
        with_tumbling(valid(spark, tables_dir), "time", window_ms)
        .groupBy("location", "window_start_ms")
        .agg(F.count("*").alias("n_readings"), to_celsius(exact_mean("temp")).alias("avg_temp_c"))
        .select(
            F.timestamp_millis("window_start_ms").alias("w_start"),
            "location",
            "n_readings",
            "avg_temp_c",
        )
    )


def room_avg_backfill_merge(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    window_ms: int = TUMBLE_MS,
) -> DataFrame:
    """Recompute the averages and merge them into the result table.

    Rows are upserted by (location, w_start) and table rows whose window no
    longer has a valid reading are removed, so a rerun, or a run over a
    stale or partial table, leaves exactly the recomputed rows. Without
    ``table_path`` a new table is written.
    """
    rows = room_avg_backfill(spark, tables_dir, window_ms)
    table_path = table_path or tables.fresh_path(spark, "room_averages")
    return tables.merge_by_key(rows, table_path, ["location", "w_start"], delete_missing=True)


ROOM_AVG_BACKFILL_SQL = f"""
WITH {VALID_READINGS_SQL}
SELECT make_timestamp((time - ((time % 3000) + 3000) % 3000) * 1000) AS w_start,
       location, count(*) AS n_readings, (avg(temp) - 32) * 0.556 AS avg_temp_c
FROM valid GROUP BY 1, 2
"""
