"""Synthetic feed jobs: the generator and the generator-to-average demo at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.celsius import to_celsius
from eventide.operators.windows import with_tumbling
from eventide.plans.common import table_path
from eventide.plans.rooms import TUMBLE_MS
from eventide.sources import tables
from eventide.sources.synthetic import read_sim_configs, synthetic_feed


def synthetic_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per simulated room per tick of every generator setting."""
    return synthetic_feed(read_sim_configs(spark, table_path(tables_dir, "sim_configs")))


@tables.written
def synthetic_room_avg(
    spark: SparkSession,
    tables_dir: str,
    window_ms: int = TUMBLE_MS,
) -> DataFrame:
    """Generate the feed and average each room per tumbling window, in Celsius."""
    feed = with_tumbling(synthetic_readings(spark, tables_dir), "time", window_ms)
    return feed.groupBy("config_id", "location", "window_start_ms").agg(
        F.count("*").alias("n_readings"), to_celsius(F.avg("temp")).alias("avg_temp_c")
    ).select(
        "config_id",
        "location",
        F.timestamp_millis("window_start_ms").alias("w_start"),
        "n_readings",
        "avg_temp_c",
    )


# Windows and counts follow from the settings alone.
SYNTHETIC_WINDOW_COUNTS_SQL = """
WITH t AS (
  SELECT c.config_id, r.room, c.start_ms + k.tick * c.tick_ms AS time
  FROM sim_configs c,
       LATERAL (SELECT unnest(range(c.num_rooms)) AS room) r,
       LATERAL (SELECT unnest(range(c.ticks)) AS tick) k)
SELECT config_id, 'room-' || CAST(room AS VARCHAR) AS location,
       make_timestamp((time - ((time % 3000) + 3000) % 3000) * 1000) AS w_start,
       count(*) AS n_readings
FROM t GROUP BY 1, 2, 3
"""
