"""Ingestion jobs: clean tables and quarantines for readings and arrival logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.common import raw_log, raw_readings
from eventide.sources import tables
from eventide.sources.arrival_log import clean_elements, quarantined_elements
from eventide.sources.readings import clean_readings, quarantined_readings


def readings_ingest(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Validate, deduplicate and merge readings into the clean event-time table.

    Invalid readings go to the quarantine. Tables without a given path are
    written to fresh folders in shared storage. The clean rows are merged by ``reading_id``: a reading already
    in the table is replaced by an equal row, so a rerun, or input that
    repeats earlier deliveries, leaves the table unchanged.
    """
    raw = raw_readings(spark, tables_dir)
    clean = clean_readings(raw)
    quarantine_path = quarantine_path or tables.fresh_path(spark, "rejected_readings")
    tables.merge_by_key(quarantined_readings(raw), quarantine_path, ["reading_id"])
    table_path = table_path or tables.fresh_path(spark, "clean_readings")
    return tables.merge_by_key(clean, table_path, ["reading_id"])


READINGS_INGEST_SQL = """
SELECT DISTINCT reading_id, location, temp AS temp_f,
       make_timestamp(time * 1000) AS event_ts,
       make_timestamp(epoch_us(received_at)) AS received_at
FROM readings
WHERE location IS NOT NULL AND time IS NOT NULL AND temp IS NOT NULL
"""


def readings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings rejected by ingestion, once each, with the first failing check."""
    return quarantined_readings(raw_readings(spark, tables_dir))


READINGS_QUARANTINE_SQL = """
SELECT DISTINCT reading_id,
       CASE WHEN location IS NULL THEN 'null_location'
            WHEN time IS NULL THEN 'null_time'
            ELSE 'null_temp' END AS reason,
       location, temp, time
FROM readings
WHERE location IS NULL OR time IS NULL OR temp IS NULL
"""


def arrival_log_ingest(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Clean element table: one row per valid (log_id, seq), records told from markers.

    The elements are merged into the table by (log_id, seq), so rerunning
    leaves it unchanged; invalid ones go to the quarantine. Tables without a
    given path are written to fresh folders in shared storage.
    """
    raw = raw_log(spark, tables_dir)
    clean = clean_elements(raw)
    quarantine_path = quarantine_path or tables.fresh_path(spark, "rejected_elements")
    tables.merge_by_key(quarantined_elements(raw), quarantine_path, ["log_id", "seq"])
    table_path = table_path or tables.fresh_path(spark, "clean_elements")
    return tables.merge_by_key(clean, table_path, ["log_id", "seq"])


ARRIVAL_LOG_INGEST_SQL = """
WITH e AS (SELECT DISTINCT * FROM arrival_log)
SELECT log_id, seq,
       CASE WHEN wm_ts IS NOT NULL THEN 'marker' ELSE 'record' END AS kind,
       key, value,
       make_timestamp(epoch_us(ts) // 1000 * 1000) AS ts,
       CASE WHEN wm_ts IS NOT NULL THEN NULL ELSE coalesce(last, false) END AS last,
       make_timestamp(epoch_us(wm_ts) // 1000 * 1000) AS wm_ts
FROM e
WHERE (wm_ts IS NULL AND ts IS NOT NULL)
   OR (wm_ts IS NOT NULL AND key = 0 AND value IS NULL AND ts IS NULL AND last IS NULL)
"""


def arrival_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-log elements rejected by ingestion, once each, with the reason."""
    return quarantined_elements(raw_log(spark, tables_dir))


ARRIVAL_LOG_QUARANTINE_SQL = """
WITH e AS (SELECT DISTINCT * FROM arrival_log)
SELECT log_id, seq,
       CASE WHEN wm_ts IS NOT NULL THEN 'malformed_marker' ELSE 'record_without_time' END AS reason
FROM e
WHERE (wm_ts IS NULL AND ts IS NULL)
   OR (wm_ts IS NOT NULL AND (key <> 0 OR value IS NOT NULL OR ts IS NOT NULL OR last IS NOT NULL))
"""


def readings_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room as sent: deliveries, distinct readings, repeats, invalid and late readings.

    Copies are first collapsed per (location, reading_id) with their count,
    so each later count is over distinct readings and the group sizes that
    reach the final aggregate are bounded by the number of readings.
    """
    raw = raw_readings(spark, tables_dir)
    late_us = F.unix_micros("received_at") - F.col("time") * F.lit(1000)
    per_reading = raw.groupBy("location", "reading_id").agg(
        F.count("*").alias("copies"),
        F.first("time").alias("time"),
        F.first("temp").alias("temp"),
        F.first("received_at").alias("received_at"),
    )
    return per_reading.groupBy("location").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count("*").alias("n_readings"),
        (F.sum("copies") - F.count("*")).cast("bigint").alias("n_repeated"),
        F.count(F.when(F.col("time").isNull() | F.col("temp").isNull(), 1)).alias("n_invalid"),
        F.count(F.when(F.col("time").isNotNull() & (late_us > 5_000_000), 1)).alias("n_late_5s"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


READINGS_DELIVERY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings)
SELECT r.location, r.n_rows, count(*) AS n_readings, r.n_rows - count(*) AS n_repeated,
       count(*) FILTER (WHERE d.time IS NULL OR d.temp IS NULL) AS n_invalid,
       count(*) FILTER (WHERE d.time IS NOT NULL
                        AND epoch_us(d.received_at) - d.time * 1000 > 5000000) AS n_late_5s,
       min(d.time) AS first_time, max(d.time) AS last_time
FROM d JOIN (SELECT location, count(*) AS n_rows FROM readings GROUP BY location) r
  ON d.location IS NOT DISTINCT FROM r.location
GROUP BY r.location, r.n_rows
"""
