"""Sensor readings as the gateway lands them: read, validate, deduplicate.

A reading is valid when its location, event time and temperature are all
present. Rows sharing a ``reading_id`` are repeated deliveries of one reading
and count once. Values are never corrected: glitches such as -999.0 stay, and
locations keep their exact spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources import schemas

CLEAN_COLUMNS = ["reading_id", "location", "temp_f", "event_ts", "received_at"]
QUARANTINE_COLUMNS = ["reading_id", "reason", "location", "temp", "time"]


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings with the declared schema."""
    return spark.read.schema(schemas.READINGS).parquet(path)


def is_valid() -> F.Column:
    return F.col("location").isNotNull() & F.col("time").isNotNull() & F.col("temp").isNotNull()


def valid_readings(raw: DataFrame) -> DataFrame:
    """One row per distinct valid reading, raw columns kept.

    The filter is pushed into the scan; deduplication is a hash aggregate
    with a map-side partial step, so a reading delivered many times is
    collapsed before the shuffle.
    """
    return raw.where(is_valid()).dropDuplicates(["reading_id"])


def clean_readings(raw: DataFrame) -> DataFrame:
    """The clean event-time table: one row per distinct valid reading."""
    return valid_readings(raw).select(
        "reading_id",
        "location",
        F.col("temp").alias("temp_f"),
        F.timestamp_millis("time").alias("event_ts"),
        "received_at",
    )


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Rejected readings, once each, with the first rule they break."""
    reason = (
        F.when(F.col("location").isNull(), F.lit("null_location"))
        .when(F.col("time").isNull(), F.lit("null_time"))
        .otherwise(F.lit("null_temp"))
    )
    return (
        raw.where(~is_valid())
        .dropDuplicates(["reading_id"])
        .select("reading_id", reason.alias("reason"), "location", "temp", "time")
    )


def readings_as_table(valid: DataFrame) -> DataFrame:
    """The table view of the stream: location, tempF and rowtime."""
    return valid.select(
        "location",
        F.col("temp").alias("tempF"),
        F.timestamp_millis("time").alias("rowtime"),
    )
