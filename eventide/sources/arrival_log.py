"""Recorded stream elements: data records and watermark markers.

Each ``log_id`` is one finite input in arrival order (``seq``). A row with a
watermark (``wm_ts``) is a marker and advances the log's event-time clock; any
other row is a data record. Copies of an element share ``(log_id, seq)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.labels import record_label
from eventide.sources import schemas

ELEMENT_COLUMNS = ["log_id", "seq", "kind", "key", "value", "ts", "last", "wm_ts"]


def read_arrival_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ARRIVAL_LOG).parquet(path)


def distinct_elements(raw: DataFrame) -> DataFrame:
    """One row per (log_id, seq); copies are equal, so any one may stay."""
    return raw.dropDuplicates(["log_id", "seq"])


def _marker() -> F.Column:
    return F.col("wm_ts").isNotNull()


def _rejection() -> F.Column:
    malformed = (
        (F.col("key") != 0)
        | F.col("value").isNotNull()
        | F.col("ts").isNotNull()
        | F.col("last").isNotNull()
    )
    return (
        F.when(_marker() & malformed, F.lit("malformed_marker"))
        .when(~_marker() & F.col("ts").isNull(), F.lit("record_without_time"))
    )


def clean_elements(raw: DataFrame) -> DataFrame:
    """Valid elements with times cut to whole milliseconds."""
    elems = distinct_elements(raw)
    return elems.where(_rejection().isNull()).select(
        "log_id",
        "seq",
        F.when(_marker(), F.lit("marker")).otherwise(F.lit("record")).alias("kind"),
        "key",
        "value",
        F.date_trunc("millisecond", "ts").alias("ts"),
        F.when(_marker(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce("last", F.lit(False)))
        .alias("last"),
        F.date_trunc("millisecond", "wm_ts").alias("wm_ts"),
    )


def quarantined_elements(raw: DataFrame) -> DataFrame:
    elems = distinct_elements(raw)
    return elems.select("log_id", "seq", _rejection().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def records(raw: DataFrame) -> DataFrame:
    """Data records: no watermark and an event time; ``ts_ms`` in whole ms."""
    return (
        distinct_elements(raw)
        .where(F.col("wm_ts").isNull() & F.col("ts").isNotNull())
        .select(
            "log_id",
            "seq",
            "key",
            "value",
            F.unix_millis("ts").alias("ts_ms"),
            F.coalesce("last", F.lit(False)).alias("last"),
        )
    )


def with_label(recs: DataFrame) -> DataFrame:
    return recs.withColumn("label", record_label(F.col("value"), F.col("ts_ms"), F.col("last")))
