"""Declared schemas of the raw tables; readers never infer types."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READINGS = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("location", StringType()),
        StructField("temp", DoubleType()),
        StructField("time", LongType()),
        StructField("received_at", TimestampType()),
    ]
)

ARRIVAL_LOG = StructType(
    [
        StructField("log_id", LongType()),
        StructField("seq", LongType()),
        StructField("key", IntegerType()),
        StructField("value", StringType()),
        StructField("ts", TimestampType()),
        StructField("last", BooleanType()),
        StructField("wm_ts", TimestampType()),
    ]
)

SIM_CONFIGS = StructType(
    [
        StructField("config_id", LongType()),
        StructField("mean_f", DoubleType()),
        StructField("std_f", DoubleType()),
        StructField("std2_f", DoubleType()),
        StructField("num_rooms", IntegerType()),
        StructField("start_ms", LongType()),
        StructField("ticks", IntegerType()),
        StructField("tick_ms", IntegerType()),
        StructField("draw_key", LongType()),
    ]
)
