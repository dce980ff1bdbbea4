"""Shared inputs of the jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.arrival_log import read_arrival_log
from eventide.sources.readings import read_readings, valid_readings


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_readings(spark: SparkSession, tables_dir: str, table: str = "readings") -> DataFrame:
    return read_readings(spark, table_path(tables_dir, table))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_readings(raw_readings(spark, tables_dir))


def raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_arrival_log(spark, table_path(tables_dir, "arrival_log"))


def arrival_block_count(rows: DataFrame, block_rows: int = 200_000) -> int:
    """Blocks for a scan along arrival order, each of about ``block_rows`` rows."""
    return math.ceil(rows.count() / block_rows)
