"""Reading the corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import checkpoint_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can reach, instead
    of computing the same rows again after each use or lost executor. What was
    shuffled on the way is not needed again, and its disk is freed at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/eventide-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most_rows: int = 4_000_000) -> DataFrame:
    """Mark a table of a few numbers per row for broadcast if it has at most ``most_rows`` rows.

    Longer tables are left to a shuffle join.
    """
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 400) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``rows``, so that little of a large batch is unpacked at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
