"""A table of room averages that live readings keep up to date.

Every reading counts, however late it comes. The table is split by time: each
part holds the sums of its windows and the ids of the readings in them. A
micro-batch rewrites the sums of only those parts that its readings fall into.
Copies of a reading have the same time, so a repeated delivery, even months
later, is told by the ids of one part, and no id has to stay in memory.

Each micro-batch ends by writing the list of all parts and where they lie.
Readers go by the last list, so they see a micro-batch as a whole or not at
all, and one that is run again starts from the list before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.celsius import to_celsius
from eventide.functions.time import floor_to
from eventide.operators.windows import with_tumbling
from eventide.plans.common import table_path
from eventide.session import adaptive_plans
from eventide.sources.readings import is_valid
from eventide.sources.tables import fresh_path, last_batch, write_table
from eventide.streaming.feed import read_readings_stream

PART_MS = 3_600_000
# Ids are added in new folders. A part with this many gets one for all of them.
MOST_ID_FOLDERS = 16

WINDOW = ["part", "location", "window_start_ms"]
SCHEMAS = {
    "parts": "part bigint, kind string, folder string",
    "sums": "part bigint, location string, window_start_ms bigint, n bigint, degrees decimal(38,6)",
    "ids": "part bigint, reading_id bigint",
}


def _parts(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    last = last_batch(spark, f"{table_dir}/parts", before)
    return spark.read.schema(SCHEMAS["parts"]).parquet(last[1]) if last else spark.createDataFrame([], SCHEMAS["parts"])


def _read(spark: SparkSession, parts: DataFrame, kind: str) -> DataFrame:
    """The rows of one kind in the listed parts. The driver only gets their paths."""
    paths = [f"{row.folder}/{kind}/in={row.part}" for row in parts.where(F.col("kind") == kind).collect()]
    return spark.read.schema(SCHEMAS[kind]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[kind])


def _write(rows: DataFrame, folder: str, kind: str) -> None:
    rows.hint("rebalance", "part").withColumn("in", F.col("part")).write.partitionBy("in").parquet(f"{folder}/{kind}")


def add_readings(readings: DataFrame, number: int, table_dir: str, window_ms: int, part_ms: int = PART_MS) -> None:
    """Take batch ``number`` of valid readings into the table."""
    spark = readings.sparkSession
    listed = _parts(spark, table_dir, before=number)
    arrived = with_tumbling(readings, "time", window_ms).withColumn("part", floor_to(F.col("window_start_ms"), part_ms))
    old = listed.join(arrived.select("part").distinct(), "part", "left_semi").persist()
    new = arrived.dropDuplicates(["reading_id"]).join(_read(spark, old, "ids"), ["part", "reading_id"], "left_anti").persist()
    try:
        changed = new.select("part").distinct()
        if changed.isEmpty():
            return
        folder = f"{table_dir}/data/{uuid.uuid4().hex}"
        added = new.groupBy(*WINDOW).agg(F.count("*").alias("n"), F.sum(F.col("temp").cast("decimal(28,6)")).alias("degrees"))
        sums = added.unionByName(_read(spark, old.join(changed, "part", "left_semi"), "sums"))
        totals = [F.sum("n").alias("n"), F.sum("degrees").cast("decimal(38,6)").alias("degrees")]
        _write(sums.groupBy(*WINDOW).agg(*totals), folder, "sums")
        crowded = old.where("kind = 'ids'").groupBy("part").count().where(F.col("count") >= MOST_ID_FOLDERS).join(changed, "part")
        known = _read(spark, old.join(crowded, "part", "left_semi"), "ids")
        _write(new.select("part", "reading_id").unionByName(known), folder, "ids")
        replaced = changed.withColumn("kind", F.lit("sums")).unionByName(crowded.select("part", F.lit("ids").alias("kind")))
        here = changed.select("part", F.explode(F.array(F.lit("sums"), F.lit("ids"))).alias("kind"), F.lit(folder).alias("folder"))
        write_table(listed.join(replaced, ["part", "kind"], "left_anti").unionByName(here), f"{table_dir}/parts/batch={number}")
    finally:
        new.unpersist()
        old.unpersist()


def run_live_averages(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    window_ms: int = 3_000,
    files_per_batch: int | None = 1,
    available_now: bool = True,
):
    """Start (or resume) keeping the table in ``table_dir``; returns the streaming query handle."""

    def handle(readings: DataFrame, number: int) -> None:
        with adaptive_plans(readings.sparkSession):
            add_readings(readings, number, table_dir, window_ms)

    writer = (
        read_readings_stream(spark, source_dir, files_per_batch)
        .where(is_valid())
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_live_averages(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per room and window, over all readings taken in so far."""
    mean = F.col("degrees").cast("double") / F.col("n")
    return _read(spark, _parts(spark, table_dir), "sums").select(
        F.timestamp_millis("window_start_ms").alias("w_start"), "location", F.col("n").alias("n_readings"), to_celsius(mean).alias("avg_temp_c")
    )


def room_avg_live_table(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The averages of all stored ``live_readings``, whose files are taken in one after the other in any order."""
    base = fresh_path(spark, "live_averages")
    # The table may be one file or a folder; only a pattern lets a stream read both.
    source = f"{table_path(tables_dir, 'live_readings')}*"
    run_live_averages(spark, source, f"{base}/table", f"{base}/progress", files_per_batch=files_per_batch).awaitTermination()
    return read_live_averages(spark, f"{base}/table")
