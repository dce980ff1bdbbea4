"""Synthetic sensor feeds: one reading per simulated room per tick.

Each room draws once a level ``m = mean + std * z1`` and a spread
``s = std2 * z2``; each reading is ``m + s * z3``. The ``z`` are standard
normal draws made by Box-Muller from uniform numbers that are hashes of
(draw_key, config_id, room, tick, stream), so a row's value depends only
on its coordinates: equal settings give equal feeds on any cluster, in any
partitioning, on every run.

Rows are generated in chunks of at most ``chunk_rows``, one to a task, so a
setting with billions of readings spreads over many tasks and never builds
a large array. A room's level and spread are drawn once for each chunk that
holds readings of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources import schemas

CHUNK_ROWS = 1 << 20
_TWO_POW_53 = float(1 << 53)


def read_sim_configs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SIM_CONFIGS).parquet(path)


def _uniform(*coords: Column) -> Column:
    """A number in (0, 1) that is a pure function of the coordinates."""
    bits = F.shiftrightunsigned(F.xxhash64(*coords), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def _normal(draw_key: Column, config_id: Column, room: Column, tick: Column, stream: int) -> Column:
    u1 = _uniform(draw_key, config_id, room, tick, F.lit(2 * stream))
    u2 = _uniform(draw_key, config_id, room, tick, F.lit(2 * stream + 1))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def synthetic_feed(configs: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(config_id, location, time, temp) for every room and tick of every setting."""
    total = F.col("num_rooms").cast("bigint") * F.col("ticks").cast("bigint")
    sized = configs.withColumn("_total", total).where(F.col("_total") > 0)
    last_chunk = F.floor((F.col("_total") - 1) / F.lit(chunk_rows)).cast("bigint")
    # A few bytes of settings become many readings, so the number of tasks follows from the readings.
    n_chunks = sized.agg(F.sum(last_chunk + 1)).first()[0] or 1
    chunks = sized.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk))).repartition(n_chunks)
    # Readings are numbered room by room; a chunk holds those from _from to _to.
    chunks = chunks.withColumn("_from", F.col("_chunk") * F.lit(chunk_rows)).withColumn(
        "_to", F.least(F.col("_total"), F.col("_from") + F.lit(chunk_rows)) - 1
    )
    rooms = chunks.withColumn("_room", F.explode(F.sequence(F.expr("_from div ticks"), F.expr("_to div ticks"))))
    no_tick = F.lit(-1).cast("bigint")
    key, cid, r = F.col("draw_key"), F.col("config_id"), F.col("_room")
    first = r * F.col("ticks")
    rooms = rooms.select(
        "config_id", "draw_key", "start_ms", "tick_ms", "_room",
        F.concat(F.lit("room-"), r.cast("string")).alias("location"),
        (F.col("mean_f") + F.col("std_f") * _normal(key, cid, r, no_tick, 0)).alias("_level"),
        (F.col("std2_f") * _normal(key, cid, r, no_tick, 1)).alias("_spread"),
        F.greatest(F.col("_from") - first, F.lit(0)).alias("_first_tick"),
        F.least(F.col("_to") - first, F.col("ticks") - 1).alias("_last_tick"),
    )
    rows = rooms.withColumn("_tick", F.explode(F.sequence("_first_tick", "_last_tick")))
    return rows.select(
        "config_id",
        "location",
        (F.col("start_ms") + F.col("_tick") * F.col("tick_ms")).alias("time"),
        (F.col("_level") + F.col("_spread") * _normal(key, cid, r, F.col("_tick"), 2)).alias("temp"),
    )
