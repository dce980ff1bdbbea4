"""Watermark at arrival: the event-time clock each element saw when it arrived.

For a stored log this is the batch form of a stream's watermark. Two
sources of time exist:

* **Explicit markers** (arrival logs): the watermark at an element is the
  largest marker value earlier in the same log. Sequence numbers have no
  gaps, so fixed ranges of ``seq`` are balanced blocks for the scan.
* **Zero-delay feed** (readings): the watermark at a reading is the largest
  event time among readings that arrived strictly earlier, over all rooms.
  Arrival order is (received_at, reading_id); blocks are quantile ranges of
  ``received_at``, sampled by Spark, so a burst of arrivals is split too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scans import running

# Rows per sequence block of a log scan.
SEQ_BLOCK = 1 << 16
# Width in ms of a value block when looking up watermark rises by time.
RISE_BLOCK_MS = 1000
# Stands for "never": a timer that no marker of the log reaches fires at log end.
NEVER_MS = 1 << 62


def seq_block(seq: str = "seq", size: int = SEQ_BLOCK) -> F.Column:
    return F.floor(F.col(seq) / F.lit(size)).cast("bigint")


def log_clock(elements: DataFrame, *, block_size: int = SEQ_BLOCK, copies: Sequence[str] = ()) -> DataFrame:
    """Add per-element watermark facts to log elements.

    Elements must be distinct, or ``copies`` name the columns in which copies
    of one are equal, ``seq`` among them; then one of them stays.

    Input needs ``log_id``, ``seq`` and ``wm_us`` (null on records).
    Adds ``wm_before_us``: the largest marker value with smaller seq in the
    log (null when none), ``wm_ms`` (the same, in whole ms) and, on markers,
    ``rise_ms``: the marker's value in ms when it advances the clock.
    """
    scanned = running(
        elements.withColumn("_blk", seq_block(size=block_size)),
        partition_by=["log_id"],
        block="_blk",
        order_by=["seq"],
        value="wm_us",
        how="max",
        copies=copies,
        name="wm_before_us",
    )
    wm_ms = F.floor(F.col("wm_before_us") / 1000).cast("bigint")
    marker_ms = F.floor(F.col("wm_us") / 1000).cast("bigint")
    rise = F.when(
        F.col("wm_us").isNotNull() & (F.col("wm_before_us").isNull() | (marker_ms > wm_ms)),
        marker_ms,
    )
    return scanned.withColumn("wm_ms", wm_ms).withColumn("rise_ms", rise).drop("_blk")


def next_rise(clocked: DataFrame, *, block_size: int = SEQ_BLOCK) -> DataFrame:
    """Add ``next_rise_ms``: the value of the first clock advance after each element."""
    return running(
        clocked.withColumn("_blk", seq_block(size=block_size)),
        partition_by=["log_id"],
        block="_blk",
        order_by=["seq"],
        value="rise_ms",
        how="min",
        reverse=True,
        name="next_rise_ms",
    ).drop("_blk")


def rise_at_or_after(
    lookups: DataFrame, rises: DataFrame, *, value: str | Column, name: str, block_ms: int = RISE_BLOCK_MS
) -> DataFrame:
    """As-of lookup: the smallest clock advance of the log that is >= ``value``.

    ``lookups`` has ``log_id`` and the columns of ``value``; ``rises`` has ``log_id`` and
    ``rise_ms``. Both are sorted together by time inside (log, time block)
    and scanned from the end, so no pairs are formed. Null when no advance
    reaches the value.
    """
    probe = lookups.withColumn("_is_rise", F.lit(0)).withColumn("_t", F.col(value) if isinstance(value, str) else value).withColumn(
        "_r", F.lit(None).cast("bigint")
    )
    marks = rises.select(
        "log_id",
        F.lit(1).alias("_is_rise"),
        F.col("rise_ms").alias("_t"),
        F.col("rise_ms").alias("_r"),
    )
    both = probe.unionByName(marks, allowMissingColumns=True).withColumn(
        "_blk", F.floor(F.col("_t") / F.lit(block_ms)).cast("bigint")
    )
    scanned = running(
        both,
        partition_by=["log_id"],
        block="_blk",
        order_by=["_t", "_is_rise"],
        value="_r",
        how="min",
        reverse=True,
        inclusive=True,
        name=name,
    )
    return scanned.where(F.col("_is_rise") == 0).drop("_is_rise", "_t", "_r", "_blk")


def arrival_blocks(
    df: DataFrame,
    *,
    arrival_us: str,
    n_blocks: int,
    name: str = "arrival_block",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Cut the arrival order into about ``n_blocks`` ranges of equal row count.

    The cut points are approximate quantiles of ``arrival_us``, computed by a
    distributed sketch over ``sample`` (default ``df``; any frame with the
    same arrival column, such as the raw scan before deduplication, will do
    since the cuts only balance the blocks). Only the ``n_blocks`` cut values
    reach the driver. Rows with equal arrival time share a block, so blocks
    never split a tie.
    """
    probs = [i / n_blocks for i in range(1, n_blocks)]
    source = sample if sample is not None else df
    cuts = source.approxQuantile(arrival_us, probs, 1.0 / (4 * n_blocks)) if probs else []
    splits = [float("-inf")] + sorted({float(c) for c in cuts}) + [float("inf")]
    as_double = df.withColumn("_arrival_d", F.col(arrival_us).cast("double"))
    if len(splits) == 2:
        return as_double.withColumn(name, F.lit(0).cast("bigint")).drop("_arrival_d")
    bucketed = Bucketizer(splits=splits, inputCol="_arrival_d", outputCol="_blk_d").transform(
        as_double
    )
    return bucketed.withColumn(name, F.col("_blk_d").cast("bigint")).drop("_arrival_d", "_blk_d")


def feed_watermark(
    valid: DataFrame,
    *,
    n_blocks: int,
    delay_ms: int = 0,
    time_col: str = "time",
    name: str = "wm_ms",
    sample: DataFrame | None = None,
    copies: Sequence[str] = (),
) -> DataFrame:
    """Zero-delay (or ``delay_ms``) watermark at arrival for valid readings.

    Readings must be distinct, or ``copies`` name the columns in which copies of
    one are equal; they arrived at the same time, and one of them stays.

    ``wm_ms`` is the largest event time among readings that arrived strictly
    earlier in (received_at, reading_id) order, minus the delay; null for the
    first reading. Never decreases along arrival order. ``sample`` (with a
    ``received_at`` column) may stand in for ``valid`` when choosing blocks.
    """
    cut_source = (sample if sample is not None else valid).select(
        F.unix_micros("received_at").alias("_recv_us")
    )
    blocked = arrival_blocks(
        valid.withColumn("_recv_us", F.unix_micros("received_at")),
        arrival_us="_recv_us", n_blocks=n_blocks, name="_ablk", sample=cut_source,
    ).drop("_recv_us")
    scanned = running(
        blocked,
        partition_by=[],
        block="_ablk",
        order_by=["received_at", "reading_id"],
        value=time_col,
        how="max",
        copies=copies,
        name="_wm_raw",
    )
    return scanned.withColumn(name, F.col("_wm_raw") - F.lit(delay_ms)).drop("_wm_raw", "_ablk")
