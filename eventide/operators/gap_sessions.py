"""Batch session windows by gap, without a single task per key.

A record at ``t`` covers ``[t, t + gap)``; intervals that overlap or touch
merge, so records exactly one gap apart share a session. In time order a
record starts a new session when it lies more than one gap after every
earlier record of its key. Both steps are running aggregates computed in
time blocks, so a key that reports all week is spread over its blocks
instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Gap-wide pieces of time that one task puts in order.
BLOCK_PIECES = 60_000
# Blocks whose outer sessions one task puts in order.
OUTER_BLOCKS = 100


def assign_sessions(
    df: DataFrame,
    *,
    keys: Sequence[str],
    ts_ms: str,
    gap_ms: int,
    block_ms: int,
    tiebreak: Sequence[str] = (),
    reach: Column | None = None,
    name: str = "session_start_ms",
) -> DataFrame:
    """Add ``name``: the start time (ms) of the batch session holding each row.

    A row covers the time up to ``reach``, by default one gap. Whole rows are
    shuffled once, by key and time block, and each block finds its sessions
    alone. A table with one row per block then tells how far earlier blocks
    reach, and so which of a block's sessions began in one of them.
    Rows of equal time always share a session, so ``tiebreak``, an order among
    them, changes nothing.
    """
    blocked = (
        df.withColumn("_sblk", F.floor(F.col(ts_ms) / F.lit(block_ms)).cast("bigint"))
        .repartition(*keys, "_sblk")
        .withColumn("_reach", F.col(ts_ms) + F.lit(gap_ms) if reach is None else reach)
    )
    in_time = Window.partitionBy(*keys, "_sblk").orderBy(ts_ms)
    blocked = blocked.withColumn("_scan_local_reach", F.max("_reach").over(in_time.rowsBetween(Window.unboundedPreceding, -1)))
    earlier = F.col("_scan_local_reach")
    begins = F.when(earlier.isNull() | (F.col(ts_ms) > earlier), F.col(ts_ms))
    local = blocked.withColumn("_begins", begins).withColumn(
        "_scan_local_start", F.max("_begins").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    before = Window.partitionBy(*keys).orderBy("_sblk").rowsBetween(Window.unboundedPreceding, -1)
    # The last session of a block reaches furthest. It is a new one if no earlier block reaches its start.
    is_new = F.col("_scan_carry_reach").isNull() | (F.col("_last") > F.col("_scan_carry_reach"))
    blocks = (
        local.groupBy(*keys, "_sblk").agg(F.max("_reach").alias("_far"), F.max("_scan_local_start").alias("_last"))
        .withColumn("_scan_carry_reach", F.max("_far").over(before))
        .withColumn("_new_start", F.when(is_new, F.col("_last")))
        .withColumn("_scan_carry_start", F.max("_new_start").over(before))
        .select(*keys, "_sblk", "_scan_carry_reach", "_scan_carry_start")
    )
    start = F.when(F.col("_scan_local_start") <= F.col("_scan_carry_reach"), F.col("_scan_carry_start")).otherwise(F.col("_scan_local_start"))
    return (
        local.join(blocks, on=[*keys, "_sblk"], how="left").withColumn(name, start)
        .drop("_sblk", "_reach", "_scan_local_reach", "_begins", "_scan_local_start", "_scan_carry_reach", "_scan_carry_start")
    )


def gap_sessions(
    df: DataFrame,
    *,
    keys: Sequence[str],
    ts_ms: str,
    gap_ms: int,
    sums: dict[str, Column],
    copies: Sequence[str] = (),
    block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """One row per batch session: the keys, ``session_start_ms``, ``last_ms`` and ``sums``.

    ``sums`` names aggregates that add up. Rows in one gap-wide piece of time
    always share a session, so each piece is aggregated first. The pieces are
    put in order in blocks of ``block_pieces``, so a key that never falls
    silent is spread over its blocks. A null key is a key like any other.

    With ``copies`` rows of a key that are equal in these columns are copies of
    one row and count once. They have the same time and so meet in their
    block: each row is shuffled once, for this and all that follows.
    """
    piece = F.floor(F.col(ts_ms) / F.lit(gap_ms))
    rows = df.withColumns({"_piece": piece, "_sblk": F.floor(piece / F.lit(block_pieces))})
    if copies:
        rows = rows.repartition(*keys, "_sblk").dropDuplicates([*keys, "_sblk", *copies])
    pieces = rows.groupBy(*keys, "_sblk", "_piece").agg(
        F.min(ts_ms).alias("session_start_ms"), F.max(ts_ms).alias("last_ms"), *[c.alias(n) for n, c in sums.items()]
    )
    return _merge_blocks(pieces, keys=keys, gap_ms=gap_ms, block_ms=gap_ms * block_pieces, sums=list(sums))


def merge_sessions(sessions: DataFrame, *, keys: Sequence[str], gap_ms: int, sums: Sequence[str]) -> DataFrame:
    """Join the sessions of a key that lie at most ``gap_ms`` apart; the columns ``sums`` add up.

    Has and gives the columns of ``gap_sessions``, so the sessions of one gap
    can be merged into those of a wider one. Sessions of one key must not
    overlap.
    """
    block_ms = gap_ms * BLOCK_PIECES
    blocked = sessions.withColumn("_sblk", F.floor(F.col("session_start_ms") / F.lit(block_ms)))
    return _merge_blocks(blocked, keys=keys, gap_ms=gap_ms, block_ms=block_ms, sums=sums)


def _merge_blocks(sessions: DataFrame, *, keys: Sequence[str], gap_ms: int, block_ms: int, sums: Sequence[str]) -> DataFrame:
    """Merge sessions within their block ``_sblk`` first, and then the outer ones of each block with its neighbours'.

    Only the first and the last session of a block can reach another block, so
    few rows are shuffled again.
    """
    block = Window.partitionBy(*keys, "_sblk")
    in_time = block.orderBy("session_start_ms")
    silence = F.col("session_start_ms") - F.lag("last_ms").over(in_time)
    numbered = (
        sessions.withColumn("_new", F.coalesce((silence > gap_ms).cast("int"), F.lit(0)))
        .withColumn("_no", F.sum("_new").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_outer", (F.col("_no") == 0) | (F.col("_no") == F.sum("_new").over(block)))
    )
    merged = numbered.groupBy(*keys, "_sblk", "_no", "_outer").agg(
        F.min("session_start_ms").alias("session_start_ms"), F.max("last_ms").alias("last_ms"), *[F.sum(n).alias(n) for n in sums]
    )
    columns = [*keys, "session_start_ms", "last_ms", *sums]
    outer = merged.where("_outer").select(
        F.struct(*keys).alias("_keys"), F.col("session_start_ms").alias("_first"), F.col("last_ms").alias("_last"), *sums
    )
    joined = (
        assign_sessions(outer, keys=["_keys"], ts_ms="_first", gap_ms=gap_ms, block_ms=block_ms * OUTER_BLOCKS, reach=F.col("_last") + gap_ms)
        .groupBy("_keys", "session_start_ms")
        .agg(F.max("_last").alias("last_ms"), *[F.sum(n).alias(n) for n in sums])
        .select("_keys.*", "session_start_ms", "last_ms", *sums)
    )
    return joined.unionByName(merged.where(~F.col("_outer")).select(*columns))
