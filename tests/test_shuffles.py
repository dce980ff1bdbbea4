"""How often whole rows are shuffled where arrival order and sessions are worked out."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.gap_sessions import assign_sessions, merge_sessions
from eventide.operators.watermarks import log_clock


def _plan(df, kind: str = "executedPlan") -> list[str]:
    return getattr(df._jdf.queryExecution(), kind)().toString().splitlines()


def _shuffles_with(df, column: str) -> int:
    """Shuffles whose rows hold ``column``."""
    plan = _plan(df)
    return sum("Exchange hashpartitioning" in line and f"{column}#" in below for line, below in zip(plan, plan[1:]))


def test_sessions_shuffle_whole_rows_once(spark):
    rows = spark.createDataFrame([(1, 2 * i + 50 * (i >= 30), f"row {i}") for i in range(40)], "k int, t long, text string")
    got = assign_sessions(rows, keys=["k"], ts_ms="t", gap_ms=3, block_ms=7)
    assert _shuffles_with(got, "text") == 1
    # Both sessions go on over several blocks.
    starts = {r["t"]: r["session_start_ms"] for r in got.collect()}
    assert starts == {t: 0 if t < 60 else 110 for t in starts} and len(starts) == 40


def test_a_long_row_joins_sessions_of_later_blocks(spark):
    rows = spark.createDataFrame([(0, 30), (12, 15), (25, 28), (30, 33), (34, 37)], "t long, until long").withColumn("k", F.lit(1))
    got = assign_sessions(rows, keys=["k"], ts_ms="t", gap_ms=3, block_ms=10, reach=F.col("until"))
    assert {r["t"]: r["session_start_ms"] for r in got.collect()} == {0: 0, 12: 0, 25: 0, 30: 0, 34: 34}


def test_log_clock_keeps_one_of_several_copies(spark):
    rows = [(1, 0, None), (1, 1, 5_000), (1, 1, 5_000), (1, 2, None), (1, 2, None), (1, 3, 9_000)]
    elements = spark.createDataFrame(rows, "log_id long, seq long, wm_us long")
    got = sorted((r["seq"], r["wm_ms"], r["rise_ms"]) for r in log_clock(elements, copies=["seq"]).collect())
    assert got == [(0, None, None), (1, None, 5), (2, 5, None), (3, 5, 9)]


def test_only_outer_sessions_of_a_block_are_merged_across_blocks(spark):
    rows = spark.createDataFrame([(1, 4 * i, 4 * i + 1, 1) for i in range(10)], "k int, session_start_ms long, last_ms long, n long")
    got = merge_sessions(rows, keys=["k"], gap_ms=3, sums=["n"])
    plan = _plan(got, "optimizedPlan")
    again = [i for i, line in enumerate(plan) if "RepartitionByExpression" in line]  # whole sessions, by time block
    assert again and all(any("_outer#" in below for below in plan[i : i + 4]) for i in again)
    assert [tuple(r) for r in got.collect()] == [(1, 0, 37, 10)]
