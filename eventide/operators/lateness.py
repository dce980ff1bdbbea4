"""Per-window late drop: lateness belongs to a (record, window) pair.

A pair is dropped when the watermark the record saw on arrival has reached
the window's last instant, ``end - 1 ms``. Being behind the watermark is not
enough: a late record still counts in its windows that are open.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_is_late(wm_ms: Column, window_end_ms: Column, allowed_lateness_ms: int = 0) -> Column:
    return F.coalesce(
        wm_ms >= window_end_ms - F.lit(1) + F.lit(allowed_lateness_ms), F.lit(False)
    )


def is_behind(ts_ms: Column, wm_ms: Column) -> Column:
    """True when the event time is at or behind the watermark; false without one."""
    return F.coalesce(ts_ms <= wm_ms, F.lit(False))
