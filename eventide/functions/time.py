"""Epoch-aligned buckets of time."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(ms: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ms``, also below zero."""
    return ms - F.pmod(ms - F.lit(offset_ms), F.lit(size_ms))
