"""Tumbling and sliding windows: assignment, aggregates, members, window functions.

Windows are epoch-aligned and half-open, ``[start, start + size)``. A record
at ``t`` lies in ``size / slide`` sliding windows. Aggregates go through
Spark's partial and final hash aggregation; member lists are gathered with
``collect_list`` and sorted inside the engine, so no Python runs unless the
caller supplies a window function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import floor_to


def with_tumbling(df: DataFrame, ts_ms: str, size_ms: int, prefix: str = "window") -> DataFrame:
    """Add ``{prefix}_start_ms`` and ``{prefix}_end_ms`` of the one window holding ``ts_ms``."""
    start = floor_to(F.col(ts_ms), size_ms)
    return df.withColumn(f"{prefix}_start_ms", start).withColumn(
        f"{prefix}_end_ms", start + F.lit(size_ms)
    )


def with_sliding(
    df: DataFrame, ts_ms: str, size_ms: int, slide_ms: int, prefix: str = "window"
) -> DataFrame:
    """One row per (record, window) pair, for windows of ``size_ms`` every ``slide_ms``."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    last_start = floor_to(F.col(ts_ms), slide_ms)
    starts = F.array(*[last_start - F.lit(i * slide_ms) for i in range(size_ms // slide_ms)])
    return (
        df.withColumn(f"{prefix}_start_ms", F.explode(starts))
        .withColumn(f"{prefix}_end_ms", F.col(f"{prefix}_start_ms") + F.lit(size_ms))
    )


def sorted_members(order_fields: Sequence[str], payload: Sequence[str]) -> Column:
    """Members of a group as an array of structs sorted by ``order_fields``.

    The sort key is dropped from the result; the array keeps ``payload``.
    """
    keys = [F.col(o).alias(f"_k{i}") for i, o in enumerate(order_fields)]
    packed = F.array_sort(F.collect_list(F.struct(*keys, F.struct(*payload).alias("_m"))))
    return F.transform(packed, lambda m: m["_m"])


def apply_to_windows(
    members: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    func: Callable,
    schema: str,
    batched: bool = False,
) -> DataFrame:
    """Run a user function over each window with its key, bounds and members.

    ``members`` has one row per (member, window) with the window's key and
    bounds in ``group_cols``. The function gets the group values as a tuple
    and all members sorted by ``order_cols``, and returns any number of rows.
    With ``batched`` the function instead gets a DataFrame of many whole
    windows (each window's rows together, in member order) and returns the
    rows for all of them, which lets it use vectorized pandas operations.

    Rows are hash-partitioned by window and sorted by (window, order), then
    each task walks its sorted Arrow batches, so many small windows share one
    Python call instead of paying a call each. A window cut by a batch
    boundary is carried into the next batch.
    """
    groups = list(group_cols)
    order = list(order_cols)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
                carry = None
            if pdf.empty:
                continue
            last_key = tuple(pdf.iloc[-1][g] for g in groups)
            tail = (pdf[groups] == pd.Series(last_key, index=groups)).all(axis=1)
            carry = pdf[tail]
            done = pdf[~tail]
            yield from apply(done)
        if carry is not None and not carry.empty:
            yield from apply(carry)

    def apply(pdf: pd.DataFrame):
        if batched:
            if not pdf.empty:
                out = func(pdf.reset_index(drop=True))
                if out is not None and len(out):
                    yield out
        else:
            yield from _apply_groups(pdf, groups, func)

    return (
        members.repartition(*groups)
        .sortWithinPartitions(*groups, *order)
        .mapInPandas(run, schema)
    )


def _apply_groups(pdf: pd.DataFrame, groups: list[str], func):
    if pdf.empty:
        return
    for key, part in pdf.groupby(groups, sort=False, dropna=False):
        key = key if isinstance(key, tuple) else (key,)
        out = func(key, part.reset_index(drop=True))
        if out is not None and len(out):
            yield out
