"""Running aggregates along an order, split so no single task sees a whole key.

A running max (or min, or count) along an order is inherently sequential,
and a plain window function would give every partition key to one task,
or with no key send everything to one partition. Here the ordered rows are
cut into blocks whose number grows with the data. Each block computes its
local running value with a window, and a small table of per-block totals
carries the value across blocks. The caller supplies the block column,
which must not decrease along the order within a partition key; a block
should hold a bounded number of rows (a range of gapless sequence numbers,
or a quantile range of arrival times).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(how: str, local: Column, carry: Column) -> Column:
    if how == "max":
        return F.greatest(local, carry)
    if how == "min":
        return F.least(local, carry)
    return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))


def running(
    df: DataFrame,
    *,
    partition_by: Sequence[str],
    block: str,
    order_by: Sequence[str | Column],
    value: str | Column,
    how: str = "max",
    reverse: bool = False,
    inclusive: bool = False,
    copies: Sequence[str] = (),
    name: str = "running",
) -> DataFrame:
    """Add ``name``: the ``how`` of ``value`` over earlier rows in the order.

    ``reverse`` scans from the end (a suffix aggregate over later rows).
    ``inclusive`` counts the current row as well. Nulls are ignored; a row
    with nothing before it gets null (or 0 for ``sum``).
    """
    return running_many(
        df,
        partition_by=partition_by,
        block=block,
        order_by=order_by,
        aggregates=[(value, how, name)],
        reverse=reverse,
        inclusive=inclusive,
        copies=copies,
    )


def running_many(
    df: DataFrame,
    *,
    partition_by: Sequence[str],
    block: str,
    order_by: Sequence[str | Column],
    aggregates: Sequence[tuple[str | Column, str, str]],
    reverse: bool = False,
    inclusive: bool = False,
    copies: Sequence[str] = (),
) -> DataFrame:
    """Several running aggregates ``(value, how, name)`` along one order, in one pass.

    With ``copies`` rows that are equal in these columns are copies of one row,
    and one of them stays. Copies must be equal in their block and in
    ``order_by``, so they lie next to each other, and neither a shuffle nor a
    sort is needed to find them. Sums would count them and are refused.
    """
    if copies and any(how == "sum" for _value, how, _name in aggregates):
        raise ValueError("copies would count in a sum")
    part = list(partition_by)
    orders = []
    for o in order_by:
        c = F.col(o) if isinstance(o, str) else o
        orders.append(c.desc_nulls_last() if reverse else c.asc_nulls_first())
    end = Window.currentRow if inclusive else -1
    local_w = (
        Window.partitionBy(*part, block).orderBy(*orders).rowsBetween(Window.unboundedPreceding, end)
    )
    shuffled = df.repartition(*part, block)
    specs = []
    for i, (value, how, name) in enumerate(aggregates):
        col = F.col(value) if isinstance(value, str) else value
        specs.append((col, _AGGS[how], how, name, f"_scan_local{i}", f"_scan_block{i}", f"_scan_carry{i}"))
    with_local = shuffled
    for col, agg, _how, _name, local, _blk, _carry in specs:
        with_local = with_local.withColumn(local, agg(col).over(local_w))
    if copies:
        same = F.struct(*copies)
        before = F.lag(same).over(Window.partitionBy(*part, block).orderBy(*orders))
        with_local = with_local.withColumn("_scan_copy", same.eqNullSafe(before)).where(~F.col("_scan_copy")).drop("_scan_copy")

    block_order = F.col(block).desc() if reverse else F.col(block).asc()
    carry_w = Window.partitionBy(*part).orderBy(block_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Totals are added up before they are shuffled: a few rows per task and block.
    totals = df.groupBy(*part, block).agg(
        *[agg(col).alias(blk) for col, agg, _h, _n, _l, blk, _c in specs]
    ).select(
        *part, block, *[agg(blk).over(carry_w).alias(carry) for _c, agg, _h, _n, _l, blk, carry in specs]
    )
    joined = with_local.join(totals, on=[*part, block], how="left")
    for _col, _agg, how, name, local, _blk, carry in specs:
        joined = joined.withColumn(name, _combine(how, F.col(local), F.col(carry))).drop(local, carry)
    return joined


def rank_in_order(
    df: DataFrame,
    *,
    partition_by: Sequence[str],
    block: str,
    order_by: Sequence[str | Column],
    name: str,
) -> DataFrame:
    """1, 2, ... along ``order_by`` within ``partition_by``; ties broken by the order given."""
    return running(
        df,
        partition_by=partition_by,
        block=block,
        order_by=order_by,
        value=F.lit(1),
        how="sum",
        inclusive=True,
        name=name,
    ).withColumn(name, F.col(name).cast("bigint"))
