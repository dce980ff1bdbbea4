"""Places of rows in a sorted order, found without one task per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize


def placed(
    df: DataFrame, within: Sequence[str], by: Sequence[str], keep: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Add ``place``, 0 for the first row of each group in the order ``by``, and ``places``, the group's size.

    Rows are sorted over all tasks at once, so a group may span many of them.
    Only the number of rows that each task has of a group is then added up.
    ``keep`` writes the sorted rows once, so that each keeps its task. The
    columns ``within`` must not be null; rows equal in ``by`` may come in any
    order.
    """
    rows = keep(
        df.repartitionByRange(*within, *by).sortWithinPartitions(*within, *by).withColumn("_row", F.monotonically_increasing_id())
    ).withColumn("_task", F.shiftright("_row", 33))
    group = Window.partitionBy(*within)
    before = F.coalesce(F.sum("_rows").over(group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = rows.groupBy(*within, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows")).select(
        *within, "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(group).alias("places")
    )
    return rows.join(tasks, [*within, "_task"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")
