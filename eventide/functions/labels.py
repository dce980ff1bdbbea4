"""Display text of records and windows, as the console jobs print them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_label(value: Column, ts_ms: Column, last: Column) -> Column:
    """``MyRecord(V,T)``, or ``MyRecord(V,T,last=true)`` for a flagged record.

    The value is printed exactly as stored; a missing value prints as ``null``
    and a missing flag counts as false.
    """
    head = F.concat(
        F.lit("MyRecord("), F.coalesce(value, F.lit("null")), F.lit(","), ts_ms.cast("string")
    )
    return F.when(F.coalesce(last, F.lit(False)), F.concat(head, F.lit(",last=true)"))).otherwise(
        F.concat(head, F.lit(")"))
    )


def window_text(start_ms: Column, end_ms: Column) -> Column:
    """``TimeWindow{start=S, end=E}`` with bounds in epoch milliseconds."""
    return F.concat(
        F.lit("TimeWindow{start="),
        start_ms.cast("string"),
        F.lit(", end="),
        end_ms.cast("string"),
        F.lit("}"),
    )


def python_record_label(value, ts_ms: int, last) -> str:
    """The same label for code that runs inside a task."""
    shown = "null" if value is None else value
    return f"MyRecord({shown},{ts_ms},last=true)" if last else f"MyRecord({shown},{ts_ms})"
