"""Fahrenheit to Celsius, applied after averaging.

The jobs convert with the factor 0.556 rather than 5/9, so 212 F gives
100.08 C. The factor is part of the expected output and must not be
"corrected".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion used by every average job: (F - 32) * 0.556.
CELSIUS_FACTOR = 0.556
FREEZING_F = 32.0

# Readings carry two decimals; summing them as decimals makes every mean
# independent of partitioning and row order, so reruns write equal tables.
_SUM_TYPE = "decimal(28,6)"


def to_celsius(fahrenheit: Column) -> Column:
    return (fahrenheit - F.lit(FREEZING_F)) * F.lit(CELSIUS_FACTOR)


def exact_sum(col: str | Column) -> Column:
    """Sum of a Fahrenheit column as an exact decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(_SUM_TYPE))


def exact_mean(col: str | Column) -> Column:
    """Mean of a column whose values have at most six decimals, exactly summed."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c).cast("double") / F.count(c)
