"""Exact arithmetic on columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column, decimals: int = 2) -> Column:
    """Return the mean of integers, rounded half away from zero, or null if ``count`` is 0.

    Decimal division keeps 201 / 200 at exactly 1.005, which a double cannot represent.
    """
    return F.round(F.try_divide(total.cast("decimal(38,18)"), count), decimals).cast(
        "double"
    )


def count_unordered_pairs(count: Column) -> Column:
    """Return the number of unordered pairs among ``count`` items, using 64-bit integers."""
    count = count.cast("long")
    return F.shiftright(count * (count - 1), 1)


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
