"""Exact quantiles that, unlike ``percentile``, avoid collecting a group's values in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.sequences import split_sequences, with_running_total
from goalsheet.operators.skew import MAX_CHUNK_ROWS


def cumulative_distribution(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    max_chunk_rows: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """Return one row per group and distinct non-null value, as input to ``quantile`` or ``median``.

    ``count`` is the number of rows with the value, ``running_total`` the number at or below it,
    and ``total`` the number in the group.
    """
    value_counts_df = (
        df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    keyed_df = value_counts_df.withColumn("_all", F.lit(True))
    sequences = split_sequences(
        keyed_df, group_cols or ["_all"], [value_col], max_chunk_rows
    )
    return with_running_total(sequences, "count").drop("_all")


def quantile(value_col: str, fraction: Fraction) -> Column:
    """Aggregate to the smallest value with at least ``fraction`` of the rows at or below it."""
    meets_threshold = (
        F.col("running_total") * fraction.denominator
        >= F.col("total") * fraction.numerator
    )
    return F.min(F.when(meets_threshold, F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate to the middle value, or the mean of the two middle values."""
    upper_median = F.min(
        F.when(F.col("running_total") * 2 > F.col("total"), F.col(value_col))
    )
    return (quantile(value_col, Fraction(1, 2)) + upper_median) / 2
