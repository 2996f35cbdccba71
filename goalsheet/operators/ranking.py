"""Ranking and top-N operators (descending, nulls last) that avoid sorting a group in one task.

A rank depends only on the row count of each value. These operators count rows per value, rank the
distinct values and join the result back. They are intended for low-cardinality counts such as
goals and points: n distinct totals require about n * n / 2 goals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join


def rank_distinct_values(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Return each group's distinct ``order_cols`` values with the ``rank`` their rows share."""
    rank_window = Window.partitionBy(*group_cols).orderBy(*map(F.desc, order_cols))
    counts_df = df.groupBy(*group_cols, *order_cols).agg(F.count("*").alias("_rows"))
    if limit is not None:
        # Spark pushes this limit below the shuffle, so each task emits few values per group.
        counts_df = counts_df.withColumn("_place", F.row_number().over(rank_window))
        counts_df = counts_df.where(F.col("_place") <= limit)
    rank = F.sum("_rows").over(rank_window) - F.col("_rows") + 1
    ranks_df = counts_df.select(*group_cols, *order_cols, rank.alias("rank"))
    return ranks_df if limit is None else ranks_df.where(F.col("rank") <= limit)


def with_rank(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Add ``rank``: 1 plus the number of higher-ranked rows in the group, so ties leave gaps.

    If ``limit`` is set, keep only rows with ``rank <= limit``. Ties can yield more than ``limit``
    rows.
    """
    return null_safe_join(
        df,
        rank_distinct_values(df, order_cols, group_cols, limit),
        [*group_cols, *order_cols],
        "inner",
    )


def filter_max_rows(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with their group's maximum value, or all rows of an all-null group."""
    max_df = df.groupBy(*group_cols).agg(F.max(value_col).alias(value_col))
    return null_safe_join(df, max_df, [*group_cols, value_col], "semi")


def top_n_rows(
    df: DataFrame, value_col: str, limit: int, tie_break: Sequence[str]
) -> DataFrame:
    """Return the top ``limit`` rows, breaking ties by ascending ``tie_break`` with nulls first."""
    return df.orderBy(F.desc(value_col), *tie_break).limit(limit)


def with_recency_rank(df: DataFrame, period_col: str, rank_col: str) -> DataFrame:
    """Return the distinct periods with a dense rank, from the latest (1) down, with null last."""
    recency_rank = F.row_number().over(Window.orderBy(F.desc(period_col)))
    return (
        df.select(period_col).distinct().withColumn(rank_col, recency_rank.cast("long"))
    )
