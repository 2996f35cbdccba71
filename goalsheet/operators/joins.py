"""Joins against lookup tables that have one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on the shared key columns using null-safe equality.

    There is no broadcast hint, so Spark broadcasts ``lookup_df`` only if it measures it as small.
    Otherwise the null-safe keys force a shuffle on both sides, even if one was just aggregated on
    the join key. Adaptive query execution needs that plan shape to split skewed partitions.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_summary_columns(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row ``summary`` to every row, or nulls if it is empty."""
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return (
        df.withColumn("_summary", summary_struct)
        .select("*", "_summary.*")
        .drop("_summary")
    )
