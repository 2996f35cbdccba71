"""Column profiling with exact counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.functions.arithmetic import sum_or_zero


def audit_key_cardinality(
    df: DataFrame, total_alias: str, key_aliases: Mapping[str, str]
) -> DataFrame:
    """Return one row with the row count and each key's distinct count, under the given aliases."""
    distinct_counts = [
        F.count_distinct(column).alias(alias) for column, alias in key_aliases.items()
    ]
    return df.agg(F.count("*").alias(total_alias), *distinct_counts)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, and the count of its most frequent value.

    Each column is aggregated separately in its native type, so a columnar table is read only once.
    """

    def profile_column(column: str) -> DataFrame:
        is_not_null = F.col("value").isNotNull()
        count = F.col("count")
        value_counts_df = df.groupBy(F.col(column).alias("value")).count()
        return value_counts_df.agg(
            F.lit(column).alias("column_name"),
            sum_or_zero(count).alias("nr_rows"),
            sum_or_zero(F.when(~is_not_null, count)).alias("nr_null"),
            F.count("value").alias("nr_distinct"),
            F.coalesce(F.max(F.when(is_not_null, count)), F.lit(0)).alias("top_count"),
        )

    return reduce(DataFrame.unionByName, map(profile_column, df.columns))
