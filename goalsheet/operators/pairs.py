"""Generate and count unordered row pairs in small DataFrames, such as a top ten or the seasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.functions.arithmetic import count_unordered_pairs, sum_or_zero


def generate_unordered_pairs(df: DataFrame, key: str) -> DataFrame:
    """Return each row pair once, as structs ``lower`` and ``higher`` by a unique, non-null ``key``.

    Each row is exploded into the preceding row numbers and matched with an equi-join, so no
    unneeded pairs are generated and the work is distributed across the cluster.
    """
    row_number = F.row_number().over(Window.orderBy(F.asc_nulls_last(key)))
    numbered_df = (
        df.select(
            F.struct("*").alias("row"),
            F.when(F.col(key).isNotNull(), row_number).alias("at"),
        )
        .where(F.col("at").isNotNull())
        .repartition("at")
    )
    preceding = F.when(F.col("at") > 1, F.sequence(F.lit(1), F.col("at") - 1))
    exploded_df = numbered_df.select(
        F.col("row").alias("higher"), F.explode(preceding).alias("at")
    )
    return exploded_df.join(numbered_df, "at").select(
        F.col("row").alias("lower"), "higher"
    )


def count_pairs(df: DataFrame, key: str) -> DataFrame:
    """Count unordered pairs without generating them.

    ``row_pairs`` counts all pairs of rows, and ``key_pairs`` those in which one ``key`` is greater
    than the other. They differ if and only if a pair contains a null or duplicate key.
    """
    key_counts_df = df.groupBy(key).agg(F.count("*").alias("_rows"))
    non_null_count = F.when(F.col(key).isNotNull(), F.col("_rows"))
    return key_counts_df.agg(
        count_unordered_pairs(sum_or_zero("_rows")).alias("row_pairs"),
        (
            count_unordered_pairs(sum_or_zero(non_null_count))
            - sum_or_zero(count_unordered_pairs(non_null_count))
        ).alias("key_pairs"),
    )
