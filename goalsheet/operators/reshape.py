"""Reshape DataFrames from wide to long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_roles(
    df: DataFrame, id_cols: Sequence[str], *roles: Mapping[str, Column | str]
) -> DataFrame:
    """Return one row per input row and role, where a role maps output names to source columns.

    The result is equivalent to a union of one projection per role, but needs only a single scan
    and still allows unused output columns to be pruned.
    """
    role_index = F.col("_role")

    def build_output_column(name: str) -> Column:
        *branches, case_expr = [
            F.col(r[name]) if isinstance(r[name], str) else r[name] for r in roles
        ]
        for index, value in enumerate(branches):
            case_expr = F.when(role_index == index, value).otherwise(case_expr)
        return case_expr.alias(name)

    exploded_df = df.withColumn("_role", F.explode(F.lit(list(range(len(roles))))))
    return exploded_df.select(*id_cols, *map(build_output_column, roles[0]))
