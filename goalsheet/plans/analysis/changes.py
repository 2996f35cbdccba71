"""Compare season leaders before and after a match data update."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.plans.matches import all_not_null
from goalsheet.plans.names import with_team_name


def compare_season_leaders(
    before_df: DataFrame, after_df: DataFrame, teams_df: DataFrame
) -> DataFrame:
    """Return the season leaders of either ``season_totals`` snapshot, with old and new totals.

    ``change`` is ``kept``, ``gained`` or ``lost``. Null seasons are skipped, and a null total never
    leads. ``is_latest`` flags the maximum season label in ``after_df``.
    """
    old_df = before_df.withColumnRenamed("total_goal", "old_total")
    new_df = after_df.withColumnRenamed("total_goal", "new_total")
    totals_df = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .where(all_not_null("season"))
        .groupBy("season", "team_id")
        .agg(
            F.max("old_total").alias("old_total"), F.max("new_total").alias("new_total")
        )
    )
    season_max_df = totals_df.groupBy("season").agg(
        F.max("old_total"), F.max("new_total")
    )
    was_leader = F.col("old_total") == F.col("old_best")
    is_leader = F.col("new_total") == F.col("new_best")
    joined_df = null_safe_join(
        totals_df, season_max_df.toDF("season", "old_best", "new_best"), ["season"]
    )
    return with_team_name(joined_df.where(was_leader | is_leader), teams_df).select(
        "season",
        "team_id",
        "team",
        "old_total",
        "new_total",
        F.when(was_leader & is_leader, "kept")
        .when(is_leader, "gained")
        .otherwise("lost")
        .alias("change"),
        F.col("season")
        .eqNullSafe(after_df.agg(F.max("season")).scalar())
        .alias("is_latest"),
    )
