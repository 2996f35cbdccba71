"""Goal totals per team, used as input to the leaderboards.

The match table is aggregated as is: duplicate rows are counted, a null season or team id forms its
own group, and a total is null if all its goals are null. Names are joined after aggregation, so
duplicate team rows cannot inflate a total and teams with the same name are not merged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.ranking import with_recency_rank, rank_distinct_values
from goalsheet.plans.matches import all_not_null, sides
from goalsheet.plans.names import with_team_name


def team_match_goals(matches: DataFrame) -> DataFrame:
    """Unpivot each match row into a home row and an away row."""
    return sides(matches, "id", "season").select(
        F.col("id").alias("match_id"), "season", "side", "team_id", "goal"
    )


def season_totals(matches: DataFrame) -> DataFrame:
    """Return ``total_goal`` per ``season`` and ``team_id``. Season filters push down to the scan."""
    goals = team_match_goals(matches)
    return goals.groupBy("season", "team_id").agg(F.sum("goal").alias("total_goal"))


def all_time_totals(matches: DataFrame) -> DataFrame:
    """Return ``total_goal`` per ``team_id`` across all seasons."""
    return sides(matches).groupBy("team_id").agg(F.sum("goal").alias("total_goal"))


def season_recency(df: DataFrame) -> DataFrame:
    """Rank distinct season labels as ``rank_season``, in descending order with nulls last."""
    return with_recency_rank(df, "season", "rank_season")


def rank_season_totals(totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the team name, rank within the season and season maximum to each season total."""
    ranks = rank_distinct_values(totals, ["total_goal"], ["season"]).select(
        "season",
        "total_goal",
        F.col("rank").alias("rank_score"),
        F.max("total_goal").over(Window.partitionBy("season")).alias("top_score"),
    )
    return with_team_name(
        null_safe_join(totals, ranks, ["season", "total_goal"]), teams
    ).select("season", "team_id", "team", "total_goal", "rank_score", "top_score")


def _goals_by_side(matches: DataFrame) -> DataFrame:
    is_home = F.col("side") == "home"
    goal = F.col("goal")
    return (
        team_match_goals(matches)
        .groupBy("season", "team_id")
        .agg(
            F.sum(F.when(is_home, goal)).alias("home_goal"),
            F.sum(F.when(~is_home, goal)).alias("away_goal"),
            F.bool_or(is_home).alias("has_home"),
            F.bool_or(~is_home).alias("has_away"),
        )
    )


def side_totals(matches: DataFrame, season: str) -> DataFrame:
    """Return home and away goal totals for the teams with a home match in ``season``.

    Unlike in ``season_totals``, the total is the home sum plus the away sum, so it is null if
    either is null. Away goals are set to null for the null team id.
    """
    away_goal = F.when(all_not_null("team_id"), F.col("away_goal"))
    return (
        _goals_by_side(matches.where(F.col("season") == season))
        .where("has_home")
        .select("team_id", "home_goal", away_goal.alias("away_goal"))
        .withColumn("total_goal", F.col("home_goal") + F.col("away_goal"))
    )


def total_version_differences(matches: DataFrame) -> DataFrame:
    """Return the team seasons that have a total in ``season_totals`` but none in ``side_totals``."""
    cause = (
        F.when(~F.col("has_home"), "no_home_match")
        .when(~F.col("has_away"), "no_away_match")
        .otherwise("no_score")
    )
    return (
        _goals_by_side(matches)
        .where(
            all_not_null("season", "team_id")
            & (all_not_null("home_goal") != all_not_null("away_goal"))
        )
        .withColumns(
            {"total_goal": F.coalesce("home_goal", "away_goal"), "cause": cause}
        )
        .drop("has_home", "has_away")
    )
