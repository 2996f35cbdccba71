"""Season-over-season trends in each team's goals from played matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.functions.seasons import parse_season_start_year
from goalsheet.plans.matches import all_not_null, distinct_played_matches
from goalsheet.plans.scoring.totals import season_recency, season_totals

MATRIX_SEASONS = 5


def season_goal_change(matches: DataFrame) -> DataFrame:
    """Return each team's goals per season with the year-over-year change and running total."""
    team_window = Window.partitionBy("team_id").orderBy("year")
    previous_year_goals = F.sum("total_goal").over(team_window.rangeBetween(-1, -1))
    return (
        season_totals(distinct_played_matches(matches, "season"))
        .withColumn("year", parse_season_start_year(F.col("season")))
        .where(all_not_null("year"))
        .select(
            "team_id",
            "season",
            "total_goal",
            previous_year_goals.alias("previous_goal"),
            (F.col("total_goal") - previous_year_goals).alias("goal_change"),
            F.sum("total_goal").over(team_window).alias("running_goal"),
        )
    )


def recent_season_goal_matrix(
    matches: DataFrame, num_seasons: int = MATRIX_SEASONS
) -> DataFrame:
    """Pivot recent season goals to one row per team, starting with the latest in ``goals_1``.

    A value is null if the team did not play that season, and 0 if it played without scoring.
    """
    recent_seasons = season_recency(matches).where(F.col("rank_season") <= num_seasons)
    # Safe to broadcast: ``recent_seasons`` has at most ``num_seasons`` rows.
    recent_matches = matches.join(F.broadcast(recent_seasons), "season", "semi")
    goal_columns = [
        F.sum(F.when(F.col("rank_season") == rank, F.col("total_goal"))).alias(
            f"goals_{rank}"
        )
        for rank in range(1, num_seasons + 1)
    ]
    totals = season_totals(distinct_played_matches(recent_matches, "season"))
    return (
        totals.join(F.broadcast(recent_seasons), "season")
        .groupBy("team_id")
        .agg(*goal_columns)
    )
