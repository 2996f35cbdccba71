"""Result statistics for played matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.operators.ranking import with_rank
from goalsheet.plans.matches import (
    LEAGUE_SEASON_KEYS,
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    deduplicate_matches,
    home_margin,
    distinct_played_matches,
    filter_played_rows,
)

BIGGEST_WIN_PLACES = 3


def home_advantage(matches: DataFrame) -> DataFrame:
    """Aggregate match outcomes and the home team's goal margin per league season."""
    results = filter_played_rows(matches, *LEAGUE_SEASON_KEYS).withColumn(
        "margin", home_margin()
    )
    margin = F.col("margin")
    return (
        deduplicate_matches(results, *LEAGUE_SEASON_KEYS, "margin")
        .groupBy(*LEAGUE_SEASON_KEYS)
        .agg(
            F.count("*").alias("nr_matches"),
            F.count_if(margin > 0).alias("home_wins"),
            F.count_if(margin == 0).alias("draws"),
            F.count_if(margin < 0).alias("away_wins"),
            (F.count_if(margin > 0) / F.count("*")).alias("home_win_share"),
            F.avg(margin).alias("avg_margin"),
            F.stddev_samp(margin).alias("sd_margin"),
        )
    )


def scoreline_distribution(matches: DataFrame) -> DataFrame:
    """Return the count, share and rank of each final score per season."""
    season_window = Window.partitionBy("season")
    return (
        deduplicate_matches(
            filter_played_rows(matches, "season"), "season", *SCORE_COLUMNS
        )
        .groupBy("season", *SCORE_COLUMNS)
        .agg(F.count("*").alias("nr_matches"))
        .withColumns(
            {
                "share": F.col("nr_matches") / F.sum("nr_matches").over(season_window),
                "rank": F.rank()
                .over(season_window.orderBy(F.desc("nr_matches")))
                .cast("long"),
            }
        )
    )


def biggest_wins(matches: DataFrame, top_n: int = BIGGEST_WIN_PLACES) -> DataFrame:
    """Return the ``top_n`` wins per league season by margin, then winner goals, including ties."""
    home_id, away_id = map(F.col, TEAM_ID_COLUMNS)
    home_won = home_margin() > 0
    wins = distinct_played_matches(
        matches.where(home_margin() != 0), *LEAGUE_SEASON_KEYS
    ).select(
        "id",
        *LEAGUE_SEASON_KEYS,
        F.when(home_won, home_id).otherwise(away_id).alias("winner_id"),
        F.when(home_won, away_id).otherwise(home_id).alias("loser_id"),
        F.greatest(*SCORE_COLUMNS).alias("winner_goals"),
        F.abs(home_margin()).alias("margin"),
    )
    return with_rank(wins, ["margin", "winner_goals"], LEAGUE_SEASON_KEYS, limit=top_n)
