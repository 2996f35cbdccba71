"""Team scoring jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalsheet.functions.seasons import DEFAULT_SEASON
from goalsheet.plans.scoring import leaders, top_scorers, totals, trends
from goalsheet.plans.scoring.top_scorers import (
    TOP_PLACES,
    TOP_SCORER_TABLE,
    TOP_TEAMS_TABLE,
)
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import read_matches, read_teams


def _load_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.season_totals(read_matches(spark, data_dir))


def _load_all_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.all_time_totals(read_matches(spark, data_dir))


def team_match_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match into a home row and an away row."""
    return totals.team_match_goals(read_matches(spark, data_dir))


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and rank each team's goals per season."""
    return totals.rank_season_totals(
        _load_season_totals(spark, data_dir), read_teams(spark, data_dir)
    )


def side_totals(
    spark: SparkSession, data_dir: str, *, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Sum home and away goals for each team with a home match in ``season``."""
    return totals.side_totals(read_matches(spark, data_dir), season)


def total_version_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the season totals that are missing when computed as home plus away sums, with the cause."""
    return totals.total_version_differences(read_matches(spark, data_dir))


def season_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank seasons by recency, starting at 1 for the latest."""
    return totals.season_recency(read_matches(spark, data_dir))


def season_top_team(
    spark: SparkSession, data_dir: str, *, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Return a single top-scoring team for ``season``."""
    teams = read_teams(spark, data_dir)
    return leaders.season_top_team(_load_season_totals(spark, data_dir), teams, season)


def season_leaders(
    spark: SparkSession, data_dir: str, *, season: str = DEFAULT_SEASON
) -> DataFrame:
    """List the top-scoring teams of ``season``, including ties."""
    return leaders.season_leaders(
        _load_season_totals(spark, data_dir), read_teams(spark, data_dir), season
    )


def season_leaders_by_sides(
    spark: SparkSession, data_dir: str, *, season: str = DEFAULT_SEASON
) -> DataFrame:
    """List the top-scoring teams of ``season`` by the sum of their home and away totals."""
    totals_by_side = side_totals(spark, data_dir, season=season)
    return leaders.leaders_from_side_totals(totals_by_side, read_teams(spark, data_dir))


def latest_season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-scoring teams of the latest season in the data, with goal totals."""
    return leaders.latest_season_leaders(
        _load_season_totals(spark, data_dir), read_teams(spark, data_dir)
    )


def latest_season_leader_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-scoring teams of the latest season in the data, without goal totals."""
    teams = read_teams(spark, data_dir)
    return leaders.latest_season_leader_names(
        _load_season_totals(spark, data_dir), teams
    )


def all_season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each season's top-scoring teams with goal totals, latest season first."""
    return leaders.all_season_leaders(
        _load_season_totals(spark, data_dir), read_teams(spark, data_dir)
    )


def all_season_leader_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each season's top-scoring teams without goal totals."""
    teams = read_teams(spark, data_dir)
    return leaders.all_season_leader_names(_load_season_totals(spark, data_dir), teams)


def leaders_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams ranked first by goals in each season.

    ``all_season_leader_names`` returns the same teams without goal totals.
    """
    return leaders.leaders_by_rank(
        _load_season_totals(spark, data_dir), read_teams(spark, data_dir)
    )


def leaders_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams whose goals equal their season's maximum."""
    return leaders.leaders_by_max(
        _load_season_totals(spark, data_dir), read_teams(spark, data_dir)
    )


def season_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    places: Sequence[int] = leaders.LEADERBOARD_PLACES,
    season_numbers: Sequence[int] | None = leaders.LEADERBOARD_SEASONS,
) -> DataFrame:
    """List the teams at the given scoring ranks in the given seasons, where season 1 is the latest."""
    teams = read_teams(spark, data_dir)
    return leaders.season_leaderboard(
        _load_season_totals(spark, data_dir), teams, places, season_numbers
    )


def all_time_team_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every team by its all-time goal total."""
    return top_scorers.rank_teams_with_names(
        _load_all_time_totals(spark, data_dir), read_teams(spark, data_dir)
    )


def top_teams_with_ties(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = TOP_PLACES,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the all-time top scorers to ``top_scorer``, including ties at the cutoff."""
    top_ranked = top_scorers.rank_teams_with_names(
        _load_all_time_totals(spark, data_dir), read_teams(spark, data_dir), places
    )
    stored = TableStore(spark, output_dir).write(
        TOP_SCORER_TABLE, top_ranked, overwrite=overwrite
    )
    return stored.orderBy("rank", "team_id")


def top_teams(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = TOP_PLACES,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write a fixed number of all-time top scorers to ``top_teams``."""
    top_ranked = top_scorers.top_teams(
        _load_all_time_totals(spark, data_dir), read_teams(spark, data_dir), places
    )
    stored = TableStore(spark, output_dir).write(
        TOP_TEAMS_TABLE, top_ranked, overwrite=overwrite
    )
    return stored.orderBy(F.desc("total_goal"), "team_id")


def top_scorer_pairs(
    spark: SparkSession, data_dir: str, *, places: int = TOP_PLACES
) -> DataFrame:
    """List all unordered pairs of the all-time top scorers."""
    return top_scorers.pairings(
        top_scorers.rank_teams(_load_all_time_totals(spark, data_dir), places)
    )


def top_scorer_pair_count(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = TOP_PLACES,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the top scorers' ids to ``top_scorer_ids`` and count their pairings in two ways."""
    top_ranked = top_scorers.rank_teams(_load_all_time_totals(spark, data_dir), places)
    stored = TableStore(spark, output_dir).write(
        "top_scorer_ids", top_ranked, overwrite=overwrite
    )
    return top_scorers.count_pairings(stored)


def season_goal_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change and running total of each team's season goals."""
    return trends.season_goal_change(read_matches(spark, data_dir))


def recent_season_goal_matrix(
    spark: SparkSession, data_dir: str, *, seasons: int = trends.MATRIX_SEASONS
) -> DataFrame:
    """Pivot each team's goals into one column per recent season."""
    return trends.recent_season_goal_matrix(read_matches(spark, data_dir), seasons)
