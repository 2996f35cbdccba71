"""The top-scoring teams of all time. The rankings take the output of ``all_time_totals``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.pairs import count_pairs, generate_unordered_pairs
from goalsheet.operators.ranking import top_n_rows, with_rank
from goalsheet.plans.names import with_team_name

TOP_PLACES = 10
TOP_SCORER_TABLE = "top_scorer"
TOP_TEAMS_TABLE = "top_teams"

_OUTPUT_COLUMNS = ("team_id", "team_long_name", "total_goal")


def rank_teams(totals: DataFrame, places: int | None = None) -> DataFrame:
    """Add a ``rank`` by total goals, optionally keeping only ranks up to ``places``, including ties."""
    return with_rank(totals, ["total_goal"], limit=places)


def rank_teams_with_names(
    totals: DataFrame, teams: DataFrame, places: int | None = None
) -> DataFrame:
    """Return the output of ``rank_teams`` joined with team names."""
    ranked = with_team_name(rank_teams(totals, places), teams, "team_long_name")
    return ranked.select(*_OUTPUT_COLUMNS, "rank")


def top_teams(
    totals: DataFrame, teams: DataFrame, places: int = TOP_PLACES
) -> DataFrame:
    """Return at most ``places`` top-scoring teams, breaking ties by lowest team id."""
    top_ranked = top_n_rows(totals, "total_goal", places, tie_break=["team_id"])
    return with_team_name(top_ranked, teams, "team_long_name").select(*_OUTPUT_COLUMNS)


def pairings(teams: DataFrame) -> DataFrame:
    """Return each unordered pair of ``teams`` once, with the higher id first."""
    return generate_unordered_pairs(teams.select("team_id"), "team_id").select(
        F.col("higher.team_id").alias("team_id_a"),
        F.col("lower.team_id").alias("team_id_b"),
    )


def count_pairings(teams: DataFrame) -> DataFrame:
    """Return the pair count implied by the row count and the count that ``pairings`` would produce.

    A mismatch indicates a null or duplicate id in ``teams``.
    """
    return count_pairs(teams, "team_id").toDF("nr_pair", "nr_pair_listed")
