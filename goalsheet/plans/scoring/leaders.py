"""The top-scoring teams of a season.

The reports take the output of ``season_totals``, so they can share one materialized copy. They
differ in which seasons they cover and in how they handle ties and null scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.ranking import filter_max_rows, top_n_rows, with_rank
from goalsheet.plans.matches import all_not_null
from goalsheet.plans.names import with_team_name
from goalsheet.plans.scoring.totals import season_recency

# The default leaderboard: the top three ranks of the two seasons before the latest.
LEADERBOARD_PLACES = (1, 2, 3)
LEADERBOARD_SEASONS = (2, 3)


def _named(totals: DataFrame, teams: DataFrame, name: str = "team") -> DataFrame:
    return with_team_name(totals, teams, name).select(
        "season", "team_id", name, "total_goal"
    )


def _filter_season_leaders(totals: DataFrame) -> DataFrame:
    return filter_max_rows(totals, "total_goal", ["season"])


def filter_top_places(totals: DataFrame) -> DataFrame:
    """Keep each season's totals up to rank ``max(LEADERBOARD_PLACES)``, including ties.

    This subset yields the same leaders and default leaderboard as the full ``totals``.
    """
    return with_rank(totals, ["total_goal"], ["season"], max(LEADERBOARD_PLACES)).drop(
        "rank"
    )


def season_top_team(totals: DataFrame, teams: DataFrame, season: str) -> DataFrame:
    """Return the top-scoring team of ``season``, breaking ties by lowest team id."""
    season_rows = totals.where(F.col("season") == season)
    return _named(
        top_n_rows(season_rows, "total_goal", 1, tie_break=["team_id"]), teams
    )


def season_leaders(totals: DataFrame, teams: DataFrame, season: str) -> DataFrame:
    """Return the top-scoring teams of ``season``, including ties."""
    return _named(
        _filter_season_leaders(totals.where(F.col("season") == season)), teams
    )


def leaders_from_side_totals(side_totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the top-scoring teams in ``side_totals``, whose totals need both home and away scores."""
    leaders = filter_max_rows(side_totals, "total_goal")
    return with_team_name(leaders, teams, "team_name").select(
        "team_id", "team_name", "total_goal"
    )


def latest_season_leaders(totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the top-scoring teams for the maximum season label, or no rows if all labels are null."""
    latest_season = totals.agg(F.max("season")).scalar()
    return _named(
        _filter_season_leaders(totals.where(F.col("season") == latest_season)), teams
    )


def latest_season_leader_names(totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the latest season's top-scoring teams without goal totals.

    The null season is used if it is the only season.
    """
    latest_season = totals.agg(F.max("season")).scalar()
    return all_season_leader_names(
        totals.where(F.col("season").eqNullSafe(latest_season)), teams
    )


def all_season_leader_names(totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each season's top-scoring teams without goal totals."""
    return _named(_filter_season_leaders(totals), teams).drop("total_goal")


def all_season_leaders(totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each season's top-scoring teams, latest season first."""
    return _named(_filter_season_leaders(totals), teams).orderBy(F.desc("season"))


def leaders_by_rank(totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the teams ranked first in each season. In a season without scores, all teams tie."""
    leaders = _named(_filter_season_leaders(totals), teams, "team_name")
    return leaders.withColumn("rank", F.lit(1).cast("long"))


def leaders_by_max(totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the teams with their season's maximum total, omitting seasons without scores."""
    return _named(
        _filter_season_leaders(totals.where(all_not_null("total_goal"))), teams
    ).orderBy("season")


def season_leaderboard(
    totals: DataFrame,
    teams: DataFrame,
    places: Sequence[int] = LEADERBOARD_PLACES,
    season_numbers: Sequence[int] | None = LEADERBOARD_SEASONS,
) -> DataFrame:
    """Return the teams ranked in ``places`` for the given seasons, by season and goals descending.

    Seasons are numbered from the latest (1) backwards. If ``season_numbers`` is empty or None, all
    seasons are included. Tied teams share a rank, leaving gaps in the ranks that follow.
    """
    if season_numbers:
        selected_seasons = season_recency(totals).where(
            F.col("rank_season").isin(*season_numbers)
        )
        # Safe to broadcast: at most one row per requested season number.
        totals = totals.join(F.broadcast(selected_seasons), "season", "semi")
    ranked = with_rank(totals, ["total_goal"], ["season"], limit=max(places, default=0))
    leaderboard = _named(ranked.where(F.col("rank").isin(*places)), teams)
    return leaderboard.orderBy(F.desc("season"), F.desc("total_goal"), "team_id")
