"""Match table transformations and column expressions shared by most reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.reshape import unpivot_roles

LEAGUE_SEASON_KEYS = ("league_id", "season")
TEAM_ID_COLUMNS = ("home_team_api_id", "away_team_api_id")
SCORE_COLUMNS = ("home_team_goal", "away_team_goal")

POINTS_PER_WIN = 3
POINTS_PER_DRAW = 1


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    condition = F.lit(True)
    for column in columns:
        condition &= F.col(column).isNotNull()
    return condition


def is_played() -> Column:
    """Check that a row is a valid result: two distinct non-null teams and non-negative scores."""
    return (
        (F.col("home_team_api_id") != F.col("away_team_api_id"))
        & (F.col("home_team_goal") >= 0)
        & (F.col("away_team_goal") >= 0)
    )


def deduplicate_matches(matches: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``id`` and the given columns, and drop duplicate rows.

    Only these columns are shuffled, and each task deduplicates its own rows before the shuffle.
    """
    return matches.select("id", *columns).distinct()


def filter_played_rows(matches: DataFrame, *required_columns: str) -> DataFrame:
    """Return the id, teams, score and ``required_columns`` of played matches.

    Rows with a null in a required column are dropped. Duplicates are kept.
    """
    return matches.where(is_played() & all_not_null(*required_columns)).select(
        "id", *required_columns, *TEAM_ID_COLUMNS, *SCORE_COLUMNS
    )


def distinct_played_matches(matches: DataFrame, *required_columns: str) -> DataFrame:
    """Return the deduplicated output of ``filter_played_rows``."""
    return filter_played_rows(matches, *required_columns).distinct()


def sides(matches: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot each match into a home row and an away row.

    Each row has ``side``, ``team_id``, ``opponent_id``, ``goal`` and ``conceded``.
    """

    def build_side_columns(side: str, opponent_side: str) -> dict[str, Column | str]:
        return {
            "side": F.lit(side),
            "team_id": f"{side}_team_api_id",
            "opponent_id": f"{opponent_side}_team_api_id",
            "goal": f"{side}_team_goal",
            "conceded": f"{opponent_side}_team_goal",
        }

    return unpivot_roles(
        matches,
        passthrough_columns,
        build_side_columns("home", "away"),
        build_side_columns("away", "home"),
    )


def match_day() -> Column:
    """Return the match date as recorded, regardless of the session time zone."""
    return F.col("date").cast("date")


def match_goals() -> Column:
    return F.col("home_team_goal") + F.col("away_team_goal")


def home_margin() -> Column:
    return F.col("home_team_goal") - F.col("away_team_goal")


def side_points() -> Column:
    """Return the league points earned for a row produced by ``sides``."""
    scored = F.col("goal")
    conceded = F.col("conceded")
    points = F.when(scored > conceded, POINTS_PER_WIN).when(
        scored == conceded, POINTS_PER_DRAW
    )
    return points.otherwise(0)
