"""League and team name lookups. Row counts are preserved, and unmatched ids get a null name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join


def with_league_name(df: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add the ``league_name`` of each row's ``league_id``."""
    names = leagues.select(
        F.col("id").alias("league_id"), F.col("name").alias("league_name")
    )
    return null_safe_join(df, names, ["league_id"])


def with_team_name(
    df: DataFrame,
    teams: DataFrame,
    output_col: str = "team",
    team_id_col: str = "team_id",
) -> DataFrame:
    """Add the team's long name, using the row with the lowest ``id`` if its key is duplicated.

    The teams table grows with the data and is much larger in memory than on disk. The sort-merge
    join hint prevents Spark from broadcasting it through the driver for every report.
    """
    names = (
        teams.where(F.col("team_api_id").isNotNull())
        .groupBy("team_api_id")
        .agg(F.min_by("team_long_name", "id"))
        .toDF(team_id_col, output_col)
    )
    return null_safe_join(df, names.hint("merge"), [team_id_col])
