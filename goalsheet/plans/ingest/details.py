"""Enrich matches with league and team names and write them partitioned by season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.skew import MAX_CHUNK_ROWS, hot_keys
from goalsheet.plans.names import with_league_name, with_team_name
from goalsheet.sources.store import TableStore

# Season labels that are guaranteed to round-trip through a partition directory name.
_PARTITION_SAFE_PATTERN = r"\A[0-9A-Za-z][0-9A-Za-z /-]{0,39}\z"
# A large season holds more than 1/N of all rows, so there are always fewer than N of them.
_MAX_LARGE_SEASONS = 50


def with_league_and_team_names(
    matches: DataFrame, leagues: DataFrame, teams: DataFrame
) -> DataFrame:
    """Add ``league_name``, ``home_team`` and ``away_team`` to every match row."""
    enriched = with_league_name(matches, leagues)
    enriched = with_team_name(enriched, teams, "home_team", "home_team_api_id")
    return with_team_name(enriched, teams, "away_team", "away_team_api_id")


def find_large_seasons(
    matches: DataFrame, piece_rows: int = MAX_CHUNK_ROWS
) -> list[str]:
    """Return the seasons that need several files and have enough rows per task to fill one."""
    hot_seasons = hot_keys(
        matches, ["season"], max(piece_rows, matches.count() // _MAX_LARGE_SEASONS)
    )
    return (
        []
        if hot_seasons is None
        else [row.season for row in hot_seasons.dropna().collect()]
    )


def write_partitioned_by_season(
    df: DataFrame,
    store: TableStore,
    name: str,
    overwrite: bool,
    large_seasons: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` partitioned by season and return the stored rows.

    The partition column is ``season_folder``, a copy of the season label that is null when the
    label is unsafe as a directory name. ``large_seasons`` are written without a shuffle. The others
    are rebalanced, so that tasks do not each write a small file to every partition.
    """
    partition_value = F.when(
        F.col("season").rlike(_PARTITION_SAFE_PATTERN), F.col("season")
    )
    is_large = (
        F.col("season").isin(list(large_seasons)).eqNullSafe(True)
        if large_seasons
        else F.lit(False)
    )
    output = df.withColumn("season_folder", partition_value)
    rebalanced = output.where(~is_large).hint("rebalance", "season_folder")
    output = output.where(is_large).union(rebalanced)
    stored = store.write(name, output, overwrite=overwrite, partitionBy="season_folder")
    return stored.select(*df.columns)
