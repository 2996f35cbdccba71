"""Cardinality estimation jobs."""

from pyspark.sql import DataFrame, SparkSession

from goalsheet.plans.estimates import sketches
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import read_matches


def approx_season_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``season_sketches`` and use it to estimate distinct matches, teams and pairings."""
    sketches_df = sketches.season_sketches(read_matches(spark, data_dir))
    stored_df = TableStore(spark, output_dir).write(
        "season_sketches", sketches_df, overwrite=True
    )
    return sketches.estimate_season_counts(stored_df)


def approx_season_team_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each pair of seasons, the number of teams that played in both."""
    return sketches.season_team_overlap(read_matches(spark, data_dir))
