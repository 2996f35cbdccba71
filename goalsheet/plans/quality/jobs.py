"""Data quality jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalsheet.operators.profile import profile_columns
from goalsheet.operators.sizing import sized_tasks
from goalsheet.plans.quality import (
    completeness,
    curation,
    keys,
    repairs,
    spelling,
    validation,
)
from goalsheet.sources.scratch import materialize
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import (
    read_leagues,
    read_matches,
    read_players,
    read_teams,
    write_data_folder,
)


def validate_matches(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``clean_matches`` and ``quarantined_matches``, and return the rule violations."""
    store = TableStore(spark, output_dir)
    matches = read_matches(spark, data_dir)
    invalid = validation.find_invalid_matches(matches)
    with sized_tasks(matches):
        invalid = store.write("quarantined_matches", invalid, overwrite=True)
        store.write(
            "clean_matches",
            validation.filter_valid_matches(matches, invalid),
            overwrite=True,
        )
    return invalid.select("id", F.explode("broken_rules").alias("rule"))


def curate_matches(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a repaired, validated and deduplicated match table, and return each id's disposition.

    Retained matches are written to the ``curated`` data folder along with the leagues and teams.
    The rest are written to ``discarded_matches`` with their original values and ``reasons``.
    """
    store = TableStore(spark, output_dir)
    matches = read_matches(spark, data_dir)
    with sized_tasks(matches):
        classified = curation.classify_matches(matches)
        store.write(
            "discarded_matches", curation.discarded_matches(classified), overwrite=True
        )
        write_data_folder(
            store, "curated", curation.filter_kept_matches(classified), data_dir
        )
        return materialize(curation.summarize_dispositions(classified))


def reentered_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the match ids that duplicate a fixture with a lower id."""
    matches = read_matches(spark, data_dir)
    with sized_tasks(matches):
        return materialize(validation.reentered_matches(matches))


def match_season_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for matches whose season label and date are inconsistent."""
    return repairs.match_season_repairs(read_matches(spark, data_dir))


def player_unit_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose conversions to centimetres and pounds for measurements in metres or kilograms."""
    return repairs.player_unit_repairs(read_players(spark, data_dir))


def match_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and most frequent value of each match column."""
    return profile_columns(read_matches(spark, data_dir))


def thin_league_seasons(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = completeness.SPARSE_SEASON_THRESHOLD
) -> DataFrame:
    """List the league seasons whose match count is below ``share`` times the league median."""
    matches = read_matches(spark, data_dir)
    leagues = read_leagues(spark, data_dir)
    return completeness.thin_league_seasons(matches, leagues, share)


def fixture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fixtures, missing return legs and surplus fixtures per league season."""
    return completeness.fixture_completeness(read_matches(spark, data_dir))


def team_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the team row count with the distinct counts of both keys."""
    return keys.team_key_audit(read_teams(spark, data_dir))


def team_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in the teams table."""
    return keys.team_key_conflicts(
        read_teams(spark, data_dir), read_matches(spark, data_dir)
    )


def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the league and team ids referenced by matches but missing from their lookup tables."""
    return keys.unknown_references(
        read_matches(spark, data_dir),
        read_leagues(spark, data_dir),
        read_teams(spark, data_dir),
    )


def shared_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names that belong to more than one team."""
    return spelling.shared_team_names(read_teams(spark, data_dir))


def similar_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of team names with an edit distance of one."""
    return spelling.find_similar_team_names(read_teams(spark, data_dir))
