"""Completeness checks for league seasons with missing matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.operators.skew import MAX_CHUNK_ROWS, apply_per_group
from goalsheet.plans.matches import (
    LEAGUE_SEASON_KEYS,
    TEAM_ID_COLUMNS,
    deduplicate_matches,
    all_not_null,
)
from goalsheet.plans.names import with_league_name

SPARSE_SEASON_THRESHOLD = 0.5


def thin_league_seasons(
    matches: DataFrame, leagues: DataFrame, threshold: float = SPARSE_SEASON_THRESHOLD
) -> DataFrame:
    """Return league seasons whose match count is below ``threshold`` times the league median."""
    sparse_seasons = (
        deduplicate_matches(
            matches.where(all_not_null(*LEAGUE_SEASON_KEYS)), *LEAGUE_SEASON_KEYS
        )
        .groupBy(*LEAGUE_SEASON_KEYS)
        .agg(F.count("*").alias("nr_matches"))
        .withColumn(
            "median_matches",
            F.median("nr_matches").over(Window.partitionBy("league_id")),
        )
        .where(F.col("nr_matches") < threshold * F.col("median_matches"))
    )
    return with_league_name(sparse_seasons, leagues).select(
        *LEAGUE_SEASON_KEYS, "league_name", "nr_matches", "median_matches"
    )


def fixture_completeness(
    matches: DataFrame, piece_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Compare each league season with a complete double round-robin schedule.

    The full schedule is counted rather than generated: its size is quadratic in the number of
    teams, which can be large in a cup.
    """
    home, away = map(F.col, TEAM_ID_COLUMNS)
    fixtures = matches.where(all_not_null(*LEAGUE_SEASON_KEYS) & (home != away))
    return apply_per_group(
        fixtures,
        LEAGUE_SEASON_KEYS,
        gathered=_count_missing_fixtures,
        spread=_count_missing_fixtures,
        piece_rows=piece_rows,
    )


def _count_missing_fixtures(fixtures: DataFrame) -> DataFrame:
    home, away = map(F.col, TEAM_ID_COLUMNS)
    nr_legs = F.bool_or(home < away).cast("long") + F.bool_or(home > away).cast("long")
    team_pairs = (
        deduplicate_matches(fixtures, *LEAGUE_SEASON_KEYS, *TEAM_ID_COLUMNS)
        .groupBy(
            *LEAGUE_SEASON_KEYS,
            F.least(*TEAM_ID_COLUMNS).alias("low"),
            F.greatest(*TEAM_ID_COLUMNS).alias("high")
        )
        .agg(F.count("*").alias("matches"), nr_legs.alias("legs"))
        .withColumn("one_way", 2 - F.col("legs"))
    )
    # Explode each pair to count teams in the same pass. This doubles the sums, so halve them below.
    metrics = ("matches", "legs", "one_way")
    team_totals = (
        team_pairs.withColumn("team_id", F.explode(F.array("low", "high")))
        .groupBy(*LEAGUE_SEASON_KEYS, "team_id")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
    )
    nr_matches, nr_pairings, nr_one_way = (
        F.shiftright(F.sum(metric), 1) for metric in metrics
    )
    nr_teams = F.count("*")
    return team_totals.groupBy(*LEAGUE_SEASON_KEYS).agg(
        nr_teams.alias("nr_teams"),
        nr_pairings.alias("nr_pairings"),
        (nr_teams * (nr_teams - 1) - nr_pairings).alias("nr_missing"),
        nr_one_way.alias("nr_without_return"),
        (nr_matches - nr_pairings).alias("nr_surplus"),
    )
