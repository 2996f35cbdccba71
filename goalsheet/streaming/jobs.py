"""Streaming jobs.

Each job processes all available input in micro-batches and returns its stored table. Rerun it
with the same ``output_dir`` to resume from its checkpoint or to ingest new files.
"""

from pyspark.sql import DataFrame, SparkSession

from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import read_leagues, read_teams
from goalsheet.streaming.feed_tables import (
    CORRECTION_WINDOW_HOURS,
    CorrectedTotals,
    ScoreCorrections,
)
from goalsheet.streaming.match_tables import (
    ROUND_GAP_HOURS,
    IngestedMatches,
    LatestSeasonLeaders,
    LeagueRounds,
    WeeklyLeagueGoals,
)
from goalsheet.streaming.overdue import RESULT_DUE_HOURS, OverdueResults
from goalsheet.streaming.source import DEFAULT_NUM_BATCHES, stream_table


def stream_match_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Append each new match, enriched with its league name, to ``ingested_matches``."""
    store = TableStore(spark, output_dir)
    table = IngestedMatches(store, read_leagues(spark, data_dir))
    return table.catch_up(stream_table(store, data_dir, "match_results", batches))


def stream_latest_season_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Publish the latest season's top-scoring teams to ``live_season_leaders`` after each batch."""
    store = TableStore(spark, output_dir)
    table = LatestSeasonLeaders(store, read_teams(spark, data_dir))
    return table.catch_up(stream_table(store, data_dir, "match_results", batches))


def stream_weekly_league_goals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update the aggregates in ``weekly_league_goals`` with new results."""
    store = TableStore(spark, output_dir)
    table = WeeklyLeagueGoals(store)
    return table.catch_up(stream_table(store, data_dir, "match_results", batches))


def stream_league_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    quiet_hours: int = ROUND_GAP_HOURS,
) -> DataFrame:
    """Sessionize new results into the rounds in ``league_rounds``."""
    store = TableStore(spark, output_dir)
    table = LeagueRounds(store, quiet_hours)
    return table.catch_up(stream_table(store, data_dir, "match_results", batches))


def stream_corrected_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Apply result inserts, updates and deletes to the team totals in ``corrected_totals``."""
    store = TableStore(spark, output_dir)
    return CorrectedTotals(store).catch_up(
        stream_table(store, data_dir, "match_feed", batches)
    )


def stream_score_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    hours: int = CORRECTION_WINDOW_HOURS,
) -> DataFrame:
    """Append alerts to ``score_corrections`` for scores changed within ``hours`` (default: a week)."""
    store = TableStore(spark, output_dir)
    table = ScoreCorrections(store, hours)
    return table.catch_up(stream_table(store, data_dir, "match_feed", batches))


def stream_overdue_results(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    hours: int = RESULT_DUE_HOURS,
) -> DataFrame:
    """Maintain ``overdue_results`` alerts for matches with no result ``hours`` after kickoff."""
    store = TableStore(spark, output_dir)
    table = OverdueResults(store, hours)
    return table.catch_up(stream_table(store, data_dir, "match_feed", batches))
