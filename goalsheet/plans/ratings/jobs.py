"""Rating and forecasting jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from goalsheet.functions.seasons import DEFAULT_SEASON
from goalsheet.operators.sizing import sized_tasks
from goalsheet.plans.ingest import updates
from goalsheet.plans.ratings import (
    elo,
    forecasts,
    plausibility,
    strength,
    title_race,
    wins,
)
from goalsheet.sources.scratch import materialize
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import read_feed, read_matches

log = logging.getLogger(__name__)


def _write_and_log_error_metrics(
    store: TableStore, table_name: str, metrics: DataFrame
) -> None:
    log.info(
        "%s: %s",
        table_name,
        store.write(table_name, metrics, overwrite=True).first().asDict(),
    )


def elo_ratings(
    spark: SparkSession, data_dir: str, *, k_factor: float = elo.K_FACTOR
) -> DataFrame:
    """Compute every team's Elo rating in each of its leagues."""
    return elo.elo_ratings(read_matches(spark, data_dir), k_factor)


def win_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = wins.ITERATIONS,
    damping: float = wins.DAMPING,
) -> DataFrame:
    """Score all teams by PageRank on the loser-to-winner graph."""
    return wins.win_pagerank(read_matches(spark, data_dir), iterations, damping)


def attack_defence_ratings(
    spark: SparkSession, data_dir: str, *, iterations: int = strength.ITERATIONS
) -> DataFrame:
    """Fit each team's attack and defence ratings per season, adjusted for opponent strength."""
    return strength.attack_defence_ratings(read_matches(spark, data_dir), iterations)


def expected_goals_model(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str = DEFAULT_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``goal_forecasts`` and ``goal_forecast_errors`` for a held-out season."""
    store = TableStore(spark, output_dir)
    matches = read_matches(spark, data_dir)
    with sized_tasks(matches):
        backtest = forecasts.Backtest(matches, season)
        predictions = store.write(
            "goal_forecasts", backtest.goal_forecasts(), overwrite=True
        )
    _write_and_log_error_metrics(
        store, "goal_forecast_errors", backtest.goal_errors(predictions)
    )
    return predictions


def match_outcome_model(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str = DEFAULT_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``outcome_forecasts`` and ``outcome_forecast_errors`` for a held-out season."""
    store = TableStore(spark, output_dir)
    matches = read_matches(spark, data_dir)
    with sized_tasks(matches):
        backtest = forecasts.Backtest(matches, season)
        predictions = store.write(
            "outcome_forecasts", backtest.outcome_forecasts(), overwrite=True
        )
    _write_and_log_error_metrics(
        store, "outcome_forecast_errors", backtest.outcome_errors(predictions)
    )
    return predictions


def fixture_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast scheduled matches that still have no score after merging the feed."""
    matches = read_matches(spark, data_dir)
    feed = read_feed(spark, data_dir)
    with sized_tasks(matches, feed):
        return forecasts.forecast_fixtures(
            materialize(updates.first_merge(matches, feed).standing)
        )


def season_title_odds(
    spark: SparkSession,
    data_dir: str,
    *,
    season: str = title_race.OPEN_SEASON,
    runs: int = title_race.SIMULATION_RUNS,
) -> DataFrame:
    """Project each team's final points and its title and top-scorer probabilities."""
    return title_race.season_title_odds(read_matches(spark, data_dir), season, runs)


def suspicious_results(
    spark: SparkSession,
    data_dir: str,
    *,
    min_surprise: float = plausibility.MIN_SURPRISE,
) -> DataFrame:
    """Rank anomalous scores and suggest corrections for likely typos."""
    return plausibility.find_suspicious_results(
        read_matches(spark, data_dir), min_surprise
    )
