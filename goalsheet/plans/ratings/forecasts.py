"""Forecasts for unplayed matches, and backtesting on a past season."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.functions.seasons import (
    parse_season_start_year,
    season_start_year_from_date,
)
from goalsheet.operators.joins import null_safe_join
from goalsheet.plans.matches import (
    LEAGUE_SEASON_KEYS,
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    all_not_null,
    home_margin,
    is_played,
    distinct_played_matches,
)
from goalsheet.plans.ratings.goal_model import (
    DEFAULT_SETTINGS,
    GoalModel,
    GoalModelSettings,
    outcome_probabilities,
)

_OUTCOMES = ("home", "draw", "away")


def _aggregate_errors(
    forecasts: DataFrame, metric: str, model_error: Column, baseline_error: Column
) -> DataFrame:
    return forecasts.agg(
        F.lit(metric).alias("metric"),
        F.count("*").alias("nr_matches"),
        F.avg(model_error).alias("model_error"),
        F.avg(baseline_error).alias("baseline_error"),
    ).withColumn("improvement", 1 - F.try_divide("model_error", "baseline_error"))


def forecast_fixtures(matches: DataFrame) -> DataFrame:
    """Predict expected goals and outcome probabilities for scheduled matches without a score.

    ``matches`` is the snapshot after applying the feed; scheduled ones have a ``last_message_id``.
    A match is ``overdue`` if its league already has a result from a later date.
    """
    season, date = F.col("season"), F.col("date")
    # Only trust results with a consistent season label and date to determine a league's progress.
    results = matches.where(
        is_played()
        & (parse_season_start_year(season) == season_start_year_from_date(date))
    )
    last_result_dates = results.groupBy("league_id").agg(
        F.max(date).alias("last_result")
    )
    (latest_season,) = results.agg(F.max(season)).first()
    model = GoalModel.fit(
        matches.where(all_not_null("season")),
        DEFAULT_SETTINGS.recency_weight(latest_season),
    )

    scheduled = matches.where(
        all_not_null("last_message_id") & F.coalesce(*SCORE_COLUMNS).isNull()
    )
    is_overdue = F.coalesce(date < F.col("last_result"), F.lit(False)).alias("overdue")
    fixtures = null_safe_join(scheduled, last_result_dates, ["league_id"])
    fixtures = fixtures.select(
        "id", *LEAGUE_SEASON_KEYS, "date", *TEAM_ID_COLUMNS, is_overdue
    )
    return model.predict(fixtures).select("*", *outcome_probabilities())


class Backtest:
    """Train a goal model on the seasons before ``season`` and evaluate it on that held-out season.

    Seasons are compared by label. No forecasts are produced if the training set is empty.
    """

    def __init__(
        self,
        matches: DataFrame,
        season: str,
        settings: GoalModelSettings = DEFAULT_SETTINGS,
    ):
        training_matches = matches.where(F.col("season") < season)
        self.model = GoalModel.fit(
            training_matches, settings.recency_weight(season), settings
        )
        is_held_out = (F.col("season") == season) & F.lit(self.model.seen.matches > 0)
        self._held_out = distinct_played_matches(matches.where(is_held_out))

    def _training_mean(self, stat_name: str) -> Column:
        training_totals = self.model.seen
        return F.lit(training_totals[stat_name] / max(training_totals.matches, 1))

    def goal_forecasts(self) -> DataFrame:
        """Return the actual score and expected goals for each held-out match."""
        predictions = self.model.predict(self._held_out)
        return predictions.select(
            "id", *SCORE_COLUMNS, "expected_home", "expected_away"
        )

    def outcome_forecasts(self) -> DataFrame:
        """Return the actual ``outcome`` and the outcome probabilities for each held-out match."""
        margin = home_margin()
        outcome = F.when(margin > 0, "home").when(margin == 0, "draw").otherwise("away")
        columns = ["id", outcome.alias("outcome"), *outcome_probabilities()]
        return self.goal_forecasts().select(*columns)

    def goal_errors(self, forecasts: DataFrame) -> DataFrame:
        """Compute the mean squared error of goal forecasts and of a training-mean baseline."""

        def squared_error(predicted_home: Column, predicted_away: Column) -> Column:
            home_goals, away_goals = map(F.col, SCORE_COLUMNS)
            return (
                (home_goals - predicted_home) ** 2 + (away_goals - predicted_away) ** 2
            ) / 2

        model_error = squared_error(F.col("expected_home"), F.col("expected_away"))
        baseline_error = squared_error(
            *map(self._training_mean, ("home_goals", "away_goals"))
        )
        return _aggregate_errors(
            forecasts, "mean_squared_error", model_error, baseline_error
        )

    def outcome_errors(self, forecasts: DataFrame) -> DataFrame:
        """Compute the mean log loss of outcome forecasts and of a training-frequency baseline."""

        def log_loss(probabilities: list[Column]) -> Column:
            masked_probabilities = [
                F.when(F.col("outcome") == name, p)
                for name, p in zip(_OUTCOMES, probabilities)
            ]
            return F.coalesce(
                -F.ln(F.coalesce(*masked_probabilities)), F.lit(float("inf"))
            )

        model_error = log_loss([F.col(f"p_{name}") for name in _OUTCOMES])
        baseline_error = log_loss([self._training_mean(name) for name in _OUTCOMES])
        return _aggregate_errors(forecasts, "log_loss", model_error, baseline_error)
