"""Detect anomalous match results for manual review."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.ranking import with_rank
from goalsheet.operators.sizing import sized_tasks
from goalsheet.plans.matches import (
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    all_not_null,
    is_played,
)
from goalsheet.plans.ratings.goal_model import GoalModel
from goalsheet.sources.scratch import materialize, release

MIN_SURPRISE = 4.0

_ROUNDING_TOLERANCE = 1e-9


def _surprise_score(home_goal: Column, away_goal: Column) -> Column:
    """Return the base-10 Poisson log-likelihood ratio of observed versus expected goals."""

    def log_ratio(goal: Column, expected: Column) -> Column:
        return (
            F.when(goal > 0, goal * F.ln(goal / expected)).otherwise(0)
            - goal
            + expected
        )

    total = log_ratio(home_goal, F.col("expected_home")) + log_ratio(
        away_goal, F.col("expected_away")
    )
    return total / math.log(10)


def _fix_repeated_digit(goal: Column) -> Column:
    return F.when((goal % 11 == 0) & (goal < 100), goal % 10).otherwise(goal)


def _likely_typo(ordinary: float) -> Column:
    """Return the first typo correction that brings the surprise below ``ordinary``, or null."""

    def suggest_fix(reason: str, home_goal: Column, away_goal: Column) -> Column:
        suggestion = F.struct(
            F.lit(reason).alias("reason"),
            home_goal.alias("home"),
            away_goal.alias("away"),
        )
        return F.when(_surprise_score(home_goal, away_goal) < ordinary, suggestion)

    home, away = map(F.col, SCORE_COLUMNS)
    return F.coalesce(
        suggest_fix(
            "doubled_digit", _fix_repeated_digit(home), _fix_repeated_digit(away)
        ),
        suggest_fix("swapped", away, home),
    )


def _doubtful_pairings(model: GoalModel, min_surprise: float) -> DataFrame:
    """Return the home/away team pairs that could have a played match flagged as suspicious.

    Surprise is convex in each side's goals, so its maximum over the four combinations of a pair's
    minimum and maximum goals is an upper bound for all of that pair's scores.
    """
    pairings = model.meetings.where(F.col("matches") > 0)
    predictions = model.predict(
        pairings.withColumnsRenamed(dict(zip(("target", "source"), TEAM_ID_COLUMNS)))
    )
    bounds = ("fewest", "most")
    corner_scores = [
        _surprise_score(F.col(f"{h}_home"), F.col(f"{a}_away"))
        for h in bounds
        for a in bounds
    ]
    may_have_repeated_digit = F.greatest("most_home", "most_away") >= 11
    threshold = F.when(may_have_repeated_digit, min_surprise / 2).otherwise(
        min_surprise
    )
    return predictions.where(
        F.greatest(*corner_scores) >= threshold - _ROUNDING_TOLERANCE
    ).select(*TEAM_ID_COLUMNS)


def find_suspicious_results(
    matches: DataFrame, min_surprise: float = MIN_SURPRISE
) -> DataFrame:
    """Return matches with an invalid or very unlikely score, most anomalous first.

    Scores are compared with the expected goals fitted from both teams' results. A ``surprise`` of 4
    is about one match in 10,000. The ``min_surprise`` threshold is halved for a score with a
    repeated digit, such as 11. Negative scores have a null surprise and rank first. If correcting
    a typo gives a plausible score, ``reason`` names the typo and the corrected score is suggested.
    """
    home, away = map(F.col, SCORE_COLUMNS)
    has_negative_goals = F.least(home, away) < 0
    has_repeated_digit = (_fix_repeated_digit(home) != home) | (
        _fix_repeated_digit(away) != away
    )
    threshold = F.when(has_repeated_digit, min_surprise / 2).otherwise(min_surprise)
    with sized_tasks(matches):
        model = GoalModel.fit(matches, keep_meetings=True)
        candidate_pairs = materialize(_doubtful_pairings(model, min_surprise))
        excluded_from_fit = matches.where(
            (all_not_null(*SCORE_COLUMNS) | has_negative_goals)
            & ~is_played().eqNullSafe(True)
        )
        candidates = null_safe_join(
            matches.where(is_played()), candidate_pairs, TEAM_ID_COLUMNS, "semi"
        ).union(excluded_from_fit)
        flagged = materialize(
            model.predict(candidates)
            .withColumn(
                "surprise", F.when(~has_negative_goals, _surprise_score(home, away))
            )
            .where(has_negative_goals | (F.col("surprise") >= threshold))
            .withColumns(
                {"surprise": F.round("surprise", 2), "impossible": has_negative_goals}
            )
            .distinct()
        )
    release(candidate_pairs, model.meetings)

    correction = F.when(~has_negative_goals, _likely_typo(ordinary=min_surprise / 2))
    fallback_reason = F.when(has_negative_goals, "negative_goals").otherwise(
        "unlikely_score"
    )
    explanation_columns = {
        "reason": F.coalesce(correction["reason"], fallback_reason),
        "suggested_home": correction["home"],
        "suggested_away": correction["away"],
    }
    ranked = with_rank(flagged, ["impossible", "surprise"]).drop("impossible")
    return ranked.withColumns(explanation_columns).orderBy("rank", "id")
