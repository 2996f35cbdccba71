"""Row-level validation and duplicate detection for matches."""

import operator
from functools import reduce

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
    match_day,
)


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation predicate. A null result is not a violation."""
    start_year = parse_season_start_year(F.col("season"))
    return {
        "missing_field": ~all_not_null(*LEAGUE_SEASON_KEYS, "date", *TEAM_ID_COLUMNS),
        "missing_score": ~all_not_null(*SCORE_COLUMNS),
        "negative_score": F.least(*SCORE_COLUMNS) < 0,
        "same_team": F.col("home_team_api_id") == F.col("away_team_api_id"),
        "bad_season": all_not_null("season") & start_year.isNull(),
        "date_outside_season": season_start_year_from_date(F.col("date")) != start_year,
    }


def broken_rules() -> Column:
    """Return an array column with the names of the rules that a match violates."""
    return F.array_compact(
        F.array(
            *(
                F.when(is_violated, rule)
                for rule, is_violated in _build_validation_rules().items()
            )
        )
    )


def find_invalid_matches(matches: DataFrame) -> DataFrame:
    """Return the distinct matches that fail validation, with their ``broken_rules``."""
    has_violation = reduce(operator.or_, _build_validation_rules().values())
    return (
        matches.where(has_violation)
        .distinct()
        .withColumn("broken_rules", broken_rules())
    )


def filter_valid_matches(matches: DataFrame, invalid: DataFrame) -> DataFrame:
    """Return the distinct matches whose id is not in ``invalid``, without revalidating them."""
    return matches.join(invalid.select("id"), "id", "anti").distinct()


def reentered_matches(matches: DataFrame) -> DataFrame:
    """Return matches that duplicate the day, home team and away team of a match with a lower id."""
    fixture_keys = ["day", *TEAM_ID_COLUMNS]
    records = matches.where(all_not_null("date", *TEAM_ID_COLUMNS)).select(
        "id", match_day().alias("day"), *TEAM_ID_COLUMNS, *SCORE_COLUMNS
    )
    duplicate_groups = (
        records.groupBy(*fixture_keys)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            *(
                F.min_by(score_col, "id").alias(f"first_{score_col}")
                for score_col in SCORE_COLUMNS
            ),
        )
        .where(F.col("first_id") < F.col("last_id"))
    )
    same_home_score, same_away_score = (
        F.col(score_col).eqNullSafe(F.col(f"first_{score_col}"))
        for score_col in SCORE_COLUMNS
    )
    return (
        null_safe_join(records, duplicate_groups, fixture_keys, "inner")
        .where(F.col("id") > F.col("first_id"))
        .select(
            "id", "first_id", (same_home_score & same_away_score).alias("same_score")
        )
        .distinct()
    )
