"""Coverage of the match data by league, season and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.plans.matches import LEAGUE_SEASON_KEYS, deduplicate_matches, match_day
from goalsheet.plans.names import with_league_name


def _date_span_days(day: Column) -> Column:
    return F.datediff(F.max(day), F.min(day)).cast("long").alias("time_interval")


def match_date_span(matches: DataFrame) -> DataFrame:
    """Return one row with the calendar days from first to last match, null if none has a date."""
    return matches.agg(_date_span_days(match_day()))


def league_season_count(matches: DataFrame) -> DataFrame:
    """Return one row counting the distinct league and season pairs, including those with nulls."""
    return (
        matches.select(*LEAGUE_SEASON_KEYS)
        .distinct()
        .agg(F.count("*").alias("nr_distinct_seasons"))
    )


def matches_per_league_season(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Count distinct matches per league name and season, fewest first so that gaps stand out."""
    per_league = (
        deduplicate_matches(matches, *LEAGUE_SEASON_KEYS)
        .groupBy(*LEAGUE_SEASON_KEYS)
        .count()
    )
    return (
        with_league_name(per_league, leagues)
        .groupBy("league_name", "season")
        .agg(F.sum("count").alias("nr_matches"))
        .orderBy("nr_matches", "league_name", "season")
    )


def league_season_calendar(matches: DataFrame) -> DataFrame:
    """Return the first and last match day, duration and match day count per league season."""
    days = matches.select(*LEAGUE_SEASON_KEYS, match_day().alias("day")).distinct()
    return days.groupBy(*LEAGUE_SEASON_KEYS).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        _date_span_days(F.col("day")),
        F.count("day").alias("nr_match_days"),
    )
