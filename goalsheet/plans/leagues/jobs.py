"""League and season jobs."""

from pyspark.sql import DataFrame, SparkSession

from goalsheet.plans.leagues import coverage, goals, results, standings
from goalsheet.sources.tables import read_leagues, read_matches, read_teams


def match_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days from the first match to the last."""
    return coverage.match_date_span(read_matches(spark, data_dir))


def league_season_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the league seasons that have matches."""
    return coverage.league_season_count(read_matches(spark, data_dir))


def matches_per_league_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per league name and season, fewest first."""
    matches = read_matches(spark, data_dir)
    leagues = read_leagues(spark, data_dir)
    return coverage.matches_per_league_season(matches, leagues)


def league_season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end dates of each league season."""
    return coverage.league_season_calendar(read_matches(spark, data_dir))


def home_goal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home goal statistics per league name and season."""
    return goals.home_goal_stats(
        read_matches(spark, data_dir), read_leagues(spark, data_dir)
    )


def top_home_goal_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league name and season with the most home goals."""
    return goals.top_home_goal_season(
        read_matches(spark, data_dir), read_leagues(spark, data_dir)
    )


def goal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up matches and goals by league season, league, country, season and overall."""
    return goals.goal_rollup(
        read_matches(spark, data_dir), read_leagues(spark, data_dir)
    )


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize home team results for each league season."""
    return results.home_advantage(read_matches(spark, data_dir))


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the final scores of each season."""
    return results.scoreline_distribution(read_matches(spark, data_dir))


def biggest_wins(
    spark: SparkSession, data_dir: str, *, places: int = results.BIGGEST_WIN_PLACES
) -> DataFrame:
    """List the wins with the largest margins in each league season."""
    return results.biggest_wins(read_matches(spark, data_dir), places)


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings of each league season."""
    return standings.league_standings(
        read_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def league_scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-scoring teams of each league season."""
    return standings.league_scoring_leaders(
        read_matches(spark, data_dir),
        read_leagues(spark, data_dir),
        read_teams(spark, data_dir),
    )


def scoring_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the scoring leaders of each league season by match day."""
    return standings.scoring_race(read_matches(spark, data_dir))


def league_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams that joined or left each league between seasons."""
    return standings.league_turnover(read_matches(spark, data_dir))
