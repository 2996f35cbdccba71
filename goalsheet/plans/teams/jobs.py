"""Team jobs."""

from pyspark.sql import DataFrame, SparkSession

from goalsheet.plans.scoring.top_scorers import TOP_PLACES
from goalsheet.plans.teams import history, identity, opponents, styles
from goalsheet.sources.tables import read_matches, read_teams


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wins, draws and goals for every pair of opponents."""
    return history.head_to_head(read_matches(spark, data_dir))


def team_form(
    spark: SparkSession, data_dir: str, *, recent: int = history.FORM_MATCHES
) -> DataFrame:
    """Compute both teams' recent form and rest days before each match."""
    return history.team_form(read_matches(spark, data_dir), recent)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest winning, unbeaten and scoring streaks."""
    return history.team_streaks(read_matches(spark, data_dir))


def team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into connected components of the opponent graph."""
    return opponents.team_components(read_matches(spark, data_dir))


def opponent_distance(
    spark: SparkSession, data_dir: str, *, places: int = TOP_PLACES
) -> DataFrame:
    """Find each team's distance in the opponent graph to the nearest all-time top scorer."""
    return opponents.opponent_distance(read_matches(spark, data_dir), places)


def team_style_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = styles.NUM_STYLE_CLUSTERS,
    min_matches: int = styles.MIN_MATCHES,
) -> DataFrame:
    """Cluster teams by their goals for and against per match."""
    return styles.cluster_team_styles(
        read_matches(spark, data_dir), clusters, min_matches
    )


def club_identity_resolution(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = identity.MAX_GAP_DAYS
) -> DataFrame:
    """Assign every team id to a club and total each club's goals."""
    teams = read_teams(spark, data_dir)
    matches = read_matches(spark, data_dir)
    return identity.resolve_clubs(teams, matches, max_gap_days)
