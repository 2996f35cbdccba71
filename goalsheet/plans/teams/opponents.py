"""The opponent graph, with an edge between any two teams that have played each other."""

from pyspark.sql import DataFrame

from goalsheet.operators.graph import connected_components, find_nearest_origin
from goalsheet.plans.matches import TEAM_ID_COLUMNS, is_played, distinct_played_matches
from goalsheet.plans.scoring.top_scorers import TOP_PLACES, rank_teams
from goalsheet.plans.scoring.totals import all_time_totals


def _build_opponent_edges(matches: DataFrame) -> DataFrame:
    return matches.where(is_played()).select(*TEAM_ID_COLUMNS).toDF("source", "target")


def team_components(matches: DataFrame) -> DataFrame:
    """Return each team's connected component, labeled with the component's lowest team id."""
    components = connected_components(_build_opponent_edges(matches))
    return components.toDF("team_id", "component_id", "component_size")


def opponent_distance(matches: DataFrame, places: int = TOP_PLACES) -> DataFrame:
    """Count each team's hops to the nearest of the top ``places`` scorers in played matches."""
    top_teams = rank_teams(all_time_totals(distinct_played_matches(matches)), places)
    distances = find_nearest_origin(
        _build_opponent_edges(matches), top_teams.select("team_id")
    )
    return distances.toDF("team_id", "hops", "nearest_top_team")
