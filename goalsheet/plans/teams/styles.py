"""Clustering of teams by playing style."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.clustering import with_clusters
from goalsheet.plans.matches import distinct_played_matches, sides

NUM_STYLE_CLUSTERS = 5
MIN_MATCHES = 10


def cluster_team_styles(
    matches: DataFrame,
    num_clusters: int = NUM_STYLE_CLUSTERS,
    min_matches: int = MIN_MATCHES,
) -> DataFrame:
    """Cluster teams with at least ``min_matches`` played by average goals scored and conceded."""
    averages = (
        sides(distinct_played_matches(matches))
        .groupBy("team_id")
        .agg(
            F.avg("goal").alias("scored_per_match"),
            F.avg("conceded").alias("conceded_per_match"),
            F.count("*").alias("matches"),
        )
        .where(F.col("matches") >= min_matches)
        .drop("matches")
    )
    return with_clusters(
        averages, ["scored_per_match", "conceded_per_match"], num_clusters
    )
