"""K-means clustering with reseeding of empty clusters."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.sources.scratch import materialize

_SEED = 1


def _nearest_centre(features: Sequence[str], centres: Sequence[tuple]) -> Column:
    """Return a struct with the nearest centre's squared ``distance`` and ``cluster`` index."""
    candidates = [
        F.struct(
            sum(
                (F.col(name) - coord) ** 2 for name, coord in zip(features, centre)
            ).alias("distance"),
            F.lit(index).cast("long").alias("cluster"),
        )
        for index, centre in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centres: list[tuple], num_clusters: int
) -> list[tuple]:
    """Reseed empty clusters one at a time with the point farthest from its nearest centre."""
    while True:
        nearest = _nearest_centre(features, centres)
        farthest = F.max(F.struct(nearest["distance"].alias("distance"), *features))
        # Collects at most one row per centre.
        farthest_by_cluster = dict(
            points.groupBy(nearest["cluster"]).agg(farthest).collect()
        )
        centres = [
            centre
            for index, centre in enumerate(centres)
            if index in farthest_by_cluster
        ]
        distance, *point = max(farthest_by_cluster.values())
        if len(centres) == num_clusters or distance == 0:
            return centres
        centres = sorted([*centres, tuple(point)])


def with_clusters(
    df: DataFrame, features: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add a ``cluster`` column from 0 to ``num_clusters`` - 1, numbered in sorted centre order.

    Identical points share a cluster, and no cluster is empty if there are enough distinct points.
    """
    points = materialize(df)
    if points.isEmpty():
        return points.withColumn("cluster", F.lit(None).cast("long"))
    vectors = points.select(array_to_vector(F.array(*features)).alias("features"))
    model = KMeans(k=num_clusters, seed=_SEED, tol=1e-3).fit(vectors)
    centres = sorted(tuple(centre.tolist()) for centre in model.clusterCenters())
    centres = _reseed_empty_clusters(points, features, centres, num_clusters)
    return points.withColumn("cluster", _nearest_centre(features, centres)["cluster"])
