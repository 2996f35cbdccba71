"""Iterative message passing over a fixed set of weighted edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.skew import MAX_ITERATIVE_CHUNK_ROWS, hot_keys
from goalsheet.session import get_shuffle_partitions
from goalsheet.sources.scratch import materialize

# Iterations in one query plan reuse a single shuffle of the edges, but each adds planning time.
STEPS_PER_PLAN = 6

# A hash join avoids sorting the edges in every iteration, but cannot spill to disk. It is used up
# to this many edges per task, which also bounds the number of values on the build side.
_MAX_HASH_JOIN_ROWS = 2_000_000


class SaltedGraph:
    """Materialized edges from ``source`` to ``target`` nodes, optionally grouped by ``group_cols``.

    The edges of a hub (a node with more than ``piece_rows`` outgoing edges) are salted into
    buckets, and its value is replicated to each bucket.
    """

    def __init__(
        self,
        edges_df: DataFrame,
        group_cols: Sequence[str] = (),
        piece_rows: int = MAX_ITERATIVE_CHUNK_ROWS,
    ):
        self.edges = materialize(edges_df)
        self.by = tuple(group_cols)
        self._hubs = hot_keys(self.edges, [*group_cols, "source"], piece_rows)
        edges_per_task = self.edges.count() / get_shuffle_partitions(
            edges_df.sparkSession
        )
        self._join_hint = (
            "shuffle_hash" if edges_per_task <= _MAX_HASH_JOIN_ROWS else "merge"
        )

    def send(self, values_df: DataFrame) -> DataFrame:
        """Join each edge to the ``value`` of its source node.

        ``values_df`` must contain the group columns, the node and the value, in that order. Values
        that were just aggregated per node are already partitioned by the join key, so an iteration
        of sending and aggregating needs only one shuffle.
        """
        join_keys = [*self.by, "source"]
        edges_df = self.edges
        values_df = values_df.toDF(*join_keys, "value")
        if self._hubs is not None:
            num_salts = F.coalesce("pieces", F.lit(1))
            salt = F.pmod(F.xxhash64("target"), num_salts)
            all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
            edges_df = null_safe_join(edges_df, self._hubs, join_keys).withColumn(
                "pieces", salt
            )
            values_df = null_safe_join(values_df, self._hubs, join_keys).withColumn(
                "pieces", all_salts
            )
            join_keys.append("pieces")
        return edges_df.join(values_df.hint(self._join_hint), join_keys).drop("pieces")
