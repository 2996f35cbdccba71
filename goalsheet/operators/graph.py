"""Connectivity algorithms for an undirected graph given as ``source`` and ``target`` edges.

Both algorithms run to completion regardless of path length. Each iteration is materialized, which
keeps query plans short and limits recomputation after an executor loss to one iteration.
Superseded results are released.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.reshape import unpivot_roles
from goalsheet.sources.scratch import TieredTableBuffer, materialize, release

_EDGE_COLUMNS = ("source", "target")

# The search prunes its edge list once this fraction of the remaining nodes has been visited.
_SHRINK_RATIO = 0.25


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return (
        links.select(F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _neighbours(links: DataFrame) -> DataFrame:
    return unpivot_roles(
        links,
        [],
        {"node": "source", "neighbour": "target"},
        {"node": "target", "neighbour": "source"},
    )


def _select_leaders(links: DataFrame, seed: Column) -> DataFrame:
    """Return each node's ``leader``: the node with the lowest hash among it and its neighbours."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(column, seed)

    is_own_leader = hash_node("node") <= hash_node("best")
    return (
        _neighbours(links)
        .groupBy("node")
        .agg(F.min_by("neighbour", hash_node("neighbour")).alias("best"))
        .select("node", F.when(is_own_leader, F.col("node")).otherwise(F.col("best")))
        .toDF("node", "leader")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node ID) and component ``size``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): nodes merge into a leader
    chosen by hash, which shrinks any graph by a constant factor per iteration. A node with only
    a self-loop forms its own component.
    """
    levels = []
    links = materialize(_deduplicate_edges(links))
    while not levels or not links.isEmpty():
        leaders = materialize(_select_leaders(links, F.lit(len(levels))))
        levels.append(leaders)
        contracted = previous_links = links
        for endpoint in _EDGE_COLUMNS:
            contracted = null_safe_join(
                contracted, leaders.toDF(endpoint, "leader"), [endpoint], "inner"
            )
            contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
        links = materialize(
            _deduplicate_edges(contracted.where(F.col("source") != F.col("target")))
        )
        release(previous_links)

    roots = levels.pop()
    for leaders in reversed(levels):
        roots = null_safe_join(
            leaders, roots.toDF("leader", "root"), ["leader"]
        ).select("node", F.coalesce("root", "leader").alias("leader"))
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return null_safe_join(roots, components, ["leader"]).drop("leader")


def _without_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in _EDGE_COLUMNS:
        links = null_safe_join(
            links, nodes.select(F.col("node").alias(endpoint)), [endpoint], "anti"
        )
    return links


def find_nearest_origin(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` in ``links`` with its nearest ``origin`` and the distance in ``hops``.

    Ties go to the lowest origin, and both columns are null if no origin is reachable. Runs a
    multi-source breadth-first search. Each iteration materializes only the newly reached nodes,
    and the edges of visited nodes behind the frontier are pruned periodically.
    """
    links = materialize(_deduplicate_edges(links))
    nodes = materialize(_neighbours(links).select("node").distinct())
    initial_frontier = origins.toDF("node").select(
        "node", F.lit(0).cast("long"), "node"
    )
    frontier = materialize(initial_frontier.toDF("node", "hops", "origin"))
    older_levels = TieredTableBuffer(frontier)
    recent_levels = []
    num_remaining, num_visited = nodes.count(), 0
    for hops in itertools.count(1):
        recent_levels.append(frontier)
        if len(recent_levels) > 2:
            older_levels.add(recent_levels.pop(0))
        if not (frontier_size := frontier.count()):
            break
        if num_visited > _SHRINK_RATIO * num_remaining:
            previous_links = links
            links = materialize(
                _without_nodes(links, older_levels.rows().union(recent_levels[0]))
            )
            release(previous_links)
            num_remaining = num_remaining - num_visited
            num_visited = 0
        reached = (
            null_safe_join(_neighbours(links), frontier, ["node"], "inner")
            .groupBy(F.col("neighbour").alias("node"))
            .agg(
                F.lit(hops).cast("long").alias("hops"), F.min("origin").alias("origin")
            )
        )
        # Edges are undirected, so any visited neighbour must be in one of the last two levels.
        frontier = materialize(
            reached.join(reduce(DataFrame.union, recent_levels), "node", "anti")
        )
        num_visited += frontier_size
    release(links)
    return nodes.join(
        reduce(DataFrame.union, recent_levels, older_levels.rows()), "node", "left"
    )
