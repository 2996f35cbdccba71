"""PageRank with a fixed number of iterations.

A sink (a dangling node with no outgoing weight) distributes its score uniformly over all nodes.
Since all sinks behave identically, they are lumped into one representative sink until the last
iteration (Ipsen and Selee, 2007), and that sink is given an edge to every node. This avoids a
global sum, so each iteration is one join and one aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.propagation import STEPS_PER_PLAN, SaltedGraph
from goalsheet.operators.reshape import unpivot_roles
from goalsheet.operators.skew import MAX_ITERATIVE_CHUNK_ROWS
from goalsheet.sources.scratch import materialize, release


def _build_transition_edges(links: DataFrame) -> DataFrame:
    """Build the transition matrix as an edge list.

    ``share`` is the transition probability from source to target, and ``lump`` is the target with
    all sinks mapped to one node. ``start`` holds each target's uniform initial score on exactly one
    of its incoming edges.
    """
    endpoints = unpivot_roles(
        links,
        [],
        {"node": "source", "out": "weight"},
        {"node": "target", "out": F.lit(0)},
    )
    nodes = endpoints.groupBy("node").agg(F.sum("out").alias("out"))
    is_sink = F.col("out") == 0
    num_nodes, sink = nodes.agg(
        F.count("*"), F.min(F.when(is_sink, F.col("node")))
    ).first()
    uniform_prob = 1 / max(num_nodes, 1)

    weighted_links = null_safe_join(
        links.where(F.col("weight") > 0), nodes.toDF("source", "out"), ["source"]
    )
    link_edges = weighted_links.select(
        "source",
        "target",
        (F.col("weight") / F.col("out")).alias("share"),
        F.lit(0.0).alias("start"),
    )
    # Without a sink these become zero-weight self-loops, which still give every node a score.
    sink_edges = nodes.select(
        F.coalesce(F.lit(sink), "node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0.0 if sink is None else uniform_prob).alias("share"),
        F.lit(uniform_prob).alias("start"),
    )
    edges = null_safe_join(
        link_edges.unionByName(sink_edges), nodes.toDF("target", "out"), ["target"]
    )
    return edges.withColumn(
        "lump", F.when(is_sink, sink).otherwise(F.col("target"))
    ).drop("out")


def pagerank(
    links: DataFrame,
    iterations: int,
    damping: float,
    chunk_rows: int = MAX_ITERATIVE_CHUNK_ROWS,
) -> DataFrame:
    """Return each ``node`` and its ``score`` after ``iterations`` steps from a uniform distribution.

    ``links`` has ``source``, ``target`` and ``weight`` columns. A zero-weight link only adds its
    endpoints to the graph.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    links = materialize(
        links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    graph = SaltedGraph(_build_transition_edges(links), piece_rows=chunk_rows)
    release(links)
    score = (1 - damping) * F.sum("start") + damping * F.sum(
        F.col("share") * F.col("value")
    )
    checkpoint = scores = graph.edges.groupBy("lump").agg(F.sum("start"))
    for step in range(1, iterations):
        scores = graph.send(scores).groupBy("lump").agg(score.alias("score"))
        if step % STEPS_PER_PLAN == 0:
            scores = materialize(scores)
            release(checkpoint)
            checkpoint = scores
    return graph.send(scores).groupBy("target").agg(score).toDF("node", "score")
