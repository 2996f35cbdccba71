"""PageRank team ratings on the loser-to-winner graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.pagerank import pagerank
from goalsheet.operators.skew import MAX_ITERATIVE_CHUNK_ROWS
from goalsheet.plans.matches import (
    TEAM_ID_COLUMNS,
    deduplicate_matches,
    home_margin,
    is_played,
)

ITERATIONS = 20
DAMPING = 0.85


def win_pagerank(
    matches: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    piece_rows: int = MAX_ITERATIVE_CHUNK_ROWS,
) -> DataFrame:
    """Compute PageRank with one loser-to-winner edge per played match. Scores sum to 1."""
    home, away = map(F.col, TEAM_ID_COLUMNS)
    home_won = home_margin() > 0
    edges = deduplicate_matches(
        matches.where(is_played()),
        F.when(home_won, away).otherwise(home).alias("source"),
        F.when(home_won, home).otherwise(away).alias("target"),
        (home_margin() != 0).cast("long").alias("weight"),
    )
    return pagerank(edges, iterations, damping, piece_rows).toDF("team_id", "score")
