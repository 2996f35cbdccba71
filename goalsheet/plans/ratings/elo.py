"""Elo ratings per league.

Elo updates are sequential within a league, but depend only on per-team rating state. Each league
is split into consecutive chunks of bounded size, and most fit in one. Iteration n processes the
n-th chunk of every league once and passes each team's exact state to the next chunk in which that
team plays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.operators.sequences import split_sequences
from goalsheet.operators.skew import MAX_ITERATIVE_CHUNK_ROWS
from goalsheet.plans.matches import TEAM_ID_COLUMNS, home_margin, filter_played_rows
from goalsheet.sources.scratch import TieredTableBuffer, materialize, release

# A new team's rating, the maximum change per match, and the rating difference for 10-to-1 odds.
INITIAL_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0

_TEAM_KEYS = ["league_id", "team_id"]
_RATING_STATE_SCHEMA = (
    "league_id long, team_id long, nr_matches long, rating double, peak_rating double"
)


def _replay(matches: DataFrame, carried: DataFrame, k_factor: float) -> DataFrame:
    """Return each team's rating state after one chunk, given its prior state in ``carried``.

    The Arrow UDF is a closure so that executors do not need this package installed.
    """

    def update_ratings(chunk: pa.Table, prior_state: pa.Table) -> pa.Table:
        chunk = chunk.sort_by([("date", "ascending"), ("id", "ascending")])
        all_team_ids = np.concatenate(
            [chunk[team_id_col].to_numpy() for team_id_col in TEAM_ID_COLUMNS]
        )
        team_ids, team_indices, match_counts = np.unique(
            all_team_ids, return_inverse=True, return_counts=True
        )
        home_indices, away_indices = team_indices.reshape(2, -1).tolist()

        def load_state(column: str, default: float) -> np.ndarray:
            values = np.full(len(team_ids), default)
            values[np.searchsorted(team_ids, prior_state["team_id"])] = prior_state[
                column
            ]
            return values

        rating, peak = (
            load_state(name, INITIAL_RATING).tolist()
            for name in ("rating", "peak_rating")
        )
        for home, away, score in zip(
            home_indices, away_indices, chunk["score"].to_numpy().tolist()
        ):
            expected = 1.0 / (1.0 + 10.0 ** ((rating[away] - rating[home]) / SCALE))
            delta = k_factor * (score - expected)
            rating[home] += delta
            rating[away] -= delta
            improved_team = home if delta > 0.0 else away
            if rating[improved_team] > peak[improved_team]:
                peak[improved_team] = rating[improved_team]

        key_columns = {
            "league_id": pa.repeat(chunk["league_id"][0], len(team_ids)),
            "team_id": team_ids,
        }
        match_counts += load_state("nr_matches", 0)
        return pa.table(
            {
                **key_columns,
                "nr_matches": match_counts,
                "rating": rating,
                "peak_rating": peak,
            }
        )

    cogrouped = matches.groupBy("league_id").cogroup(carried.groupBy("league_id"))
    return cogrouped.applyInArrow(update_ratings, _RATING_STATE_SCHEMA)


def _link_team_chunks(chunks: DataFrame) -> DataFrame:
    """Link each chunk a team plays in (``next_piece``) to the one with its state (``piece``)."""
    later_chunks = chunks.where(F.col("piece") > 1)
    team_chunks = later_chunks.select(
        "league_id", F.explode(F.array(*TEAM_ID_COLUMNS)), "piece"
    ).distinct()
    previous_chunk = F.lag("next_piece", default=1).over(
        Window.partitionBy(*_TEAM_KEYS).orderBy("next_piece")
    )
    return team_chunks.toDF(*_TEAM_KEYS, "next_piece").withColumn(
        "piece", previous_chunk
    )


def elo_ratings(
    matches: DataFrame,
    k_factor: float = K_FACTOR,
    piece_rows: int = MAX_ITERATIVE_CHUNK_ROWS,
) -> DataFrame:
    """Compute final and peak ratings per league and team from played matches in date, id order."""
    results = filter_played_rows(matches, "league_id", "date").select(
        "league_id",
        "date",
        "id",
        *TEAM_ID_COLUMNS,
        ((F.signum(home_margin()) + 1) / 2).alias("score"),
    )
    league_sequences = split_sequences(
        results, ["league_id"], ["date", "id"], piece_rows
    )
    chunks = materialize(league_sequences.all_pieces(), partition_by=["piece"])
    chunk_links = materialize(_link_team_chunks(chunks), partition_by=["piece"])
    (nr_iterations,) = chunk_links.agg(
        F.coalesce(F.max("next_piece"), F.lit(1))
    ).first()

    empty_state = matches.sparkSession.createDataFrame(
        [], f"{_RATING_STATE_SCHEMA}, next_piece int"
    )
    state_buffer = TieredTableBuffer(empty_state, sorted_by=["next_piece"])
    for iteration in range(1, nr_iterations + 1):
        is_current_chunk = F.col("piece") == iteration
        prior_state = state_buffer.rows().where(F.col("next_piece") == iteration)
        updated_state = _replay(chunks.where(is_current_chunk), prior_state, k_factor)
        state_buffer.add(
            materialize(
                updated_state.join(
                    chunk_links.where(is_current_chunk), _TEAM_KEYS, "left"
                )
            )
        )
    release(chunks, chunk_links)
    return state_buffer.rows().where(F.col("next_piece").isNull()).drop("next_piece")
