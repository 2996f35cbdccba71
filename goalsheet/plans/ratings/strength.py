"""Attack and defence strengths per season (Maher, 1982).

A team's expected goals are the season average (``par``) times its attack times its opponent's
defence. A rating of 1 is average; higher is better for attack and lower is better for defence.
The two are fitted by alternating updates.

Each season's matches are partitioned once into blocks of bounded size, co-located by league so that
each team appears in few blocks. Its teams are hash-partitioned into rosters. In each step, rosters
send their strengths to the blocks, which return the sum of opponent strengths per team. Both use
the same ordering of their shared teams, so the values are shuffled without team ids. The UDFs are
closures so that executors do not need this package installed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.propagation import STEPS_PER_PLAN
from goalsheet.operators.sizing import repartition_by_keys, sized_tasks
from goalsheet.operators.skew import hot_keys
from goalsheet.plans.matches import (
    LEAGUE_SEASON_KEYS,
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    all_not_null,
    is_played,
)
from goalsheet.sources.scratch import materialize, release

ITERATIONS = 10
BLOCK_ROWS = 100_000

# Pseudo-count added to each team's observed and expected goals, shrinking its ratings towards 1.
_PRIOR = 1
# Splitting a league replicates its teams across blocks, so a large league's blocks are this many
# times the regular block size. One roster is allocated for the same number of matches.
_LARGE_BLOCK_FACTOR = 10
# Packed matches are compact, so a task can process this many times more of them than unpacked rows.
_PACKING_FACTOR = 8

_BLOCK_KEYS = ("season", "block")
# ``home`` and ``away`` are indices into a block's teams, which are sorted by roster and id.
# Splitting an array in that order at the ``cuts`` offsets gives one slice per ``receivers`` entry.
_BLOCK_SCHEMA = (
    "season string, block long, goals double, sides long, home binary, away binary,"
    " receivers array<long>, cuts array<long>, members array<struct<roster: long, teams: binary,"
    " games: binary, scored: binary, conceded: binary>>"
)
# ``slots`` maps each block's teams to their indices in the roster, concatenated in block order.
_ROSTER_SCHEMA = (
    "season string, block long, par double, teams binary, scored binary, conceded binary,"
    " slots binary, receivers array<long>, cuts array<long>"
)
_MESSAGE_SCHEMA = "season string, block long, sender long, values binary"
_RATING_SCHEMA = "season string, team_id long, attack double, defence double"


def _pack_blocks(assigned_matches: DataFrame) -> DataFrame:
    def pack_block(rows: pa.Table) -> pa.Table:
        team_ids = np.concatenate(
            [rows[name].to_numpy() for name in TEAM_ID_COLUMNS]
        ).astype("<i8")
        goals = np.concatenate(
            [rows[name].to_numpy() for name in SCORE_COLUMNS]
        ).astype("<f8")
        unique_ids, team_indices = np.unique(team_ids, return_inverse=True)
        hashes = (unique_ids.view("<u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(
            32
        )
        roster_ids = hashes.astype("<i8") % rows["rosters"][0].as_py()
        order = np.argsort(roster_ids, kind="stable")
        team_indices = np.argsort(order)[team_indices].astype("<i4")
        receivers, offsets = np.unique(roster_ids[order], return_index=True)
        team_stats = {
            "teams": unique_ids[order],
            "games": np.bincount(team_indices).astype("<f8"),
            "scored": np.bincount(team_indices, goals),
            "conceded": np.bincount(team_indices, np.roll(goals, len(rows))),
        }
        roster_chunks = [
            [chunk.tobytes() for chunk in np.split(values, offsets[1:])]
            for values in team_stats.values()
        ]
        members = pa.StructArray.from_arrays(
            [receivers, *roster_chunks], ["roster", *team_stats]
        )
        packed = {
            "goals": goals.sum(),
            "sides": len(team_indices),
            "home": team_indices[: len(rows)].tobytes(),
            "away": team_indices[len(rows) :].tobytes(),
            "receivers": receivers,
            "cuts": offsets,
        }
        group_columns = {name: rows[name][:1] for name in _BLOCK_KEYS}
        block = pa.table(
            group_columns | {name: [value] for name, value in packed.items()}
        )
        return block.append_column(
            "members", pa.ListArray.from_arrays([0, len(members)], members)
        )

    projected = assigned_matches.select(
        *_BLOCK_KEYS, "rosters", *TEAM_ID_COLUMNS, *SCORE_COLUMNS
    )
    return projected.groupBy(*_BLOCK_KEYS).applyInArrow(pack_block, _BLOCK_SCHEMA)


def _build_blocks(matches: DataFrame, block_rows: int, tasks: int) -> DataFrame:
    """Pack played matches into materialized blocks, splitting only leagues too large for one."""
    results = matches.where(is_played() & all_not_null("season"))
    results = results.select(
        "id", *LEAGUE_SEASON_KEYS, *TEAM_ID_COLUMNS, *SCORE_COLUMNS
    )
    partition_counts = materialize(
        results.groupBy("season").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks"),
            F.ceil(F.count("*") / (block_rows * _LARGE_BLOCK_FACTOR)).alias("rosters"),
        )
    )

    def assign_blocks(df: DataFrame, block_id: Column) -> DataFrame:
        return null_safe_join(df, partition_counts, ["season"]).withColumn(
            "block", block_id
        )

    def pack_by_league(df: DataFrame) -> DataFrame:
        df = assign_blocks(df, F.pmod(F.xxhash64("league_id"), F.col("blocks")))
        return _pack_blocks(
            repartition_by_keys(
                df.drop("league_id", "blocks"), _BLOCK_KEYS, tasks
            ).distinct()
        )

    skewed_keys = hot_keys(results, LEAGUE_SEASON_KEYS, block_rows)
    if skewed_keys is None:
        blocks = pack_by_league(results)
    else:
        salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("pieces") / _LARGE_BLOCK_FACTOR))
        skewed_matches = null_safe_join(
            results, skewed_keys, LEAGUE_SEASON_KEYS, "inner"
        ).distinct()
        # Use negative ids for salted blocks to avoid collisions with regular blocks.
        salted_blocks = _pack_blocks(
            assign_blocks(
                skewed_matches,
                -1 - F.shiftrightunsigned(F.xxhash64("league_id", salt), 1),
            )
        )
        blocks = pack_by_league(
            null_safe_join(results, skewed_keys, LEAGUE_SEASON_KEYS, "anti")
        ).union(salted_blocks)
    blocks = materialize(blocks)
    release(partition_counts)
    return blocks


def _build_membership_messages(blocks: DataFrame) -> DataFrame:
    """Build one message per block (``sender``) and roster with the stats of their shared teams."""
    memberships = blocks.select(
        "season", F.col("block").alias("sender"), F.inline("members")
    )
    return memberships.withColumnRenamed("roster", "block")


def _build_rosters(blocks: DataFrame) -> DataFrame:
    """Build and materialize the rosters, aggregating each team's goals across all blocks."""

    def pack_roster(members: pa.Table) -> pa.Table:
        members = members.sort_by("sender")

        def decode_column(name: str, dtype: str) -> np.ndarray:
            return np.frombuffer(b"".join(members[name].to_pylist()), dtype)

        team_ids, team_indices = np.unique(
            decode_column("teams", "<i8"), return_inverse=True
        )
        lengths = (
            pc.binary_length(members["teams"]).to_numpy().astype("<i8")
            // team_ids.itemsize
        )
        packed = {
            "teams": team_ids.tobytes(),
            "scored": np.bincount(
                team_indices, decode_column("scored", "<f8")
            ).tobytes(),
            "conceded": np.bincount(
                team_indices, decode_column("conceded", "<f8")
            ).tobytes(),
            "slots": team_indices.astype("<i4").tobytes(),
            "receivers": members["sender"].to_numpy(),
            "cuts": np.cumsum(lengths) - lengths,
        }
        group_columns = {name: members[name][:1] for name in (*_BLOCK_KEYS, "par")}
        return pa.table(
            group_columns | {name: [value] for name, value in packed.items()}
        )

    season_averages = materialize(
        blocks.groupBy("season").agg((F.sum("goals") / F.sum("sides")).alias("par"))
    )
    members = null_safe_join(
        _build_membership_messages(blocks).drop("games"), season_averages, ["season"]
    )
    rosters = materialize(
        members.groupBy(*_BLOCK_KEYS).applyInArrow(pack_roster, _ROSTER_SCHEMA)
    )
    release(season_averages)
    return rosters


def _make_rating_fn(goals_column: str) -> Callable[[pa.Table, np.ndarray], np.ndarray]:
    """Return a function that rates a roster's teams from ``goals_column`` and opponent strength sums."""

    def compute_ratings(roster: pa.Table, partial_sums: np.ndarray) -> np.ndarray:
        opponent_strength = np.bincount(
            np.frombuffer(roster["slots"][0].as_py(), "<i4"), partial_sums
        )
        total_goals = np.frombuffer(roster[goals_column][0].as_py())
        return (total_goals + _PRIOR) / (
            roster["par"][0].as_py() * opponent_strength + _PRIOR
        )

    return compute_ratings


def _fit_ratings(
    blocks: DataFrame, rosters: DataFrame, iterations: int, tasks: int
) -> DataFrame:
    attack_fn = _make_rating_fn("scored")
    defence_fn = _make_rating_fn("conceded")

    def decode_messages(messages: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(messages.sort_by("sender")["values"].to_pylist()))

    def encode_messages(sender: pa.Table, values: np.ndarray) -> pa.Table:
        receivers, offsets = (sender[name][0].values for name in ("receivers", "cuts"))
        return pa.table(
            {
                "season": pa.repeat(sender["season"][0], len(receivers)),
                "block": receivers,
                "sender": pa.repeat(sender["block"][0], len(receivers)),
                "values": [
                    chunk.tobytes()
                    for chunk in np.split(values, offsets.to_numpy()[1:])
                ],
            }
        )

    def sum_opponent_strengths(block: pa.Table, messages: pa.Table) -> pa.Table:
        home, away = (
            np.frombuffer(block[name][0].as_py(), "<i4") for name in ("home", "away")
        )
        strengths = decode_messages(messages)
        home_sums = np.bincount(home, strengths[away], len(strengths))
        return encode_messages(
            block, home_sums + np.bincount(away, strengths[home], len(strengths))
        )

    def build_ratings_table(roster: pa.Table, messages: pa.Table) -> pa.Table:
        team_ids = np.frombuffer(roster["teams"][0].as_py(), "<i8")
        columns = {
            "season": pa.repeat(roster["season"][0], len(team_ids)),
            "team_id": team_ids,
        }
        for name, rating_fn in (("attack", attack_fn), ("defence", defence_fn)):
            sums = messages.filter(pc.equal(messages["rates"], name))
            columns[name] = rating_fn(roster, decode_messages(sums))
        return pa.table(columns)

    def apply_cogrouped(
        messages: DataFrame, targets: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        grouped_messages = messages.repartition(tasks, *_BLOCK_KEYS).groupBy(
            *_BLOCK_KEYS
        )
        return (
            targets.groupBy(*_BLOCK_KEYS)
            .cogroup(grouped_messages)
            .applyInArrow(func, schema)
        )

    def run_step(rating_fn: Callable, sums: DataFrame) -> DataFrame:
        def send_ratings(roster: pa.Table, messages: pa.Table) -> pa.Table:
            team_indices = np.frombuffer(roster["slots"][0].as_py(), "<i4")
            return encode_messages(
                roster, rating_fn(roster, decode_messages(messages))[team_indices]
            )

        return apply_cogrouped(
            apply_cogrouped(sums, rosters, send_ratings, _MESSAGE_SCHEMA),
            match_blocks,
            sum_opponent_strengths,
            _MESSAGE_SCHEMA,
        )

    # Cache both tables co-partitioned with the messages so that neither is shuffled again.
    match_blocks = blocks.select(*_BLOCK_KEYS, "home", "away", "receivers", "cuts")
    match_blocks, rosters = (
        df.repartition(tasks, *_BLOCK_KEYS).cache() for df in (match_blocks, rosters)
    )
    try:
        for df in (match_blocks, rosters):
            df.count()
        # All defence ratings start at 1, so each team's initial sum is its match count.
        initial_sums = _build_membership_messages(blocks).select(
            *_BLOCK_KEYS, "sender", F.col("games").alias("values")
        )
        checkpoint = defence_sums = initial_sums
        for remaining in reversed(range(iterations - 1)):
            defence_sums = run_step(defence_fn, run_step(attack_fn, defence_sums))
            # Counting down ensures that the final sums, which are used twice, are materialized.
            if remaining % (STEPS_PER_PLAN // 2) == 0:
                defence_sums = materialize(defence_sums)
                release(checkpoint)
                checkpoint = defence_sums
        attack_sums = run_step(attack_fn, defence_sums).withColumn(
            "rates", F.lit("defence")
        )
        all_sums = defence_sums.withColumn("rates", F.lit("attack")).union(attack_sums)
        ratings = materialize(
            apply_cogrouped(all_sums, rosters, build_ratings_table, _RATING_SCHEMA)
        )
        release(checkpoint)
        return ratings
    finally:
        for df in (match_blocks, rosters):
            df.unpersist()


def attack_defence_ratings(
    matches: DataFrame, iterations: int = ITERATIONS, piece_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Fit ratings per season across all leagues, relative to its mean goals per team per match.

    A regular block holds about ``piece_rows`` matches.
    """
    if iterations < 1:
        raise ValueError("Fitting strengths needs at least one iteration")
    with sized_tasks(matches) as tasks:
        blocks = _build_blocks(matches, piece_rows, tasks)
        rosters = _build_rosters(blocks)
    cores = matches.sparkSession.sparkContext.defaultParallelism
    ratings = _fit_ratings(
        blocks, rosters, iterations, max(min(tasks, cores), tasks // _PACKING_FACTOR)
    )
    release(blocks, rosters)
    return ratings
