"""Monte Carlo simulation of a season's remaining matches.

Every ordered pair of a league's teams that has no result yet plays once. A side's goals are Poisson
distributed, with a mean that averages its goals scored per match and its opponent's goals conceded
per match. Expected points are computed analytically. Teams' point totals are not independent, so
the probability of finishing first is simulated.

Work is split into *tiles*, each covering the matches between two blocks of a league's teams. A
typical league fits in one tile, so a single task determines its winners. For larger leagues, Spark
aggregates the results across tiles.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.plans.matches import (
    POINTS_PER_DRAW,
    POINTS_PER_WIN,
    TEAM_ID_COLUMNS,
    distinct_played_matches,
    side_points,
    sides,
)
from goalsheet.session import add_library_to_worker_path
from goalsheet.sources.scratch import materialize, release

OPEN_SEASON = "2016/2017"
# This many runs keeps the standard error of a simulated probability below 0.008.
SIMULATION_RUNS = 4096
TEAMS_PER_BLOCK = 64

# Above this mean, use a normal approximation for a match's goal difference.
_MAX_EXACT_POISSON_MEAN = 500
_TEAM_KEYS = ["league_id", "team_id"]
_TILE_KEYS = ["league_id", "low_block", "high_block"]
_SUM_COLUMNS = ("points", "nr_remaining", "expected_points")
_PROJECTION_SCHEMA = "league_id long, team_id long, points long, nr_remaining long, expected_points double"


def poisson_outcome_probabilities(
    home_mean: np.ndarray, away_mean: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the home win and draw probabilities, assuming independent Poisson goal counts."""
    means = np.stack([home_mean, away_mean])
    use_normal_approx = means.max(axis=0) > _MAX_EXACT_POISSON_MEAN
    max_mean = means[:, ~use_normal_approx].max(initial=0)
    pmf, (p_win, p_draw, away_cdf) = np.exp(-means), np.zeros((3, len(home_mean)))
    for goals in range(math.ceil(max_mean + 8 * math.sqrt(max_mean)) + 12):
        p_win += pmf[0] * away_cdf
        p_draw += pmf[0] * pmf[1]
        away_cdf += pmf[1]
        pmf *= means / (goals + 1)
    for i in np.flatnonzero(use_normal_approx):
        mean_margin = home_mean[i] - away_mean[i]
        scale = math.sqrt(2 * means[:, i].sum())
        p_win[i] = math.erfc((0.5 - mean_margin) / scale) / 2
        p_draw[i] = math.erfc((-0.5 - mean_margin) / scale) / 2 - p_win[i]
    return p_win, p_draw


def _points_earned(wins: np.ndarray, draws: np.ndarray) -> np.ndarray:
    return np.int8(POINTS_PER_WIN) * wins + np.int8(POINTS_PER_DRAW) * draws


def _simulate_tile(
    teams: pa.Table, played_pairs: pa.Table, runs: int
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return a tile's contribution to each team's summary stats and per-run points and goals.

    Existing points and goals are counted only in the diagonal tile (a block paired with itself).
    """
    teams = teams.sort_by("team_id")
    team_ids = teams["team_id"].to_numpy()
    block_ids = teams["block"].to_numpy()
    league_id, low_block, high_block = (teams[name][0].as_py() for name in _TILE_KEYS)
    is_unplayed = (
        team_ids[:, None] != team_ids
        if low_block == high_block
        else block_ids[:, None] != block_ids
    )
    is_unplayed[
        tuple(
            np.searchsorted(team_ids, played_pairs[name].to_numpy())
            for name in TEAM_ID_COLUMNS
        )
    ] = False
    means = (teams["attack"].to_numpy()[:, None] + teams["defence"].to_numpy()) / 2
    p_win, p_draw = np.zeros((2, *means.shape))
    p_win[is_unplayed], p_draw[is_unplayed] = poisson_outcome_probabilities(
        means[is_unplayed], means.T[is_unplayed]
    )
    remaining_matches = is_unplayed.astype(np.int64) + is_unplayed.T
    p_loss = is_unplayed - p_win - p_draw
    points, goals = (
        teams[name].to_numpy() * (low_block == high_block)
        for name in ("points", "goals")
    )
    expected_points = (
        points
        + _points_earned(p_win, p_draw).sum(axis=1)
        + _points_earned(p_loss, p_draw).sum(axis=0)
    )

    rng = np.random.default_rng([league_id % 2**64, low_block, high_block])
    final_points = np.repeat(points[:, None], runs, axis=1)
    for home_index, away_indices in enumerate(map(np.flatnonzero, is_unplayed)):
        samples = rng.random((len(away_indices), runs))
        is_home_win = samples < p_win[home_index, away_indices, None]
        is_away_win = samples >= 1 - p_loss[home_index, away_indices, None]
        is_draw = is_home_win == is_away_win
        final_points[home_index] += _points_earned(is_home_win, is_draw).sum(axis=0)
        final_points[away_indices] += _points_earned(is_away_win, is_draw)
    # Goals are independent across teams and a sum of Poissons is Poisson, so sample totals directly.
    simulated_goals = rng.poisson(
        (remaining_matches * means).sum(axis=1)[:, None], (len(team_ids), runs)
    )
    stats = dict(
        zip(_SUM_COLUMNS, (points, remaining_matches.sum(axis=1), expected_points))
    )
    return (
        {name: teams[name] for name in _TEAM_KEYS} | stats,
        final_points,
        goals[:, None] + simulated_goals,
    )


def _first_place_probability(run_totals: np.ndarray) -> np.ndarray:
    is_first = run_totals == run_totals.max(axis=0)
    return (is_first / is_first.sum(axis=0)).mean(axis=1)


def _apply_per_tile(
    teams: DataFrame, pairs: DataFrame, func: Callable, extra_schema: str
) -> DataFrame:
    """Cogroup teams and already-played pairs by tile and apply ``func`` to each group."""

    def hash_to_block(team_column: str) -> Column:
        return F.pmod(F.xxhash64(team_column), "blocks")

    def group_by_tile(df: DataFrame, *block_columns: Column | str) -> GroupedData:
        tiled = df.withColumns(
            {
                "low_block": F.least(*block_columns),
                "high_block": F.greatest(*block_columns),
            }
        )
        return tiled.drop("blocks").groupBy(*_TILE_KEYS)

    other_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    teams = teams.withColumn("block", hash_to_block("team_id")).withColumn(
        "other", other_block
    )
    tiles = group_by_tile(teams, "block", "other").cogroup(
        group_by_tile(pairs, *map(hash_to_block, TEAM_ID_COLUMNS))
    )
    return tiles.applyInArrow(func, f"{_PROJECTION_SCHEMA}, {extra_schema}")


def _simulate_whole_leagues(teams: DataFrame, pairs: DataFrame, runs: int) -> DataFrame:
    def simulate_league(league_teams: pa.Table, played_pairs: pa.Table) -> pa.Table:
        stats, points, goals = _simulate_tile(league_teams, played_pairs, runs)
        probabilities = {
            "p_champion": _first_place_probability(points),
            "p_top_scorer": _first_place_probability(goals),
        }
        return pa.table(stats | probabilities)

    return _apply_per_tile(
        teams, pairs, simulate_league, "p_champion double, p_top_scorer double"
    )


def _simulate_tiled_leagues(teams: DataFrame, pairs: DataFrame, runs: int) -> DataFrame:
    """Simulate multi-tile leagues, returning the same schema as ``_simulate_whole_leagues``.

    Each run yields two rankings: ``race`` indices below ``runs`` are for points, the rest for goals.
    """

    def compute_partial_totals(
        tile_teams: pa.Table, played_pairs: pa.Table
    ) -> pa.Table:
        stats, *partial_totals = _simulate_tile(tile_teams, played_pairs, runs)
        return pa.table(stats | {"gains": pa.array(list(np.hstack(partial_totals)))})

    tiles = materialize(
        _apply_per_tile(teams, pairs, compute_partial_totals, "gains array<long>")
    )
    race_index = F.col("race")
    run_totals = tiles.select(*_TEAM_KEYS, F.posexplode("gains").alias("race", "gain"))
    run_totals = run_totals.groupBy(*_TEAM_KEYS, race_index).agg(
        F.sum("gain").alias("total")
    )
    max_totals = run_totals.groupBy("league_id", race_index).agg(
        F.max("total").alias("total")
    )
    winners = null_safe_join(run_totals, max_totals, max_totals.columns, "semi")
    winner_weights = winners.groupBy("league_id", race_index).agg(
        (1 / F.count("*") / runs).alias("share")
    )
    contributions = tiles.drop("gains").unionByName(
        null_safe_join(winners, winner_weights, ["league_id", "race"]),
        allowMissingColumns=True,
    )
    conditions = {"p_champion": race_index < runs, "p_top_scorer": race_index >= runs}
    odds = contributions.groupBy(*_TEAM_KEYS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        *(
            F.sum(F.when(condition, F.col("share")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    odds = materialize(odds)
    release(tiles)
    return odds


def season_title_odds(
    matches: DataFrame,
    season: str = OPEN_SEASON,
    runs: int = SIMULATION_RUNS,
    block_teams: int = TEAMS_PER_BLOCK,
) -> DataFrame:
    """Return ``points``, ``nr_remaining`` matches and projections per league and team in ``season``.

    ``expected_points`` is the expected final point total. ``p_champion`` and ``p_top_scorer`` are the
    probabilities of finishing with the most points and the most goals. Ties are split equally, so
    each sums to 1 per league. The output is deterministic for the same input.

    Only played matches with a league are used, after deduplication. A league in which more than
    three quarters of the ordered pairs have no result is treated as a cup and excluded.
    """
    if min(runs, block_teams) < 1:
        raise ValueError("runs and block_teams must be 1 or more")
    add_library_to_worker_path(matches.sparkSession)
    played = materialize(
        distinct_played_matches(matches.where(F.col("season") == season), "league_id")
    )
    teams = sides(played, "league_id").groupBy(*_TEAM_KEYS)
    teams = teams.agg(
        F.sum(side_points()).alias("points"),
        F.sum("goal").alias("goals"),
        F.avg("goal").alias("attack"),
        F.avg("conceded").alias("defence"),
    )
    teams, pairs = materialize(teams), materialize(
        played.select("league_id", *TEAM_ID_COLUMNS).distinct()
    )
    release(played)

    team_count = F.count("team_id")
    leagues = teams.unionByName(pairs, allowMissingColumns=True).groupBy("league_id")
    leagues = leagues.agg(
        F.ceil(team_count / block_teams).alias("blocks"),
        (team_count * (team_count - 1) > 4 * F.count(TEAM_ID_COLUMNS[0])).alias(
            "is_cup"
        ),
    )
    leagues = materialize(leagues.where(~F.col("is_cup")).drop("is_cup"))

    def compute_odds(simulate_fn: Callable, selected_leagues: DataFrame) -> DataFrame:
        inputs = (
            null_safe_join(df, selected_leagues, ["league_id"], "inner")
            for df in (teams, pairs)
        )
        return simulate_fn(*inputs, runs)

    single_tile_odds = compute_odds(
        _simulate_whole_leagues, leagues.where(F.col("blocks") == 1)
    )
    large_leagues = leagues.where(F.col("blocks") > 1)
    return (
        single_tile_odds
        if large_leagues.isEmpty()
        else single_tile_odds.union(
            compute_odds(_simulate_tiled_leagues, large_leagues)
        )
    )
