"""Define and run the steps of the analysis pipeline.

Each step writes its own table atomically and is skipped if that table already exists, so rerunning
an interrupted pipeline resumes it.
"""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.plans.leagues import coverage, goals
from goalsheet.plans.players import bmi
from goalsheet.plans.quality.keys import team_key_audit
from goalsheet.plans.scoring import leaders, top_scorers
from goalsheet.plans.scoring.totals import season_totals, side_totals
from goalsheet.sources.scratch import materialize, release
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import (
    validate_tables,
    read_leagues,
    read_matches,
    read_players,
    read_teams,
)

log = logging.getLogger(__name__)

_MAX_CONCURRENT_STEPS = 6

Steps = Mapping[str, Callable[[], DataFrame]]


def _run_steps(
    store: TableStore, steps: Steps, renew: bool = False
) -> dict[str, DataFrame]:
    """Run independent steps and write their tables. Most are small, so they run concurrently."""

    def run_step(name: str) -> DataFrame:
        if renew:
            return store.write(name, steps[name](), overwrite=True)
        return store.ensure(name, steps[name])

    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(store.spark)(run_step), name)
            for name in steps
        }
    return {name: future.result() for name, future in futures.items()}


def _register_run(store: TableStore, data_dir: str, season: str) -> None:
    """Record the run parameters, and raise if the store holds a run with different parameters."""
    run_params = {"data_dir": str(data_dir).rstrip("/"), "season": season}
    columns = [F.lit(value).alias(name) for name, value in run_params.items()]
    params_df = store.ensure(
        "run_parameters", lambda: store.spark.range(1).select(*columns)
    )
    if (stored_params := params_df.first().asDict()) != run_params:
        raise ValueError(
            f"{store.root} holds a run for {stored_params}, not for {run_params}"
        )


def _audit_team_keys(teams_df: DataFrame) -> DataFrame:
    row_count = F.col("total_values")
    is_one_to_one = (F.col("nr_team_id") == row_count) & (
        F.col("nr_team_api_id") == row_count
    )
    return team_key_audit(teams_df).withColumn("keys_one_to_one", is_one_to_one)


def _build_match_and_league_steps(
    matches_df: DataFrame, leagues_df: DataFrame
) -> Steps:
    return {
        "matches_per_league_season": lambda: coverage.matches_per_league_season(
            matches_df, leagues_df
        ),
        "home_goal_stats": lambda: goals.home_goal_stats(matches_df, leagues_df),
        "top_home_goal_season": lambda: goals.top_home_goal_season(
            matches_df, leagues_df
        ),
        "league_season_count": lambda: coverage.league_season_count(matches_df),
        "match_date_span": lambda: coverage.match_date_span(matches_df),
    }


def _build_player_steps(player_bmi_df: DataFrame) -> Steps:
    return {
        "optimal_bmi_players": lambda: bmi.filter_optimal_players(player_bmi_df),
        "optimal_bmi_count": lambda: bmi.count_optimal_players(player_bmi_df),
        "non_optimal_bmi_count": lambda: bmi.count_non_optimal_players(player_bmi_df),
    }


def _build_team_steps(
    matches_df: DataFrame, totals_df: DataFrame, teams_df: DataFrame, season: str
) -> Steps:
    all_time_df = totals_df.groupBy("team_id").agg(
        F.sum("total_goal").alias("total_goal")
    )
    top_n = top_scorers.TOP_PLACES
    return {
        top_scorers.TOP_SCORER_TABLE: lambda: top_scorers.rank_teams_with_names(
            all_time_df, teams_df, top_n
        ),
        top_scorers.TOP_TEAMS_TABLE: lambda: top_scorers.top_teams(
            all_time_df, teams_df, top_n
        ),
        "season_leaders_by_sides": lambda: leaders.leaders_from_side_totals(
            side_totals(matches_df, season), teams_df
        ),
    }


def _build_leader_steps(
    totals_df: DataFrame, teams_df: DataFrame, season: str
) -> Steps:
    return {
        "season_leaderboard": lambda: leaders.season_leaderboard(totals_df, teams_df),
        "season_top_team": lambda: leaders.season_top_team(totals_df, teams_df, season),
        "season_leaders": lambda: leaders.season_leaders(totals_df, teams_df, season),
        "latest_season_leaders": lambda: leaders.latest_season_leaders(
            totals_df, teams_df
        ),
        "latest_season_leader_names": lambda: leaders.latest_season_leader_names(
            totals_df, teams_df
        ),
        "all_season_leaders": lambda: leaders.all_season_leaders(totals_df, teams_df),
        "all_season_leader_names": lambda: leaders.all_season_leader_names(
            totals_df, teams_df
        ),
        "leaders_by_max": lambda: leaders.leaders_by_max(totals_df, teams_df),
        "leaders_by_rank": lambda: leaders.leaders_by_rank(totals_df, teams_df),
    }


def _build_pairing_steps(top_scorers_df: DataFrame) -> Steps:
    return {
        "top_scorer_pairs": lambda: top_scorers.pairings(top_scorers_df),
        "top_scorer_pair_count": lambda: top_scorers.count_pairings(top_scorers_df),
    }


def _run_match_reports(
    store: TableStore, data_dir: str, season: str, extra_steps: Steps, renew: bool
) -> dict[str, DataFrame]:
    spark = store.spark
    matches_df = read_matches(spark, data_dir)
    teams_df = read_teams(spark, data_dir)
    base_steps = {
        "season_totals": lambda: season_totals(matches_df),
        **extra_steps,
        "team_key_audit": lambda: _audit_team_keys(teams_df),
        **_build_match_and_league_steps(matches_df, read_leagues(spark, data_dir)),
    }
    outputs = _run_steps(store, base_steps, renew)
    audit_row = outputs["team_key_audit"].first()
    if not audit_row.keys_one_to_one:
        log.warning(
            "Team keys are not one to one, so first registrations name teams: %s",
            audit_row,
        )
    team_steps = _build_team_steps(
        matches_df, outputs["season_totals"], teams_df, season
    )
    # Materialize so the season leader reports share one ranking and one scan of the teams table.
    top_totals_df = materialize(leaders.filter_top_places(outputs["season_totals"]))
    top_teams_df = materialize(
        teams_df.join(top_totals_df, F.col("team_api_id") == F.col("team_id"), "semi")
    )
    outputs |= _run_steps(
        store,
        {**team_steps, **_build_leader_steps(top_totals_df, top_teams_df, season)},
        renew,
    )
    release(top_totals_df, top_teams_df)
    return outputs


def run_analysis(store: TableStore, data_dir: str, season: str) -> dict[str, DataFrame]:
    """Validate the inputs, write any missing tables and reports, and return all outputs."""
    spark = store.spark
    validate_tables(spark, data_dir, "match_results", "leagues", "team", "player")
    _register_run(store, data_dir, season)
    bmi_steps = {bmi.BMI_TABLE: lambda: bmi.with_bmi(read_players(spark, data_dir))}
    outputs = _run_match_reports(store, data_dir, season, bmi_steps, renew=False)
    pairing_steps = _build_pairing_steps(outputs[top_scorers.TOP_SCORER_TABLE])
    return outputs | _run_steps(
        store, {**pairing_steps, **_build_player_steps(outputs[bmi.BMI_TABLE])}
    )


def refresh_match_reports(
    store: TableStore, data_dir: str, season: str
) -> dict[str, DataFrame]:
    """Write a new version of every match, league and team report, and return all outputs."""
    outputs = _run_match_reports(store, data_dir, season, {}, renew=True)
    pairing_steps = _build_pairing_steps(outputs[top_scorers.TOP_SCORER_TABLE])
    return outputs | _run_steps(store, pairing_steps, renew=True)


def summarize_key_metrics(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row of key metrics from the outputs of ``run_analysis``."""

    def get_metric(report: str, column: str, alias: str | None = None):
        return outputs[report].select(column).limit(1).scalar().alias(alias or column)

    return outputs["match_date_span"].select(
        "time_interval",
        get_metric("league_season_count", "nr_distinct_seasons"),
        get_metric("top_home_goal_season", "total_home_team_goal", "top_home_goals"),
        get_metric("optimal_bmi_count", "nr_players_optimal_BMI"),
        get_metric("non_optimal_bmi_count", "nr_players_non_optimal_BMI"),
        get_metric("team_key_audit", "nr_team_api_id"),
        get_metric("latest_season_leaders", "season", "latest_season"),
        get_metric("latest_season_leaders", "total_goal", "latest_top_goals"),
        get_metric("top_scorer_pair_count", "nr_pair"),
    )
