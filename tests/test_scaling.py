"""Test that task counts scale with the number of matches and extra data movement stays small."""

from itertools import permutations, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from goalsheet.operators import sizing
from goalsheet.plans.analysis import jobs as analysis
from goalsheet.plans.ingest import jobs as ingest
from goalsheet.plans.ingest.details import (
    find_large_seasons,
    write_partitioned_by_season,
)
from goalsheet.plans.ingest.history import match_version_history
from goalsheet.plans.leagues import jobs as leagues
from goalsheet.plans.names import with_team_name
from goalsheet.plans.quality import jobs as quality
from goalsheet.plans.ratings import jobs as ratings
from goalsheet.plans.ratings import plausibility, strength
from goalsheet.plans.scoring import leaders
from goalsheet.session import SHUFFLE_PARTITIONS_KEY, temporary_settings
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import read_feed, read_matches, read_teams
from tests.datasets import delete, make_match
from tests.support import get_executed_plan, rows

MANY_TASKS_THRESHOLD = 10


@pytest.fixture
def widest_stage(spark, sample_dir, monkeypatch, request):
    """Yield a function that runs a job sized for 12 tasks and returns the max tasks per stage."""
    monkeypatch.setattr(
        sizing, "TASK_ROWS", read_matches(spark, sample_dir).count() // 12
    )
    sc = spark.sparkContext
    job_group = request.node.name
    low_parallelism_conf = {
        SHUFFLE_PARTITIONS_KEY: "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }

    def run(job):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        with temporary_settings(spark, low_parallelism_conf):
            job(spark, sample_dir).collect()
            assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "2"
        tracker = sc.statusTracker()
        job_infos = [
            tracker.getJobInfo(job_id)
            for job_id in tracker.getJobIdsForGroup(job_group)
        ]
        stages = [
            tracker.getStageInfo(stage_id)
            for info in job_infos
            for stage_id in info.stageIds
        ]
        return max(stage.numTasks for stage in stages if stage)

    yield run
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_scoring_race_parallelism_scales_with_input(widest_stage):
    assert widest_stage(leagues.scoring_race) >= MANY_TASKS_THRESHOLD


def test_strength_fit_sends_one_value_per_single_league_team_per_iteration(
    spark, data_dir
):
    fixtures = enumerate(product(range(0, 200, 10), permutations(range(10), 2)))
    games = [
        make_match(n, offset + home, offset + away, 1, 0)
        for n, (offset, (home, away)) in fixtures
    ]
    matches = read_matches(spark, data_dir(match_results=games))
    matches = matches.withColumn("league_id", F.floor(F.col("home_team_api_id") / 10))
    blocks = strength._build_blocks(matches, block_rows=100, tasks=1)

    assert blocks.count() > 5
    assert (
        sum(
            len(row.games)
            for row in strength._build_membership_messages(blocks).collect()
        )
        == 200 * 8
    )


@pytest.mark.parametrize("min_surprise", [1.5, 4.0])
def test_prefiltering_pairings_preserves_all_suspicious_results(
    spark, sample_dir, monkeypatch, min_surprise
):
    matches = read_matches(spark, sample_dir)
    prefilter = plausibility._doubtful_pairings
    candidate_counts = []
    all_pairings = matches.select("home_team_api_id", "away_team_api_id").distinct()

    def bypass_prefilter(model, threshold):
        candidate_counts.append(prefilter(model, threshold).count())
        return all_pairings

    filtered_rows = rows(
        plausibility.find_suspicious_results(matches, min_surprise),
        "id",
        "rank",
        "reason",
    )
    monkeypatch.setattr(plausibility, "_doubtful_pairings", bypass_prefilter)
    unfiltered_df = plausibility.find_suspicious_results(matches, min_surprise)
    assert filtered_rows == rows(unfiltered_df, "id", "rank", "reason") != []
    assert candidate_counts[0] < all_pairings.count() / 2


def test_expected_goals_model_parallelism_scales_with_input(widest_stage):
    assert widest_stage(ratings.expected_goals_model) >= MANY_TASKS_THRESHOLD


def test_outcome_model_parallelism_scales_with_input(widest_stage):
    assert widest_stage(ratings.match_outcome_model) >= MANY_TASKS_THRESHOLD


def test_curation_parallelism_scales_with_input(widest_stage):
    assert widest_stage(quality.curate_matches) >= MANY_TASKS_THRESHOLD


def test_fixture_completeness_parallelism_scales_with_input(widest_stage):
    assert widest_stage(quality.fixture_completeness) >= MANY_TASKS_THRESHOLD


def test_version_history_scans_matches_once(spark, awkward_dir):
    matches = read_matches(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = matches.mapInArrow(count_rows, matches.schema)
    match_version_history(instrumented_df, read_feed(spark, awkward_dir)).collect()
    assert rows_read.value == matches.count()


def test_validation_parallelism_scales_with_input(widest_stage):
    assert widest_stage(quality.validate_matches) >= MANY_TASKS_THRESHOLD


def test_duplicate_fixture_detection_parallelism_scales_with_input(widest_stage):
    assert widest_stage(quality.reentered_matches) >= MANY_TASKS_THRESHOLD


def test_only_small_seasons_are_shuffled_before_write(spark, output_dir):
    season = F.when(F.col("id") % 10 > 1, "large").when(F.col("id") % 10 == 1, "small")
    matches = spark.range(0, 300, numPartitions=3).withColumn("season", season)
    store = TableStore(spark, output_dir)
    large_seasons = find_large_seasons(matches, piece_rows=100)

    assert rows(
        write_partitioned_by_season(matches, store, "details", False, large_seasons)
    ) == rows(matches)
    partition_dirs = [
        file.parent.name for file in Path(output_dir).rglob("part-*.parquet")
    ]
    assert (
        partition_dirs.count("season_folder=large"),
        partition_dirs.count("season_folder=small"),
    ) == (3, 1)


def test_fixture_forecast_parallelism_scales_with_input(widest_stage):
    assert widest_stage(ratings.fixture_forecasts) >= MANY_TASKS_THRESHOLD


def test_team_name_lookup_is_not_broadcast(spark, sample_dir):
    enriched_df = with_team_name(
        spark.range(3).toDF("team_id"), read_teams(spark, sample_dir)
    )
    assert "Broadcast" not in get_executed_plan(enriched_df)


def test_feed_merge_parallelism_scales_with_input(widest_stage):
    assert widest_stage(ingest.merge_match_feed) >= MANY_TASKS_THRESHOLD


def test_season_leader_reports_look_up_only_top_ranked_teams(
    spark, data_dir, monkeypatch
):
    # Synthetic data: each team's goal count equals its ID.
    games = [make_match(team, team, 0, home_goal=team) for team in range(1, 21)]
    teams = [(team, team, f"Team {team}", None) for team in range(21)]
    input_dir = data_dir(
        match_results=games * 2, match_feed=[delete(1, 20)], team=teams
    )
    lookup_sizes = []

    def spy_with_team_name(totals, teams, name):
        lookup_sizes.append(teams.count())
        return with_team_name(totals, teams, name)

    monkeypatch.setattr(leaders, "with_team_name", spy_with_team_name)
    assert rows(analysis.report_after_updates(spark, input_dir)) == [
        ("2015/2016", 19, "Team 19", 19, 19, "gained", True),
        ("2015/2016", 20, "Team 20", 20, None, "lost", True),
    ]
    # The leaders-by-sides report computes its own totals, so its lookup uses the full team table.
    assert sorted(lookup_sizes) == [3] * 9 + [21]
