"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from goalsheet.plans.ingest.details import with_league_and_team_names
from goalsheet.plans.leagues import jobs as leagues
from goalsheet.plans.players import jobs as players
from goalsheet.plans.quality import jobs as quality
from goalsheet.plans.scoring import jobs as scoring
from goalsheet.plans.teams import jobs as teams
from goalsheet.session import temporary_settings
from goalsheet.sources.tables import read_leagues, read_matches, read_teams
from tests.support import get_executed_plan, rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_home_and_away_share_one_scan_with_column_pruning_and_season_pushdown(
    spark, sample_dir
):
    plan = get_executed_plan(scoring.season_leaders(spark, sample_dir))
    (scan,) = re.findall(r"FileScan.*match_results.*", plan)
    assert "EqualTo(season,2015/2016)" in scan
    assert "league_id" not in scan
    assert "date:" not in scan


def test_partitioning_by_season_enables_pruning_and_preserves_schema(
    spark, sample_dir, tmp_path
):
    matches = read_matches(spark, sample_dir)
    matches.write.partitionBy("season").parquet(str(tmp_path / "match_results.parquet"))

    assert read_matches(spark, str(tmp_path)).dtypes == matches.dtypes
    totals = scoring.side_totals(spark, str(tmp_path))
    assert re.search(r"PartitionFilters: \[[^]]*= 2015/2016", get_executed_plan(totals))
    assert rows(totals) == rows(scoring.side_totals(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        scoring.leaders_by_rank,
        scoring.leaders_by_max,
        scoring.team_season_totals,
        scoring.all_time_team_ranking,
        scoring.season_leaders_by_sides,
        scoring.top_scorer_pairs,
        leagues.league_standings,
        leagues.league_scoring_leaders,
        leagues.league_turnover,
        leagues.biggest_wins,
        quality.fixture_completeness,
    ],
)
def test_joining_aggregates_does_not_rescan_matches(spark, sample_dir, job):
    assert (
        len(
            re.findall(
                r"FileScan.*match_results", get_executed_plan(job(spark, sample_dir))
            )
        )
        == 1
    )


def test_rank_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(leagues.biggest_wins(spark, sample_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        teams.team_form,
        teams.team_streaks,
        leagues.scoring_race,
        quality.fixture_completeness,
    ],
)
def test_unskewed_groups_need_one_shuffle(spark, sample_dir, job):
    assert get_executed_plan(job(spark, sample_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        scoring.top_scorer_pairs,
        scoring.latest_season_leaders,
        leagues.league_standings,
        players.bmi_outliers,
        quality.similar_team_names,
        quality.unknown_references,
    ],
)
def test_jobs_need_no_broadcast_cross_join_or_python_udf(spark, sample_dir, job):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Broadcast|Cartesian|Python", get_executed_plan(job(spark, sample_dir))
        )


def test_name_lookups_use_skew_join_when_broadcast_is_disabled(spark, larger_dir):
    is_hot = F.col("id") % 3 == 0
    matches = read_matches(spark, larger_dir).repartition(16)
    for join_key in ("league_id", "home_team_api_id"):
        matches = matches.withColumn(
            join_key, F.when(is_hot, 1).otherwise(F.col(join_key))
        )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        enriched_df = with_league_and_team_names(
            matches, read_leagues(spark, larger_dir), read_teams(spark, larger_dir)
        )
        assert get_executed_plan(enriched_df).count("skew=true") == 2
