"""Check that report results are unchanged when a low threshold triggers hot key handling."""

import pytest

from goalsheet.crosscheck import load_sql_statements
from goalsheet.operators.sequences import split_sequences
from goalsheet.plans.ingest.history import match_version_history
from goalsheet.plans.leagues.standings import league_standings, scoring_race
from goalsheet.plans.quality.completeness import fixture_completeness
from goalsheet.plans.teams.history import team_form, team_streaks
from goalsheet.session import temporary_settings
from goalsheet.sources.tables import read_table
from tests.datasets import make_match
from tests.support import (
    to_arrow_table,
    assert_same_table,
    get_executed_plan,
    run_duckdb_query,
    rows,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("piece_rows", [3, 20])
@pytest.mark.parametrize(
    ("report", "inputs"),
    [
        (team_form, ["match_results"]),
        (team_streaks, ["match_results"]),
        (scoring_race, ["match_results"]),
        (fixture_completeness, ["match_results"]),
        (league_standings, ["match_results", "team"]),
        (match_version_history, ["match_results", "match_feed"]),
    ],
)
def test_splitting_hot_keys_preserves_results(
    spark, awkward_dir, report, inputs, piece_rows
):
    tables = [read_table(spark, awkward_dir, name) for name in inputs]
    result = report(*tables, piece_rows=piece_rows)
    assert_same_table(
        to_arrow_table(result),
        run_duckdb_query(awkward_dir, load_sql_statements()[report.__name__]),
    )


def test_large_cup_is_isolated_without_single_task_sort(spark, data_dir):
    cup = [make_match(n, n, n + 1) for n in range(10)]
    league = [make_match(10, 1, 2, league=2), make_match(11, 2, 1, league=2)]
    matches = read_table(spark, data_dir(match_results=cup + league), "match_results")

    with temporary_settings(spark, NO_BROADCAST_CONF):
        completeness = fixture_completeness(matches, piece_rows=5)
        assert get_executed_plan(completeness).count("Exchange hashpartitioning") == 1
    assert rows(completeness.drop("season")) == [
        (1, 11, 10, 100, 10, 0),
        (2, 2, 2, 0, 0, 0),
    ]


def test_long_sequence_is_isolated_without_single_task_sort(spark):
    df = spark.range(12).selectExpr("IF(id < 10, NULL, id) AS key", "id")

    with temporary_settings(spark, NO_BROADCAST_CONF):
        unsplit = split_sequences(df, ["key"], ["id"], piece_rows=5).whole
        assert get_executed_plan(unsplit).count("Exchange hashpartitioning") == 1
    assert rows(unsplit) == [(10, 10), (11, 11)]
