import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from goalsheet.crosscheck import load_sql_statements
from goalsheet.plans.estimates import jobs, sketches
from goalsheet.plans.players.jobs import approx_bmi_quantiles
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import read_matches
from tests.datasets import make_match, write_tables
from tests.support import run_duckdb_query, rows

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["crowded_dir", "awkward_dir", "empty_dir"]
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Create a high-cardinality dataset with far more teams per season than a sketch has slots."""
    rng = random.Random(2)
    team_ids = {
        "a": range(80_000),
        "b": range(40_000, 120_000),
        "c": range(200_000, 260_000),
    }
    matches = [
        make_match(n, *rng.sample(team_ids[season], 2), season=season)
        for n, season in enumerate("abc" * 40_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), match_results=matches)


def load_labelled_rows(input_dir):
    query = (
        "SELECT season, id, home_team_api_id, away_team_api_id"
        " FROM match_results WHERE season IS NOT NULL"
    )
    return [
        tuple(row.values()) for row in run_duckdb_query(input_dir, query).to_pylist()
    ]


@parametrize_datasets
def test_season_counts_are_within_five_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows_by_season = defaultdict(list)
    for season, *values in load_labelled_rows(input_dir):
        rows_by_season[season].append(values)
        rows_by_season[None].append(values)

    result = jobs.approx_season_counts(spark, input_dir).collect()

    assert len(result) == len(rows_by_season)
    for season, row_count, *estimates in result:
        ids, home_ids, away_ids = zip(*rows_by_season[season])
        pairings = {pair for pair in zip(home_ids, away_ids) if None not in pair}
        exact_counts = [
            len(set(ids)),
            len({*home_ids, *away_ids} - {None}),
            len(pairings),
        ]
        assert row_count == len(ids)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_estimates_are_unaffected_by_duplicates_and_partitioning(spark, crowded_dir):
    matches = read_matches(spark, crowded_dir).coalesce(1)
    duplicated = matches.union(matches).repartition(5)
    for estimate in (
        lambda df: sketches.estimate_season_counts(sketches.season_sketches(df)).drop(
            "nr_rows"
        ),
        sketches.season_team_overlap,
    ):
        assert rows(estimate(matches)) == rows(estimate(duplicated))


def test_stored_sketches_are_small(spark, crowded_dir, output_dir):
    jobs.approx_season_counts(spark, crowded_dir, output_dir=output_dir)
    stored = TableStore(spark, output_dir).read("season_sketches").collect()
    assert len(stored) == 3
    assert all(len(sketch) < 20_000 for row in stored for sketch in row[2:])


@parametrize_datasets
def test_overlap_error_is_within_five_percent_of_union_size(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    teams = defaultdict(set)
    for season, _, *team_ids in load_labelled_rows(input_dir):
        for team in set(team_ids) - {None}:
            teams[season].add(team)

    result = rows(jobs.approx_season_team_overlap(spark, input_dir))

    assert [row[:2] for row in result] == list(combinations(sorted(teams), 2))
    for a, b, overlap in result:
        assert abs(overlap - len(teams[a] & teams[b])) <= max(
            2, 0.05 * len(teams[a] | teams[b])
        )


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir", "empty_dir"])
def test_bmi_percentiles_are_within_rank_error_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    players = run_duckdb_query(
        input_dir, load_sql_statements()["player_bmi"]
    ).to_pylist()
    values = sorted(
        {p["id"]: p["BMI"] for p in players if p["BMI"] is not None}.values()
    )

    result = rows(approx_bmi_quantiles(spark, input_dir))

    assert [row[0] for row in result] == ([1, 5, 25, 50, 75, 95, 99] if values else [])
    for percentile, bmi, count in result:
        assert count == len(values)
        assert bmi in values
        assert bisect_left(values, bmi) <= (percentile / 100 + 0.001) * count
        assert bisect_right(values, bmi) >= (percentile / 100 - 0.001) * count
