"""Check that every job with a DuckDB reference query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from goalsheet.crosscheck import load_sql_statements
from goalsheet.registry import get_all_jobs
from tests.support import to_arrow_table, assert_same_table, run_duckdb_query

JOBS = get_all_jobs()
SQL_STATEMENTS = load_sql_statements()
SORT_KEYS = {
    "home_goal_stats": ("league_name", "season"),
    "matches_per_league_season": ("nr_matches", "league_name", "season"),
    "season_leaderboard": ("season", "total_goal"),
    "leaders_by_max": ("season",),
    "all_season_leaders": ("season",),
    "top_teams_with_ties": ("rank",),
    "top_teams": ("total_goal", "team_id"),
}


@pytest.fixture(scope="module", params=SQL_STATEMENTS)
def name(request):
    return request.param


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(spark, name, folders):
    """Run the job on all datasets concurrently, since small runs spend most of their time idle."""
    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(
                lambda path: to_arrow_table(JOBS[name](spark, path)), input_dir
            )
            for dataset, input_dir in folders.items()
        }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_query(name, folders, runs, tables):
    expected = run_duckdb_query(folders[tables], SQL_STATEMENTS[name])
    assert_same_table(runs[tables].result(), expected, SORT_KEYS.get(name, ()))
