from pathlib import Path

import pytest

from goalsheet.crosscheck import load_sql_statements
from goalsheet.plans.analysis.jobs import (
    full_analysis_run,
    publish_named_tables,
    report_after_updates,
)
from goalsheet.sources.store import TableExistsError, TableStore
from goalsheet.sources.tables import SchemaError
from tests.datasets import delete, make_lines, make_match, upsert
from tests.support import to_arrow_table, assert_same_table, run_duckdb_query, rows


def test_interrupted_run_resumes_without_duplicating_reports(
    spark, awkward_dir, output_dir, monkeypatch
):
    write_version = TableStore.write_version

    def fail_on_top_scorer(store, name, *args):
        if name == "top_scorer":
            raise InterruptedError
        return write_version(store, name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "write_version", fail_on_top_scorer)
        full_analysis_run(spark, awkward_dir, output_dir=output_dir)
    store = TableStore(spark, output_dir)
    assert store.read("team_key_audit").first().keys_one_to_one is False
    assert not store.exists("top_scorer_pair_count")

    result = full_analysis_run(spark, awkward_dir, output_dir=output_dir)

    queries = load_sql_statements()
    assert_same_table(
        to_arrow_table(result),
        run_duckdb_query(awkward_dir, queries["full_analysis_run"]),
    )
    reports = [path.name for path in Path(output_dir).iterdir() if path.name in queries]
    assert len(reports) == 23
    for name in reports:
        assert len(list(Path(output_dir, name).iterdir())) == 1
        stored = store.read(name).drop("keys_one_to_one")
        assert_same_table(
            to_arrow_table(stored), run_duckdb_query(awkward_dir, queries[name])
        )
    with pytest.raises(ValueError, match="holds a run for"):
        full_analysis_run(spark, awkward_dir, output_dir=output_dir, season="2014/2015")


def test_schema_error_writes_no_output(spark, tmp_path, output_dir):
    with pytest.raises(SchemaError):
        full_analysis_run(spark, str(tmp_path), output_dir=output_dir)
    assert not Path(output_dir).exists()


@pytest.fixture
def changing(data_dir):
    """Create synthetic tables where the feed changes the season leader from team 1 to team 3."""
    return data_dir(
        match_results=[
            make_match(1, 1, 2, 9),
            make_match(2, 2, 1, 1, season="2014/2015"),
        ],
        match_feed=[delete(1, 1), upsert(2, make_match(3, 3, 1, 4))],
        team_csv=make_lines("2,3,Newcomers,"),
        player=[(1, None, None, 180.0, 165)] * 2,
    )


def test_reports_reflect_updates_and_are_idempotent(spark, changing, output_dir):
    store = TableStore(spark, output_dir)
    for _ in range(2):
        assert rows(report_after_updates(spark, changing, output_dir=output_dir)) == [
            ("2014/2015", 2, None, 1, 1, "kept", False),
            ("2015/2016", 1, None, 9, 0, "lost", True),
            ("2015/2016", 3, "Newcomers", None, 4, "gained", True),
        ]
        assert rows(store.read("latest_season_leaders")) == [
            ("2015/2016", 3, "Newcomers", 4)
        ]
        assert rows(store.read("updated/match_results"), "id") == [(2,), (3,)]
        assert rows(store.read("updated/team")) == [(2, 3, "Newcomers", None)]


def test_published_tables_serve_latest_rows_and_republishing_requires_overwrite(
    spark, changing
):
    published = publish_named_tables(spark, changing, namespace="football")

    assert rows(published.drop("team_long_name")) == [
        *[("first", 1, 9, 1, 1, 2), ("first", 2, 1, 2, 1, 2)],
        *[
            ("replaced", 1, 0, 3, 3, 2),
            ("replaced", 2, 1, 2, 3, 2),
            ("replaced", 3, 4, 1, 3, 2),
        ],
    ]
    assert rows(spark.sql("SELECT total_goal FROM football.TopScorer")) == [
        (0,),
        (1,),
        (4,),
    ]
    assert spark.table("football.PlayerBMI").count() == 2
    with pytest.raises(TableExistsError, match="football.PlayerBMI"):
        publish_named_tables(spark, changing, namespace="football")
    republished = publish_named_tables(
        spark, changing, namespace="football", overwrite=True
    )
    assert rows(republished) == rows(published)
