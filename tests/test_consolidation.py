"""Tests for consolidating CSV files and the feed into one directory and preventing stale reads."""

from pathlib import Path

import pytest

from goalsheet.plans.ingest import jobs
from goalsheet.plans.scoring.jobs import latest_season_leaders
from goalsheet.sources.schemas import TABLE_SCHEMAS
from goalsheet.sources.store import LayoutConflictError, TableStore
from goalsheet.sources.tables import read_matches
from tests.datasets import (
    make_edge_case_tables,
    delete,
    make_lines,
    make_match,
    upsert,
    write_table,
)
from tests.support import rows

SEASON = "2015/2016"
STORED_TABLES = ("match_results", "leagues", "team")


def test_reports_reflect_loads_and_merges_and_rerun_writes_nothing(
    spark, data_dir, output_dir
):
    def csv_row(match_id, home, goals):
        return f"{match_id},1,{SEASON},,{home},1,{goals},0"

    # The lines without commas are intentionally malformed.
    input_dir = data_dir(
        match_results=[
            make_match(1, 1, 2, 9),
            make_match(2, 2, 1),
            make_match(2, 2, 1),
            make_match(6, None, 1, None),
        ],
        match_csv=make_lines(
            csv_row(1, 1, 8),
            csv_row(3, 3, 1),
            csv_row(3, 3, 5),
            csv_row(4, 3, 7),
            "4;1",
        ),
        match_feed=[delete(1, 1), upsert(2, make_match(4, 3, 1, -1))],
        leagues=[(1, 7, "Old Name")],
        leagues_csv=make_lines("1,7,New Name"),
        team=[(1, 1, "Founders", None), (2, 2, "Renumbered", None)],
        team_csv=make_lines("2,3,Newcomers,", "no team"),
    )
    for _ in range(2):
        report = jobs.consolidate_deliveries(spark, input_dir, output_dir=output_dir)
        assert rows(report) == [(1, SEASON, "New Name", 4, 1, 1, 1, 5)]
    store = TableStore(spark, output_dir)
    assert [len(list(store.versions(name))) for name in STORED_TABLES] == [1, 1, 1]
    rejected = spark.read.parquet(f"{output_dir}/match_results_rejected.parquet")
    assert rows(rejected) == [(5, "delivery.csv", "4;1")]
    assert rows(latest_season_leaders(spark, output_dir)) == [
        (SEASON, 3, "Newcomers", 4)
    ]
    assert rows(latest_season_leaders(spark, input_dir)) == [(SEASON, 1, "Founders", 9)]

    updates_dir = data_dir(
        match_feed=[
            upsert(0, make_match(1, 3, 2, 50)),
            upsert(3, make_match(3, 1, 3, 6)),
        ]
    )
    jobs.merge_match_feed(spark, updates_dir, output_dir=output_dir)
    assert rows(latest_season_leaders(spark, output_dir)) == [
        (SEASON, 1, "Founders", 6)
    ]


def test_consolidation_is_independent_of_delivery_order(spark, data_dir, tmp_path):
    def consolidate(name, *deliveries):
        for delivery in deliveries:
            jobs.consolidate_deliveries(
                spark, data_dir(**delivery), output_dir=tmp_path / name
            )
        return [
            rows(TableStore(spark, tmp_path / name).read(table))
            for table in STORED_TABLES
        ]

    tables = make_edge_case_tables(seed=6)
    tables["match_feed"] += [
        delete(1000 + match_id, match_id) for match_id in range(0, 120, 9)
    ]
    csvs = {name: lines for name, lines in tables.items() if name.endswith("_csv")}
    feed_and_later_lines = tables | {
        name: lines[len(lines) // 2 :] for name, lines in csvs.items()
    }
    earlier_lines = {name: lines[: len(lines) // 2] for name, lines in csvs.items()}

    expected = consolidate("at_once", tables)
    assert consolidate("in_pieces", feed_and_later_lines, earlier_lines) == expected


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (jobs.load_match_csv, jobs.merge_match_feed),
        (jobs.merge_match_feed, jobs.load_match_csv),
        (jobs.load_team_csv, jobs.upsert_team_csv),
        (jobs.load_leagues_csv, jobs.consolidate_deliveries),
    ],
)
def test_mixing_load_and_update_raises_layout_conflict(
    spark, empty_dir, output_dir, first, second
):
    first(spark, empty_dir, output_dir=output_dir)
    with pytest.raises(LayoutConflictError, match="would hide each other"):
        second(spark, empty_dir, output_dir=output_dir)


def test_read_raises_if_plain_and_versioned_tables_coexist(
    spark, empty_dir, output_dir
):
    jobs.merge_match_feed(spark, empty_dir, output_dir=output_dir)
    write_table(
        Path(output_dir, "match_results.parquet"), TABLE_SCHEMAS["match_results"], []
    )
    with pytest.raises(LayoutConflictError, match="match_results"):
        read_matches(spark, output_dir)
