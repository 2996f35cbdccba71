"""Tests for the stored output and idempotency of the load and update jobs."""

from pathlib import Path

from pyspark.sql import functions as F

from goalsheet.plans.ingest import history, jobs, updates
from goalsheet.plans.leagues.jobs import league_season_count
from goalsheet.plans.quality.jobs import curate_matches, validate_matches
from goalsheet.plans.scoring.jobs import latest_season_leaders
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import read_matches
from tests.datasets import make_edge_case_tables, delete, make_lines, make_match, upsert
from tests.support import rows


def test_reload_appends_only_new_lines(spark, data_dir, output_dir):
    # The second line is intentionally malformed.
    initial_lines = ["1,7,2015/2016,,1,2,0,0", "2;7", "1,7,2015/2016,,1,2,0,0"]
    for lines in (
        initial_lines,
        initial_lines,
        [*initial_lines, "3,8,2015/2016,,1,2,0,0"],
    ):
        input_dir = data_dir(match_csv=make_lines(*lines))
        loaded = jobs.load_match_csv(spark, input_dir, output_dir=output_dir)

    assert rows(loaded, "line_id", "id") == [(1, 1), (2, None), (3, 1), (4, 3)]
    assert rows(spark.read.parquet(f"{output_dir}/match_results_rejected.parquet")) == [
        (2, "delivery.csv", "2;7")
    ]
    assert rows(league_season_count(spark, output_dir)) == [(2,)]


def test_csv_report_counts_rejected_lines_per_input(spark, data_dir, output_dir):
    # The lines without commas are intentionally malformed.
    input_dir = data_dir(
        match_csv=make_lines("1,7,2015/2016,,1,2,3,0", "x", "y"),
        team_csv=make_lines("5,1,Old,", "5,1,New,", "6,1,Other,", "z"),
    )
    leaders = jobs.csv_to_season_leaders(spark, input_dir, output_dir=output_dir)
    assert rows(leaders) == [("2015/2016", 1, "New", 3)]
    counts = TableStore(spark, output_dir).read("csv_line_counts")
    assert rows(counts) == [("match_csv", 1, 2), ("team_csv", 3, 1)]


def test_team_upsert_is_idempotent(spark, data_dir, output_dir):
    input_dir = data_dir(
        team=[
            (1, 1, "", None),
            (2, None, "Same", None),
            (3, 3, "Idle", None),
            (5, *[None] * 3),
        ],
        team_csv=make_lines(
            "1,1,,", "2,9,Changed,", "2,,Same,", "4,,,", "5,,,", "made-up bad line"
        ),
    )
    first_run = rows(jobs.upsert_team_csv(spark, input_dir, output_dir=output_dir))
    second_run = rows(jobs.upsert_team_csv(spark, input_dir, output_dir=output_dir))

    assert [row[4] for row in first_run] == [
        "updated",
        *["unchanged"] * 2,
        "inserted",
        "unchanged",
    ]
    assert second_run == [(*row[:4], "unchanged") for row in first_run]
    assert spark.read.parquet(f"{output_dir}/team_rejected.parquet").count() == 1


def test_incremental_and_replayed_merges_match_single_batch_merge(
    spark, data_dir, output_dir
):
    tables = make_edge_case_tables(seed=2)
    matches = tables["match_results"]
    feed = tables["match_feed"]
    for batch in (feed[100:], feed[:50], feed[50:100], feed[:50]):
        input_dir = data_dir(match_results=matches, match_feed=batch)
        merged = jobs.merge_match_feed(spark, input_dir, output_dir=output_dir)
        changed = jobs.refresh_season_totals(spark, input_dir, output_dir=output_dir)

    expected = jobs.merge_match_feed(spark, data_dir(**tables))
    assert rows(merged) == rows(expected)
    assert changed.isEmpty()
    stored = TableStore(spark, output_dir).read("current_season_totals")
    incremental_totals, recomputed_totals = (
        rows(totals.where(F.col("total_goal") != 0), "season", "team_id", "total_goal")
        for totals in (stored, updates.compute_initial_totals(expected))
    )
    assert incremental_totals == recomputed_totals


def test_stale_upsert_does_not_restore_deleted_match(spark, data_dir, output_dir):
    def merge(message):
        input_dir = data_dir(match_results=[make_match(1, 1, 2)], match_feed=[message])
        return rows(
            jobs.merge_match_feed(spark, input_dir, output_dir=output_dir),
            "last_message_id",
        )

    assert merge(delete(5, 1)) == []
    assert merge(upsert(4, make_match(1, 1, 2))) == []
    assert merge(upsert(6, make_match(1, 1, 2))) == [(6,)]


def test_reports_read_merged_matches_and_upserted_teams(spark, data_dir, output_dir):
    input_dir = data_dir(
        match_results=[make_match(1, 1, 2, 9), make_match(2, 2, 1, 1)],
        match_feed=[delete(1, 1), upsert(2, make_match(3, 3, 1, 4))],
        team=[(1, 1, "Old Leaders", None)],
        team_csv=make_lines("2,3,Newcomers,"),
    )
    jobs.merge_match_feed(spark, input_dir, output_dir=output_dir)
    jobs.upsert_team_csv(spark, input_dir, output_dir=output_dir)

    assert rows(latest_season_leaders(spark, input_dir)) == [
        ("2015/2016", 1, "Old Leaders", 9)
    ]
    assert rows(latest_season_leaders(spark, output_dir)) == [
        ("2015/2016", 3, "Newcomers", 4)
    ]
    stored = TableStore(spark, output_dir).read("match_results")
    assert rows(stored) == [
        (*make_match(2, 2, 1, 1), None),
        (*make_match(3, 3, 1, 4), 2),
    ]


def test_version_history_skips_noop_changes_and_supports_as_of_reports(
    spark, data_dir, output_dir
):
    original = make_match(1, 1, 2, 1, None)
    corrected = make_match(1, 1, 2, 7, None)
    feed = [
        upsert(1, original),
        upsert(2, corrected),
        delete(3, 1),
        delete(4, 1),
        delete(5, 9),
    ]
    feed.append(upsert(6, corrected, sent_at=None))
    for batch in (feed[3:], feed[:3], feed):
        input_dir = data_dir(match_results=[original, original], match_feed=batch)
        versions = jobs.match_version_history(
            spark, input_dir, output_dir=output_dir, as_of=2
        )

    sent_at = feed[0][1]
    assert rows(versions) == [
        (1, 1, *original[1:], None, 2, None, sent_at),
        (1, 2, *corrected[1:], 2, 3, sent_at, sent_at),
        (1, 3, *corrected[1:], 6, None, None, None),
    ]
    assert [history.matches_as_of(versions, n).count() for n in (0, 3, 5, 6)] == [
        1,
        0,
        0,
        1,
    ]
    assert rows(
        latest_season_leaders(spark, f"{output_dir}/as_of_2"), "total_goal"
    ) == [(7,)]


def test_match_details_partition_by_season_and_preserve_raw_labels(
    spark, awkward_dir, output_dir
):
    jobs.match_details(spark, awkward_dir, output_dir=output_dir)
    partitions = Path(output_dir).glob("match_details/*/season_folder=*")
    assert {"2015%2F2016", "2016%2F2017", "2011"} <= {
        path.name.split("=")[1] for path in partitions
    }
    stored = TableStore(spark, output_dir).read("match_details")
    assert rows(stored, "id", "season") == rows(
        read_matches(spark, awkward_dir), "id", "season"
    )


def test_curation_is_idempotent_and_preserves_discarded_row_values(
    spark, awkward_dir, output_dir
):
    first_run = curate_matches(spark, awkward_dir, output_dir=output_dir)
    second_run = curate_matches(spark, f"{output_dir}/curated")

    curated = rows(first_run.where("disposition = 'kept'"), "id", "season", "date")
    unchanged = second_run.where("disposition = 'kept' AND NOT repaired")
    assert rows(unchanged, "id", "season", "date") == curated
    discarded = TableStore(spark, output_dir).read("discarded_matches")
    excluded = (
        read_matches(spark, awkward_dir).distinct().join(second_run, "id", "anti")
    )
    assert rows(
        discarded.where("size(reasons) > 0").drop("reasons", "kept_id")
    ) == rows(excluded)


def test_every_match_is_either_clean_or_quarantined_once(
    spark, awkward_dir, output_dir
):
    violations = validate_matches(spark, awkward_dir, output_dir=output_dir)
    store = TableStore(spark, output_dir)
    quarantined = store.read("quarantined_matches").drop("broken_rules")

    all_matches = read_matches(spark, awkward_dir).distinct()
    assert rows(store.read("clean_matches").union(quarantined)) == rows(all_matches)
    assert rows(quarantined, "id") == sorted(set(rows(violations, "id")))
