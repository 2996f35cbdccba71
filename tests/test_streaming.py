"""Streams that are stopped and resumed, fed late rows, or cut into other batches."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from goalsheet.crosscheck import load_sql_statements
from goalsheet.sources.schemas import TABLE_SCHEMAS
from goalsheet.sources.store import TableStore
from goalsheet.streaming import batch_table, jobs
from goalsheet.streaming.batch_table import BatchTable
from goalsheet.streaming.match_tables import WeeklyLeagueGoals
from goalsheet.streaming.source import SourceChangedError, stream_table
from tests.datasets import (
    make_edge_case_tables,
    delete,
    make_match,
    upsert,
    write_table,
)
from tests.support import to_arrow_table, assert_same_table, run_duckdb_query, rows


@pytest.mark.parametrize(
    ("job", "table", "is_written"),
    [
        (jobs.stream_match_ingest, "ingested_matches", True),
        (jobs.stream_corrected_totals, "corrected_totals_messages", True),
        (jobs.stream_score_corrections, "score_corrections_messages", False),
    ],
)
def test_a_stream_resumes_across_a_compaction(
    spark, deliver, output_dir, monkeypatch, job, table, is_written
):
    tables = make_edge_case_tables(seed=4)
    for part in range(4):
        folder = deliver(**{name: content[part::4] for name, content in tables.items()})
    monkeypatch.setattr(batch_table, "COMPACT_EVERY", 2)
    write_version = TableStore.write_version

    def stop_in_first_compaction(store, name, *arguments):
        stops = name == f"{table}_tier_1"
        stored = (
            write_version(store, name, *arguments) if is_written or not stops else None
        )
        if stops:
            raise InterruptedError("stopped for the test")
        return stored

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(TableStore, "write_version", stop_in_first_compaction)
        job(spark, folder, output_dir=output_dir, batches=4)

    result = job(spark, folder, output_dir=output_dir, batches=4)
    assert_same_table(
        to_arrow_table(result),
        run_duckdb_query(folder, load_sql_statements()[job.__name__]),
    )
    assert TableStore(spark, output_dir).exists(f"{table}_tier_2")


def test_resuming_on_a_single_file_that_has_changed_is_refused(
    spark, data_dir, output_dir
):
    def ingest(*results):
        folder = data_dir(match_results=results)
        return jobs.stream_match_ingest(spark, folder, output_dir=output_dir)

    assert (
        ingest(make_match(1, 1, 2)).count() == ingest(make_match(1, 1, 2)).count() == 1
    )
    for changed in (
        [make_match(1, 1, 2), make_match(2, 1, 2)],
        [make_match(1, 1, 2, 5)],
    ):
        with pytest.raises(SourceChangedError, match="match_results"):
            ingest(*changed)


def test_copies_are_thinned_out_in_the_jvm_before_the_shuffle(
    spark, deliver, output_dir, capsys
):
    store = TableStore(spark, output_dir)
    folder = deliver(match_results=[make_match(1, 1, 2)] * 9)
    stream = stream_table(store, folder, "match_results")
    running = WeeklyLeagueGoals(store).start(stream, availableNow=True)
    running.awaitTermination()
    running.explain()
    above, _, below = capsys.readouterr().out.partition("Exchange")
    assert "partial_min" in below
    assert "Arrow" not in above + below


@pytest.mark.parametrize(
    "job", [jobs.stream_latest_season_leaders, jobs.stream_league_rounds]
)
def test_a_run_before_any_delivery_is_empty_and_leaves_the_session_as_it_was(
    spark, tmp_path, job
):
    write_table(tmp_path / "team.parquet", TABLE_SCHEMAS["team"], [])
    (tmp_path / "match_results.parquet").mkdir()
    settings = spark.conf.getAll

    assert job(spark, str(tmp_path)).collect() == []
    assert spark.conf.getAll == settings
    assert spark.streams.active == []


def test_leaders_move_on_with_a_new_season(spark, deliver, output_dir):
    def leaders_after(*results):
        folder = deliver(match_results=list(results))
        return rows(
            jobs.stream_latest_season_leaders(spark, folder, output_dir=output_dir)
        )

    assert leaders_after(make_match(1, 1, 2, 5)) == [("2015/2016", 1, None, 5)]
    assert leaders_after(make_match(2, 2, 1, season="2016/2017")) == [
        ("2016/2017", 2, None, 1)
    ]
    assert leaders_after(make_match(3, 1, 2, 9)) == [("2016/2017", 2, None, 1)]


def test_a_late_match_unites_two_rounds(spark, deliver, output_dir):
    def rounds_after(*hours):
        start = datetime(2016, 3, 11)
        results = [make_match(h, 1, 2, when=start + timedelta(hours=h)) for h in hours]
        folder = deliver(match_results=results)
        found = jobs.stream_league_rounds(spark, folder, output_dir=output_dir)
        return [row[3] for row in rows(found)]

    assert rounds_after(0, 144, 217) == [1, 1, 1]
    assert rounds_after(72, 0) == [3, 1]


def test_time_limits_of_less_than_a_day_are_kept(spark, data_dir):
    times = [datetime(2016, 3, 11, 22) + timedelta(hours=hours) for hours in (0, 6, 13)]
    results = [make_match(n, 1, 2, n, when=when) for n, when in enumerate(times)]
    feed = [
        upsert(n, make_match(1, 1, 2, n), sent_at) for n, sent_at in enumerate(times)
    ]
    folder = data_dir(match_results=results, match_feed=feed)

    playing_rounds = jobs.stream_league_rounds(spark, folder, quiet_hours=6)
    assert rows(playing_rounds, "first_kickoff", "nr_matches") == [
        (times[0], 2),
        (times[2], 1),
    ]
    assert rows(jobs.stream_score_corrections(spark, folder, hours=6)) == [
        (1, 0, 1, 1, 0)
    ]


def test_a_withdrawn_result_leaves_no_trace(spark, deliver, output_dir):
    def totals_after(message):
        folder = deliver(match_feed=[message])
        return rows(jobs.stream_corrected_totals(spark, folder, output_dir=output_dir))

    both_teams = [("2015/2016", 1, 1, 1), ("2015/2016", 2, 1, 0)]
    assert totals_after(upsert(2, make_match(1, 1, 2))) == both_teams
    assert totals_after(delete(3, 1)) == []
    assert totals_after(upsert(1, make_match(1, 1, 2))) == []


def test_a_score_repeated_very_often_is_not_compared_with_itself(spark, data_dir):
    repeats = [upsert(number, make_match(1, 1, 2)) for number in range(100_000)]
    folder = data_dir(match_feed=[*repeats, upsert(100_000, make_match(1, 1, 2, 3))])
    assert jobs.stream_score_corrections(spark, folder).count() == 100_000


def test_a_running_stream_can_be_read_after_every_delivery(spark, deliver, output_dir):
    store = TableStore(spark, output_dir)
    folder = deliver()
    weeks = WeeklyLeagueGoals(store)
    running = weeks.start(
        stream_table(store, folder, "match_results"), processingTime="1 second"
    )
    try:
        for number in (2, 3):
            deliver(match_results=[make_match(2, 1, 2), make_match(number, 1, 2)])
            running.processAllAvailable()
            assert rows(weeks.read(), "nr_matches") == [(number - 1,)]
    finally:
        running.stop()


def test_a_finished_run_leaves_a_plain_table(spark, awkward_dir, output_dir):
    jobs.stream_league_rounds(spark, awkward_dir, output_dir=output_dir)
    stored = TableStore(spark, output_dir).read("league_rounds")
    assert_same_table(
        to_arrow_table(stored),
        run_duckdb_query(awkward_dir, load_sql_statements()["stream_league_rounds"]),
    )


def test_a_compaction_replaces_the_batches_before_it(spark, output_dir):
    def merge(parts):
        return parts.agg(F.sum("id").alias("id"))

    table = BatchTable(
        TableStore(spark, output_dir), "total", "id long", merge, compact_every=2
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.add(batch_id, spark.range(10**batch_id, 10**batch_id + 1))

    assert rows(table.read()) == [(11111,)]
    assert rows(table.contributions()) == [(1111,), (10000,)]
    assert rows(table.contributions(before=3)) == [(11,), (100,)]
    assert rows(table.contributions(before=0)) == []
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        table.add(0, spark.range(1))


def test_appended_rows_are_folded_in_tiers(spark, output_dir):
    table = BatchTable(TableStore(spark, output_dir), "ids", "id long", compact_every=3)
    for batch_id in range(14):
        table.add(batch_id, spark.range(1000 * batch_id, 1000 * batch_id + 1000, 1, 1))

    assert rows(table.read()) == [(n,) for n in range(14_000)]
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 4
