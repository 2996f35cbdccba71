"""Tests for per-match state in the feed streams and for overdue result alerts."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from goalsheet.crosscheck import load_sql_statements
from goalsheet.sources.store import TableStore
from goalsheet.streaming import jobs, match_state
from goalsheet.streaming.batch_table import BatchTable
from goalsheet.streaming.match_state import FeedTable
from goalsheet.streaming.source import stream_table
from tests.datasets import delete, make_match, upsert
from tests.support import to_arrow_table, assert_same_table, run_duckdb_query, rows


def at(hours):
    return datetime(2017, 3, 10, 2, 30, 0, 7) + timedelta(hours=hours)


def make_fixture_message(message_id, match_id, kickoff_hour, sent_hour):
    return upsert(
        message_id,
        make_match(match_id, 1, 2, None, None, when=at(kickoff_hour)),
        at(sent_hour),
    )


def result(message_id, match_id, sent_hour):
    return upsert(message_id, make_match(match_id, 1, 2), at(sent_hour))


def make_skewed_feed():
    """Generate out-of-order messages with duplicates. A third of them share one match ID."""
    rng, feed = random.Random(5), []
    for message_id in range(300):
        match_id = rng.choice([0, rng.randrange(70), rng.randrange(70)])
        sent_at = rng.choice(
            [None, *(at(24 * (message_id // 30 + lag)) for lag in range(-4, 4))]
        )
        goals = rng.choice(
            [(None, None), (None, None), (None, 1), (1, 0), (1, 0), (2, 2)]
        )
        row = make_match(
            match_id, 1, rng.randrange(3), *goals, when=at(24 * rng.randrange(14))
        )
        candidates = upsert(message_id, row, sent_at), delete(
            message_id, match_id, sent_at
        )
        feed += rng.choices(candidates, [9, 1])
    return sorted(
        feed + rng.choices(feed, k=40), key=lambda msg: msg[0] + rng.randrange(200)
    )


class KnownMessageRecorder(FeedTable):
    """Records the previously seen messages passed to each micro-batch."""

    def __init__(self, store):
        super().__init__(store, "nothing", "match_id long")
        self.known = []

    def messages(self, feed):
        return feed.select("match_id", "message_id", "sent_at", "season")

    def update(self, known_messages, new_messages, batch_id):
        self.known.append(rows(known_messages.distinct()))


def test_batch_reads_state_only_for_its_matches_across_restarts(
    spark, deliver, output_dir, monkeypatch, capsys
):
    def run_stream(*messages):
        store = TableStore(spark, output_dir)
        recorder = KnownMessageRecorder(store)
        input_dir = deliver(match_feed=list(messages))
        query = recorder.start(
            stream_table(store, input_dir, "match_feed"), availableNow=True
        )
        query.awaitTermination()
        query.explain()
        return recorder.known, query.lastProgress.stateOperators[0].numRowsUpdated

    monkeypatch.delattr(BatchTable, "contributions")
    seasons = [None, "", ' "２０１５"\\\n,']
    edge_cases = [
        upsert(-(2**63) + n, make_match(7, 1, 2, season=season), at(n))
        for n, season in enumerate(seasons)
    ]
    assert run_stream(*edge_cases, *(result(n, 100 + n, 0) for n in range(2000))) == (
        [[]],
        2001,
    )

    expected = [(7, -(2**63) + n, at(n), season) for n, season in enumerate(seasons)]
    assert run_stream(result(5000, 7, 1), edge_cases[0], result(5001, 8, 1)) == (
        [expected],
        2,
    )
    plan = capsys.readouterr().out
    assert "partial_approx_top_k" in plan
    assert "Pandas" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "job", [jobs.stream_corrected_totals, jobs.stream_score_corrections]
)
def test_no_messages_are_lost_when_match_state_overflows(
    spark, deliver, monkeypatch, job
):
    monkeypatch.setattr(match_state, "STATE_CAPACITY", 3)
    feed = make_skewed_feed()
    for offset in range(3):
        input_dir = deliver(match_feed=feed[offset::3])
    assert_same_table(
        to_arrow_table(job(spark, input_dir)),
        run_duckdb_query(input_dir, load_sql_statements()[job.__name__]),
    )


def test_overdue_alerts_handle_state_overflow_and_failure_after_each_write(
    spark, deliver, output_dir, monkeypatch
):
    monkeypatch.setattr(match_state, "STATE_CAPACITY", 4)
    feed = make_skewed_feed()
    write_version = TableStore.write_version
    for start in range(0, len(feed), 120):
        input_dir = deliver(match_feed=feed[start : start + 120])
    failure_points = [("awaited_results/after_1", 0), ("overdue_results_batches", 1)]

    def write_then_fail_once(store, name, version, *args, **kwargs):
        stored = write_version(store, name, version, *args, **kwargs)
        if (name, version) in failure_points:
            failure_points.remove((name, version))
            raise InterruptedError("stopped for the test")
        return stored

    monkeypatch.setattr(TableStore, "write_version", write_then_fail_once)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            jobs.stream_overdue_results(spark, input_dir, output_dir=output_dir)

    alerts = to_arrow_table(
        jobs.stream_overdue_results(spark, input_dir, output_dir=output_dir)
    )
    assert_same_table(
        alerts,
        run_duckdb_query(input_dir, load_sql_statements()["stream_overdue_results"]),
    )
    assert set(alerts["status"].to_pylist()) == {"late", "missing"}


def test_alerts_use_event_time_and_are_retracted_by_late_messages(
    spark, deliver, output_dir
):
    def get_alerts_after(*messages):
        input_dir = deliver(match_feed=list(messages))
        return rows(
            jobs.stream_overdue_results(
                spark, input_dir, output_dir=output_dir, hours=10
            )
        )

    # The latest event time is exactly the first match's deadline.
    assert (
        get_alerts_after(
            make_fixture_message(10, 1, 0, -5),
            make_fixture_message(20, 2, 1, 10),
            result(5, 2, 3),
        )
        == []
    )
    assert get_alerts_after(delete(30, 9, at(12)), delete(31, 1, None)) == [
        (1, 10, 1, at(10), None, "missing"),
        (2, 20, 1, at(11), None, "missing"),
    ]
    on_time_result = result(15, 1, 10)
    late_result = result(40, 2, 13)
    assert get_alerts_after(on_time_result, late_result) == [
        (2, 20, 1, at(11), at(13), "late")
    ]
    # The second match had been postponed before it was played.
    assert get_alerts_after(make_fixture_message(35, 2, 12, 9)) == []
