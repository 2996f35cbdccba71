"""Alerts for announced matches whose results are overdue.

Deadlines use the feed's event time: the maximum ``sent_at`` seen so far. As it advances, a match
can become overdue without a new message of its own. Each batch therefore persists the event time
and the pending announcements (neither settled nor due) for the next batch. The number of pending
announcements does not grow with the age of the stream.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.changes import latest_per_key
from goalsheet.operators.joins import null_safe_join
from goalsheet.plans.matches import SCORE_COLUMNS, all_not_null
from goalsheet.sources.scratch import materialize, release
from goalsheet.sources.store import TableStore
from goalsheet.streaming.match_state import FeedTable

RESULT_DUE_HOURS = 48


def _get_latest_announcements(messages: DataFrame) -> DataFrame:
    """Return each match's latest announcement and the time a later message first settled it."""
    announcements = messages.where(all_not_null("due_at")).select(
        "match_id", F.col("message_id").alias("announcement_id"), "league_id", "due_at"
    )
    latest_df = latest_per_key(announcements, ["match_id"], "announcement_id")
    settles_announcement = F.col("settles") & (
        F.col("message_id") > F.col("announcement_id")
    )
    return (
        null_safe_join(
            messages.drop("league_id", "due_at"), latest_df, ["match_id"], "inner"
        )
        .groupBy(*latest_df.columns)
        .agg(F.min(F.when(settles_announcement, F.col("sent_at"))).alias("settled_at"))
    )


def _with_overdue_status(announcements: DataFrame, event_time: DataFrame) -> DataFrame:
    """Add ``status``, null unless the match is overdue as of the single-row ``event_time``."""
    settled_at = F.col("settled_at")
    is_overdue = F.coalesce(settled_at, event_time.scalar()) > F.col("due_at")
    status = F.when(settled_at.isNull(), "missing").otherwise("late")
    return announcements.withColumn("status", F.when(is_overdue, status))


def _pending_results_table_name(batch_id: int) -> str:
    return f"awaited_results/after_{batch_id}"


class OverdueResults(FeedTable):
    """Matches whose result, due ``hours`` after kickoff, arrived ``late`` or is still ``missing``.

    A message with a date and no goals announces a match; a complete score or a delete settles it.
    Messages without ``sent_at`` are skipped. Each batch writes new alerts with a ``change`` of 1
    and retractions with a ``change`` of -1.
    """

    def __init__(self, store: TableStore, hours: int = RESULT_DUE_HOURS):
        schema = (
            "match_id long, announcement_id long, league_id long, due_at timestamp_ntz,"
            " settled_at timestamp_ntz, status string, change long"
        )
        super().__init__(store, "overdue_results", schema, self._merge)
        self._hours = hours

    @staticmethod
    def _merge(deltas: DataFrame) -> DataFrame:
        by_alert = deltas.groupBy(*deltas.drop("change").columns)
        return by_alert.agg(F.sum("change").alias("change")).where(F.col("change") != 0)

    def messages(self, feed: DataFrame) -> DataFrame:
        is_delete = F.col("change_type") == "delete"
        is_announcement = ~is_delete & F.coalesce(*SCORE_COLUMNS).isNull()
        return feed.where(all_not_null("sent_at")).select(
            "match_id",
            "message_id",
            "sent_at",
            "league_id",
            F.when(
                is_announcement, F.col("date") + F.lit(timedelta(hours=self._hours))
            ).alias("due_at"),
            (is_delete | all_not_null(*SCORE_COLUMNS)).alias("settles"),
        )

    def update(
        self, prior_df: DataFrame, incoming_df: DataFrame, batch_id: int
    ) -> None:
        timestamps = incoming_df.select("sent_at")
        current_df = _get_latest_announcements(prior_df.union(incoming_df))
        prior_event_time = timestamps.limit(0)
        if batch_id:
            prior_table = _pending_results_table_name(batch_id - 1)
            prior_event_time = self._store.read_hidden(prior_table, "clock")
            updated_ids = incoming_df.select("match_id").distinct()
            current_df = current_df.union(
                self._store.read(prior_table).join(updated_ids, "match_id", "anti")
            )
        event_time = timestamps.union(prior_event_time).agg(
            F.max("sent_at").alias("sent_at")
        )
        before_df = _with_overdue_status(
            _get_latest_announcements(prior_df), prior_event_time
        )
        after_df = materialize(_with_overdue_status(current_df, event_time))

        pending_df = after_df.where(
            F.col("status").isNull() & F.col("settled_at").isNull()
        )
        pending_df = pending_df.drop("status")
        hidden = {"clock": event_time}
        self._store.write(
            _pending_results_table_name(batch_id),
            pending_df,
            overwrite=True,
            hidden=hidden,
        )
        deltas = before_df.withColumn("change", F.lit(-1)).union(
            after_df.withColumn("change", F.lit(1))
        )
        self._table.add(batch_id, self._merge(deltas.where(all_not_null("status"))))
        release(after_df)

    def read(self) -> DataFrame:
        return super().read().drop("change")
