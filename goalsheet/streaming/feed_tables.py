"""Tables maintained incrementally from the match feed stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.changes import latest_per_key
from goalsheet.operators.joins import null_safe_join
from goalsheet.plans.matches import (
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    all_not_null,
    is_played,
    sides,
)
from goalsheet.sources.store import TableStore
from goalsheet.streaming.match_state import FeedTable

CORRECTION_WINDOW_HOURS = 168


class CorrectedTotals(FeedTable):
    """Match and goal totals per team and season, based on the latest message for each match.

    When a message supersedes another, the batch retracts the old result and adds the new one.
    """

    def __init__(self, store: TableStore):
        schema = "season string, team_id long, nr_matches long, total_goal long"
        super().__init__(store, "corrected_totals", schema, self._merge)

    @staticmethod
    def _merge(totals: DataFrame) -> DataFrame:
        return (
            totals.groupBy("season", "team_id")
            .agg(
                F.sum("nr_matches").alias("nr_matches"),
                F.sum("total_goal").alias("total_goal"),
            )
            .where((F.col("nr_matches") != 0) | (F.col("total_goal") != 0))
        )

    def _credit(self, messages: DataFrame, sign: int) -> DataFrame:
        return sides(self.still_needed(messages).where("stands"), "season").select(
            "season",
            "team_id",
            F.lit(sign).alias("nr_matches"),
            (sign * F.col("goal")).alias("total_goal"),
        )

    def messages(self, feed: DataFrame) -> DataFrame:
        is_valid = (
            (F.col("change_type") != "delete") & all_not_null("season") & is_played()
        )
        return feed.select(
            "match_id",
            "message_id",
            is_valid.alias("stands"),
            "season",
            *TEAM_ID_COLUMNS,
            *SCORE_COLUMNS,
        )

    def still_needed(self, messages: DataFrame) -> DataFrame:
        return latest_per_key(messages, ["match_id"], "message_id")

    def update(
        self, prior_df: DataFrame, incoming_df: DataFrame, batch_id: int
    ) -> None:
        deltas = self._credit(prior_df, -1).union(
            self._credit(prior_df.union(incoming_df), 1)
        )
        self._table.add(batch_id, self._merge(deltas))


class ScoreCorrections(FeedTable):
    """One alert per message pair where the newer changes a match's score within ``hours``."""

    def __init__(self, store: TableStore, hours: int = CORRECTION_WINDOW_HOURS):
        schema = (
            "match_id long, old_message_id long, new_message_id long,"
            " home_goal_change long, away_goal_change long"
        )
        super().__init__(store, "score_corrections", schema)
        self._hours = hours

    def _disagreements(
        self, incoming_df: DataFrame, all_scores: DataFrame
    ) -> DataFrame:
        """Pair each incoming message (``one``) with conflicting ones (``other``) close in time.

        Messages are bucketed by match, period and score. Each joins only to buckets with a different
        score in the same or an adjacent period, so repeats of the same score produce no pairs.
        """
        epoch_day = F.unix_date(F.col("sent_at").cast("date"))
        period = F.floor(epoch_day / (self._hours // 24 + 1))
        message = F.struct("message_id", "sent_at", *SCORE_COLUMNS)
        candidates = all_scores.select(
            "match_id",
            period.alias("period"),
            *SCORE_COLUMNS,
            message.alias("other"),
            "is_known",
        )
        bucket_keys = ["match_id", "period", *SCORE_COLUMNS]
        probes = incoming_df.select(
            "match_id",
            message.alias("one"),
            F.explode(F.array(period - 1, period, period + 1)).alias("period"),
        )
        home_differs, away_differs = (
            F.col(f"one.{column}") != F.col(column) for column in SCORE_COLUMNS
        )
        joined_df = null_safe_join(
            probes,
            candidates.select(*bucket_keys).distinct(),
            ["match_id", "period"],
            "inner",
        )
        return joined_df.where(home_differs | away_differs).join(
            candidates, bucket_keys
        )

    def messages(self, feed: DataFrame) -> DataFrame:
        has_score = (F.col("change_type") != "delete") & all_not_null(
            "sent_at", *SCORE_COLUMNS
        )
        return feed.where(has_score).select(
            "match_id", "message_id", "sent_at", *SCORE_COLUMNS
        )

    def update(
        self, prior_df: DataFrame, incoming_df: DataFrame, batch_id: int
    ) -> None:
        scores = (
            prior_df.withColumn("is_known", F.lit(True))
            .union(incoming_df.withColumn("is_known", F.lit(False)))
            .groupBy(*incoming_df.columns)
            .agg(F.max("is_known").alias("is_known"))
        )
        old = F.least("one", "other")
        new = F.greatest("one", "other")
        window_end = old["sent_at"] + F.lit(timedelta(hours=self._hours))
        # Messages in the same batch join in both directions, so only the newer one emits the pair.
        should_emit = F.col("is_known") | (F.col("one") > F.col("other"))
        alerts = (
            self._disagreements(scores.where(~F.col("is_known")), scores)
            .where(should_emit & new["sent_at"].between(old["sent_at"], window_end))
            .select(
                "match_id",
                old["message_id"].alias("old_message_id"),
                new["message_id"].alias("new_message_id"),
                (new["home_team_goal"] - old["home_team_goal"]).alias(
                    "home_goal_change"
                ),
                (new["away_team_goal"] - old["away_team_goal"]).alias(
                    "away_goal_change"
                ),
            )
        )
        self._table.add(batch_id, alerts)
