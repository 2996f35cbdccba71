"""Build the match version history (SCD Type 2) from the match table and its change feed."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from goalsheet.operators.sequences import (
    with_lookback_columns,
    split_sequences,
    with_running_total,
)
from goalsheet.operators.skew import MAX_CHUNK_ROWS
from goalsheet.sources.schemas import MATCH_VALUE_COLUMNS
from goalsheet.sources.scratch import materialize, release


def _build_match_events(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Return an event per match row and message with the resulting ``state``, null for a delete."""
    values = F.struct(*MATCH_VALUE_COLUMNS)
    state = F.when(F.col("change_type") != "delete", values).alias("state")
    feed_events = feed.select(
        F.col("match_id").alias("id"), "message_id", "sent_at", state
    )
    initial_events = matches.select("id", values.alias("state"))
    return feed_events.unionByName(initial_events, allowMissingColumns=True)


def _detect_changes(events: DataFrame, piece_rows: int) -> DataFrame:
    """Keep the events that change a match; flag whether each ``starts`` and ``ends`` a version."""

    def lag_state(window: WindowSpec) -> dict[str, Column]:
        return {"before": F.lag("state").over(window)}

    state = F.col("state")
    previous_state = F.col("before")
    return (
        with_lookback_columns(
            split_sequences(events, ["id"], ["message_id"], piece_rows), 1, lag_state
        )
        .where(~state.eqNullSafe(previous_state))
        .withColumns(
            {
                "starts": state.isNotNull().cast("long"),
                "ends": previous_state.isNotNull(),
            }
        )
        .drop("before")
    )


def match_version_history(
    matches: DataFrame, feed: DataFrame, piece_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Return one row per match ``version``, with the messages that opened and closed it.

    Messages are applied in id order. A message that repeats the current values, or deletes a match
    that is not active, is a no-op. Only matches that appear in the feed are sorted, and a match
    with very many messages is split into chunks.
    """
    feed_ids = (
        feed.select(F.col("match_id").alias("id"))
        .distinct()
        .withColumn("_named", F.lit(True))
    )
    # Joining on the plain id lets the deduplication reuse the join's shuffle.
    flagged_matches = materialize(matches.join(feed_ids, "id", "left").distinct())
    events = materialize(_build_match_events(flagged_matches.where("_named"), feed))
    changes = materialize(_detect_changes(events, piece_rows))
    release(events)
    sequences = split_sequences(changes, ["id"], ["message_id"], piece_rows)
    numbered = with_running_total(sequences, "starts")
    version_number = F.col("running_total")

    starts = numbered.where(F.col("starts") == 1).withColumn("version", version_number)
    ends = numbered.where("ends").select(
        "id", version_number - F.col("starts"), "message_id", "sent_at"
    )
    ends = ends.toDF("id", "version", "to_message_id", "valid_to")
    changed = starts.join(ends, ["id", "version"], "left").select(
        "id",
        "version",
        "state.*",
        F.col("message_id").alias("from_message_id"),
        "to_message_id",
        F.col("sent_at").alias("valid_from"),
        "valid_to",
    )
    unchanged = flagged_matches.where(F.col("_named").isNull()).drop("_named")
    return changed.unionByName(
        unchanged.withColumn("version", F.lit(1)), allowMissingColumns=True
    )


def matches_as_of(versions: DataFrame, message_id: int) -> DataFrame:
    """Return a snapshot of the match table after the given message was applied."""
    had_started = F.coalesce(F.col("from_message_id") <= message_id, F.lit(True))
    had_ended = F.coalesce(F.col("to_message_id") <= message_id, F.lit(False))
    return versions.where(had_started & ~had_ended).select("id", *MATCH_VALUE_COLUMNS)
