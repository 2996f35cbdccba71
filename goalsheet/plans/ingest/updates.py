"""Apply changes to matches, teams and season totals.

For each match the message with the highest id wins, and deleted matches are kept as tombstones.
Applying a feed is therefore idempotent, and it can be applied in batches in any order.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.functions.arithmetic import sum_or_zero
from goalsheet.operators.changes import latest_per_key
from goalsheet.operators.joins import null_safe_join
from goalsheet.plans.matches import (
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    deduplicate_matches,
    all_not_null,
    sides,
)
from goalsheet.sources.schemas import MATCH_VALUE_COLUMNS, TEAM_SCHEMA
from goalsheet.sources.scratch import materialize

_TEAM_SEASON_KEYS = ("season", "team_id")


def feed_to_versions(feed: DataFrame) -> DataFrame:
    """Convert each message to a match version with ``last_message_id`` and ``withdrawn``."""
    return feed.select(
        F.col("match_id").alias("id"),
        *MATCH_VALUE_COLUMNS,
        F.col("message_id").alias("last_message_id"),
        (F.col("change_type") == "delete").alias("withdrawn"),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each match, including tombstones."""
    return latest_per_key(versions, ["id"], "last_message_id")


def filter_active_matches(latest: DataFrame) -> DataFrame:
    """Drop deleted matches from the output of ``get_latest_versions``."""
    return latest.where(~F.col("withdrawn")).drop("withdrawn")


def _select_tombstones(latest: DataFrame) -> DataFrame:
    return latest.where("withdrawn").select("id", "last_message_id", "withdrawn")


def _merge_versions(versions: DataFrame, matches: DataFrame) -> DataFrame:
    active_matches = matches.withColumn("withdrawn", F.lit(False))
    return get_latest_versions(
        versions.unionByName(active_matches, allowMissingColumns=True)
    )


class MergeResult(NamedTuple):
    """Deduplicated active matches with their ``last_message_id``, and tombstones for deletes."""

    standing: DataFrame
    withdrawals: DataFrame


def first_merge(matches: DataFrame, feed: DataFrame) -> MergeResult:
    """Merge a feed into the initial match table, deduplicating it in the same shuffle."""
    incoming = feed_to_versions(feed)
    active_matches = filter_active_matches(_merge_versions(incoming, matches))
    return MergeResult(
        active_matches,
        _select_tombstones(get_latest_versions(incoming.drop(*MATCH_VALUE_COLUMNS))),
    )


def later_merge(
    standing: DataFrame, withdrawals: DataFrame, feed: DataFrame
) -> MergeResult:
    """Merge a feed into an earlier ``MergeResult``, re-aggregating only the affected matches."""
    incoming = feed_to_versions(feed)
    feed_ids = incoming.select("id").distinct()
    versions = incoming.unionByName(withdrawals, allowMissingColumns=True)
    merged = materialize(
        _merge_versions(versions, standing.join(feed_ids, "id", "semi"))
    )
    unchanged = standing.join(feed_ids, "id", "anti")
    return MergeResult(
        unchanged.unionByName(filter_active_matches(merged)), _select_tombstones(merged)
    )


def upsert_teams(teams: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Upsert each team's latest accepted line; return one row per team with its ``status``."""
    values = F.struct(*TEAM_SCHEMA.names[1:])
    existing = teams.select("id", values.alias("stored")).distinct()
    incoming = (
        parsed_lines.where("accepted")
        .groupBy("id")
        .agg(F.max_by(values, "line_id").alias("delivered"))
    )
    status = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("delivered") != F.col("stored"), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(incoming, "id", "full")
        .withColumn("current", F.coalesce("delivered", "stored"))
        .select("id", "current.*", status.alias("status"))
    )


def _team_season_goals(matches: DataFrame) -> DataFrame:
    return (
        sides(matches, "season")
        .where(all_not_null(*_TEAM_SEASON_KEYS))
        .select(*_TEAM_SEASON_KEYS, "goal")
    )


def compute_initial_totals(matches: DataFrame) -> DataFrame:
    """Sum goals per team and season before any message, as ``opening_total`` and ``total_goal``."""
    goals = _team_season_goals(
        deduplicate_matches(matches, "season", *TEAM_ID_COLUMNS, *SCORE_COLUMNS)
    )
    total = sum_or_zero("goal")
    return goals.groupBy(*_TEAM_SEASON_KEYS).agg(
        total.alias("opening_total"), total.alias("total_goal")
    )


def apply_changes_to_totals(
    totals: DataFrame, matches: DataFrame, changes: DataFrame
) -> DataFrame:
    """Update ``totals`` with ``changes``, the latest version of every match ever seen in the feed.

    Only those matches are recomputed: their initial goals are subtracted and their current goals
    added. ``previous_total`` holds the total from before this refresh.
    """
    superseded = deduplicate_matches(
        null_safe_join(matches, changes, ["id"], "semi"),
        "season",
        *TEAM_ID_COLUMNS,
        *SCORE_COLUMNS,
    )
    deltas = _team_season_goals(filter_active_matches(changes)).unionByName(
        _team_season_goals(superseded).withColumn("goal", -F.col("goal"))
    )
    return (
        totals.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*_TEAM_SEASON_KEYS)
        .agg(
            sum_or_zero("opening_total").alias("opening_total"),
            sum_or_zero("total_goal").alias("previous_total"),
            (sum_or_zero("opening_total") + sum_or_zero("goal")).alias("total_goal"),
        )
    )
