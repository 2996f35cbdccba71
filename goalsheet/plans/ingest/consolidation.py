"""Consolidate the initial tables, the delivered CSV files and the change feed into one table set.

Every stored row records the CSV line or feed message that last updated it. Messages take precedence
over lines, lines over the initial row, and within a source the higher id wins. Ingestion is
therefore idempotent and gives the same tables however deliveries are batched or ordered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.changes import latest_per_key
from goalsheet.operators.joins import null_safe_join
from goalsheet.plans.ingest import loads
from goalsheet.plans.ingest.updates import feed_to_versions
from goalsheet.plans.matches import LEAGUE_SEASON_KEYS, TEAM_ID_COLUMNS
from goalsheet.plans.names import with_league_name
from goalsheet.sources.schemas import TABLE_SCHEMAS
from goalsheet.sources.scratch import materialize, release
from goalsheet.sources.store import TableStore

# Columns that track a row's source, in descending order of precedence.
_VERSION_COLUMNS = ("last_message_id", "last_line_id")


def _mark_active(df: DataFrame) -> DataFrame:
    return df.withColumn("withdrawn", F.lit(False))


def _align_columns(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Align ``df`` to the columns of ``reference``, filling missing columns with null."""
    return (
        reference.limit(0)
        .unionByName(df, allowMissingColumns=True)
        .select(*reference.columns)
    )


def _filter_newer_versions(
    versions: DataFrame, existing: DataFrame, version_columns: list[str]
) -> DataFrame:
    """Return the ``versions`` that have a new id or supersede their ``existing`` row."""
    existing_versions = existing.select(
        F.col("id").alias("held_id"), F.struct(*version_columns).alias("held_origin")
    )
    is_stale = (F.col("id") == F.col("held_id")) & (
        F.struct(*version_columns) <= F.col("held_origin")
    )
    return versions.join(existing_versions, is_stale, "anti")


def upsert_table(
    store: TableStore,
    table: str,
    initial_rows: DataFrame,
    lines: DataFrame,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Upsert CSV ``lines`` (and, for matches, a ``feed``) into ``table`` and return the result.

    A new table is seeded from ``initial_rows``, deduplicated by id. Rejected lines are quarantined.
    Deleted matches are kept as tombstones in a hidden part, so that no CSV line can restore them.
    If there are no updates, no new version of the table is written.
    """
    if (feed is None) == (table == "match_results"):
        raise ValueError(
            "The matches need a feed, if only an empty one; other tables take none"
        )
    store.require_no_plain_table(table)
    parsed = loads.parse_and_materialize(lines, table)
    loads.quarantine_rejected_lines(parsed, store, table)
    line_id = F.col("line_id").alias("last_line_id")
    versions = _mark_active(
        parsed.where("accepted").select(*TABLE_SCHEMAS[table].names, line_id)
    )
    if feed is not None:
        versions = feed_to_versions(feed).unionByName(
            versions, allowMissingColumns=True
        )
    version_columns = [name for name in _VERSION_COLUMNS if name in versions.columns]
    updates = latest_per_key(versions, ["id"], *version_columns)

    if table_exists := store.exists(table):
        existing = _align_columns(_mark_active(store.read(table)), versions)
        if feed is not None:
            existing = existing.union(
                _align_columns(store.read_hidden(table, "withdrawals"), versions)
            )
        updates = _filter_newer_versions(updates, existing, version_columns)
    else:
        existing = _align_columns(
            _mark_active(initial_rows.dropDuplicates(["id"])), versions
        )
    updates = materialize(updates)

    if not table_exists or not updates.isEmpty():
        latest = existing.join(updates, "id", "anti").union(updates)
        tombstones = latest.where("withdrawn").select(
            "id", *version_columns, "withdrawn"
        )
        hidden = None if feed is None else {"withdrawals": tombstones}
        active_rows = latest.where(~F.col("withdrawn")).drop("withdrawn")
        store.write(table, active_rows, overwrite=True, hidden=hidden)
    release(parsed, updates)
    return store.read(table)


def summarize_league_season_sources(
    matches: DataFrame, leagues: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return match counts, counts by source and total home goals per league and season.

    Null leagues and seasons form their own groups. ``nr_unknown_team`` counts the matches that
    reference a team id missing from ``teams``; a null team id does not count as unknown.
    """
    known_teams = teams.select("team_api_id", F.lit(True)).distinct()
    has_unknown_team = F.lit(False)
    for team_column in TEAM_ID_COLUMNS:
        matches = null_safe_join(
            matches, known_teams.toDF(team_column, f"has_{team_column}"), [team_column]
        )
        has_unknown_team |= (
            F.col(team_column).isNotNull() & F.col(f"has_{team_column}").isNull()
        )
    metrics = {
        "nr_matches": F.count("*"),
        "nr_from_files": F.count("last_line_id"),
        "nr_from_feed": F.count("last_message_id"),
        "nr_unknown_team": F.count_if(has_unknown_team),
        "total_home_team_goal": F.sum("home_team_goal"),
    }
    summary = matches.groupBy(*LEAGUE_SEASON_KEYS)
    summary = summary.agg(*(value.alias(name) for name, value in metrics.items()))
    return with_league_name(summary, leagues).select(
        *LEAGUE_SEASON_KEYS, "league_name", *metrics
    )
