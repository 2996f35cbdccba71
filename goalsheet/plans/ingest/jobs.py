"""Load and update jobs.

Jobs never modify their input. When rerun with the same ``output_dir``, a job resumes from the
tables it wrote there. Updated tables keep their input names, so reports can use that directory as
their data directory. A plain load and an update of the same table cannot share a directory; use
``consolidate_deliveries`` to do both.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalsheet.operators.sizing import sized_tasks
from goalsheet.plans.ingest import consolidation, details, history, loads, updates
from goalsheet.sources.scratch import materialize, release
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import (
    read_feed,
    read_leagues,
    read_matches,
    read_table,
    read_teams,
    write_data_folder,
)

log = logging.getLogger(__name__)


def load_leagues_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load league lines into ``leagues.parquet`` and quarantine the broken ones."""
    lines = read_table(spark, data_dir, "leagues_csv")
    return loads.load_lines(lines, TableStore(spark, output_dir), "leagues")


def load_team_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load team lines into ``team.parquet`` and quarantine the broken ones."""
    lines = read_table(spark, data_dir, "team_csv")
    return loads.load_lines(lines, TableStore(spark, output_dir), "team")


def load_match_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load match lines into ``match_results.parquet`` and quarantine the broken ones."""
    lines = read_table(spark, data_dir, "match_csv")
    return loads.load_lines(lines, TableStore(spark, output_dir), "match_results")


def csv_to_season_leaders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each season's top-scoring teams directly from CSV, with a count of rejected lines."""
    store = TableStore(spark, output_dir)
    parsed = {
        name: loads.parse_and_materialize(read_table(spark, data_dir, name), table)
        for name, table in (("match_csv", "match_results"), ("team_csv", "team"))
    }
    counts = store.write(
        "csv_line_counts", loads.count_lines_by_status(parsed), overwrite=True
    )
    for row in counts.collect():
        log.info("%s: %d lines accepted, %d rejected", *row)
    leaders = loads.season_leaders_from_lines(parsed["match_csv"], parsed["team_csv"])
    stored = store.write("csv_season_leaders", leaders, overwrite=True)
    release(*parsed.values())
    return stored


def upsert_team_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert team CSV lines into ``team`` and return each team with its upsert status."""
    store = TableStore(spark, output_dir)
    teams = store.read("team") if store.exists("team") else read_teams(spark, data_dir)
    parsed = loads.parse_and_materialize(
        read_table(spark, data_dir, "team_csv"), "team"
    )
    loads.quarantine_rejected_lines(parsed, store, "team")
    upserted = materialize(updates.upsert_teams(teams, parsed))
    release(parsed)
    store.write("team", upserted.drop("status"), overwrite=True)
    return upserted


def merge_match_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed and write the active matches to ``match_results``.

    Tombstones are kept in a hidden part of the table, so that older messages cannot undo a delete.
    """
    store = TableStore(spark, output_dir)
    table = "match_results"
    feed = read_feed(spark, data_dir)
    if store.exists(table):
        previous_state = store.read(table), store.read_hidden(table, "withdrawals")
        merge = updates.later_merge
    else:
        previous_state = (read_matches(spark, data_dir),)
        merge = updates.first_merge
    with sized_tasks(*previous_state, feed):
        active_matches, tombstones = merge(*previous_state, feed)
        return store.write(
            table, active_matches, overwrite=True, hidden={"withdrawals": tombstones}
        )


def consolidate_deliveries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert all delivered CSV files and the feed, and return a summary per league season.

    The output is a complete data directory for the match, league and team reports. Later runs are
    incremental: they apply only the lines and messages that are new or supersede a stored row.
    """
    store = TableStore(spark, output_dir)

    def ingest_table(
        table: str, csv_table: str, feed: DataFrame | None = None
    ) -> DataFrame:
        inputs = (read_table(spark, data_dir, name) for name in (table, csv_table))
        return consolidation.upsert_table(store, table, *inputs, feed)

    # Write matches last, so that readers never see a match before its league and teams.
    leagues = ingest_table("leagues", "leagues_csv")
    teams = ingest_table("team", "team_csv")
    matches = ingest_table("match_results", "match_csv", read_feed(spark, data_dir))
    return consolidation.summarize_league_season_sources(matches, leagues, teams)


def match_version_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: int | None = None,
) -> DataFrame:
    """Write the version history of every match to ``match_versions``.

    If ``as_of`` (a message id) is given, a snapshot of the matches after that message is also
    written to the data directory ``as_of_<id>``, so that point-in-time reports can be reproduced.
    """
    store = TableStore(spark, output_dir)
    table = "match_versions"
    matches = read_matches(spark, data_dir)
    feed = read_feed(spark, data_dir).drop("note")
    previous_feeds = (
        [store.read_hidden(table, "messages")] if store.exists(table) else []
    )
    with sized_tasks(matches, feed, *previous_feeds):
        if previous_feeds:
            feed = feed.union(*previous_feeds).distinct()
        versions = history.match_version_history(matches, feed)
        stored = store.write(table, versions, overwrite=True, hidden={"messages": feed})
    if as_of is not None:
        write_data_folder(
            store, f"as_of_{as_of}", history.matches_as_of(stored, as_of), data_dir
        )
    return stored


def refresh_season_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update ``current_season_totals`` from the feed and return the totals that changed.

    The first run computes the totals from the match table. Later runs must be given the same match
    table, with all changes to it arriving through the feed.
    """
    store = TableStore(spark, output_dir)
    table = "current_season_totals"
    applied_feed_table = "applied_feed"
    matches = read_matches(spark, data_dir)
    totals = store.ensure(table, lambda: updates.compute_initial_totals(matches))

    versions = updates.feed_to_versions(read_feed(spark, data_dir))
    if store.exists(applied_feed_table):
        versions = versions.unionByName(store.read(applied_feed_table))
    changes = store.write(
        applied_feed_table, updates.get_latest_versions(versions), overwrite=True
    )

    stored = store.write(
        table, updates.apply_changes_to_totals(totals, matches, changes), overwrite=True
    )
    old_total = F.col("previous_total")
    new_total = F.col("total_goal")
    return stored.where(old_total != new_total).select(
        "season", "team_id", old_total.alias("old_total"), new_total.alias("new_total")
    )


def match_details(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write all matches with league and team names to ``match_details``, partitioned by season."""
    store = TableStore(spark, output_dir)
    matches = read_matches(spark, data_dir)
    enriched = details.with_league_and_team_names(
        matches, read_leagues(spark, data_dir), read_teams(spark, data_dir)
    )
    large_seasons = details.find_large_seasons(matches)
    with sized_tasks(matches):
        return details.write_partitioned_by_season(
            enriched, store, "match_details", overwrite, large_seasons
        )
