"""Jobs that orchestrate multiple reports."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalsheet.functions.seasons import DEFAULT_SEASON
from goalsheet.plans.analysis.changes import compare_season_leaders
from goalsheet.plans.analysis.named_tables import CatalogTables
from goalsheet.plans.analysis.run import (
    summarize_key_metrics,
    refresh_match_reports,
    run_analysis,
)
from goalsheet.plans.ingest import updates
from goalsheet.plans.ingest.jobs import merge_match_feed, upsert_team_csv
from goalsheet.plans.matches import SCORE_COLUMNS, TEAM_ID_COLUMNS, deduplicate_matches
from goalsheet.plans.scoring.totals import season_totals
from goalsheet.sources.scratch import materialize
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import (
    read_feed,
    read_leagues,
    read_matches,
    read_players,
    read_teams,
)


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
) -> DataFrame:
    """Write all core match, league, player and team reports, and return their key metrics.

    Rerunning with the same ``output_dir`` resumes an interrupted run. Use a new directory to
    analyse new data.
    """
    return summarize_key_metrics(
        run_analysis(TableStore(spark, output_dir), data_dir, season)
    )


def report_after_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
) -> DataFrame:
    """Merge the match feed and team files, refresh the reports, and compare each season's leaders.

    The updated tables are written to the ``updated`` data directory, and the reports alongside it.
    """
    store = TableStore(spark, output_dir)
    updated_dir = store.path("updated")
    merge_match_feed(spark, data_dir, output_dir=updated_dir)
    teams_df = upsert_team_csv(spark, data_dir, output_dir=updated_dir)
    store.write("updated/leagues", read_leagues(spark, data_dir), overwrite=True)
    reports = refresh_match_reports(store, updated_dir, season)
    old_matches_df = deduplicate_matches(
        read_matches(spark, data_dir), "season", *TEAM_ID_COLUMNS, *SCORE_COLUMNS
    )
    return compare_season_leaders(
        season_totals(old_matches_df), reports["season_totals"], teams_df
    )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    namespace: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish ``PlayerBMI`` and ``TopScorer`` to the catalog, then replace them after a feed merge.

    Returns the results of querying the catalog tables at each ``stage``. A unique ``namespace`` is
    generated if none is given.
    """
    namespace = namespace or f"goalsheet_{uuid.uuid4().hex[:12]}"
    catalog_tables = CatalogTables(TableStore(spark, output_dir), namespace)
    matches_df = read_matches(spark, data_dir)
    teams_df = read_teams(spark, data_dir)

    def publish_stage(
        stage_name: str, stage_matches_df: DataFrame, overwrite: bool
    ) -> DataFrame:
        catalog_tables.publish(
            read_players(spark, data_dir), stage_matches_df, teams_df, overwrite
        )
        return materialize(
            catalog_tables.answers().select(F.lit(stage_name).alias("stage"), "*")
        )

    first_stage_df = publish_stage("first", matches_df, overwrite)
    merge_result = updates.first_merge(matches_df, read_feed(spark, data_dir))
    return first_stage_df.union(
        publish_stage("replaced", merge_result.standing, overwrite=True)
    )
