"""Key uniqueness and referential integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.profile import audit_key_cardinality
from goalsheet.plans.matches import all_not_null, match_day, sides


def team_key_audit(teams: DataFrame) -> DataFrame:
    """Return the row count and the distinct counts of both team keys as a single row.

    The three counts are equal only if both keys are non-null and unique.
    """
    return audit_key_cardinality(
        teams, "total_values", {"id": "nr_team_id", "team_api_id": "nr_team_api_id"}
    )


def team_key_conflicts(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Return duplicate ``team_api_id`` values and the number of matches referencing each."""
    conflicts = (
        teams.where(all_not_null("team_api_id"))
        .groupBy("team_api_id")
        .agg(
            F.count("*").alias("nr_rows"),
            F.sort_array(F.collect_set("id")).alias("ids"),
            F.count_distinct("team_long_name").alias("nr_names"),
        )
        .where(F.col("nr_rows") > 1)
    )
    references = sides(matches, "id").select(
        F.col("team_id").alias("team_api_id"), "id"
    )
    match_counts = (
        null_safe_join(references, conflicts, ["team_api_id"], "semi")
        .groupBy("team_api_id")
        .agg(F.count_distinct("id").alias("nr_matches"))
    )
    return conflicts.join(match_counts, "team_api_id", "left").fillna({"nr_matches": 0})


def unknown_references(
    matches: DataFrame, leagues: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return orphaned league and team foreign keys, with their match counts and date ranges."""

    def find_orphans(
        kind: str, df: DataFrame, foreign_key: str, known_ids: DataFrame
    ) -> DataFrame:
        references = df.where(all_not_null(foreign_key)).select(
            F.lit(kind).alias("kind"),
            F.col(foreign_key).alias("missing_id"),
            "id",
            "date",
        )
        return null_safe_join(
            references, known_ids.toDF("missing_id"), ["missing_id"], "anti"
        )

    known_team_ids = teams.select("team_api_id").distinct()
    return (
        find_orphans("league", matches, "league_id", leagues.select("id"))
        .unionByName(
            find_orphans(
                "team", sides(matches, "id", "date"), "team_id", known_team_ids
            )
        )
        .groupBy("kind", "missing_id")
        .agg(
            F.count_distinct("id").alias("nr_matches"),
            F.min(match_day()).alias("first_day"),
            F.max(match_day()).alias("last_day"),
        )
    )
