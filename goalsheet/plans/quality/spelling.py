"""Duplicate and near-duplicate team names, after normalizing case and whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.functions.names import name_key
from goalsheet.operators.similarity import find_one_edit_pairs
from goalsheet.plans.matches import all_not_null


def _with_name_key(teams: DataFrame) -> DataFrame:
    return teams.withColumn("name_key", name_key(F.col("team_long_name"))).where(
        all_not_null("name_key")
    )


def shared_team_names(teams: DataFrame) -> DataFrame:
    """Return the normalized names shared by more than one ``team_api_id``, with those ids."""
    return (
        _with_name_key(teams.where(all_not_null("team_api_id")))
        .groupBy("name_key")
        .agg(
            F.size(F.collect_set("team_api_id")).cast("long").alias("nr_teams"),
            F.sort_array(F.collect_set("team_api_id")).alias("team_api_ids"),
            F.count_distinct("team_long_name").alias("nr_spellings"),
        )
        .where(F.col("nr_teams") > 1)
    )


def find_similar_team_names(teams: DataFrame) -> DataFrame:
    """Return the pairs of normalized names with a Levenshtein distance of one."""
    return find_one_edit_pairs(_with_name_key(teams), "name_key").toDF(
        "name_a", "name_b"
    )
