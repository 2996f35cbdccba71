"""Goal statistics per league and season.

Matches are pre-aggregated to one row per league id and season before the league lookup, so the
join is unaffected by the size of the match table or by skew from its largest league.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.functions.arithmetic import rounded_mean
from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.ranking import top_n_rows
from goalsheet.plans.matches import (
    LEAGUE_SEASON_KEYS,
    SCORE_COLUMNS,
    deduplicate_matches,
    is_played,
    match_goals,
)
from goalsheet.plans.names import with_league_name

_ROLLUP_COLUMNS = ("country_id", "league_id", "season")
_ROLLUP_LEVELS = {
    "league_season": ("country_id", "league_id", "season"),
    "league": ("country_id", "league_id"),
    "country": ("country_id",),
    "season": ("season",),
    "all": (),
}


def _home_goal_stats_by_league_name(
    matches: DataFrame, leagues: DataFrame
) -> DataFrame:
    per_league = matches.groupBy(*LEAGUE_SEASON_KEYS).agg(
        F.min("home_team_goal").alias("fewest"),
        F.max("home_team_goal").alias("most"),
        F.sum("home_team_goal").alias("goals"),
        F.count("home_team_goal").alias("scores"),
    )
    return (
        with_league_name(per_league, leagues)
        .groupBy("season", "league_name")
        .agg(
            F.min("fewest").alias("min_home_team_goal"),
            rounded_mean(F.sum("goals"), F.sum("scores")).alias("avg_home_team_goal"),
            ((F.max("most") - F.min("fewest")) / 2).alias("mid_range"),
            F.max("most").alias("max_home_team_goal"),
            F.sum("goals").alias("total_home_team_goal"),
        )
    )


def home_goal_stats(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Compute home goal statistics per league name and season, without deduplicating matches.

    Leagues with the same name are grouped together, as are all unnamed leagues. ``mid_range`` is
    half the range, ``(max - min) / 2``, not the midpoint.
    """
    return _home_goal_stats_by_league_name(matches, leagues).orderBy(
        "league_name", "season"
    )


def top_home_goal_season(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return the league name and season with the most home goals; ties go to the earlier season."""
    totals = _home_goal_stats_by_league_name(matches, leagues).select(
        "season", "league_name", "total_home_team_goal"
    )
    return top_n_rows(
        totals, "total_home_team_goal", 1, tie_break=["season", "league_name"]
    )


def goal_rollup(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Roll up played matches and goals; ``level`` distinguishes subtotals from null keys."""
    per_league = (
        deduplicate_matches(
            matches.where(is_played()), *LEAGUE_SEASON_KEYS, *SCORE_COLUMNS
        )
        .groupBy(*LEAGUE_SEASON_KEYS)
        .agg(F.count("*").alias("matches"), F.sum(match_goals()).alias("goals"))
    )
    countries = leagues.select(F.col("id").alias("league_id"), "country_id")

    grouping_flags = F.array(*(F.grouping(column) == 1 for column in _ROLLUP_COLUMNS))
    level = F.coalesce(
        *(
            F.when(
                grouping_flags
                == F.lit([column not in grouping_set for column in _ROLLUP_COLUMNS]),
                name,
            )
            for name, grouping_set in _ROLLUP_LEVELS.items()
        )
    )
    return (
        null_safe_join(per_league, countries, ["league_id"])
        .groupingSets(list(_ROLLUP_LEVELS.values()), *_ROLLUP_COLUMNS)
        .agg(
            level.alias("level"),
            F.sum("matches").alias("nr_matches"),
            F.sum("goals").alias("total_goal"),
        )
        .select("level", *_ROLLUP_COLUMNS, "nr_matches", "total_goal")
        .withColumn("goals_per_match", F.col("total_goal") / F.col("nr_matches"))
    )
