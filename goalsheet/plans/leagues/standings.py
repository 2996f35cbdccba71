"""Team standings, scoring leaders and turnover per league season.

An open cup puts most teams in one league, which skews the data, so a league season's row count is
checked before it is sent to a single task. For larger ones, windows run over distinct totals or
over days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.functions.seasons import format_season_label, parse_season_start_year
from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.ranking import with_rank
from goalsheet.operators.reshape import unpivot_roles
from goalsheet.operators.skew import MAX_CHUNK_ROWS, apply_per_group
from goalsheet.plans.matches import (
    LEAGUE_SEASON_KEYS,
    all_not_null,
    match_day,
    distinct_played_matches,
    filter_played_rows,
    side_points,
    sides,
)
from goalsheet.plans.names import with_league_name, with_team_name

_RECORD_COLUMNS = (
    "played",
    "won",
    "drawn",
    "lost",
    "goals_for",
    "goals_against",
    "points",
)
_STANDINGS_SORT_COLUMNS = ("points", "difference", "goals_for")


def _aggregate_team_records(results: DataFrame) -> DataFrame:
    scored = F.col("goal")
    conceded = F.col("conceded")
    return (
        sides(results.distinct(), *LEAGUE_SEASON_KEYS)
        .groupBy(*LEAGUE_SEASON_KEYS, "team_id")
        .agg(
            F.count("*").alias("played"),
            F.count_if(scored > conceded).alias("won"),
            F.count_if(scored == conceded).alias("drawn"),
            F.count_if(scored < conceded).alias("lost"),
            F.sum(scored).alias("goals_for"),
            F.sum(conceded).alias("goals_against"),
            F.sum(side_points()).alias("points"),
            (F.sum(scored) - F.sum(conceded)).alias("difference"),
        )
    )


def league_standings(
    matches: DataFrame, teams: DataFrame, piece_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Rank the teams of each league season by points, goal difference and goals scored."""
    rank = F.rank().over(
        Window.partitionBy(*LEAGUE_SEASON_KEYS).orderBy(
            *map(F.desc, _STANDINGS_SORT_COLUMNS)
        )
    )
    ranked = apply_per_group(
        filter_played_rows(matches, *LEAGUE_SEASON_KEYS),
        LEAGUE_SEASON_KEYS,
        gathered=lambda results: _aggregate_team_records(results).withColumn(
            "rank", rank.cast("long")
        ),
        spread=lambda results: with_rank(
            _aggregate_team_records(results),
            _STANDINGS_SORT_COLUMNS,
            LEAGUE_SEASON_KEYS,
        ),
        piece_rows=piece_rows,
    )
    return with_team_name(ranked, teams).select(
        *LEAGUE_SEASON_KEYS,
        "team_id",
        "team",
        *_RECORD_COLUMNS,
        F.col("rank").alias("position"),
    )


def league_scoring_leaders(
    matches: DataFrame, leagues: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the top-scoring teams of each league season, with their share of its goals."""
    team_totals = (
        sides(
            distinct_played_matches(matches, *LEAGUE_SEASON_KEYS), *LEAGUE_SEASON_KEYS
        )
        .groupBy(*LEAGUE_SEASON_KEYS, "team_id")
        .agg(F.sum("goal").alias("total_goal"))
    )
    season_stats = team_totals.groupBy(*LEAGUE_SEASON_KEYS).agg(
        F.sum("total_goal").alias("all_goals"), F.max("total_goal").alias("total_goal")
    )
    leaders = null_safe_join(
        team_totals, season_stats, [*LEAGUE_SEASON_KEYS, "total_goal"], "inner"
    )
    return with_team_name(with_league_name(leaders, leagues), teams).select(
        *LEAGUE_SEASON_KEYS,
        "team_id",
        "league_name",
        "team",
        "total_goal",
        F.try_divide("total_goal", "all_goals").alias("goal_share"),
    )


def scoring_race(matches: DataFrame, piece_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Return the scoring leaders of each league season after every match day.

    Running totals never decrease, so the leaders are the teams that have reached the current
    maximum. Each day therefore contributes only its highest newly reached total, and teams that did
    not play need no rows.
    """
    results = filter_played_rows(matches, *LEAGUE_SEASON_KEYS, "date")
    return apply_per_group(
        results,
        LEAGUE_SEASON_KEYS,
        gathered=_track_scoring_leaders,
        spread=_track_scoring_leaders,
        piece_rows=piece_rows,
    )


def _track_scoring_leaders(results: DataFrame) -> DataFrame:
    match_day_keys = [*LEAGUE_SEASON_KEYS, "match_day"]
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    season_window = (
        Window.partitionBy(*LEAGUE_SEASON_KEYS)
        .orderBy("match_day")
        .rowsBetween(*cumulative_frame)
    )
    team_window = season_window.partitionBy(*LEAGUE_SEASON_KEYS, "team_id")
    top_goals_window = season_window.partitionBy(*LEAGUE_SEASON_KEYS, "top_goals")

    # An unchanged total is set to null, which keeps the match day without counting a leader twice.
    is_new_total = (F.col("goals") > 0) | (F.row_number().over(team_window) == 1)
    daily_max_totals = (
        sides(results.distinct(), *LEAGUE_SEASON_KEYS, "date")
        .groupBy(*LEAGUE_SEASON_KEYS, "team_id", match_day().alias("match_day"))
        .agg(F.sum("goal").alias("goals"))
        .withColumn("total", F.when(is_new_total, F.sum("goals").over(team_window)))
        .groupBy(*match_day_keys, "total")
        .agg(F.count("*").alias("teams"), F.min("team_id").alias("first_team"))
        .groupBy(*match_day_keys)
        .agg(
            *(
                F.max_by(name, "total").alias(name)
                for name in ("total", "teams", "first_team")
            )
        )
    )
    is_top_total = F.col("total") == F.col("top_goals")
    return daily_max_totals.withColumn(
        "top_goals", F.max("total").over(season_window)
    ).select(
        *match_day_keys,
        "top_goals",
        F.sum(F.when(is_top_total, F.col("teams")))
        .over(top_goals_window)
        .alias("nr_leaders"),
        F.min(F.when(is_top_total, F.col("first_team")))
        .over(top_goals_window)
        .alias("leader_id"),
    )


def league_turnover(matches: DataFrame) -> DataFrame:
    """Return teams that joined or left a league between consecutive seasons, by later season."""
    year = F.col("year")
    memberships = (
        sides(matches.where(all_not_null(*LEAGUE_SEASON_KEYS)), *LEAGUE_SEASON_KEYS)
        .select(*LEAGUE_SEASON_KEYS, "team_id")
        .where(all_not_null("team_id"))
        .distinct()
        .withColumn("year", parse_season_start_year(F.col("season")))
    )
    # Each membership emits +1 for its season and -1 for the next, so a team that stays nets to 0.
    deltas = unpivot_roles(
        memberships,
        ["league_id", "team_id"],
        {"year": year, "step": F.lit(1)},
        {"year": year + 1, "step": F.lit(-1)},
    ).where(all_not_null("year"))
    comparable_seasons = (
        deltas.groupBy("league_id", "year")
        .agg((F.min("step") < F.max("step")).alias("has_both_seasons"))
        .where("has_both_seasons")
    )
    net_changes = deltas.groupBy("league_id", "year", "team_id").agg(
        F.sum("step").alias("step")
    )
    return null_safe_join(
        net_changes.where(F.col("step") != 0),
        comparable_seasons,
        ["league_id", "year"],
        "semi",
    ).select(
        "league_id",
        format_season_label(year).alias("season"),
        "team_id",
        F.when(F.col("step") > 0, "joined").otherwise("left").alias("movement"),
    )
