"""Head-to-head records, form and streaks from played matches across leagues and seasons."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from goalsheet.operators.sequences import (
    ChunkedSequences,
    compute_longest_runs,
    with_lookback_columns,
    split_sequences,
)
from goalsheet.operators.skew import MAX_CHUNK_ROWS
from goalsheet.plans.matches import (
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    deduplicate_matches,
    is_played,
    match_day,
    filter_played_rows,
    side_points,
    sides,
)

FORM_MATCHES = 5


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the head-to-head record of each pair of opponents. Team A has the higher id."""
    home_goal, away_goal = map(F.col, SCORE_COLUMNS)
    a_is_home = F.col("home_team_api_id") > F.col("away_team_api_id")
    goals_a = F.when(a_is_home, home_goal).otherwise(away_goal)
    goals_b = F.when(a_is_home, away_goal).otherwise(home_goal)
    return (
        deduplicate_matches(
            matches.where(is_played()), "date", *TEAM_ID_COLUMNS, *SCORE_COLUMNS
        )
        .groupBy(
            F.greatest(*TEAM_ID_COLUMNS).alias("team_id_a"),
            F.least(*TEAM_ID_COLUMNS).alias("team_id_b"),
        )
        .agg(
            F.count("*").alias("nr_matches"),
            F.count_if(goals_a > goals_b).alias("wins_a"),
            F.count_if(goals_a == goals_b).alias("draws"),
            F.count_if(goals_a < goals_b).alias("wins_b"),
            F.sum(goals_a).alias("goals_a"),
            F.sum(goals_b).alias("goals_b"),
            F.max("date").alias("last_meeting"),
        )
    )


def _build_team_sequences(matches: DataFrame, piece_rows: int) -> ChunkedSequences:
    appearances = sides(filter_played_rows(matches, "date"), "id", "date")
    appearances = appearances.select("team_id", "date", "id", "goal", "conceded")
    return split_sequences(appearances, ["team_id"], ["date", "id"], piece_rows)


def team_form(
    matches: DataFrame, recent: int = FORM_MATCHES, piece_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Compute rest days and form over the previous ``recent`` matches, per team and dated match."""

    def build_form_columns(team_window: WindowSpec) -> dict[str, Column]:
        lookback_window = team_window.rowsBetween(-recent, -1)

        def rolling_sum(column: Column | str) -> Column:
            return F.coalesce(F.sum(column).over(lookback_window), F.lit(0))

        return {
            "nr_previous": F.count("*").over(lookback_window),
            "form_points": rolling_sum(side_points()),
            "form_goals_for": rolling_sum("goal"),
            "form_goals_against": rolling_sum("conceded"),
            "rest_days": F.datediff(
                match_day(), F.lag(match_day()).over(team_window)
            ).cast("long"),
        }

    form_df = with_lookback_columns(
        _build_team_sequences(matches, piece_rows), recent, build_form_columns
    )
    match_form_df = form_df.select(F.col("id").alias("match_id"), "*")
    return match_form_df.drop("id", "date", "goal", "conceded")


def team_streaks(matches: DataFrame, piece_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Return each team's longest winning, unbeaten and scoring streaks and current unbeaten run."""
    goal, conceded = F.col("goal"), F.col("conceded")
    conditions = {
        "winning": goal > conceded,
        "unbeaten": goal >= conceded,
        "scoring": goal > 0,
    }
    return compute_longest_runs(
        _build_team_sequences(matches, piece_rows), conditions
    ).select(
        "team_id",
        "longest_winning",
        "longest_unbeaten",
        "longest_scoring",
        "current_unbeaten",
    )
