"""Tables maintained incrementally from the match results stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from goalsheet.plans.matches import (
    SCORE_COLUMNS,
    all_not_null,
    is_played,
    match_day,
    match_goals,
)
from goalsheet.plans.names import with_league_name
from goalsheet.plans.scoring.leaders import latest_season_leaders
from goalsheet.plans.scoring.totals import season_totals
from goalsheet.sources.schemas import MATCH_RESULTS_SCHEMA
from goalsheet.sources.store import TableStore
from goalsheet.streaming.live_table import StreamingTable
from goalsheet.streaming.source import deduplicate_stream

ROUND_GAP_HOURS = 72


def _distinct_league_results(stream: DataFrame) -> DataFrame:
    played_matches = stream.where(is_played() & all_not_null("league_id", "date"))
    return deduplicate_stream(
        played_matches.select("id", "league_id", "date", *SCORE_COLUMNS)
    )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


class IngestedMatches(StreamingTable):
    """Deduplicated matches, enriched with the league name."""

    def __init__(self, store: TableStore, leagues: DataFrame):
        schema = StructType(
            [*MATCH_RESULTS_SCHEMA, StructField("league_name", StringType())]
        )
        super().__init__(store, "ingested_matches", schema)
        self._leagues = leagues

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(batch_id, with_league_name(batch_df, self._leagues))


class LatestSeasonLeaders(StreamingTable):
    """The latest season's top-scoring teams, published from running totals after each batch."""

    _PUBLISHED = "live_season_leaders"

    def __init__(self, store: TableStore, teams: DataFrame):
        schema = "season string, team_id long, total_goal long"
        super().__init__(store, "live_season_totals", schema, self._merge)
        self._store, self._teams = store, teams

    @staticmethod
    def _merge(totals: DataFrame) -> DataFrame:
        return totals.groupBy("season", "team_id").agg(*_sums("total_goal"))

    def _leaders(self) -> DataFrame:
        return latest_season_leaders(self._table.read(), self._teams)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(batch_id, season_totals(batch_df))
        self._store.write(self._PUBLISHED, self._leaders(), overwrite=True)

    def read(self) -> DataFrame:
        if self._store.exists(self._PUBLISHED):
            return self._store.read(self._PUBLISHED)
        return self._leaders()


class WeeklyLeagueGoals(StreamingTable):
    """Played matches and goals per league and week. Weeks start on Monday."""

    def __init__(self, store: TableStore):
        schema = (
            "league_id long, week_start date, nr_matches long,"
            " home_goals long, away_goals long, max_match_goals long"
        )
        super().__init__(store, "weekly_league_goals", schema, self._merge)

    @staticmethod
    def _merge(weekly_stats: DataFrame) -> DataFrame:
        return weekly_stats.groupBy("league_id", "week_start").agg(
            *_sums("nr_matches", "home_goals", "away_goals"),
            F.max("max_match_goals").alias("max_match_goals"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _distinct_league_results(stream).select(
            "league_id",
            F.date_sub(match_day(), F.weekday(match_day())).alias("week_start"),
            F.lit(1).alias("nr_matches"),
            F.col("home_team_goal").alias("home_goals"),
            F.col("away_team_goal").alias("away_goals"),
            match_goals().alias("max_match_goals"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(batch_id, self._merge(batch_df))


class LeagueRounds(StreamingTable):
    """Played matches sessionized into rounds per league, with a maximum gap of ``quiet_hours``.

    Each batch sessionizes its own matches. Rounds that overlap or fall within the gap are merged,
    so a late-arriving match can combine two existing rounds.
    """

    def __init__(self, store: TableStore, quiet_hours: int = ROUND_GAP_HOURS):
        schema = (
            "league_id long, first_kickoff timestamp_ntz, last_kickoff timestamp_ntz,"
            " nr_matches long, total_goal long"
        )
        super().__init__(store, "league_rounds", schema, self._merge)
        self._quiet_hours = quiet_hours

    @staticmethod
    def _unite(intervals: DataFrame, group_key: Column) -> DataFrame:
        return (
            intervals.withColumn("group", group_key)
            .groupBy("league_id", "group")
            .agg(
                F.min("first_kickoff").alias("first_kickoff"),
                F.max("last_kickoff").alias("last_kickoff"),
                *_sums("nr_matches", "total_goal"),
            )
            .drop("group")
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        # With a gap of 24 hours or more, intervals that start on the same day share a round.
        # Pre-aggregating them limits the window to one row per day, regardless of match count.
        start = F.col("first_kickoff")
        intervals = self._unite(
            intervals, start.cast("date") if self._quiet_hours >= 24 else start
        )

        league_window = Window.partitionBy("league_id").orderBy(start)
        prior_window = league_window.rowsBetween(Window.unboundedPreceding, -1)
        round_cutoff = F.max("last_kickoff").over(prior_window) + F.lit(
            timedelta(hours=self._quiet_hours)
        )
        flagged_df = intervals.withColumn("opens", start > round_cutoff)
        return self._unite(flagged_df, F.count_if("opens").over(league_window))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _distinct_league_results(stream).select(
            "league_id",
            F.col("date").alias("first_kickoff"),
            F.col("date").alias("last_kickoff"),
            F.lit(1).alias("nr_matches"),
            match_goals().alias("total_goal"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(batch_id, self._merge(batch_df))
