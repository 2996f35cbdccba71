"""Register the two derived analysis tables in the catalog so SQL can query them by name."""

from pyspark.sql import DataFrame

from goalsheet.operators.joins import with_summary_columns
from goalsheet.plans.players import bmi
from goalsheet.plans.scoring import top_scorers
from goalsheet.plans.scoring.totals import all_time_totals
from goalsheet.sources.store import TableExistsError, TableStore


class CatalogTables:
    """The ``PlayerBMI`` and ``TopScorer`` tables in a catalog namespace, backed by ``store``."""

    def __init__(self, store: TableStore, namespace: str):
        self._store, self._namespace = store, namespace
        self._players = f"{namespace}.PlayerBMI"
        self._top = f"{namespace}.TopScorer"

    def publish(
        self,
        players_df: DataFrame,
        matches_df: DataFrame,
        teams_df: DataFrame,
        overwrite: bool = False,
    ) -> None:
        """Write and register both tables. Raise if either exists and ``overwrite`` is not set."""
        spark = self._store.spark
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", args=[self._namespace]
        )
        top_scorers_df = top_scorers.rank_teams_with_names(
            all_time_totals(matches_df), teams_df, top_scorers.TOP_PLACES
        )
        tables = {
            self._players: (bmi.BMI_TABLE, bmi.with_bmi(players_df)),
            self._top: (top_scorers.TOP_SCORER_TABLE, top_scorers_df),
        }
        if not overwrite and (
            existing_tables := list(filter(spark.catalog.tableExists, tables))
        ):
            raise TableExistsError(
                f"{existing_tables[0]} exists and overwriting was not requested"
            )
        for catalog_name, (table_name, df) in tables.items():
            self._store.write(table_name, df, overwrite=overwrite)
            self._store.register(table_name, catalog_name, overwrite=overwrite)

    def answers(self) -> DataFrame:
        """Query the catalog for the top scorers, their pair count and the optimal-BMI player count."""
        top_scorers_df, players_df = map(
            self._store.spark.table, (self._top, self._players)
        )
        with_pair_count_df = with_summary_columns(
            top_scorers_df, top_scorers.count_pairings(top_scorers_df).select("nr_pair")
        )
        return with_summary_columns(
            with_pair_count_df, bmi.count_optimal_players(players_df)
        )
