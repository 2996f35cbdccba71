"""Player jobs.

The optimal-range reports read the BMI table in ``output_dir``, creating it if it does not exist.
Run ``player_bmi`` with ``overwrite`` to refresh it after the player data changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from goalsheet.functions.body import OPTIMAL_BMI_HIGH, OPTIMAL_BMI_LOW
from goalsheet.plans.players import bmi, imputation, spread
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import read_players


def _ensure_bmi_table(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    store = TableStore(spark, output_dir)
    return store.ensure(
        bmi.BMI_TABLE, lambda: bmi.with_bmi(read_players(spark, data_dir))
    )


def player_bmi(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the players with metric measurements and BMI to the ``player_bmi`` table."""
    bmi_df = bmi.with_bmi(read_players(spark, data_dir))
    return TableStore(spark, output_dir).write(
        bmi.BMI_TABLE, bmi_df, overwrite=overwrite
    )


def optimal_bmi_players(
    spark: SparkSession,
    data_dir: str,
    *,
    low: float = OPTIMAL_BMI_LOW,
    high: float = OPTIMAL_BMI_HIGH,
    output_dir: str | None = None,
) -> DataFrame:
    """List the rows of the BMI table that are within the optimal range."""
    return bmi.filter_optimal_players(
        _ensure_bmi_table(spark, data_dir, output_dir), low, high
    )


def optimal_bmi_count(
    spark: SparkSession,
    data_dir: str,
    *,
    low: float = OPTIMAL_BMI_LOW,
    high: float = OPTIMAL_BMI_HIGH,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the rows of the BMI table that are within the optimal range."""
    return bmi.count_optimal_players(
        _ensure_bmi_table(spark, data_dir, output_dir), low, high
    )


def non_optimal_bmi_count(
    spark: SparkSession,
    data_dir: str,
    *,
    low: float = OPTIMAL_BMI_LOW,
    high: float = OPTIMAL_BMI_HIGH,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the rows of the BMI table that are outside the optimal range."""
    return bmi.count_non_optimal_players(
        _ensure_bmi_table(spark, data_dir, output_dir), low, high
    )


def bmi_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player counts by BMI range and the median BMI per birth year."""
    return spread.bmi_by_birth_year(read_players(spark, data_dir))


def bmi_outliers(
    spark: SparkSession, data_dir: str, *, fence: float = spread.OUTLIER_FENCE
) -> DataFrame:
    """List the players whose BMI suggests a unit or data entry error."""
    return spread.bmi_outliers(read_players(spark, data_dir), fence)


def approx_bmi_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = spread.PERCENTILES,
) -> DataFrame:
    """Estimate BMI percentiles without sorting the players."""
    return spread.approx_bmi_quantiles(read_players(spark, data_dir), percentiles)


def impute_player_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weight and BMI from height for players with a missing weight."""
    return imputation.impute_weight(read_players(spark, data_dir))
