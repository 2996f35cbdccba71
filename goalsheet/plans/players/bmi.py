"""The player BMI table and optimal-range reports. Player rows are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.functions.body import (
    OPTIMAL_BMI_HIGH,
    OPTIMAL_BMI_LOW,
    body_mass_index,
    pounds_to_kilograms,
    centimetres_to_metres,
)

BMI_TABLE = "player_bmi"


def with_bmi(players: DataFrame) -> DataFrame:
    """Add ``kg_weight``, ``m_height`` and ``BMI`` without validating the input measurements."""
    weight, height = F.col("weight"), F.col("height")
    return players.withColumns(
        {
            "kg_weight": pounds_to_kilograms(weight),
            "m_height": centimetres_to_metres(height),
            "BMI": body_mass_index(weight, height),
        }
    )


def filter_optimal_players(
    bmi_df: DataFrame, low: float = OPTIMAL_BMI_LOW, high: float = OPTIMAL_BMI_HIGH
) -> DataFrame:
    """Return the rows whose unrounded BMI is between ``low`` and ``high``, inclusive."""
    return bmi_df.where(F.col("BMI").between(low, high))


def count_optimal_players(
    bmi_df: DataFrame, low: float = OPTIMAL_BMI_LOW, high: float = OPTIMAL_BMI_HIGH
) -> DataFrame:
    """Return a single-row count of the rows within the optimal BMI range."""
    return filter_optimal_players(bmi_df, low, high).agg(
        F.count("*").alias("nr_players_optimal_BMI")
    )


def count_non_optimal_players(
    bmi_df: DataFrame, low: float = OPTIMAL_BMI_LOW, high: float = OPTIMAL_BMI_HIGH
) -> DataFrame:
    """Return a single-row count of the rows outside the optimal BMI range, excluding null BMIs."""
    out_of_range = bmi_df.where(~F.col("BMI").between(low, high))
    return out_of_range.agg(F.count("*").alias("nr_players_non_optimal_BMI"))
