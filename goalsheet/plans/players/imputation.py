"""Imputation of missing player measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.functions.body import PLAUSIBLE_HEIGHT_RANGE_CM, body_mass_index
from goalsheet.operators.joins import with_summary_columns


def impute_weight(players: DataFrame) -> DataFrame:
    """Impute null or non-positive weights using least-squares linear regression on height.

    Coefficients and predictions are null if the training data has fewer than two distinct heights.
    """
    height = F.col("height")
    has_weight = F.coalesce(F.col("weight") > 0, F.lit(False))
    plausible_players = players.where(height.between(*PLAUSIBLE_HEIGHT_RANGE_CM))
    measurements = plausible_players.select("id", "height", "weight").distinct()

    has_distinct_heights = F.min(height) < F.max(height)
    coefficients = measurements.where(has_weight).agg(
        F.when(has_distinct_heights, F.regr_slope("weight", height)).alias("slope"),
        F.when(has_distinct_heights, F.regr_intercept("weight", height)).alias(
            "intercept"
        ),
    )
    predicted_weight = F.col("intercept") + F.col("slope") * height
    return with_summary_columns(measurements.where(~has_weight), coefficients).select(
        "id",
        "height",
        predicted_weight.alias("predicted_weight"),
        body_mass_index(predicted_weight, height).alias("predicted_bmi"),
        "slope",
        "intercept",
    )
