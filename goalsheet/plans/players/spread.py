"""BMI distribution statistics over deduplicated players with a non-null BMI."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.functions.arithmetic import sum_or_zero
from goalsheet.functions.body import OPTIMAL_BMI_HIGH, OPTIMAL_BMI_LOW
from goalsheet.operators.joins import with_summary_columns
from goalsheet.operators.quantiles import cumulative_distribution, median, quantile
from goalsheet.plans.players.bmi import with_bmi

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
OUTLIER_FENCE = 3.0

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 4000


def _distinct_player_bmi(players: DataFrame, *columns: Column | str) -> DataFrame:
    bmi_df = with_bmi(players).where(F.col("BMI").isNotNull())
    return bmi_df.select("id", *columns, "BMI").distinct()


def bmi_by_birth_year(players: DataFrame) -> DataFrame:
    """Return exact median BMI and counts below, in and above the optimal range per birth year."""

    def count_players_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    bmi = F.col("BMI")
    bmi_df = _distinct_player_bmi(
        players, F.year("birthday").cast("long").alias("birth_year")
    )
    return (
        cumulative_distribution(bmi_df, "BMI", ["birth_year"])
        .groupBy("birth_year")
        .agg(
            F.sum("count").alias("nr_players"),
            count_players_where(bmi < OPTIMAL_BMI_LOW).alias("nr_under"),
            count_players_where(bmi.between(OPTIMAL_BMI_LOW, OPTIMAL_BMI_HIGH)).alias(
                "nr_optimal"
            ),
            count_players_where(bmi > OPTIMAL_BMI_HIGH).alias("nr_over"),
            median("BMI").alias("median_bmi"),
        )
    )


def bmi_outliers(players: DataFrame, fence: float = OUTLIER_FENCE) -> DataFrame:
    """Return players with a BMI over ``fence`` interquartile ranges outside the exact quartiles."""
    bmi_df = _distinct_player_bmi(players, "height", "weight")
    quartiles = cumulative_distribution(bmi_df, "BMI").agg(
        quantile("BMI", Fraction(1, 4)).alias("q1"),
        quantile("BMI", Fraction(3, 4)).alias("q3"),
    )
    bmi = F.col("BMI")
    q1 = F.col("q1")
    q3 = F.col("q3")
    iqr_margin = fence * (q3 - q1)
    side = F.when(bmi < q1 - iqr_margin, "low").when(bmi > q3 + iqr_margin, "high")
    return (
        with_summary_columns(bmi_df, quartiles)
        .select(*bmi_df.columns, side.alias("side"), "q1", "q3")
        .where(F.col("side").isNotNull())
    )


def approx_bmi_quantiles(
    players: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return one row per percentile from a quantile sketch, or no rows if no player has a BMI."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = _distinct_player_bmi(players).agg(
        F.percentile_approx("BMI", probabilities, _PERCENTILE_ACCURACY).alias(
            "approx_bmi"
        ),
        F.count("*").alias("nr_players"),
    )
    return summary.withColumn(
        "percentile", F.lit(list(percentiles)).cast("array<long>")
    ).select(F.inline(F.arrays_zip("percentile", "approx_bmi")), "nr_players")
