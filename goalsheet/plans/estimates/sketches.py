"""Per-season sketches. They are built map-side, so only sketches of bounded size are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.pairs import generate_unordered_pairs
from goalsheet.plans.matches import TEAM_ID_COLUMNS, all_not_null, sides

# Each sketch has 2 ** 14 buckets, giving a standard error of 0.8%.
_HLL_PRECISION = 14
_SKETCH_COLUMNS = ("matches", "teams", "pairings")


def season_sketches(matches: DataFrame) -> DataFrame:
    """Return ``nr_rows`` and HyperLogLog sketches of matches, teams and pairings per season."""

    def build_sketch(column: Column | str) -> Column:
        return F.hll_sketch_agg(column, _HLL_PRECISION)

    return (
        matches.where(all_not_null("season"))
        .groupBy("season")
        .agg(
            F.count("*").alias("nr_rows"),
            build_sketch("id").alias("matches"),
            F.hll_union(*map(build_sketch, TEAM_ID_COLUMNS)).alias("teams"),
            build_sketch(
                F.when(all_not_null(*TEAM_ID_COLUMNS), F.xxhash64(*TEAM_ID_COLUMNS))
            ).alias("pairings"),
        )
    )


def _estimate_distinct_count(sketch: str) -> Column:
    # The estimate of an unmerged sketch depends on input order. Merging the sketch with itself
    # makes the estimate depend only on the set of values.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(f"approx_{sketch}")


def estimate_season_counts(sketches_df: DataFrame) -> DataFrame:
    """Return the estimates per season, plus a rollup of all seasons in a row with a null season."""
    overall_df = sketches_df.agg(
        F.sum("nr_rows").alias("nr_rows"),
        *(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    )
    combined_df = sketches_df.unionByName(
        overall_df.where(all_not_null("nr_rows")), allowMissingColumns=True
    )
    return combined_df.select(
        "season", "nr_rows", *map(_estimate_distinct_count, _SKETCH_COLUMNS)
    )


def season_team_overlap(matches: DataFrame) -> DataFrame:
    """Estimate the number of teams shared by each pair of seasons by intersecting Theta sketches."""
    sketches_df = (
        sides(matches, "season")
        .where(all_not_null("season", "team_id"))
        .groupBy("season")
        .agg(F.theta_sketch_agg("team_id", _HLL_PRECISION).alias("teams"))
    )
    shared_team_count = F.theta_sketch_estimate(
        F.theta_intersection("lower.teams", "higher.teams")
    )
    return generate_unordered_pairs(sketches_df, "season").select(
        F.col("lower.season").alias("season_a"),
        F.col("higher.season").alias("season_b"),
        shared_team_count.alias("approx_shared_teams"),
    )
