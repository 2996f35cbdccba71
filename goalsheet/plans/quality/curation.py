"""Build a curated match table for reporting, with an audit trail for every discarded row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.plans.quality.repairs import match_season_repairs
from goalsheet.plans.quality.validation import broken_rules, reentered_matches
from goalsheet.sources.schemas import MATCH_RESULTS_SCHEMA
from goalsheet.sources.scratch import materialize

_REPAIRABLE_COLUMNS = ("season", "date")


def _is_valid() -> Column:
    return F.size("reasons") == 0


def classify_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate and repair matches, adding a ``disposition`` and retaining the original values.

    Matches that still fail validation are ``quarantined``. Among valid matches, the lowest id of
    each fixture is ``kept`` and its duplicates are marked ``reentered``.
    """
    repairs = materialize(match_season_repairs(matches).drop(*_REPAIRABLE_COLUMNS))
    repaired = materialize(
        null_safe_join(
            matches.groupBy(*MATCH_RESULTS_SCHEMA.names).count(), repairs, ["id"]
        )
        .withColumns({f"entered_{name}": F.col(name) for name in _REPAIRABLE_COLUMNS})
        .withColumns(
            {name: F.coalesce(f"repaired_{name}", name) for name in _REPAIRABLE_COLUMNS}
        )
        .withColumn("reasons", broken_rules())
    )
    duplicates = materialize(
        reentered_matches(repaired.where(_is_valid())).drop("same_score")
    )
    is_duplicate = F.col("first_id").isNotNull()
    disposition = (
        F.when(is_duplicate, "reentered")
        .when(_is_valid(), "kept")
        .otherwise("quarantined")
    )
    return null_safe_join(repaired, duplicates, ["id"]).withColumns(
        {
            "disposition": disposition,
            "kept_id": F.when(_is_valid(), F.coalesce("first_id", "id")),
            "reasons": F.when(is_duplicate, F.array(F.lit("reentered"))).otherwise(
                F.col("reasons")
            ),
        }
    )


def filter_kept_matches(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("disposition") == "kept").select(
        *MATCH_RESULTS_SCHEMA.names
    )


def discarded_matches(classified: DataFrame) -> DataFrame:
    """Return the discarded matches with their original values, ``reasons`` and ``kept_id``."""
    original_values = {name: F.col(f"entered_{name}") for name in _REPAIRABLE_COLUMNS}
    discarded = classified.where(F.col("disposition") != "kept").withColumns(
        original_values
    )
    return discarded.select(*MATCH_RESULTS_SCHEMA.names, "reasons", "kept_id")


def summarize_dispositions(classified: DataFrame) -> DataFrame:
    """Return the disposition and row count of each id. The counts sum to the input row count."""
    return classified.select(
        "id",
        F.col("count").alias("nr_rows"),
        *_REPAIRABLE_COLUMNS,
        F.col("repair").isNotNull().alias("repaired"),
        "disposition",
        "kept_id",
    )
