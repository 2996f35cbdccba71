"""Proposed corrections for unambiguous data entry errors. No tables are modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.functions.body import (
    PLAUSIBLE_HEIGHT_RANGE_CM,
    POUNDS_PER_KILOGRAM,
    body_mass_index,
)
from goalsheet.functions.seasons import (
    format_season_label,
    parse_season_start_year,
    season_start_year_from_date,
)
from goalsheet.operators.joins import null_safe_join
from goalsheet.plans.matches import LEAGUE_SEASON_KEYS, all_not_null, match_day

# Covers nearly all players. Interpreting kilograms as pounds gives an impossible BMI of 8 to 13.
_PLAUSIBLE_BMI_RANGE = (17, 29)
# Matches within this many days of their league season are treated as early or late, not misdated.
_SEASON_OVERRUN_DAYS = 14


def match_season_repairs(matches: DataFrame) -> DataFrame:
    """Return matches with a repairable season label or date, along with the corrected values.

    Missing labels, and malformed labels that start with the correct year, are derived from the
    date. A date one season away from a valid label is shifted by a year if it is well outside the
    league season's observed date range and the shifted date falls within that range.
    """
    season, date = F.col("season"), F.col("date")
    year_from_label = parse_season_start_year(season)
    year_from_date = season_start_year_from_date(date)
    season_bounds = (
        matches.where(all_not_null("league_id") & (year_from_label == year_from_date))
        .groupBy(*LEAGUE_SEASON_KEYS)
        .agg(
            F.min(match_day()).alias("first_day"), F.max(match_day()).alias("last_day")
        )
    )
    start_year = F.coalesce(year_from_label, year_from_date)
    shifted_date = date + F.make_ym_interval(start_year - year_from_date)
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    is_off_by_one_year = (
        (F.abs(year_from_label - year_from_date) == 1)
        & shifted_date.cast("date").between(first_day, last_day)
        & ~match_day().between(
            first_day - _SEASON_OVERRUN_DAYS, last_day + _SEASON_OVERRUN_DAYS
        )
    )
    is_malformed = year_from_label.isNull() & F.trim(season).startswith(
        year_from_date.cast("string")
    )
    repair_type = (
        F.when(season.isNull(), "missing_label")
        .when(is_malformed, "misspelt_label")
        .when(is_off_by_one_year, "date_a_year_off")
    )
    inconsistent = matches.where(
        date.isNotNull() & ~year_from_label.eqNullSafe(year_from_date)
    )
    repairable = null_safe_join(inconsistent, season_bounds, LEAGUE_SEASON_KEYS).where(
        repair_type.isNotNull()
    )
    return repairable.select(
        "id",
        "season",
        "date",
        repair_type.alias("repair"),
        format_season_label(start_year).alias("repaired_season"),
        shifted_date.alias("repaired_date"),
    ).distinct()


def player_unit_repairs(players: DataFrame) -> DataFrame:
    """Return players recorded in metres or kilograms, with values in centimetres and pounds.

    A unit counts as wrong if converting it turns an impossible height or BMI into a plausible one.
    """
    height, weight = F.col("height"), F.col("weight")
    is_in_metres = (height * 100).between(*PLAUSIBLE_HEIGHT_RANGE_CM)
    height_cm = F.when(is_in_metres, F.round(height * 100, 2)).otherwise(height)
    converted_weight = F.round(weight * POUNDS_PER_KILOGRAM)
    is_in_kilograms = body_mass_index(converted_weight, height_cm).between(
        *_PLAUSIBLE_BMI_RANGE
    )
    weight_lb = F.when(is_in_kilograms, converted_weight.cast("long")).otherwise(weight)
    repairable = players.where(is_in_metres | is_in_kilograms)
    return repairable.select(
        "id",
        "height",
        "weight",
        height_cm.alias("repaired_height"),
        weight_lb.alias("repaired_weight"),
        body_mass_index(weight_lb, height_cm).alias("repaired_bmi"),
    ).distinct()
