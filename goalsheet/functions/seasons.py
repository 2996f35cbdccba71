"""Season labels. A season runs from July to June and is formatted like ``2015/2016``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default season for single-season reports and model tests.
DEFAULT_SEASON = "2015/2016"

_SEASON_START_MONTH = 7


def parse_season_start_year(season: Column) -> Column:
    """Return the start year of a valid label (two consecutive years), otherwise null."""
    start_year = F.substring(season, 1, 4).try_cast("int")
    end_year = F.substring(season, 6, 4).try_cast("int")
    return F.when(
        season.rlike(r"\A[0-9]{4}/[0-9]{4}\z") & (end_year == start_year + 1),
        start_year,
    )


def format_season_label(start_year: Column) -> Column:
    """Return the label of the season that starts in ``start_year``."""
    return F.format_string("%04d/%04d", start_year, start_year + 1)


def season_start_year_from_date(date: Column) -> Column:
    """Return the start year of the season that contains a date or timestamp."""
    return F.year(date) - (F.month(date) < _SEASON_START_MONTH).cast("int")
