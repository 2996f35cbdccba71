"""Operators for change data feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *version_cols: Column | str
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, treating null versions as the oldest.

    Uses an aggregate rather than a window, so a key with many versions is reduced to one row per
    task before the shuffle. Rows with the same key and version must be exact duplicates.
    """
    values = F.struct(*(column for column in df.columns if column not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*version_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
