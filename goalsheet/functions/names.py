"""Name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Blank names become null."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), " {2,}", " ")), F.lit(""))
