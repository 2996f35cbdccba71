"""Size partitions by row count, so that more data means more tasks rather than larger ones.

Spark sizes scans and shuffles by compressed bytes. Rows of IDs and goals take about ten times as
much memory once a task sorts or hashes them.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from goalsheet.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    temporary_settings,
)

TASK_ROWS = 500_000


def _at_least_default_parallelism(df: DataFrame, tasks: int) -> int:
    return max(tasks, df.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def sized_tasks(*tables: DataFrame) -> Iterator[int]:
    """Temporarily size scans and shuffles to one task per ``TASK_ROWS`` rows of ``tables``.

    Counts the tables, which should already be materialized, and yields the number of tasks. The
    settings apply only to actions inside the ``with`` block; use ``repartition_by_keys`` for a
    result that is evaluated later.
    """
    spark = tables[0].sparkSession
    tasks = max(1, math.ceil(sum(table.count() for table in tables) / TASK_ROWS))
    min_partitions = str(_at_least_default_parallelism(tables[0], tasks))
    settings = {
        SHUFFLE_PARTITIONS_KEY: str(max(tasks, get_shuffle_partitions(spark))),
        "spark.sql.files.minPartitionNum": min_partitions,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": min_partitions,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    with temporary_settings(spark, settings if tasks > 1 else {}):
        yield tasks


def repartition_by_keys(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition ``df`` by ``keys`` into at least ``tasks`` partitions, whenever it is evaluated."""
    if tasks == 1:
        return df.repartition(*keys)
    return df.repartition(_at_least_default_parallelism(df, tasks), *keys)
