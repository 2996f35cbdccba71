"""Telling ordinary groups from those that have too many rows for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.sizing import repartition_by_keys, sized_tasks
from goalsheet.sources.scratch import materialize

# How many rows of one key a task is given.
MAX_CHUNK_ROWS = 250_000
# Splitting a key costs an iterative job more in every pass, so its tasks take some 50 MB of rows.
MAX_ITERATIVE_CHUNK_ROWS = 1_000_000

# Up to this many hot keys become part of the plan; a longer list is stored as a table.
_MAX_INLINE_KEYS = 1000

ReportFn = Callable[[DataFrame], DataFrame]


def hot_keys(
    rows: DataFrame, keys: Sequence[str], piece_rows: int = MAX_CHUNK_ROWS
) -> DataFrame | None:
    """The keys with more than ``piece_rows`` rows and the number of ``pieces`` each one needs.

    This runs a counting job, and returns None if there is no such key.
    """
    pieces = F.ceil(F.count("*") / piece_rows).alias("pieces")
    hot = rows.groupBy(*keys).agg(pieces).where(F.col("pieces") > 1)
    found = hot.limit(_MAX_INLINE_KEYS + 1).toArrow()
    if found.num_rows > _MAX_INLINE_KEYS:
        return materialize(hot)
    return (
        rows.sparkSession.createDataFrame(found, hot.schema) if found.num_rows else None
    )


def split_by_hot_keys(
    rows: DataFrame, hot: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The rows of the ``hot_keys`` in ``hot``, and all other rows, without a shuffle.

    There is less than one hot key per piece of rows, so they are broadcast whatever the session's
    threshold. A shuffled join would sort each hot key in one task, which splitting is to avoid.
    """
    listed = F.broadcast(hot)
    return null_safe_join(rows, listed, keys, "semi"), null_safe_join(
        rows, listed, keys, "anti"
    )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    gathered: ReportFn,
    spread: ReportFn,
    piece_rows: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """Run a report whose groups are independent, with a single shuffle for the ordinary ones.

    Groups counted at ``piece_rows`` rows or fewer are partitioned by ``keys`` and passed to
    ``gathered``, where no aggregate or window within a group needs another shuffle. Larger groups
    are passed to ``spread`` as they are, which must give the same result without gathering one.
    Both get more tasks as the rows grow, for which the result of ``spread`` is stored at once.
    """
    with sized_tasks(rows) as tasks:
        hot = hot_keys(rows, keys, piece_rows)
        if hot is None:
            return gathered(repartition_by_keys(rows, keys, tasks))
        crowded, ordinary = split_by_hot_keys(rows, hot, keys)
        large = materialize(spread(crowded))
    return gathered(repartition_by_keys(ordinary, keys, tasks)).unionByName(large)
