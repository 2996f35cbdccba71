"""Ordered work per key that holds up when one key has more rows than one task should sort.

A window partitioned by a key runs each key in one task. ``split_sequences`` first counts the rows
per key and cuts the long sequences into consecutive pieces. Work then runs per key and piece, and
only a small summary crosses from one piece to the next.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from goalsheet.operators.joins import null_safe_join
from goalsheet.operators.skew import MAX_CHUNK_ROWS, hot_keys, split_by_hot_keys
from goalsheet.session import get_shuffle_partitions
from goalsheet.sources.scratch import materialize


@dataclass(frozen=True)
class ChunkedSequences:
    """The rows of short sequences in ``whole``, and of long ones, if any, in ``split``.

    ``split`` has a ``piece`` column that counts 1, 2, ... along each key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    split: DataFrame | None

    @property
    def within_key(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def within_piece(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "piece").orderBy(*self.order)

    @property
    def across_pieces(self) -> WindowSpec:
        """The window over a key's pieces, for a table with one summary row per piece."""
        return Window.partitionBy(*self.keys).orderBy("piece")

    def all_pieces(self) -> DataFrame:
        """All rows with their ``piece``; a short sequence is its own piece 1."""
        whole = self.whole.withColumn("piece", F.lit(1))
        return whole if self.split is None else whole.unionByName(self.split)


def split_sequences(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    piece_rows: int = MAX_CHUNK_ROWS,
) -> ChunkedSequences:
    """Drop exact copies and cut each key's rows into pieces of at most ``piece_rows``.

    ``order`` must tell the distinct rows of a key apart. Counting runs a job, so pass ``rows``
    with their copies still in: the count is then a light scan, and short sequences lose their
    copies in the sort that they need anyway.
    """

    def without_copies(short: DataFrame) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy(*order)
        is_first = F.row_number().over(in_order) == F.rank().over(in_order)
        return short.withColumn("_first", is_first).where("_first").drop("_first")

    long_keys = hot_keys(rows, keys, piece_rows)
    if long_keys is None:
        return ChunkedSequences(keys, order, without_copies(rows), None)

    (needed,) = long_keys.agg(F.sum("pieces")).first()
    long, short = split_by_hot_keys(rows, long_keys, keys)
    split = _split_into_chunks(long.distinct(), keys, order, needed, piece_rows)
    return ChunkedSequences(keys, order, without_copies(short), split)


def _split_into_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    needed: int,
    piece_rows: int,
) -> DataFrame:
    """Sort across the cluster, and start a piece with every task and every ``piece_rows`` rows."""
    tasks = min(needed, get_shuffle_partitions(rows.sparkSession))
    # The id is the task's number times 2 ** 33 plus the row's position in the task.
    row_id = F.col("_row_id")
    # Range bounds come from a sample, so the outcome is stored for all readers to agree on it.
    ranges = materialize(
        rows.repartitionByRange(tasks, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .select(*rows.columns, (row_id - row_id % 2**33 % piece_rows).alias("_range"))
    )
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("_range"))
    pieces = materialize(
        ranges.select(*keys, "_range").distinct().withColumn("piece", number)
    )
    return null_safe_join(ranges, pieces, [*keys, "_range"]).drop("_range")


def with_lookback_columns(
    sequences: ChunkedSequences,
    depth: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window ``columns`` that read at most ``depth`` rows before the current one.

    Each piece borrows the last rows of the pieces before it and drops them again afterwards.
    """
    whole = sequences.whole.withColumns(columns(sequences.within_key))
    if sequences.split is None:
        return whole

    last_first = sequences.within_piece.orderBy(*map(F.desc, sequences.order))
    borrowed = (
        sequences.split.withColumn("_from_end", F.row_number().over(last_first))
        .where(F.col("_from_end") <= depth)
        .withColumn(
            "piece", F.explode(F.sequence(F.col("piece") + 1, F.col("piece") + depth))
        )
    )
    split = (
        sequences.split.unionByName(borrowed, allowMissingColumns=True)
        .withColumns(columns(sequences.within_piece))
        .where(F.col("_from_end").isNull())
    )
    return whole.unionByName(split.drop("_from_end", "piece"))


def with_running_total(sequences: ChunkedSequences, value: str) -> DataFrame:
    """Add a non-null column's sum up to each row, ``running_total``, and per key, ``total``."""
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)

    def sums(window: WindowSpec) -> dict[str, Column]:
        return {
            "running_total": F.sum(value).over(window),
            "total": F.sum(value).over(window.rowsBetween(*unbounded)),
        }

    whole = sequences.whole.withColumns(sums(sequences.within_key))
    if sequences.split is None:
        return whole

    piece = [*sequences.keys, "piece"]
    offsets = (
        sequences.split.groupBy(*piece)
        .agg(F.sum(value).alias(value))
        .withColumns(sums(sequences.across_pieces))
        .select(
            *piece, (F.col("running_total") - F.col(value)).alias("_before"), "total"
        )
    )
    running_total = F.col("_before") + F.sum(value).over(sequences.within_piece)
    split = null_safe_join(sequences.split, offsets, piece).withColumn(
        "running_total", running_total
    )
    return whole.unionByName(split.drop("piece", "_before"))


def compute_longest_runs(
    sequences: ChunkedSequences, conditions: Mapping[str, Column]
) -> DataFrame:
    """Per key, the lengths of runs of consecutive rows that meet each named, non-null condition.

    ``longest_<name>`` is the longest run and ``current_<name>`` the one open at the last row.
    """
    keys = sequences.keys
    lengths = [
        f"{kind}_{name}" for name in conditions for kind in ("longest", "current")
    ]
    whole = _summarize_runs(
        sequences.whole, keys, sequences.within_key, conditions
    ).select(*keys, *lengths)
    if sequences.split is None:
        return whole

    pieces = _summarize_runs(
        sequences.split, [*keys, "piece"], sequences.within_piece, conditions
    )
    pieces = pieces.withColumn("_end", F.sum("_size").over(sequences.across_pieces))
    earlier = sequences.across_pieces.rowsBetween(Window.unboundedPreceding, -1)
    size, end = F.col("_size"), F.col("_end")
    bridged, per_key = {}, []
    for name in conditions:
        longest = f"longest_{name}"
        current = f"current_{name}"
        last_break = F.max(F.when(F.col(current) < size, end - F.col(current)))
        # The run that opens a piece began after the last break in any piece before it.
        carried_in = end - size - F.coalesce(last_break.over(earlier), F.lit(0))
        bridged[longest] = F.greatest(longest, carried_in + F.col(f"opening_{name}"))
        per_key += [
            F.max(longest).alias(longest),
            (F.max(end) - F.coalesce(last_break, F.lit(0))).alias(current),
        ]
    return whole.unionByName(pieces.withColumns(bridged).groupBy(*keys).agg(*per_key))


def _summarize_runs(
    rows: DataFrame,
    group: Sequence[str],
    in_order: WindowSpec,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Per group: its ``_size`` and each condition's longest, opening and current run."""
    at, size = F.col("_at"), F.count("*")
    run_so_far, summaries = {}, []
    for name, holds in conditions.items():
        break_at = F.when(~holds, at)
        run_so_far[f"_run_{name}"] = at - F.coalesce(
            F.max(break_at).over(in_order), F.lit(0)
        )
        summaries += [
            F.max(f"_run_{name}").alias(f"longest_{name}"),
            F.coalesce(F.min(break_at) - 1, size).alias(f"opening_{name}"),
            (size - F.coalesce(F.max(break_at), F.lit(0))).alias(f"current_{name}"),
        ]
    numbered = rows.withColumn("_at", F.row_number().over(in_order).cast("long"))
    return (
        numbered.withColumns(run_so_far)
        .groupBy(*group)
        .agg(size.alias("_size"), *summaries)
    )
