"""Pack pieces into fixed-length sequences using shortest-pack-first histogram packing.

Pieces of equal length are interchangeable, so the packing is computed on the length histogram
(Krell et al., 2021), whose size is independent of the corpus size. The result is a list of
patterns, each with the number of sequences that use it. The n-th piece of a given length is then
assigned to the n-th slot of that length in the patterns.
"""

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.llm.frames import (
    broadcast_if_small,
    literal_array,
    materialize_and_clean_shuffle,
)
from goalsheet.operators.skew import MAX_CHUNK_ROWS
from goalsheet.session import get_shuffle_partitions

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "repeats",
)


class Pattern(NamedTuple):
    """A layout of (length, repeats) ``runs``, longest first, and how many ``sequences`` use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def shortest_pack_first(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Assign lengths in descending order to the currently shortest packs.

    New packs are opened only for pieces that fit in no existing pack. Each length splits at most
    one pattern and opens at most two, so there are at most three patterns per length.
    """
    if not all(0 < length <= max_length for length in histogram):
        raise ValueError(f"Every length must be from 1 to {max_length}")
    heap: list[tuple[int, int, Pattern]] = []
    tiebreaker = itertools.count()

    def push_pattern(
        pack_length: int, runs: tuple[tuple[int, int], ...], sequences: int
    ) -> None:
        if pack_length and sequences:
            heapq.heappush(
                heap, (pack_length, next(tiebreaker), Pattern(runs, sequences))
            )

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0][0] + length <= max_length:
            pack_length, _, (runs, sequences) = heapq.heappop(heap)
            assigned = min(remaining, sequences)
            longer_runs, repeats = (
                (runs[:-1], runs[-1][1]) if runs[-1][0] == length else (runs, 0)
            )
            push_pattern(
                pack_length + length, (*longer_runs, (length, repeats + 1)), assigned
            )
            push_pattern(pack_length, runs, sequences - assigned)
            remaining -= assigned
        per_pack = max_length // length
        for repeats, sequences in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            push_pattern(length * repeats, ((length, repeats),), sequences)
    return sorted((pattern for _, _, pattern in heap), reverse=True)


def _build_placements(patterns: list[Pattern]) -> pa.Table:
    """Build one row per pattern run, with its range of piece ranks, first sequence and offset."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for runs, sequences in patterns:
        offset = 0
        for length, repeats in runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * sequences
            rows.append(
                (length, first_rank, next_rank[length], first_sequence, offset, repeats)
            )
            offset += length * repeats
        first_sequence += sequences
    row_type = pa.struct([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    return pa.Table.from_struct_array(pa.array(rows, row_type))


def _with_rank(
    pieces_df: DataFrame, histogram: Mapping[int, int], max_length: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each ``length``, ordered by the ``draw`` hash.

    To avoid skew, frequent lengths are split into hash ranges that are ranked in parallel.
    """
    target_rows = (
        sum(histogram.values()) // get_shuffle_partitions(pieces_df.sparkSession) // 4
    )
    range_rows = min(max(target_rows, 1), MAX_CHUNK_ROWS)
    num_ranges = [
        math.ceil(histogram.get(length, 0) / range_rows)
        for length in range(max_length + 1)
    ]
    num_ranges = F.get(literal_array(num_ranges, "long"), F.col("length").cast("int"))
    pieces_df = pieces_df.withColumn(
        "range", F.floor((F.col("draw") / 2.0**64 + 0.5) * num_ranges)
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("range")
    ) - F.col("count")
    offsets_df = pieces_df.groupBy("length", "range").count()
    offsets_df = materialize_and_clean_shuffle(
        offsets_df.select("length", "range", rank_offset.alias("earlier"))
    )
    window = Window.partitionBy("length", "range").orderBy(
        "draw", "piece.doc_id", "piece.start"
    )
    joined_df = pieces_df.join(broadcast_if_small(offsets_df), ["length", "range"])
    return joined_df.withColumn(
        "rank", F.col("earlier") + F.row_number().over(window) - 1
    )


def pack_pieces(pieces_df: DataFrame, max_length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    Sequence ids and offsets both start at 0 and have no gaps. Pieces of equal length are ranked by
    a hash, so the result is independent of partitioning. Duplicate rows are placed separately, and
    rows with a null length are dropped. All input columns are preserved, except that an existing
    ``sequence_id`` or ``offset`` is overwritten. Empty input returns an empty DataFrame.
    """
    pieces_df = materialize_and_clean_shuffle(
        pieces_df.where(F.col("length").isNotNull())
    )
    histogram = dict(pieces_df.groupBy("length").count().collect())
    placements = _build_placements(shortest_pack_first(histogram, max_length))
    placements = broadcast_if_small(
        pieces_df.sparkSession.createDataFrame(placements), 64
    )

    piece_hash = F.xxhash64("doc_id", "start").alias("draw")
    nested_df = pieces_df.select(F.struct("*").alias("piece"), "length", piece_hash)
    rank = F.col("rank")
    slot_index = rank - F.col("first_rank")
    placed_df = (
        _with_rank(nested_df, histogram, max_length)
        .join(placements, "length")
        .where((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("repeats")
    )
    offset = F.col("first_offset") + slot_index % F.col("repeats") * F.col("length")
    piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return placed_df.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    packed_df: DataFrame, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into training rows: ``sequence_id``, padded ``ids``, ``offsets``.

    ``offsets`` holds the start position of each piece, for masking attention between documents.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(ids, 4 * max_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
        "ids"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(pieces)
    return sequences_df.select(
        "sequence_id", padded_ids, F.col("pieces.offset").alias("offsets")
    )
