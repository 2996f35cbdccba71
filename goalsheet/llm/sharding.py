"""Split a corpus into shards of equal byte size by histogram sort, using only Spark SQL.

Documents are ordered by text hash, then by id, which randomises the corpus order and keeps
duplicates together. As in Solomonik and Kale (2010), boundaries are found before any text is
shuffled: each pass counts the exact bytes below a set of probe keys, then adds probes to the bins
where a boundary is still too far from its target. The documents are then shuffled once.

By default, shard boundaries fall only between distinct texts. Each shard is split in the same way
into pieces (range partitions), which may end anywhere, so that no task receives a whole shard or a
whole group of duplicates.
"""

import bisect
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.llm.frames import (
    literal_array,
    materialize_and_clean_shuffle,
    unique_column_name,
)
from goalsheet.session import get_shuffle_partitions
from goalsheet.sources.scratch import release

SortKey = tuple[int, int]

_MIN_LONG = -(2**63)
# Probes per pass, raised to two per unresolved boundary if that is more.
_NUM_PROBES = 4096
# A boundary within a shard may deviate from its target by this fraction of the piece size.
_PIECE_TOLERANCE = 0.25


def document_size(text: Column | str) -> Column:
    """Return the text's length in UTF-8 bytes, plus one for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _sort_key() -> Column:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MIN_LONG))
    return F.struct(
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"), doc_id.alias("id")
    )


def _bisect_probes(key: Column, probes: list[SortKey]) -> Column:
    """Count the sorted ``probes`` at or below ``key`` using binary search."""
    keys = [{"hash": text_hash, "id": doc_id} for text_hash, doc_id in probes]
    keys = literal_array(keys, "struct<hash: long, id: long>")
    steps = literal_array(
        [1 << bit for bit in reversed(range(len(probes).bit_length()))], "int"
    )

    def advance(position: Column, step: Column) -> Column:
        return F.when(
            F.get(keys, position + step - 1) <= key, position + step
        ).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)


class _HistogramBin(NamedTuple):
    """The documents between consecutive probes, with the cumulative bytes and rows before them."""

    probe: SortKey
    bytes_before: int
    rows_before: int
    size: int
    hashes: tuple[int, int]
    ids: tuple[int, int]

    @property
    def is_one_text(self) -> bool:
        return self.hashes[0] == self.hashes[1]

    def inner_probes(self, num_probes: int) -> set[SortKey]:
        """Return evenly spaced keys that split the bin, or an empty set if it has only one key."""
        low, high = self.ids if self.is_one_text else self.hashes
        points = {
            high - (high - low) * step // num_probes for step in range(num_probes)
        } - {low}
        return {
            (self.hashes[0], point) if self.is_one_text else (point, _MIN_LONG)
            for point in points
        }


def _build_histogram(keys: DataFrame, probes: list[SortKey]) -> list[_HistogramBin]:
    """Return the non-empty bins in key order. The first probe must be the lowest possible key."""
    ranges = [F.struct(F.min(field), F.max(field)) for field in ("key.hash", "key.id")]
    bin_stats = keys.groupBy(_bisect_probes(F.col("key"), probes).alias("bin"))
    bin_stats = bin_stats.agg(F.sum("size"), F.count("*"), *ranges)
    bins, bytes_before, rows_before = [], 0, 0
    for bin_number, size, num_rows, hashes, ids in sorted(bin_stats.collect()):
        bins.append(
            _HistogramBin(
                probes[bin_number - 1], bytes_before, rows_before, size, hashes, ids
            )
        )
        bytes_before = bytes_before + size
        rows_before = rows_before + num_rows
    return bins


def _find_splitters(
    keys: DataFrame, targets: list[tuple[float, float]], group_tolerance: float
) -> list[_HistogramBin]:
    """For each (byte offset, tolerance) target, return the bin that starts nearest to the offset.

    Targets nearest to the end of the corpus have no such bin and are omitted. A group of duplicate
    texts is split only if keeping it intact would miss the target by more than ``group_tolerance``.
    """
    probes = {
        (_MIN_LONG + step * (2**64 // _NUM_PROBES), _MIN_LONG)
        for step in range(_NUM_PROBES)
    }
    while True:
        bins = _build_histogram(keys, sorted(probes))
        offsets = [hist_bin.bytes_before for hist_bin in bins]
        splitters, edges, unresolved_bins = [], {(_MIN_LONG, _MIN_LONG)}, set()
        for target, tolerance in targets:
            index = bisect.bisect_right(offsets, target) - 1
            target_bin = bins[index]
            bytes_below = target - target_bin.bytes_before
            bytes_above = target_bin.size - bytes_below
            splitters += (
                bins[index + 1 : index + 2]
                if bytes_above < bytes_below
                else [target_bin]
            )
            edges.update(edge.probe for edge in bins[index : index + 2])
            if min(bytes_below, bytes_above) > max(
                tolerance, group_tolerance if target_bin.is_one_text else 0
            ):
                unresolved_bins.add(target_bin)
        probes_per_bin = max(2, _NUM_PROBES // max(len(unresolved_bins), 1))
        new_probes = set().union(
            *(hist_bin.inner_probes(probes_per_bin) for hist_bin in unresolved_bins)
        )
        if not new_probes:
            return splitters
        probes = edges | new_probes


def assign_shards(
    documents: DataFrame,
    num_shards: int = 8,
    tolerance: float = 0.001,
    piece_bytes: int = 2**29,
    part_groups: bool = False,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based, contiguous position within its shard.

    Identical texts form a group and share a shard. Each boundary deviates from an even split by
    ``document_size`` by at most ``tolerance`` times the shard size, or half the largest group. With
    ``part_groups`` a group may span shards, and the bound is half the largest document instead.
    The result is partitioned into pieces of at most about ``piece_bytes``.

    A null text is treated as empty and has size 1. Long texts are never split. A null ``doc_id``
    sorts first. Duplicate rows get consecutive slots in one shard. With too few groups some shards
    stay empty, and empty input gives an empty result. All columns are preserved, except that
    existing ``shard`` or ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("shards must be 1 or more")
    keys = materialize_and_clean_shuffle(
        documents.select(_sort_key().alias("key"), document_size("text").alias("size"))
    )
    total_bytes, max_doc_bytes = keys.agg(F.sum("size"), F.max("size")).first()
    shard_starts, piece_starts = [], []
    if total_bytes:
        target_size = total_bytes / num_shards
        targets = [
            (i * target_size, tolerance * target_size) for i in range(num_shards)
        ]
        shard_starts = _find_splitters(
            keys, targets, max_doc_bytes / 2 if part_groups else math.inf
        )
        num_pieces = max(
            math.ceil(total_bytes / piece_bytes),
            4 * get_shuffle_partitions(keys.sparkSession),
        )
        target_size = total_bytes / num_pieces
        targets = [
            (i * target_size, _PIECE_TOLERANCE * target_size + max_doc_bytes)
            for i in range(num_pieces)
        ]
        piece_starts = _find_splitters(keys, targets, 0)
    release(keys)

    starts = sorted(
        {start.rows_before: start for start in piece_starts + shard_starts}.values()
    )
    shard_offsets = [start.rows_before for start in shard_starts]
    shard_ids = [
        bisect.bisect_right(shard_offsets, start.rows_before) - 1 for start in starts
    ]
    first_slots = [
        start.rows_before - shard_offsets[shard_id]
        for start, shard_id in zip(starts, shard_ids)
    ]
    key_col = unique_column_name(documents, "key")
    piece_col = unique_column_name(documents, "piece")
    index_in_piece = (
        F.row_number().over(Window.partitionBy(piece_col).orderBy(key_col)) - 1
    )
    return (
        documents.withColumn(key_col, _sort_key())
        .withColumn(
            piece_col,
            _bisect_probes(F.col(key_col), [start.probe for start in starts]) - 1,
        )
        .withColumn(
            "slot",
            F.get(literal_array(first_slots, "long"), F.col(piece_col))
            + index_in_piece,
        )
        .withColumn("shard", F.get(literal_array(shard_ids, "int"), F.col(piece_col)))
        .drop(key_col, piece_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet, one new directory per shard, with no extra shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
