"""Cross-document byte-level substring deduplication using a sparse suffix array.

A window is ``min_bytes`` consecutive bytes of a document. Its anchor (minimizer) is the position
whose next few bytes have the smallest hash, so equal windows have their anchors at the same offset.
Adjacent windows usually share an anchor, and only suffixes that start at anchors are sorted. Each
suffix is shuffled with its stretch, the text covered by its windows, and matches are always
determined by comparing bytes.

1. Splitters sampled from the suffixes range-partition them into equal-sized buckets. Ties are
   broken by a hash of the position, so a very frequent passage is spread over many buckets.
2. Each bucket is sorted by multikey quicksort (Bentley and Sedgewick, 1997). Equal windows are
   identified from the longest common prefixes (LCP) of adjacent suffixes and of the reversed bytes
   before their anchors.
3. A window can have duplicates in another bucket only if its suffix shares a prefix with a
   splitter. Each bucket's earliest occurrences of such windows are compared across buckets.

As in blockwise suffix sorting (Karkkainen, 2007), the buckets are processed in a few passes over
the text, so that only a subset of the suffixes is on disk at any time.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.llm.frames import (
    group_round_robin,
    make_arrow_udf,
    materialize_and_clean_shuffle,
    unique_column_name,
    with_struct_fields,
)
from goalsheet.llm.splitters import SAMPLES_PER_RANGE, Splitters
from goalsheet.llm.words import (
    GOLDEN_MULTIPLIER,
    binary_array,
    list_array,
    sizes_to_offsets,
    find_runs,
    hash_sequences,
    struct_array,
    to_byte_buffer,
)
from goalsheet.session import add_library_to_worker_path
from goalsheet.sources.scratch import release

_BLOCK_BYTES = 2**17
_SNIPPET_WINDOWS = 20

# Each row is either a suffix starting ``anchor`` bytes into its stretch or, if ``end`` is set, a
# span already known to be a duplicate.
_SUFFIX_SCHEMA = (
    "bucket int, doc_id long, start int, end int, anchor int, stretch binary"
)
# Each row is either a duplicate span or a ``window`` that may also occur in other buckets.
_MATCH_SCHEMA = "doc_id long, start int, end int, window binary"
_RESULT_SCHEMA = "kept binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>"


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a uint64 matrix lexicographically.

    Each partition is split three ways around a random pivot from its current column, and rows equal
    to the pivot advance to the next column. All active partitions are split in one vectorised step.
    """
    num_rows = len(keys)
    keys = np.column_stack([keys, np.arange(num_rows, dtype=np.uint64)])
    order = np.empty(num_rows, np.intp)
    rows = np.random.default_rng(0).permutation(num_rows)
    values = keys[rows, 0]
    partitions = np.zeros(num_rows, np.intp)
    starts = depths = np.zeros(1, np.intp)
    while len(rows):
        pivots = np.empty(len(starts), np.uint64)
        pivots[partitions] = values
        pivots = pivots[partitions]
        partitions = 3 * partitions + (values >= pivots) + (values > pivots)
        sizes = np.bincount(partitions, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + np.cumsum(sizes, axis=1) - sizes).ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_active = sizes.ravel() > 1
        is_unsorted = is_active[partitions]
        finished = np.flatnonzero(~is_unsorted)
        tied = np.flatnonzero(is_unsorted & (values == pivots))
        order[starts[partitions[finished]]] = rows[finished]
        values[tied] = keys[rows[tied], depths[partitions[tied]]]
        rows = rows[is_unsorted]
        values = values[is_unsorted]
        partitions = (np.cumsum(is_active) - 1)[partitions[is_unsorted]]
        starts = starts[is_active]
        depths = depths[is_active]
    return order


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of ``width`` columns whose row i has its first ``lengths[i]`` entries set."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def _to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return the given substrings of ``data`` as zero-padded matrix rows."""
    matrix = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    matrix *= _length_mask(lengths, width)
    return matrix


def _gather_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    width = lengths.max(initial=1)
    concatenated = _to_padded_matrix(data, starts, lengths, width)[
        _length_mask(lengths, width)
    ]
    return binary_array(concatenated, sizes_to_offsets(lengths)).cast(pa.binary())


def _words(strings: np.ndarray) -> np.ndarray:
    """Convert padded strings to 64-bit words that preserve lexicographic byte order."""
    return strings.view(">u8").astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_mismatch = left != right
    is_mismatch[:, -1] = True
    return is_mismatch.argmax(axis=1)


class _Sorted(NamedTuple):
    """The sort order of a set of strings, and each string's LCP length with its predecessor."""

    order: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, strings: np.ndarray) -> "_Sorted":
        order = multikey_quicksort(_words(strings))
        strings = strings[order]
        lcp = np.zeros(len(order), np.intp)
        lcp[1:] = _common_prefix_length(strings[1:], strings[:-1])
        return cls(order, lcp)

    def has_equal(self, length: int) -> np.ndarray:
        """Flag, in sorted order, the strings that share a ``length``-byte prefix with another."""
        matches_previous = self.shared >= length
        return matches_previous | np.roll(matches_previous, -1)

    def classes(self, length: int) -> np.ndarray:
        """Return the equivalence class id of each string's ``length``-byte prefix; 0 if unique."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = (np.cumsum(self.shared < length) + 1) * self.has_equal(
            length
        )
        return class_ids


def _has_earlier_duplicate(class_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Flag the entries whose class also occurs in a document with a smaller id."""
    order = np.argsort(class_ids)
    is_duplicate = np.empty(len(class_ids), bool)
    starts, sizes = find_runs(class_ids[order])
    documents = documents[order]
    is_duplicate[order] = documents > np.repeat(
        np.minimum.reduceat(documents, starts), sizes
    )
    return is_duplicate


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row. Positions must increase across rows."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    rows = rows[order]
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    return starts[is_first], ends[np.roll(is_first, -1)], rows[is_first]


class _Stretches(NamedTuple):
    """Ranges of ``data``, each covered by the windows of one anchor, with their source rows."""

    data: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def where(self, mask: np.ndarray) -> "_Stretches":
        return _Stretches(self.data, *(column[mask] for column in self[1:]))

    def draws(self, documents: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Hash each anchor's document id and position into a tiebreaker stable across passes."""
        return hash_sequences(
            [documents[self.rows], self.anchors - text_offsets[self.rows]]
        )

    def columns(
        self, documents: np.ndarray, text_offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        """Build the columns to shuffle, emitting local duplicates directly as spans."""
        documents = documents[self.rows]
        text_starts = text_offsets[self.rows]
        strings = _gather_substrings(self.data, self.starts, self.ends - self.starts)
        is_duplicate = _has_earlier_duplicate(
            strings.dictionary_encode().indices.to_numpy(), documents
        )
        return {
            "doc_id": pa.array(documents),
            "start": pa.array(self.starts - text_starts, pa.int32()),
            "end": pa.array(self.ends - text_starts, pa.int32(), mask=~is_duplicate),
            "anchor": pa.array(
                self.anchors - self.starts, pa.int32(), mask=is_duplicate
            ),
            "stretch": pc.if_else(is_duplicate, None, strings),
        }


@dataclass(frozen=True)
class _RepeatedWindowSearch:
    """The stages of the search for repeated windows of ``length`` bytes."""

    length: int

    @property
    def lead(self) -> int:
        """The number of leading suffix bytes contained in every window of its anchor."""
        return max(self.length // 3, 1)

    @property
    def width(self) -> int:
        """The window length plus at least one padding byte, rounded up to a multiple of 8."""
        return self.length // 8 * 8 + 8

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the first position in each window whose ``lead`` bytes have the minimum hash."""
        padded = np.append(data, np.zeros(8, np.uint8))
        count = len(data) - self.lead + 1
        words = np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()
        hashes = np.zeros(count, np.uint64)
        scratch = np.empty(count, np.uint64)
        for shift in range(0, self.lead, 8):
            # An even multiplier shifts out the bytes of the last word that lie beyond ``lead``.
            multiplier = int(GOLDEN_MULTIPLIER) ** (shift + 1) << 8 * max(
                shift + 8 - self.lead, 0
            )
            hashes += np.multiply(
                words[shift : shift + count], multiplier % 2**64, out=scratch
            )
        hashes.view("<u4")[::2] = np.arange(count, dtype=np.uint32)
        num_covered = 1
        num_candidates = self.length - self.lead + 1
        while step := min(num_covered, num_candidates - num_covered):
            count = count - step
            num_covered = num_covered + step
            hashes, scratch = (
                np.minimum(hashes[:count], hashes[step:], out=scratch[:count]),
                hashes,
            )
        return hashes.astype(np.uint32)

    def _stretches(self, texts: pa.Array) -> Iterator[tuple[_Stretches, np.ndarray]]:
        """Yield the stretches of each block, with the text offsets relative to that block.

        Blocks never split a stretch, so every pass finds the same stretches regardless of batching.
        """
        (data, offsets), block_start = to_byte_buffer(texts), 0
        while block_start + self.length <= len(data):
            block = data[block_start : block_start + _BLOCK_BYTES + 2 * self.length]
            anchors = self._anchors(block)
            text_offsets = offsets - block_start
            # Also end a run where the windows start or stop crossing into the next text.
            is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [False]])
            limits = np.append(text_offsets, text_offsets - self.length + 1)
            is_boundary[limits[(limits >= 0) & (limits <= len(anchors))]] = True
            boundaries = np.flatnonzero(is_boundary)
            starts = boundaries[:-1]
            ends = boundaries[1:] + self.length - 1
            rows = np.searchsorted(text_offsets, starts, "right") - 1
            stretches = _Stretches(
                block, starts, anchors[starts].astype(np.intp), ends, rows
            )
            yield stretches.where(ends <= text_offsets[rows + 1]), text_offsets
            block_start += boundaries[-1]

    def _keys(
        self, stretches: _Stretches, documents: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Build the suffix sort keys: the padded leading bytes, then the tiebreaker hash."""
        keys = _to_padded_matrix(
            stretches.data,
            stretches.anchors,
            stretches.ends - stretches.anchors,
            self.width + 8,
        )
        keys.view(">i8")[:, -1] = stretches.draws(documents, text_offsets)
        return keys

    def sample(
        self, interval: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sample the sort keys of about one in ``interval`` suffixes, from random text snippets."""
        snippet_interval = math.isqrt(interval)
        snippet_bytes = _SNIPPET_WINDOWS * self.length
        for batch in batches:
            data = to_byte_buffer(batch["text"])[0]
            rng, starts = np.random.default_rng(len(data)), np.arange(
                0, len(data), snippet_bytes
            )
            starts = starts[rng.integers(snippet_interval, size=len(starts)) == 0]
            snippets = pa.array(
                [data[start : start + snippet_bytes].tobytes() for start in starts],
                pa.binary(),
            )
            snippet_ids = rng.integers(2**63, size=len(starts))
            for stretches, text_offsets in self._stretches(snippets):
                stretches = stretches.where(
                    rng.random(len(stretches.rows)) * interval < snippet_interval
                )
                keys = map(bytes, self._keys(stretches, snippet_ids, text_offsets))
                yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    def send(
        self,
        splitters: Broadcast,
        bucket_range: range,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit the suffixes whose bucket is in ``bucket_range``."""
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for stretches, text_offsets in self._stretches(batch["text"]):
                bucket_ids = splitters.value.ranges_of(
                    self._keys(stretches, doc_ids, text_offsets)
                )
                in_range = (bucket_ids >= bucket_range.start) & (
                    bucket_ids < bucket_range.stop
                )
                columns = stretches.where(in_range).columns(doc_ids, text_offsets)
                yield pa.record_batch({"bucket": bucket_ids[in_range], **columns})

    def search(self, splitters: Splitters, bucket: pa.Table) -> pa.Table:
        """Sort a bucket; return its duplicate spans and the windows needing a cross-bucket check."""
        bounds = splitters.around(bucket["bucket"][0].as_py())[:, : self.width]
        spans = bucket.select(["doc_id", "start", "end"]).drop_null()
        bucket = bucket.filter(bucket["end"].is_null())
        data, offsets = to_byte_buffer(bucket["stretch"].combine_chunks())
        bytes_before = bucket["anchor"].to_numpy()
        bytes_after, anchors = (
            np.diff(offsets) - bytes_before,
            offsets[:-1] + bytes_before,
        )
        suffixes = _to_padded_matrix(data, anchors, bytes_after, self.width)
        splitter_lcp = np.zeros(len(suffixes), np.intp)
        for bound in bounds:
            splitter_lcp = np.maximum(
                splitter_lcp, _common_prefix_length(suffixes, bound)
            )

        # Most suffixes have a unique prefix and can be pruned.
        forwards = _Sorted.of(suffixes)
        is_candidate = forwards.has_equal(self.lead) | (
            splitter_lcp[forwards.order] >= self.lead
        )
        candidates = forwards.order[is_candidate]
        forwards = _Sorted(np.arange(len(candidates)), forwards.shared[is_candidate])
        bytes_before, bytes_after, anchors, splitter_lcp = (
            column[candidates]
            for column in (bytes_before, bytes_after, anchors, splitter_lcp)
        )
        backwards = _Sorted.of(
            _to_padded_matrix(data[::-1], len(data) - anchors, bytes_before, self.width)
        )
        doc_ids = bucket["doc_id"].to_numpy()[candidates]
        positions = bucket["start"].to_numpy()[candidates] + bytes_before

        # All windows of a stretch contain its anchor, so the duplicate ones form a single span.
        starts = positions.copy()
        ends = np.full_like(positions, -1)
        matches = [spans]
        for left_len in range(self.length - self.lead + 1):
            right_len = self.length - left_len
            is_earliest = (bytes_before >= left_len) & (bytes_after >= right_len)
            left = backwards.classes(left_len)
            right = forwards.classes(right_len)
            indices = np.flatnonzero(is_earliest & (left > 0) & (right > 0))
            duplicates = indices[
                _has_earlier_duplicate(
                    right[indices] << 32 | left[indices], doc_ids[indices]
                )
            ]
            starts[duplicates] = positions[duplicates] - left_len
            ends[duplicates] = np.maximum(
                ends[duplicates], positions[duplicates] + right_len
            )
            is_earliest[duplicates] = False
            indices = np.flatnonzero(is_earliest & (splitter_lcp >= right_len))
            windows = data[
                (anchors[indices, None] + np.arange(-left_len, right_len)).ravel()
            ]
            windows = binary_array(windows, np.arange(len(indices) + 1) * self.length)
            columns = [
                doc_ids[indices],
                positions[indices] - left_len,
                windows.cast(pa.binary()),
            ]
            matches.append(pa.table(columns, ["doc_id", "start", "window"]))
        matches.append(
            pa.table([doc_ids, starts, ends], spans.column_names).filter(ends >= 0)
        )
        return pa.concat_tables(matches, promote_options="default").combine_chunks()


def _sample_splitters(
    texts: DataFrame, window_search: _RepeatedWindowSearch, bucket_rows: int
) -> Splitters:
    step = min(SAMPLES_PER_RANGE, bucket_rows)
    sample_df = texts.mapInArrow(
        partial(window_search.sample, bucket_rows // step), "key binary"
    )
    return Splitters.from_sample(sample_df, step, window_search.width + 8)


def _find_cross_bucket_spans(matches_df: DataFrame, length: int) -> DataFrame:
    """Return the spans of unresolved windows that occur in an earlier document in another bucket."""
    windows_df = matches_df.where(F.col("window").isNotNull())
    earliest_df = windows_df.groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    duplicates_df = windows_df.join(earliest_df, ["window", "doc_id"], "anti")
    return duplicates_df.select(
        "doc_id", "start", (F.col("start") + length).alias("end")
    )


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = 50, bucket_rows: int = 2**17, passes: int = 2
) -> DataFrame:
    """Return, per ``doc_id``, the byte ``spans`` that also occur in a document with a smaller id.

    Documents without duplicates are omitted. Spans are at least ``min_bytes`` long, may overlap and
    are unordered. Each task sorts about ``bucket_rows`` suffixes at a time, and a large corpus is
    shuffled in up to ``passes`` passes.
    """
    if min(min_bytes, bucket_rows, passes) < 1:
        raise ValueError("min_bytes, bucket_rows and passes must be 1 or more")
    spark = documents.sparkSession
    window_search = _RepeatedWindowSearch(min_bytes)
    add_library_to_worker_path(spark)
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).dropna()
    splitters = spark.sparkContext.broadcast(
        _sample_splitters(texts_df, window_search, bucket_rows)
    )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return window_search.search(splitters.value, bucket)

    pass_dfs = []
    for bucket_range in splitters.value.passes(passes):
        suffixes_df = texts_df.mapInArrow(
            partial(window_search.send, splitters, bucket_range), _SUFFIX_SCHEMA
        )
        pass_dfs.append(
            materialize_and_clean_shuffle(
                group_round_robin(
                    suffixes_df, "bucket", len(bucket_range)
                ).applyInArrow(search_bucket, _MATCH_SCHEMA)
            )
        )
    splitters.destroy()

    matches_df = reduce(DataFrame.union, pass_dfs)
    spans_df = (
        matches_df.drop("window")
        .dropna()
        .union(_find_cross_bucket_spans(matches_df, min_bytes))
    )
    spans_df = spans_df.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    spans_df = materialize_and_clean_shuffle(spans_df)
    release(*pass_dfs)
    return spans_df


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        np.minimum(offsets[rows] + field.to_numpy(), offsets[rows + 1])
        for field in spans.flatten().flatten()
    )
    starts, ends, rows = _merge_spans(
        *(column[starts < ends] for column in (starts, ends, rows))
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    removed_counts = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    merged_spans = struct_array(start=starts - offsets[rows], end=ends - offsets[rows])
    return struct_array(
        kept=binary_array(kept_bytes, offsets - sizes_to_offsets(removed_counts)).cast(
            pa.binary()
        ),
        n_bytes=np.diff(offsets),
        n_removed=removed_counts,
        spans=list_array(np.bincount(rows, minlength=len(texts)), merged_spans),
    )


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 50, **options
) -> DataFrame:
    """Remove every run of ``min_bytes`` UTF-8 bytes that also occurs under a smaller ``doc_id``.

    Returns every input row with ``kept`` (the remaining bytes, which may end mid-character),
    ``n_bytes`` (the original length), ``n_removed`` and ``spans`` (the maximal removed runs,
    end-exclusive). These overwrite input columns of the same name; other columns are preserved.
    Substrings are matched against the original input, may overlap and never cross documents.
    ``options`` are passed to ``find_repeated_spans``.

    Null text is treated as empty, very long text is searched in full, and empty input returns no
    rows. Duplicates within a document are kept. Rows that share a ``doc_id`` are assumed to be
    copies: they are not deduplicated against each other and have the same positions removed. Rows
    with a null ``doc_id`` are excluded from matching.
    """
    join_key = unique_column_name(documents, "owner")
    spans_col = unique_column_name(documents, "found")
    spans_df = find_repeated_spans(documents, min_bytes, **options).toDF(
        join_key, spans_col
    )
    joined_df = documents.join(spans_df, F.col("doc_id") == F.col(join_key), "left")
    result = make_arrow_udf(_remove_spans, _RESULT_SCHEMA)(
        F.col("text").cast("binary"), spans_col
    )
    return with_struct_fields(joined_df, result).drop(join_key, spans_col)
