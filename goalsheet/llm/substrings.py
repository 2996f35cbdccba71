"""Cross-document passage deduplication using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks of words, so that every window of ``min_words`` words
is fully contained in one block. Every block is a reference for the documents with a greater id.

1. An index of window hashes finds the reference blocks that can yield a long factor for a block.
   Only the earliest block containing a window is needed, so the number of parses is linear rather
   than quadratic in the number of documents that share a passage.
2. Each block is greedily factored against the words of those references (Kuruppu, Puglisi and
   Zobel, 2010). Long factors become the duplicate spans, so only exact matches are ever removed.

A document's references are usually collected into a single row. A document assembled from many
sources can need one reference per window, hundreds of times its own size, so its blocks are
factored separately and only the resulting spans are collected.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.llm.frames import (
    broadcast_if_small,
    make_arrow_udf,
    salted_join,
    materialize_and_clean_shuffle,
    total_text_bytes,
    unique_column_name,
    with_struct_fields,
)
from goalsheet.llm.records import Records, Shards, array_schema, records_of, select
from goalsheet.llm.words import (
    iter_chunks,
    sizes_to_offsets,
    positions_within_ranges,
    release_unused_memory,
    find_runs,
    hash_sequences,
    split_words,
    hash_words,
)
from goalsheet.session import add_library_to_worker_path, get_shuffle_partitions
from goalsheet.sources.scratch import release

Span = tuple[int, int]

_SEED_WORDS = 3
# Bytes of text indexed per chunk, and covered by each index shard.
_INDEX_BYTES = 4 * 2**20
_WHITESPACE_PATTERN = re.compile(rb"(\s+)")

# If ``gap`` is 0, the record means that the block contains the window with hash ``key``. Otherwise
# it links the block to block ``reference`` of document ``doc_id - gap``.
_RECORD_FIELDS = {
    "key": "long",
    "doc_id": "long",
    "block": "int",
    "gap": "long",
    "reference": "int",
}
_LINK_SCHEMA = "doc_id long, block int, reference_id long, reference int"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = f"text string, n_words long, n_removed long, spans {_SPANS_SCHEMA}"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _iter_seeds(words: Sequence[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[shift:] for shift in range(length)))


class ReferenceIndex:
    """An index from each seed (a short word n-gram) to its positions in a reference block."""

    def __init__(self, words: Sequence[bytes], min_words: int):
        self._words, self._min_words = words, min_words
        self._seed_words = min(_SEED_WORDS, min_words)
        self._positions = defaultdict(list)
        for position, seed in enumerate(_iter_seeds(words, self._seed_words)):
            self._positions[seed].append(position)

    def long_factors(self, words: Sequence[bytes]) -> Iterator[Span]:
        """Yield spans covering exactly the windows of ``words`` that also occur in the reference.

        The parse takes the longest match at each step. A greedy factor boundary can fall inside a
        long match, so the next step starts with the seed that straddles the boundary, and each
        match of that seed is also extended backwards.
        """
        reference = self._words
        seed_words = self._seed_words
        resume_at = 0
        for start, positions in enumerate(
            map(self._positions.get, _iter_seeds(words, seed_words))
        ):
            if positions is None or start < resume_at:
                continue
            for position in positions:
                shift = position - start
                match_start, match_end = start, start + seed_words
                min_start = max(0, -shift)
                max_end = min(len(words), len(reference) - shift)
                while (
                    match_end < max_end
                    and words[match_end] == reference[match_end + shift]
                ):
                    match_end += 1
                while (
                    match_start > min_start
                    and words[match_start - 1] == reference[match_start - 1 + shift]
                ):
                    match_start -= 1
                if match_end - match_start >= self._min_words:
                    yield match_start, match_end
                if match_end - match_start == len(words):
                    return
                resume_at = max(resume_at, match_end - seed_words + 1)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[Span]) -> bytes:
    """Remove the words in ``spans``, and the whitespace after each of them, from ``text``."""
    words_and_spaces = _WHITESPACE_PATTERN.split(text.strip())
    starts, ends = zip(*spans)
    kept_spans = zip((0, *ends), (*starts, len(words_and_spaces)))
    return b"".join(
        b"".join(words_and_spaces[2 * a : 2 * b]) for a, b in kept_spans
    ).rstrip()


def _link_to_earliest(records: Records) -> tuple[np.ndarray, Records]:
    """Return a mask of the windows in their earliest document, and distinct links for the rest."""
    is_window = records["gap"] == 0
    order = np.flatnonzero(is_window)
    order = order[np.argsort(records["key"][order])]
    sizes = find_runs(records["key"][order])[1]
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    doc_ids = records["doc_id"][order]
    block_ids = records["block"][order]
    starts = sizes_to_offsets(sizes)[:-1]
    gaps = doc_ids - np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
    is_duplicate = gaps != 0
    candidate_blocks = np.where(is_duplicate, np.iinfo(np.int32).max, block_ids)
    references = np.repeat(np.minimum.reduceat(candidate_blocks, starts), sizes)

    _, *existing_links = select(records, np.flatnonzero(~is_window)).values()
    new_links = (
        column[is_duplicate] for column in (doc_ids, block_ids, gaps, references)
    )
    links = list(map(np.append, existing_links, new_links))
    keys, unique_indices = np.unique(
        hash_sequences(column.astype(np.int64) for column in links), return_index=True
    )
    is_window[order[is_duplicate]] = False
    return is_window, dict(
        zip(_RECORD_FIELDS, [keys, *(column[unique_indices] for column in links)])
    )


def _preaggregate_windows(records: Records) -> Records:
    """Keep each window in its earliest document and replace later occurrences with links."""
    is_earliest, links = _link_to_earliest(records)
    return {
        name: np.append(records[name][is_earliest], links[name])
        for name in _RECORD_FIELDS
    }


def _partition_by_key(shards: Shards, records: Records) -> np.ndarray:
    return (records["key"] >> 32) * shards.count >> 31


def _find_shard_links(rows: pa.Table) -> pa.Table:
    _, doc_ids, block_ids, gaps, references = _link_to_earliest(records_of(rows))[
        1
    ].values()
    release_unused_memory()
    columns = [doc_ids, block_ids, doc_ids - gaps, references]
    return pa.table(columns, ["doc_id", "block", "reference_id", "reference"])


@dataclass(frozen=True)
class _BlockLayout:
    """Block b of a document contains ``windows`` windows, starting at word ``b * windows``."""

    min_words: int
    windows: int

    @property
    def words(self) -> int:
        return self.windows + self.min_words - 1

    def _windows_of(self, chunk: pa.RecordBatch) -> Records:
        words = split_words(chunk["text"])
        hashes = hash_words(words.vocabulary)[words.codes]
        num_windows = max(len(hashes) - self.min_words + 1, 0)
        keys = hash_sequences(
            hashes[shift : shift + num_windows] for shift in range(self.min_words)
        )
        positions = positions_within_ranges(words.counts)
        starts = np.flatnonzero(
            positions <= np.repeat(words.counts - self.min_words, words.counts)
        )
        return {
            "key": keys[starts],
            "doc_id": np.repeat(chunk["doc_id"].to_numpy(), words.counts)[starts],
            "block": (positions[starts] // self.windows).astype(np.int32),
            "gap": np.zeros(len(starts), np.int64),
            "reference": np.zeros(len(starts), np.int32),
        }

    def index(
        self, shards: Shards, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each chunk's earliest windows, replacing duplicates with links before the shuffle."""
        for chunk in iter_chunks(batches, _INDEX_BYTES):
            records = _preaggregate_windows(self._windows_of(chunk))
            yield from shards.scatter(
                records, _partition_by_key(shards, records)
            ).to_batches()

    def _spans(self, words: list[bytes], references: list[dict]) -> Iterator[Span]:
        for reference in references:
            reference_index = ReferenceIndex(reference["words"].split(), self.min_words)
            for block in reference["blocks"]:
                offset = block * self.windows
                for start, end in reference_index.long_factors(
                    words[offset : offset + self.words]
                ):
                    yield offset + start, offset + end

    def factor(self, targets: pa.Array, references: pa.Array) -> pa.Array:
        """Return the long factors of each target block against its paired reference block."""

        def find_spans(target: pa.Scalar, reference: pa.Scalar) -> list[Span]:
            reference = ReferenceIndex(reference.as_py().split(), self.min_words)
            return _merge_spans(reference.long_factors(target.as_py().split()))

        return pa.array(map(find_spans, targets, references), _SPANS_ARROW_TYPE)

    def cut(
        self, texts: pa.Array, references: pa.Array, precomputed_spans: pa.Array
    ) -> pa.Array:
        """Remove each text's precomputed spans and its long factors against its references."""
        word_counts, all_spans = [], []

        def iter_deduplicated_texts() -> Iterator[bytes | None]:
            for text, doc_references, doc_spans in zip(
                texts, references, precomputed_spans
            ):
                text = text.as_py()
                words = (text or b"").split()
                doc_spans = [
                    (span["start"], span["end"]) for span in doc_spans.as_py() or []
                ]
                spans = _merge_spans(
                    [*doc_spans, *self._spans(words, doc_references.as_py() or [])]
                )
                word_counts.append(len(words))
                all_spans.append(spans)
                yield _remove_spans(text, spans) if spans else text

        fields = {
            "text": pa.array(iter_deduplicated_texts(), pa.binary()).view(pa.string()),
            "n_words": pa.array(word_counts, pa.int64()),
            "n_removed": pa.array(
                [sum(b - a for a, b in spans) for spans in all_spans], pa.int64()
            ),
            "spans": pa.array(all_spans, _SPANS_ARROW_TYPE),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def tokenise_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _find_reference_links(
    texts_df: DataFrame, layout: _BlockLayout, shards: Shards | None
) -> DataFrame:
    """Link each block to the reference blocks containing the earliest occurrences of its windows.

    The same link is found by every shard that holds one of its windows, so links are deduplicated
    in a second shuffle, packed as arrays, and only then expanded into rows.
    """
    if shards is None:
        min_shards = total_text_bytes(texts_df) // _INDEX_BYTES + 1
        shards = Shards(max(min_shards, get_shuffle_partitions(texts_df.sparkSession)))
    schema = array_schema(_RECORD_FIELDS)
    partitioner = partial(_partition_by_key, shards)

    def emit_links(rows: pa.Table) -> pa.Table:
        links = _link_to_earliest(records_of(rows))[1]
        release_unused_memory()
        return shards.scatter(links, partitioner(links))

    windows_df = texts_df.mapInArrow(partial(layout.index, shards), schema)
    links_df = shards.gather(
        windows_df, partitioner, _preaggregate_windows
    ).applyInArrow(emit_links, schema)
    return shards.gather(links_df, partitioner, _preaggregate_windows).applyInArrow(
        _find_shard_links, _LINK_SCHEMA
    )


def _extract_block_words(
    texts_df: DataFrame, blocks_df: DataFrame, layout: _BlockLayout
) -> DataFrame:
    """Replace ``text`` with the ``words`` of each ``doc_id`` and ``block`` in ``blocks_df``."""
    passthrough_cols = texts_df.drop("text").columns
    blocks_df = blocks_df.groupBy("doc_id").agg(F.collect_set("block").alias("wanted"))
    block_words = F.slice(
        "words", (F.col("block") * layout.windows + 1).cast("int"), layout.words
    )
    return (
        texts_df.join(blocks_df, "doc_id")
        .select(*passthrough_cols, "wanted", tokenise_words("text").alias("words"))
        .select(*passthrough_cols, F.explode("wanted").alias("block"), "words")
        .withColumn("words", F.array_join(block_words, " ").cast("binary"))
        .distinct()
    )


def _extract_reference_words(
    texts_df: DataFrame, links_df: DataFrame, layout: _BlockLayout
) -> DataFrame:
    """Return the words of every block referenced by a link."""
    blocks_df = links_df.select("reference_id", "reference").toDF("doc_id", "block")
    return _extract_block_words(texts_df, blocks_df, layout).toDF(
        "reference_id", "reference", "words"
    )


def _find_spans_by_block(
    texts_df: DataFrame, references_df: DataFrame, layout: _BlockLayout
) -> DataFrame:
    """Return a map from text digest to spans per ``doc_id``, with at most one span per start word."""
    pairs_df = references_df.select(
        "doc_id", F.explode("blocks").alias("block"), "words"
    )
    targets_df = _extract_block_words(
        texts_df.withColumn("digest", F.md5("text")), pairs_df, layout
    )
    pairs_df = pairs_df.join(
        targets_df.withColumnRenamed("words", "target"), ["doc_id", "block"]
    )
    offset = F.col("block").cast("long") * layout.windows
    return (
        pairs_df.withColumn(
            "spans", make_arrow_udf(layout.factor, _SPANS_SCHEMA)("target", "words")
        )
        .select("doc_id", "digest", "block", F.inline("spans"))
        .groupBy("doc_id", "digest", (offset + F.col("start")).alias("start"))
        .agg(F.max(offset + F.col("end")).alias("end"))
        .groupBy("doc_id", "digest")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("digest", "spans"))))
    )


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 13,
    block_windows: int = 256,
    shards: Shards | None = None,
    row_references: int = 2048,
) -> DataFrame:
    """Remove every run of ``min_words`` or more words that also occurs under a smaller ``doc_id``.

    Returns every input row with ``text`` deduplicated, plus ``n_words`` (the original count),
    ``n_removed`` and ``spans`` (the removed word ranges, end-exclusive), which overwrite input
    columns of the same name. Passages are matched against the original input, and the remaining
    words keep their spacing. ``row_references`` caps the number of reference blocks collected into
    one row and does not affect the result.

    Null or empty text is unchanged, very long text is searched in full, and empty input returns no
    rows. Duplicates within a document are kept, and rows that share a ``doc_id`` are not
    deduplicated against each other. Rows with a null ``doc_id`` are excluded from matching. A
    passage is missed only on a 63-bit hash collision with a different, earlier window.
    """
    if min(min_words, block_windows) < 1:
        raise ValueError("min_words and block_windows must be 1 or more")
    add_library_to_worker_path(documents.sparkSession)
    layout = _BlockLayout(min_words, block_windows)
    texts_df = documents.select(F.col("doc_id").cast("long"), "text").dropna()
    links_df = materialize_and_clean_shuffle(
        _find_reference_links(texts_df, layout, shards)
    )
    reference_words_df = materialize_and_clean_shuffle(
        _extract_reference_words(texts_df, links_df, layout)
    )
    grouped_links = links_df.groupBy("doc_id", "reference_id", "reference")
    grouped_links = materialize_and_clean_shuffle(
        grouped_links.agg(F.collect_list("block").alias("blocks"))
    )
    release(links_df)

    skewed_ids_df = (
        grouped_links.groupBy("doc_id").count().where(F.col("count") > row_references)
    )
    skewed_ids_df = materialize_and_clean_shuffle(skewed_ids_df.select("doc_id"))
    join_key, references_col, spans_col = (
        unique_column_name(documents, name) for name in ("owner", "found", "parsed")
    )
    join_condition = F.col("doc_id") == F.col(join_key)
    precomputed_spans = F.lit(None).cast(_SPANS_SCHEMA)
    references_df, spans_df = (
        salted_join(grouped_links, reference_words_df, ["reference_id", "reference"]),
        None,
    )
    if not skewed_ids_df.isEmpty():
        skewed_ids_df = broadcast_if_small(skewed_ids_df)
        skewed_dfs = (
            df.join(skewed_ids_df, "doc_id", "semi") for df in (texts_df, references_df)
        )
        spans_df = materialize_and_clean_shuffle(
            _find_spans_by_block(*skewed_dfs, layout).toDF(join_key, spans_col)
        )
        references_df = references_df.join(skewed_ids_df, "doc_id", "anti")

    references_df = references_df.groupBy(F.col("doc_id").alias(join_key))
    references_df = references_df.agg(
        F.collect_list(F.struct("words", "blocks")).alias(references_col)
    )
    joined_df = documents.join(references_df, join_condition, "left").drop(join_key)
    if spans_df is not None:
        joined_df = joined_df.join(spans_df, join_condition, "left").drop(join_key)
        precomputed_spans = F.try_element_at(spans_col, F.md5("text"))
    result = make_arrow_udf(layout.cut, _RESULT_SCHEMA)(
        F.col("text").cast("binary"), references_col, precomputed_spans
    )
    return with_struct_fields(joined_df, result).drop(references_col, spans_col)
