"""Token alignment between two tokenizers, for transferring a model from one to the other.

Tokenizer A is a byte-level tokenizer from the ``tokenizers`` library; B is a SentencePiece model.
Token boundaries shared by both split a text into groups, and an A token is linked to a B token if
their byte spans overlap. Counting links over a corpus gives a translation table from A to B ids.

Most groups are a single token present in both vocabularies. A lookup array from each A id to the
B id with the same bytes detects these in one comparison. They skip the overlap search and are
counted in dense vectors of A's vocabulary size, so only the irregular links are shuffled as pairs.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from goalsheet.llm.frames import (
    broadcast_hot_keys_join,
    literal_array,
    materialize_and_clean_shuffle,
    unique_column_name,
)
from goalsheet.llm.tokens import WordCache
from goalsheet.llm.words import (
    to_large_binary,
    binary_array,
    iter_chunks,
    even_slices,
    list_array,
    sizes_to_offsets,
    find_runs,
    struct_array,
    to_byte_buffer,
)
from goalsheet.session import add_library_to_worker_path
from goalsheet.sources.scratch import release

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CHUNK_BYTES = 5 * 2**20
_SLICE_BYTES = 2**18
_ENCODE_BYTES = 2**15
_WORD_SPLIT_PROBE_TEXT = " It's  a\ttest, \n 42 (é) of\r\nwords.  "

_ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,"
    " identical array<struct<a_id: int, links: int>>,"
    " irregular array<struct<a_id: int, b_id: int, links: int>>"
)


def _byte_level_vocab_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return each id's bytes. Printable bytes map to themselves, others to code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {
        chr(code): bytes([byte]) for code, byte in enumerate(non_printable, 256)
    }
    char_to_byte |= {chr(byte): bytes([byte]) for byte in printable}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        b"".join(char_to_byte.get(char) or char.encode() for char in token)
        for token in tokens
    ]


def _sentencepiece_vocab_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(map(model.id_to_piece, range(model.vocab_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in pieces
    ]


def _split_before_spaces(
    texts: pa.Array, can_split: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a word; return the words and per-text offsets."""
    data, offsets = to_byte_buffer(texts)
    spaces = np.flatnonzero(data == 0x20) if can_split else np.empty(0, np.intp)
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace starts with one of these lead bytes.
    may_follow_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_space]] = True
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _crosses_word_boundary(entry: bytes) -> bool:
    """Check whether ``_split_before_spaces`` could split a text inside this token."""
    return (
        b" " in entry[1:]
        and len(_split_before_spaces(pa.array([entry + b"."]), True)[0]) > 1
    )


def _count_distinct_per_row(
    row_ids: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Return the number of distinct values per row, those values, and their frequencies."""
    bits = int(values.max(initial=0)).bit_length()
    keys = np.sort(row_ids << bits | values)
    starts, counts = find_runs(keys)
    keys = keys[starts]
    return (
        np.bincount(keys >> bits, minlength=n_rows),
        keys & (1 << bits) - 1,
        counts.astype("i4"),
    )


class _TokenizedTexts(NamedTuple):
    """One tokenizer's output for a batch: token ids, per-text offsets and token byte lengths."""

    ids: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray


def _find_token_boundaries(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return bit flags per byte offset (1: A token ends, 2: B token ends) and the end offsets."""
    a_ends = np.cumsum(a_lengths, dtype=np.intp)
    b_ends = np.cumsum(b_lengths, dtype=np.intp)
    flags = np.zeros(a_ends[-1:].sum() + 1, np.uint8)
    flags[a_ends] = 1
    flags[b_ends] |= 2
    return flags, a_ends, b_ends


def _find_overlapping_tokens(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all overlapping A and B tokens, one pair per token end offset."""
    flags = _find_token_boundaries(a_lengths, b_lengths)[0]
    flags = flags[flags > 0]
    return tuple(
        np.cumsum(is_end, dtype=np.intp) - is_end for is_end in (flags & 1, flags >> 1)
    )


class _Aligner:
    def __init__(self, a_definition: str, b_definition: bytes):
        self._a = Tokenizer.from_str(a_definition)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=b_definition)
        vocabs = _byte_level_vocab_bytes(self._a), _sentencepiece_vocab_bytes(self._b)
        self._bytes = [pa.array(vocab, pa.large_binary()) for vocab in vocabs]
        self._lengths = [np.array(list(map(len, vocab)), np.int32) for vocab in vocabs]

        # B prefers a regular piece over a byte-fallback piece with the same bytes.
        b_ids = sorted(range(len(vocabs[1])), key=self._b.is_byte, reverse=True)
        bytes_to_b_id = {vocabs[1][b_id]: b_id for b_id in b_ids}
        self.identity = np.array(
            [bytes_to_b_id.get(token, -1) for token in vocabs[0]], np.int32
        )

        token_ids = range(max(map(len, vocabs)))
        self._signs = pa.array(
            f"{token_id}{sep}" for token_id in token_ids for sep in (*",|;", "")
        )
        self._cache = WordCache(self._encode_each)
        unsplit, by_word = (
            self._encode_each(
                _split_before_spaces(pa.array([_WORD_SPLIT_PROBE_TEXT]), can_split)[0]
            )
            for can_split in (False, True)
        )
        # If no token spans a word boundary, each distinct word only needs to be encoded once.
        self._may_cut = not any(
            map(_crosses_word_boundary, vocabs[0] + vocabs[1])
        ) and all(
            unsplit.field(side).flatten().equals(by_word.field(side).flatten())
            for side in "ab"
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed strings and flag those that round-trip through both tokenizers."""
        a = [pa.array([], _TOKEN_IDS_TYPE)]
        b = [pa.array([], _TOKEN_IDS_TYPE)]
        for word_slice in even_slices(words, _ENCODE_BYTES):
            strings = (
                words[word_slice]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._a.encode_batch_fast(strings, add_special_tokens=False)
            a.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
            b.append(
                pa.array(
                    self._b.encode([s[1:] for s in strings], num_threads=1),
                    _TOKEN_IDS_TYPE,
                )
            )
        a, b = pa.concat_arrays(a), pa.concat_arrays(b)
        is_lossless = np.ones(len(words), bool)
        for ids, vocab in zip((a, b), self._bytes):
            data, offsets = to_byte_buffer(vocab.take(ids.values))
            is_lossless &= pc.equal(
                binary_array(data, offsets[ids.offsets]), words
            ).to_numpy(False)
        return struct_array(a=a, b=b, is_spelt=is_lossless)

    def _encode(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, _TokenizedTexts, _TokenizedTexts]]:
        """Yield both encodings per slice. Texts that fail either round trip get no tokens."""
        data, offsets = to_byte_buffer(texts)
        is_non_empty = offsets[1:] > offsets[:-1]
        data = np.insert(data, offsets[:-1][is_non_empty], 0x20)
        prefixed_texts = binary_array(data, offsets + sizes_to_offsets(is_non_empty))
        words, offsets = _split_before_spaces(prefixed_texts, self._may_cut)
        words = words.dictionary_encode()
        *id_lists, is_lossless = self._cache.encode(words.dictionary).flatten()
        codes, sizes = words.indices.to_numpy(), np.diff(offsets)
        lossy_indices = np.flatnonzero(~is_lossless.to_numpy(False)[codes])
        is_valid = np.diff(np.searchsorted(lossy_indices, offsets)) == 0
        codes, offsets = codes[np.repeat(is_valid, sizes)], sizes_to_offsets(
            sizes * is_valid
        )

        def gather_tokens(
            ids_per_word: pa.Array, lengths: np.ndarray, bounds: np.ndarray
        ) -> _TokenizedTexts:
            gathered = ids_per_word.take(codes[bounds[0] : bounds[-1]])
            ids = gathered.values.to_numpy()
            return _TokenizedTexts(
                ids, gathered.offsets.to_numpy()[bounds - bounds[0]], lengths.take(ids)
            )

        for text_slice in even_slices(texts, _SLICE_BYTES):
            bounds = offsets[text_slice.start : text_slice.stop + 1]
            yield text_slice, *(
                gather_tokens(*side, bounds) for side in zip(id_lists, self._lengths)
            )

    def _written(
        self,
        a: _TokenizedTexts,
        b: _TokenizedTexts,
        a_sizes: np.ndarray,
        b_sizes: np.ndarray,
    ) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        sizes = np.column_stack([a_sizes, b_sizes]).ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        codes = np.empty(len(is_b), np.int32)
        last_indices = np.cumsum(sizes) - 1
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = 4 * a.ids, 4 * b.ids
        codes[last_indices[::2]] += 1
        codes[last_indices[1::2]] += 2
        text_bounds = a.offsets + b.offsets
        codes[text_bounds[text_bounds > 0] - 1] |= 3
        data, offsets = to_byte_buffer(self._signs.take(codes))
        return (
            binary_array(data, offsets[text_bounds]).cast(pa.binary()).view(pa.string())
        )

    def _columns(
        self, a: _TokenizedTexts, b: _TokenizedTexts
    ) -> dict[str, pa.Array | np.ndarray]:
        n_texts = len(a.offsets) - 1
        flags, *token_ends = _find_token_boundaries(a.lengths, b.lengths)
        a_group_ends, b_group_ends = (
            np.flatnonzero(flags[ends] == 3) for ends in token_ends
        )
        a_sizes = np.diff(a_group_ends, prepend=-1)
        b_sizes = np.diff(b_group_ends, prepend=-1)
        is_irregular = (a_sizes > 1) | (
            self.identity.take(a.ids[a_group_ends]) != b.ids[b_group_ends]
        )

        in_irregular = np.repeat(is_irregular, a_sizes)
        a_irregular, b_irregular = map(
            np.flatnonzero, (in_irregular, np.repeat(is_irregular, b_sizes))
        )
        a_indices, b_indices = _find_overlapping_tokens(
            a.lengths[a_irregular], b.lengths[b_irregular]
        )
        a_indices = a_irregular[a_indices]
        b_ids = b.ids[b_irregular[b_indices]]
        # Identical tokens can partially overlap, as in aa|a and a|aa; avoid double-counting them.
        is_identical = self.identity.take(a.ids[a_indices]) == b_ids
        identical_indices = np.append(
            np.flatnonzero(~in_irregular), a_indices[is_identical]
        )
        a_indices = a_indices[~is_identical]
        b_ids = b_ids[~is_identical]

        row_ids = np.repeat(np.arange(n_texts), np.diff(a.offsets))
        sizes, a_ids, links = _count_distinct_per_row(
            row_ids[identical_indices], a.ids[identical_indices], n_texts
        )
        identical = list_array(
            sizes, struct_array(a_id=a_ids.astype(np.int32), links=links)
        )
        bits = len(self._bytes[1]).bit_length()
        pairs = a.ids[a_indices].astype(np.int64) << bits | b_ids
        sizes, pairs, links = _count_distinct_per_row(
            row_ids[a_indices], pairs, n_texts
        )
        a_ids, b_ids = (
            ids.astype(np.int32) for ids in (pairs >> bits, pairs & (1 << bits) - 1)
        )
        return {
            "n_a": np.diff(a.offsets).astype(np.int64),
            "n_b": np.diff(b.offsets).astype(np.int64),
            "n_groups": np.diff(np.searchsorted(a_group_ends, a.offsets)),
            "n_links": np.bincount(
                row_ids[np.append(identical_indices, a_indices)], minlength=n_texts
            ),
            "groups": self._written(a, b, a_sizes, b_sizes),
            "identical": identical,
            "irregular": list_array(
                sizes, struct_array(a_id=a_ids, b_id=b_ids, links=links)
            ),
        }

    def align(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            for text_slice, a, b in self._encode(to_large_binary(chunk["text"])):
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"][text_slice], **self._columns(a, b)}
                )


@lru_cache(maxsize=1)
def _get_cached_aligner(tokenizers: "TokenizerPair") -> _Aligner:
    """Return one aligner per Python worker, so that its word cache is reused across tasks."""
    return _Aligner(*tokenizers)


def _count_identical(
    identity: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's documents per A id in a dense vector and yield the non-zero entries."""
    doc_counts = np.zeros(len(identity), np.int64)
    for batch in batches:
        doc_counts += np.bincount(
            batch["a_id"].flatten().to_numpy(), minlength=len(identity)
        )
    a_ids = np.flatnonzero(doc_counts).astype(np.int32)
    yield pa.record_batch(
        {"a_id": a_ids, "b_id": identity[a_ids], "documents": doc_counts[a_ids]}
    )


class TokenizerPair(NamedTuple):
    """Serialized definitions of tokenizers A and B, broadcast to the executors."""

    a_definition: str
    b_definition: bytes

    @classmethod
    def from_files(cls, a_file: str, b_file: str) -> "TokenizerPair":
        return cls(Path(a_file).read_text(encoding="utf-8"), Path(b_file).read_bytes())

    def identity_map(self) -> np.ndarray:
        """Map each A id to the B id with the same bytes, or -1 if there is none."""
        return _get_cached_aligner(self).identity

    def align(self, docs: DataFrame) -> DataFrame:
        """Encode each text with a leading space and no special tokens, and align the encodings.

        Returns one row per input row with ``doc_id``, the token counts ``n_a`` and ``n_b``,
        ``n_groups``, ``n_links`` and the id ``groups``, serialized as ``a1,a2|b1;a3|b2,b3``.
        ``identical`` lists the A ids linked to a B token with the same bytes, and ``irregular``
        lists all other id pairs. Both are deduplicated and include each entry's ``links`` count.

        Texts that are null, empty, invalid UTF-8 or do not round-trip through both tokenizers have
        no tokens. Long texts are not truncated. Duplicate rows and null ids are passed through,
        other columns are ignored, and empty input returns no rows.
        """
        add_library_to_worker_path(docs.sparkSession)
        broadcast_pair = docs.sparkSession.sparkContext.broadcast(self)
        text = F.try_validate_utf8("text").alias("text")
        texts_df = docs.select(F.col("doc_id").cast("long"), text)
        return texts_df.mapInArrow(
            lambda batches: _get_cached_aligner(broadcast_pair.value).align(batches),
            _ALIGNMENT_SCHEMA,
        )

    def count_pairs(self, aligned_df: DataFrame) -> DataFrame:
        """Build the translation table: the ``documents`` count per linked ``a_id`` and ``b_id``.

        ``is_best`` flags the highest count per A id, including ties. ``aligned_df`` is scanned
        twice, and each of its rows counts as one document.
        """
        count_partition = partial(_count_identical, self.identity_map())
        identical_df = aligned_df.select("identical.a_id")
        identical_df = identical_df.mapInArrow(
            count_partition, "a_id int, b_id int, documents long"
        )
        identical_df = identical_df.groupBy("a_id", "b_id").agg(
            F.sum("documents").alias("documents")
        )
        irregular_df = aligned_df.select(F.explode("irregular").alias("link"))
        counts_df = materialize_and_clean_shuffle(
            identical_df.union(irregular_df.groupBy("link.a_id", "link.b_id").count())
        )
        # At most one row per A id, so this is small enough to broadcast.
        max_counts_df = F.broadcast(
            counts_df.groupBy("a_id").agg(F.max("documents").alias("highest"))
        )
        is_best = (F.col("documents") == F.col("highest")).alias("is_best")
        pairs_df = materialize_and_clean_shuffle(
            counts_df.join(max_counts_df, "a_id").select(*counts_df.columns, is_best)
        )
        release(counts_df)
        return pairs_df

    def rate_links(self, aligned_df: DataFrame) -> DataFrame:
        """Score each document's links by how frequent they are across ``aligned_df``.

        Replaces the link arrays with ``n_best``, the number of links whose pair is flagged
        ``is_best`` by ``count_pairs``, and ``count_sum``, the sum of pair counts over all links.
        """
        row_id_col = unique_column_name(aligned_df, "row")
        aligned_df = materialize_and_clean_shuffle(
            aligned_df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        pairs_df = self.count_pairs(aligned_df)
        b_id = F.get(literal_array(self.identity_map().tolist(), "int"), F.col("a_id"))
        links_df = aligned_df.select(row_id_col, F.inline("identical")).withColumn(
            "b_id", b_id
        )
        links_df = links_df.unionByName(
            aligned_df.select(row_id_col, F.inline("irregular"))
        )
        aggregations = {
            "n_best": F.sum(F.col("links") * F.col("is_best").cast("int")),
            "count_sum": F.sum(F.col("links") * F.col("documents")),
        }
        scored_df = broadcast_hot_keys_join(
            links_df, pairs_df, ["a_id", "b_id"], "documents"
        ).groupBy(row_id_col)
        scored_df = scored_df.agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        scored_df = aligned_df.drop("identical", "irregular", *aggregations).join(
            scored_df, row_id_col, "left"
        )
        result_df = materialize_and_clean_shuffle(
            scored_df.fillna(0, list(aggregations)).drop(row_id_col)
        )
        release(aligned_df, pairs_df)
        return result_df
