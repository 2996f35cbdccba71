"""Tokenise documents with a public tokenizer and split the token ids into bounded-length pieces."""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from goalsheet.llm.words import (
    binary_array,
    iter_chunks,
    even_slices,
    sizes_to_offsets,
    positions_within_ranges,
    split_words,
)
from goalsheet.session import add_library_to_worker_path

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CACHE_BYTES = 40 * 2**20
_CHUNK_BYTES = 5 * 2**20
_ENCODE_BYTES = 2**15
_WHITESPACE_PROBE_TEXT = " It's  a\ttest,\n42\x0b(é)\x0cof\r\nspacing. "


class WordCache:
    """A cache of per-word ``encode_fn`` results that fills up to a memory limit and never evicts."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.Array]):
        self._encode = encode_fn
        self._words = pa.array([], pa.large_binary())
        self._values = encode_fn(self._words)

    def encode(self, vocabulary: pa.Array) -> pa.Array:
        """Return the encoding of each word in ``vocabulary``, which must not contain duplicates."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        values = pa.concat_arrays([self._values, self._encode(uncached_words)])
        if values.nbytes + self._words.nbytes + uncached_words.nbytes <= _CACHE_BYTES:
            self._words, self._values = (
                pa.concat_arrays([self._words, uncached_words]),
                values,
            )
        return values.take(cache_indices)


class _CachingEncoder:
    """A tokenizer wrapper that caches per-word encodings if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_each)
        full_text_ids, per_word_ids = (
            self._encode_each(pa.array(texts)).flatten()
            for texts in ([_WHITESPACE_PROBE_TEXT], _WHITESPACE_PROBE_TEXT.split())
        )
        self._ignores_spacing = full_text_ids.equals(per_word_ids)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string()).fill_null("")
        id_lists = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch_slice in even_slices(texts, _ENCODE_BYTES):
            strings = texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_lists)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._ignores_spacing:
            id_lists = self._encode_each(texts)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        words = split_words(texts)
        id_lists = self._cache.encode(words.vocabulary).take(words.codes)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[sizes_to_offsets(words.counts)],
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _CachingEncoder:
    """Return one encoder per Python worker, so that its word cache is reused across tasks."""
    return _CachingEncoder(definition)


def tokenise_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Encode each document, append ``end_id`` and split into pieces of at most ``max_length`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). Null or empty text yields
    one piece containing only ``end_id``, and very long text is encoded in full. Duplicate rows and
    null ids are passed through, other columns are ignored, and empty input returns no rows.
    ``tokenizer_file`` is a JSON file for the tokenizers library and is broadcast to the executors.
    """
    if max_length < 1:
        raise ValueError("max_length must be 1 or more")
    spark = documents.sparkSession
    add_library_to_worker_path(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids, offsets = _get_cached_encoder(definition.value).encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets).astype(np.int64) + 1
            piece_counts = (token_counts - 1) // max_length + 1
            row_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            starts = positions_within_ranges(piece_counts) * max_length
            lengths = np.minimum(token_counts[row_indices] - starts, max_length)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[row_indices],
                    "ids": binary_array(ids, 4 * sizes_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts_df.mapInArrow(tokenise_batches, schema)
