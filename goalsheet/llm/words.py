"""Vectorised NumPy helpers for tokenising and hashing batches of text within a task.

Words are delimited by the six ASCII whitespace characters. Null text is treated as empty.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# 2 ** 64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Approximate limit on the text a task processes at once. A single long document may exceed it.
CHUNK_BYTES = 12 * 2**20


def release_unused_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS; even an idle worker would retain it.

    Also switches Arrow to the system allocator used by NumPy, so each can reuse what the other frees.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_ranges(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``0 .. size - 1`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list array by splitting ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_large_binary(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.large_binary()).fill_null(b"")


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = to_large_binary(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def even_slices(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Split a batch into the fewest evenly sized slices of about ``max_bytes`` or less."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    num_slices = offsets[-1] // max_bytes + 1
    starts, sizes = find_runs(offsets[:-1] * num_slices // max(offsets[-1], 1))
    return [
        slice(start, start + size)
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of ``batches`` in chunks with at most about ``max_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in even_slices(batch["text"], max_bytes):
            yield batch[row_slice]
        del batch
        release_unused_memory()


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the vocabulary, an index per word, and a word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    data, offsets = to_byte_buffer(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.concatenate([[True], ~in_word])
    is_boundary[offsets] = True
    is_start = in_word & is_boundary[:-1]
    counts = np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))
    word_offsets = np.flatnonzero(np.append(is_start[in_word], True))
    encoded = binary_array(data[in_word], word_offsets).dictionary_encode()
    release_unused_memory()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 63-bit hash of each word."""
    hashes = map(xxh64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
    return (np.fromiter(hashes, np.uint64, len(vocabulary)) >> 1).view(np.int64)


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return an order-sensitive 63-bit hash of each row across the 64-bit integer columns."""
    hashes = np.uint64(1)
    for column in columns:
        hashes += column.view(np.uint64)
        hashes *= GOLDEN_MULTIPLIER
        hashes ^= hashes >> 29
    return (hashes * GOLDEN_MULTIPLIER >> 1).view(np.int64)
