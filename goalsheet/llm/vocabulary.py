"""Build a corpus vocabulary and encode texts as token IDs.

A text's tokens are its ASCII-lowercased words plus an end-of-text token, the empty string.
The vocabulary is a DataFrame and is never broadcast. Each text chunk joins only its distinct tokens
to it, so even a frequent word adds just one row per chunk to the join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.llm.frames import with_global_row_number, materialize_and_clean_shuffle
from goalsheet.llm.words import (
    binary_array,
    iter_chunks,
    list_array,
    sizes_to_offsets,
    release_unused_memory,
    split_words,
)
from goalsheet.session import add_library_to_worker_path, get_shuffle_partitions
from goalsheet.sources.scratch import release

_HASHED_WORDS = 2**20

_CHUNK_SCHEMA = (
    "doc_id array<long>, trained array<boolean>, sizes array<long>, codes binary,"
    " tokens array<string>, counts array<long>"
)
_ENCODED_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, ids binary"


class UnigramCounts(NamedTuple):
    """Run-length encoded training counts per token ID.

    IDs are assigned by descending frequency, so equal counts are contiguous and N tokens produce
    fewer than sqrt(2 N) + 1 runs. The last run has count 0 and holds the unknown and start token IDs.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def total(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    @property
    def unknown_id(self) -> int:
        return int(self.first_ids[-1])

    @property
    def start_id(self) -> int:
        return self.unknown_id + 1

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<i4" if self.start_id < 2**31 else "<i8")

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return ``count / (N + 1)``; the unknown token gets the remaining probability mass."""
        return np.maximum(self.count(ids), 1) / (self.total + 1)


def _tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(pc.ascii_lower(chunk["text"]))
        codes = np.insert(words.codes + 1, np.cumsum(words.counts), 0)
        sizes = words.counts + 1
        tokens = pa.concat_arrays([pa.array([b""]), words.vocabulary.cast(pa.binary())])
        training_mask = np.repeat(chunk["trained"].to_numpy(False), sizes)
        columns = {
            "doc_id": chunk["doc_id"],
            "trained": chunk["trained"],
            "sizes": sizes,
            "tokens": tokens.view(pa.string()),
            "counts": np.bincount(codes[training_mask], minlength=len(tokens)),
        }
        row = pa.record_batch(
            {
                name: list_array([len(values)], values)
                for name, values in columns.items()
            }
        )
        yield row.add_column(3, "codes", pa.array([codes.astype("<i4").tobytes()]))


def tokenise_into_chunks(documents: DataFrame, is_training: Column) -> DataFrame:
    """Materialize one row per text ``chunk`` with its distinct ``tokens`` and training counts."""
    add_library_to_worker_path(documents.sparkSession)
    is_training = is_training.eqNullSafe(True).alias("trained")
    texts = documents.select(F.col("doc_id").cast("long"), "text", is_training)
    chunks = texts.mapInArrow(_tokenise, _CHUNK_SCHEMA)
    return materialize_and_clean_shuffle(
        chunks.withColumn("chunk", F.monotonically_increasing_id())
    )


def _encoded(
    unigrams: UnigramCounts, chunk: pa.Table, known_tokens: pa.Table
) -> pa.Table:
    codes = np.frombuffer(chunk["codes"][0].as_buffer(), "<i4")
    doc_ids, is_training, sizes = (
        chunk[name][0].values for name in ("doc_id", "trained", "sizes")
    )
    ids = np.full(codes.max() + 1, unigrams.unknown_id, unigrams.id_type)
    ids[known_tokens["code"].to_numpy()] = known_tokens["id"].to_numpy()
    counts = unigrams.count(ids)
    offsets = sizes_to_offsets(sizes.to_numpy())
    log_probs = np.log10((counts + 1) / (unigrams.total + unigrams.unknown_id + 1))
    columns = {
        "doc_id": doc_ids,
        "trained": is_training,
        "n_tokens": sizes,
        "n_known": np.add.reduceat((counts > 0)[codes], offsets[:-1], dtype=np.int64),
        "base_score": np.add.reduceat(log_probs[codes], offsets[:-1]),
        "ids": binary_array(ids[codes], offsets * ids.itemsize).cast(pa.binary()),
    }
    release_unused_memory()
    return pa.table(columns)


@dataclass(frozen=True)
class Vocabulary:
    """A ``table`` of each training ``token`` with its ``count`` and ``id``, most frequent first."""

    table: DataFrame
    unigrams: UnigramCounts

    @classmethod
    def of_table(cls, table: DataFrame) -> "Vocabulary":
        runs = table.groupBy("count").agg(F.count("*").alias("ids")).toArrow()
        runs = runs.sort_by([("count", "descending")])
        counts = np.append(runs["count"].to_numpy(), 0)
        return cls(
            table, UnigramCounts(sizes_to_offsets(runs["ids"].to_numpy()), counts)
        )

    @classmethod
    def of_chunks(cls, chunks: DataFrame) -> "Vocabulary":
        counts = chunks.select(
            F.inline(F.arrays_zip("tokens", "counts")).alias("token", "count")
        )
        counts = counts.where(F.col("count") > 0).groupBy("token")
        counts = materialize_and_clean_shuffle(
            counts.agg(F.sum("count").alias("count"))
        )
        table = with_global_row_number(counts, "id", F.desc("count"), "token")
        release(counts)
        return cls.of_table(table)

    def encode(self, chunks: DataFrame) -> DataFrame:
        """Materialize one row per document in ``chunks``, each with a unique ``document`` ID.

        ``ids`` holds the token IDs packed as ``unigrams.id_type``, ``n_known`` counts how many of
        the ``n_tokens`` are in the vocabulary, and ``base_score`` is the document's add-one
        smoothed log10 probability.
        """
        tokens = chunks.select("chunk", F.posexplode("tokens").alias("code", "token"))
        # A shuffle hash join on bounded vocabulary partitions avoids sorting each task's tokens.
        num_partitions = (
            get_shuffle_partitions(chunks.sparkSession)
            + self.unigrams.unknown_id // _HASHED_WORDS
        )
        token_ids = self.table.repartition(num_partitions, "token").hint("shuffle_hash")
        known_tokens = materialize_and_clean_shuffle(
            tokens.join(token_ids, "token").select("chunk", "code", "id")
        )
        cogrouped = (
            chunks.drop("tokens", "counts")
            .groupBy("chunk")
            .cogroup(known_tokens.groupBy("chunk"))
        )
        unigrams = self.unigrams
        encoded = cogrouped.applyInArrow(
            lambda chunk, chunk_tokens: _encoded(unigrams, chunk, chunk_tokens),
            _ENCODED_SCHEMA,
        )
        encoded = materialize_and_clean_shuffle(
            encoded.withColumn("document", F.monotonically_increasing_id())
        )
        release(known_tokens)
        return encoded
