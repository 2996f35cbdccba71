"""Extract n-grams from an encoded corpus and range-partition them by context.

An n-gram is a token's ``word`` plus the preceding ids ``back_1``, ``back_2`` and so on, padded with
start tokens. Shards are ranges of (``back_1``, ``back_2``, ..., ``word``, document). This
co-locates each context with all longer contexts that have it as a suffix, and keeps token counts
balanced across shards despite skew in word or phrase frequency. Only contexts that contain a
splitter (a range boundary) are *shared* between shards; a shard has at most two of each length.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.llm.frames import group_round_robin, materialize_and_clean_shuffle
from goalsheet.llm.records import Records, Shards, array_schema, records_of, select
from goalsheet.llm.splitters import SAMPLES_PER_RANGE, Splitters
from goalsheet.llm.vocabulary import UnigramCounts
from goalsheet.llm.words import (
    even_slices,
    release_unused_memory,
    find_runs,
    to_byte_buffer,
)

_SLICE_BYTES = 6 * 2**20


def context_columns(order: int) -> list[str]:
    return [f"back_{distance}" for distance in range(1, order)]


def _encode_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row of the id columns as one integer, preserving equality and sort order."""
    sizes = [int(column.max(initial=0)) + 1 for column in columns]
    codes = columns[0].astype(np.int64)
    cardinality = sizes[0]
    for i in range(1, len(columns)):
        if cardinality * math.prod(sizes[i:]) >= 2**63:
            encoded = pa.array(codes).dictionary_encode()
            ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1
            codes = ranks[encoded.indices.to_numpy()]
            cardinality = len(ranks)
        codes *= sizes[i]
        codes += columns[i]
        cardinality *= sizes[i]
    return codes


class Counts(NamedTuple):
    """A shard's sorted, distinct n-grams of one order, with their shard-local training counts.

    ``of_longer`` maps each n-gram of the next higher order (or each token, at the highest order) to
    the index of its suffix here. Context i covers the ``sizes[i]`` n-grams from ``starts[i]``.
    """

    columns: Records
    counts: np.ndarray
    of_longer: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    is_shared: np.ndarray

    @classmethod
    def of(cls, columns: Records, weights: np.ndarray, bounds: np.ndarray) -> "Counts":
        codes = _encode_tuples(list(columns.values()))
        sort_indices = np.argsort(codes)
        run_starts, run_lengths = find_runs(codes[sort_indices])
        inverse = np.empty(len(sort_indices), np.int32)
        inverse[sort_indices] = np.repeat(
            np.arange(len(run_starts), dtype=np.int32), run_lengths
        )
        counts = np.bincount(inverse, weights).astype(np.int32)
        columns = select(columns, sort_indices[run_starts])

        context = list(columns)[:-1]
        is_context_start = np.arange(len(run_starts)) == 0
        for name in context:
            is_context_start[1:] |= columns[name][1:] != columns[name][:-1]
        starts = np.flatnonzero(is_context_start)
        is_shared = np.zeros(len(starts), bool)
        for bound in bounds:
            is_shared |= np.all(
                [columns[name][starts] == bound[name] for name in context], axis=0
            )
        sizes = np.diff(starts, append=len(run_starts))
        return cls(columns, counts, inverse, starts, sizes, is_shared)

    def per_context(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def per_ngram(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.sizes)


class Shard(NamedTuple):
    """A shard's ``tokens`` and their n-gram ``counts`` for each order from 2 upwards.

    ``cuts`` maps each shared ``back_1`` value to the number of splitters within that context.
    """

    number: int
    tokens: Records
    counts: dict[int, Counts]
    cuts: dict[int, int]


@dataclass(frozen=True)
class NgramExtractor:
    """Extracts one n-gram record per token from the output of ``Vocabulary.encode``."""

    order: int
    unigrams: UnigramCounts

    @property
    def columns(self) -> list[str]:
        return [*context_columns(self.order), "word"]

    @property
    def id_type(self) -> str:
        return {4: "int", 8: "long"}[self.unigrams.id_type.itemsize]

    @property
    def fields(self) -> dict[str, str]:
        document_fields = {"document": "long", "trained": "boolean"}
        return dict.fromkeys(self.columns, self.id_type) | document_fields

    @property
    def key_type(self) -> np.dtype:
        big_endian = self.unigrams.id_type.newbyteorder(">")
        return np.dtype(
            [*((name, big_endian) for name in self.columns), ("document", ">i8")]
        )

    def keys(self, tokens: Records) -> np.ndarray:
        keys = np.empty(len(tokens["word"]), self.key_type)
        for name in keys.dtype.names:
            keys[name] = tokens[name]
        return keys.view(np.uint8).reshape(-1, keys.itemsize)

    def tokens(
        self,
        batches: Iterable[pa.RecordBatch],
        predicate: Callable[[np.ndarray], np.ndarray] = np.isfinite,
    ) -> Iterator[Records]:
        """Yield token records, filtered by applying ``predicate`` to the first of ``columns``."""
        start_id = self.unigrams.start_id
        id_type = self.unigrams.id_type
        slices = (
            batch[span]
            for batch in batches
            for span in even_slices(batch["ids"], _SLICE_BYTES)
        )
        for documents in slices:
            data, offsets = to_byte_buffer(documents["ids"])
            shifted = [data.view(id_type)]
            offsets = offsets // id_type.itemsize
            for _ in range(1, self.order):
                shifted.append(np.roll(shifted[-1], 1))
                shifted[-1][offsets[:-1]] = start_id
            tokens = dict(zip(self.columns, [*shifted[1:], shifted[0]]))
            indices = np.flatnonzero(predicate(tokens[self.columns[0]]))
            sizes = np.diff(np.searchsorted(indices, offsets))
            tokens = select(tokens, indices)
            for name in ("document", "trained"):
                tokens[name] = np.repeat(documents[name].to_numpy(False), sizes)
            yield tokens

    def rows(self, encoded_df: DataFrame) -> DataFrame:
        """Return a DataFrame with one row per token."""
        schema = ", ".join(map(" ".join, self.fields.items()))
        return encoded_df.mapInArrow(
            lambda batches: map(pa.record_batch, self.tokens(batches)), schema
        )

    def sample(
        self, rate: float, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for tokens in self.tokens(batches, lambda ids: rng.random(len(ids)) < rate):
            yield pa.record_batch(
                {"key": pa.array(map(bytes, self.keys(tokens)), pa.binary())}
            )


@dataclass(frozen=True)
class _ShufflePass:
    """A single shuffle pass over the tokens of the shards listed in ``numbers``."""

    ngrams: NgramExtractor
    splitters: Broadcast
    numbers: range
    shards: Shards

    def _bounds(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(self.ngrams.key_type)[:, 0]

    def route(self, tokens: Records) -> np.ndarray:
        return (
            self.splitters.value.ranges_of(self.ngrams.keys(tokens))
            - self.numbers.start
        )

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading_col = self.ngrams.columns[0]
        first = self.numbers[0]
        last = self.numbers[-1]
        upper_bounds = self._bounds(self.splitters.value.keys)[leading_col]
        low = upper_bounds[first - 1] if first else 0
        high = (
            upper_bounds[last]
            if last < len(upper_bounds)
            else self.ngrams.unigrams.start_id
        )
        for tokens in self.ngrams.tokens(
            batches, lambda ids: (ids >= low) & (ids <= high)
        ):
            shard_ids = self.route(tokens)
            in_pass = np.flatnonzero((shard_ids >= 0) & (shard_ids < len(self.numbers)))
            yield from self.shards.scatter(
                select(tokens, in_pass), shard_ids[in_pass]
            ).to_batches()

    def receive(self, table: pa.Table) -> Shard:
        shard_id = self.numbers[table["shard"][0].as_py()]
        tokens = records_of(table)
        bounds = self._bounds(self.splitters.value.around(shard_id))
        columns, weights, counts = tokens, tokens["trained"], {}
        for order in range(self.ngrams.order, 1, -1):
            columns = {
                name: columns[name] for name in (*context_columns(order), "word")
            }
            counts[order] = Counts.of(columns, weights, bounds)
            columns, weights = counts[order][:2]
        upper_bounds = self._bounds(self.splitters.value.keys)["back_1"]
        shared_ids = bounds["back_1"].tolist()
        cuts = {
            key: bisect_right(upper_bounds, key) - bisect_left(upper_bounds, key)
            for key in shared_ids
        }
        return Shard(shard_id, tokens, dict(reversed(counts.items())), cuts)

    def apply(
        self,
        encoded_df: DataFrame,
        func: Callable,
        schema: str,
        side_df: DataFrame | None,
    ) -> DataFrame:
        def process_shard(table: pa.Table, *side_tables: pa.Table) -> pa.Table:
            result = func(self.receive(table), *side_tables)
            release_unused_memory()
            return result

        scattered_df = encoded_df.mapInArrow(
            self.send, array_schema(self.ngrams.fields)
        )
        grouped = self.shards.gather(scattered_df, self.route)
        if side_df is None:
            return grouped.applyInArrow(lambda table: process_shard(table), schema)
        pass_side_df = side_df.where(
            F.col("shard").between(self.numbers[0], self.numbers[-1])
        )
        pass_side_df = pass_side_df.withColumn(
            "shard", F.col("shard") - self.numbers[0]
        )
        cogrouped = grouped.cogroup(
            group_round_robin(pass_side_df, "shard", len(self.numbers))
        )
        return cogrouped.applyInArrow(
            lambda table, side_table: process_shard(table, side_table), schema
        )


class ShardedCorpus:
    """An encoded corpus partitioned into ``count`` shards of about ``shard_tokens`` tokens each.

    A large corpus is shuffled in multiple ``passes``, so only part of it is duplicated on disk at
    any time.
    """

    def __init__(
        self,
        encoded_df: DataFrame,
        extractor: NgramExtractor,
        shard_tokens: int,
        passes: int,
    ):
        self._encoded = encoded_df.select("document", "trained", "ids")
        step = min(SAMPLES_PER_RANGE, shard_tokens)
        sample_df = self._encoded.mapInArrow(
            partial(extractor.sample, step / shard_tokens), "key binary"
        )
        splitters = Splitters.from_sample(sample_df, step, extractor.key_type.itemsize)
        splitters_bc = encoded_df.sparkSession.sparkContext.broadcast(splitters)
        self.count = len(splitters.keys) + 1
        shard_ranges = splitters.passes(passes)
        self._passes = [
            _ShufflePass(extractor, splitters_bc, ids, Shards(len(ids)))
            for ids in shard_ranges
        ]

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        side_df: DataFrame | None = None,
    ) -> list[DataFrame]:
        """Apply ``func`` to each ``Shard`` and return one materialized DataFrame per pass.

        If ``side_df`` is given, ``func`` also receives its rows, cogrouped on the ``shard`` column.
        """
        return [
            materialize_and_clean_shuffle(
                shuffle.apply(self._encoded, func, schema, side_df)
            )
            for shuffle in self._passes
        ]
