"""A Katz backoff language model (Katz, 1987) trained on a full corpus.

For a token w after a context h::

    P(w | h) = discount(c(h w)) * c(h w) / total(h)          if h w occurs in training
             = backoff(h) * P(w | h without its first word)  otherwise

Discounts are Good-Turing estimates, and each backoff weight normalises its context to exactly 1.
If discounting frees no probability mass, the total is incremented so that no token has zero
probability. Unigrams get ``c / (N + 1)``, and the remaining mass goes to the unknown word. No
n-gram is pruned or hashed.

The tables are partitioned by context (``ngrams.py``), so a shard computes the weights of nearly all
its contexts from local counts. Training processes the shards in two stages:

1. Collect the count-of-counts statistics that determine the discounts, and the local counts of the
   few contexts shared between shards. The latter are aggregated in shard-sized buckets.
2. Build and store each shard's tables from the lowest order upwards, and score its tokens.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalsheet.llm.frames import (
    broadcast_if_small,
    broadcast_hot_keys_join,
    literal_array,
    materialize_and_clean_shuffle,
)
from goalsheet.llm.ngrams import (
    Counts,
    NgramExtractor,
    Shard,
    ShardedCorpus,
    context_columns,
)
from goalsheet.llm.records import Records, Shards, array_schema, records_of, select
from goalsheet.llm.vocabulary import UnigramCounts, Vocabulary, tokenise_into_chunks
from goalsheet.llm.words import list_array, sizes_to_offsets, find_runs, hash_sequences
from goalsheet.session import temporary_settings
from goalsheet.sources.scratch import release

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# A mass array holds the sum of the n-gram counts at each count level: one level for each of
# 0, 1, ..., ``MAX_DISCOUNTED_COUNT + 1``, and one for all higher counts.
_NUM_COUNT_LEVELS = MAX_DISCOUNTED_COUNT + 3
_EPSILON = float(np.finfo(float).eps)
# Approximate number of n-grams per stored row of a shard's table. Contexts never span rows.
_NGRAMS_PER_BLOCK = 256
# Ids are mostly small integers, which only compress well with entropy coding. Their cardinality is
# too high for Parquet dictionary encoding, whose lookups would dominate the write time.
_PARQUET_COMPRESSION_CONFIG = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}
_SCORE_COLUMNS = ("doc_id", "trained", "n_tokens", "n_known", "base_score", "score")


def good_turing_discounts(types_by_count: np.ndarray) -> list[float]:
    """Return the Katz discount factor for each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    ``types_by_count[r]`` is the number of n-grams seen r times. Where these statistics are too
    irregular to give a factor between 0 and 1, fall back to an absolute discount of 0.5.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratios = (
            (counts + 1)
            * types_by_count[counts + 1]
            / (counts * types_by_count[counts])
        )
        cutoff_ratio = (
            (MAX_DISCOUNTED_COUNT + 1)
            * types_by_count[MAX_DISCOUNTED_COUNT + 1]
            / types_by_count[1]
        )
        factors = (ratios - cutoff_ratio) / (1 - cutoff_ratio)
    is_valid = (cutoff_ratio < 1) & (factors > 0) & (factors < 1)
    return [1.0, *np.where(is_valid, factors, 1 - 0.5 / counts).tolist(), 1.0]


@dataclass(frozen=True)
class KatzParameters:
    """The training token count, the vocabulary size, and the discounts for orders 2 and up."""

    train_tokens: int
    vocabulary_size: int
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounts) + 1

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[order - 2], counts, mode="clip") * counts

    def discounted_column(self, order: int) -> Column:
        level = F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 1)).cast("int")
        return F.get(literal_array(self.discounts[order - 2], "double"), level) * F.col(
            "count"
        )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _build_tagged_table(shard: Shard, order: int, columns: dict) -> pa.Table:
    num_rows = len(next(iter(columns.values())))
    tags = {"shard": shard.number, "order": order}
    return pa.table(
        {name: np.full(num_rows, tag, np.int32) for name, tag in tags.items()} | columns
    )


def _compute_masses(counts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a mass array for each consecutive run of ``counts``, with run lengths ``sizes``."""
    bins = np.repeat(np.arange(len(sizes)) * _NUM_COUNT_LEVELS, sizes) + np.minimum(
        counts, _NUM_COUNT_LEVELS - 1
    )
    sums = np.bincount(bins, counts, len(sizes) * _NUM_COUNT_LEVELS).astype(np.int64)
    return list_array(np.full(len(sizes), _NUM_COUNT_LEVELS), sums)


def _sum_mass_by_level(mass_column: str) -> Column:
    return F.array(
        *(F.sum(F.col(mass_column)[level]) for level in range(_NUM_COUNT_LEVELS))
    ).alias(mass_column)


def _bucket_shared_contexts(
    shard_counts: Counts, buckets_per_head: dict[int, int]
) -> dict:
    """Return one row per shared context and bucket (``lane``), with the shard's word counts.

    The number of buckets equals the number of shard boundaries within the context's ``head``, its
    ``back_1``. ``slot`` and ``position`` are the shard-local indices of the context and the n-gram.
    """
    positions = np.flatnonzero(shard_counts.per_ngram(shard_counts.is_shared))
    slots = np.repeat(
        np.flatnonzero(shard_counts.is_shared),
        shard_counts.sizes[shard_counts.is_shared],
    )
    *context, words = shard_counts.columns.values()
    buckets = words[positions].astype(np.int64)
    for head, num_buckets in buckets_per_head.items():
        buckets[context[0][positions] == head] %= num_buckets
    sort_indices = np.argsort(slots << 32 | buckets, kind="stable")
    positions, slots, buckets = (
        positions[sort_indices],
        slots[sort_indices],
        buckets[sort_indices],
    )
    starts, sizes = find_runs(slots << 32 | buckets)
    context_ids = np.column_stack(
        [column[positions[starts]] for column in context]
    ).astype(np.int64)
    return {
        "slot": slots[starts],
        "context": list_array(
            np.full(len(context_ids), len(context)), context_ids.ravel()
        ),
        "head": context_ids[:, 0],
        "lane": buckets[starts],
        "position": list_array(sizes, positions.astype(np.int32)),
        "word": list_array(sizes, words[positions]),
        "count": list_array(sizes, shard_counts.counts[positions]),
    }


def _compute_shard_stats(shard: Shard) -> pa.Table:
    """Return, per order, the mass array of unshared n-grams and bucketed counts of shared ones."""
    parts = []
    for order, shard_counts in shard.counts.items():
        unshared_counts = shard_counts.counts[
            ~shard_counts.per_ngram(shard_counts.is_shared)
        ]
        parts.append(
            _build_tagged_table(
                shard,
                order,
                {
                    "mass": _compute_masses(
                        unshared_counts, np.array([len(unshared_counts)])
                    )
                },
            )
        )
        parts.append(
            _build_tagged_table(
                shard, order, _bucket_shared_contexts(shard_counts, shard.cuts)
            )
        )
    return pa.concat_tables(parts, promote_options="default")


def _aggregate_bucket_counts(unigrams: UnigramCounts, rows: pa.Table) -> pa.Table:
    """Replace the shard-local counts in one bucket's rows with corpus-wide counts.

    A bucket holds each of its n-grams together with their lower-order suffixes. ``is_owned``
    assigns each seen n-gram to exactly one row, whose ``mass`` includes the n-gram's count and
    whose ``shorter_mass`` includes the count of its suffix.
    """
    contexts = list(map(tuple, rows["context"].to_pylist()))
    records = records_of(rows)
    context_to_index = {
        context: index for index, context in enumerate(dict.fromkeys(contexts))
    }
    sizes = pc.list_value_length(rows["word"]).to_numpy()
    words = records["word"]

    def encode_keys(row_contexts: Iterable[tuple]) -> np.ndarray:
        context_indices = np.repeat(
            [context_to_index.get(context, -1) for context in row_contexts], sizes
        )
        return context_indices * unigrams.start_id + words

    unique_keys, first_indices, inverse = np.unique(
        encode_keys(contexts), return_index=True, return_inverse=True
    )
    totals = np.bincount(inverse, records["count"]).astype(np.int64)
    suffix_keys = encode_keys(context[:-1] for context in contexts)
    suffix_counts = np.where(
        suffix_keys < 0,
        unigrams.count(words),
        totals[unique_keys.searchsorted(suffix_keys)],
    )
    is_owned = np.zeros(len(words), bool)
    is_owned[first_indices] = totals > 0
    columns = {
        "count": list_array(sizes, totals[inverse]),
        "is_owned": list_array(sizes, is_owned),
        "mass": _compute_masses(totals[inverse] * is_owned, sizes),
        "shorter_mass": _compute_masses(suffix_counts * is_owned, sizes),
    }
    passthrough_columns = ("shard", "order", "slot", "context", "word", "position")
    return pa.table({name: rows[name] for name in passthrough_columns} | columns)


def _build_context_blocks(
    shard_counts: Counts, backoffs: np.ndarray
) -> dict[str, pa.Array]:
    """Pack unshared contexts into blocks, with backoff weights and n-gram counts.

    ``followers`` is the number of distinct words seen after each context.
    """
    is_stored = (shard_counts.counts > 0) & ~shard_counts.per_ngram(
        shard_counts.is_shared
    )
    followers = shard_counts.per_context(is_stored.astype(np.int32)).astype(np.int32)
    stored_slots = np.flatnonzero(followers)
    *context_cols, word_col = shard_counts.columns
    contexts = {
        name: shard_counts.columns[name][shard_counts.starts[stored_slots]]
        for name in context_cols
    }
    contexts |= {
        "followers": followers[stored_slots],
        "backoff": backoffs[stored_slots],
    }
    ngrams = select(
        {word_col: shard_counts.columns[word_col], "count": shard_counts.counts},
        is_stored,
    )
    offsets = sizes_to_offsets(followers[stored_slots])
    block_starts, block_sizes = find_runs(offsets[:-1] // _NGRAMS_PER_BLOCK)
    parts = (block_sizes, contexts), (
        np.diff(offsets[block_starts], append=offsets[-1]),
        ngrams,
    )
    return {
        name: list_array(sizes, values)
        for sizes, part in parts
        for name, values in part.items()
    }


def _build_tables_and_scores(
    model: KatzParameters, unigrams: UnigramCounts, shard: Shard, shared: pa.Table
) -> pa.Table:
    """Return a shard's tables, plus its partial document scores tagged as order 0.

    ``shared`` holds the corpus-wide counts, totals and backoff weights of the shared contexts
    reported by ``_compute_shard_stats``.
    """
    parts = []

    def compute_probabilities(order: int, words: np.ndarray) -> np.ndarray:
        """Return the probability at this order of each higher-order n-gram, ending in ``words``."""
        if order == 1:
            return unigrams.probability(words)
        shard_counts = shard.counts[order]
        shared_rows = shared.filter(shared["order"].to_numpy() == order)
        counts = shard_counts.counts.astype(np.int64)
        shared_records = records_of(shared_rows)
        counts[shared_records["position"]] = shared_records["count"]
        lower_order_probs = compute_probabilities(
            order - 1, shard_counts.columns["word"]
        )
        is_seen = counts > 0
        discounted_counts = model.discounted(order, counts)
        freed_mass = shard_counts.per_context(counts - discounted_counts)
        seen_mass = shard_counts.per_context(lower_order_probs * is_seen)
        totals = shard_counts.per_context(counts) + (freed_mass == 0)
        backoffs = (
            (freed_mass + (freed_mass == 0))
            / totals
            / np.maximum(1 - seen_mass, _EPSILON)
        )
        slots = shared_rows["slot"].to_numpy()
        totals[slots], backoffs[slots] = (
            shared_rows["total"].to_numpy(),
            shared_rows["backoff"].to_numpy(),
        )
        parts.append(
            _build_tagged_table(
                shard, order, _build_context_blocks(shard_counts, backoffs)
            )
        )

        probs = shard_counts.per_ngram(backoffs) * lower_order_probs
        np.divide(
            discounted_counts, shard_counts.per_ngram(totals), out=probs, where=is_seen
        )
        return probs[shard_counts.of_longer]

    scores = np.log10(compute_probabilities(model.order, shard.tokens["word"]))
    starts, _ = find_runs(shard.tokens["document"])
    partial_scores = {
        "document": shard.tokens["document"][starts],
        "score": np.add.reduceat(scores, starts),
    }
    _, sizes = find_runs(np.arange(len(starts)) // _NGRAMS_PER_BLOCK)
    parts.append(
        _build_tagged_table(
            shard,
            0,
            {
                name: list_array(sizes, values)
                for name, values in partial_scores.items()
            },
        )
    )
    return pa.concat_tables(parts, promote_options="default")


def _explode_blocks(
    model: KatzParameters, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode blocks into one row per n-gram. Only a context's first row has a ``backoff``."""
    for blocks in map(records_of, batches):
        counts, followers = blocks["count"].astype(np.int64), blocks["followers"]
        starts = sizes_to_offsets(followers)[:-1]
        discounted_counts = model.discounted(order, counts)
        totals = np.add.reduceat(counts, starts) + (
            np.add.reduceat(counts - discounted_counts, starts) == 0
        )
        contexts = {name: blocks[name] for name in context_columns(order)} | {
            "total": totals
        }
        columns = {
            name: np.repeat(values, followers) for name, values in contexts.items()
        }
        backoffs = np.full(len(counts), np.nan)
        backoffs[starts] = blocks["backoff"]
        columns |= {
            "backoff": pa.array(backoffs, from_pandas=True),
            "word": blocks["word"],
        }
        yield pa.record_batch(
            columns
            | {"count": counts, "probability": discounted_counts / columns["total"]}
        )


def _compute_shared_backoffs(model: KatzParameters, masses: DataFrame) -> DataFrame:
    """Compute each shared context's ``total`` and ``backoff`` from its two mass arrays."""
    context_length = F.size("context")
    levels = range(_NUM_COUNT_LEVELS)
    discounts_by_order = [
        [1.0] * _NUM_COUNT_LEVELS,
        *([*factors, 1.0] for factors in model.discounts),
    ]
    discounts = literal_array(discounts_by_order, "array<double>")
    freed_mass = sum(
        (1 - discounts[context_length][n]) * F.col("mass")[n] for n in levels
    )
    seen_mass = sum(
        discounts[context_length - 1][n] * F.col("shorter_mass")[n] for n in levels
    )
    pseudocount = (freed_mass == 0).cast("long")
    contexts = masses.withColumn(
        "total", sum(F.col("mass")[n] for n in levels) + pseudocount
    )

    lower_order_totals = contexts.select("context", "total").toDF(
        "shorter", "shorter_total"
    )
    contexts = contexts.withColumn("shorter", F.slice("context", 1, context_length - 1))
    unseen_probability = 1 - seen_mass / F.coalesce(
        "shorter_total", F.lit(model.train_tokens + 1)
    )
    backoff = (
        (freed_mass + pseudocount)
        / F.col("total")
        / F.greatest(unseen_probability, F.lit(_EPSILON))
    )
    contexts = contexts.join(lower_order_totals, "shorter", "left")
    return contexts.select("context", "total", backoff.alias("backoff"))


def _sum_terms_by_document(terms: Records) -> Records:
    encoded = pa.array(terms["document"]).dictionary_encode()
    sums = np.bincount(encoded.indices.to_numpy(), terms["score"])
    return {"document": encoded.dictionary.to_numpy(), "score": sums}


def _aggregate_document_scores(terms: DataFrame, shards: Shards) -> DataFrame:
    """Sum arrays of partial scores by document. A large corpus has nearly one term per token."""

    def assign_shards(records: Records) -> np.ndarray:
        return hash_sequences([records["document"]]) % shards.count

    def combine_and_scatter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sums in map(_sum_terms_by_document, map(records_of, batches)):
            yield from shards.scatter(sums, assign_shards(sums)).to_batches()

    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        return pa.table(_sum_terms_by_document(records_of(rows)))

    scattered = terms.mapInArrow(
        combine_and_scatter, array_schema({"document": "long", "score": "double"})
    )
    gathered = shards.gather(scattered, assign_shards, _sum_terms_by_document)
    return gathered.applyInArrow(merge_partial_sums, "document long, score double")


def _join_scores(encoded: DataFrame, document_scores: DataFrame) -> DataFrame:
    return materialize_and_clean_shuffle(
        encoded.join(document_scores, "document").select(*_SCORE_COLUMNS)
    )


@dataclass(frozen=True)
class KatzModel:
    """A trained model. ``tables`` holds ``ngrams_2``, ``contexts_2``, ``ngrams_3`` and so on.

    Both kinds of table are keyed by context: the ids ``back_1``, ``back_2``, ... of the tokens
    preceding a word. Context rows have a ``total`` and a ``backoff``; n-gram rows have a ``word``,
    a ``count`` and a ``probability``. The vocabulary table maps ids to tokens.
    """

    parameters: KatzParameters
    vocabulary: Vocabulary
    tables: dict[str, DataFrame]
    scratch: tuple[DataFrame, ...] = ()

    def _factors(
        self, order: int, tokens: DataFrame, scratch: list
    ) -> Iterator[DataFrame]:
        """Yield probabilities for seen n-grams, else backoff weights and lower-order factors."""
        if order == 1:
            counts = self.vocabulary.table.select(F.col("id").alias("word"), "count")
            joined = broadcast_hot_keys_join(tokens, counts, ["word"], "count", "left")
            probability = F.coalesce("count", F.lit(1)) / (
                self.parameters.train_tokens + 1
            )
            yield joined.select("document", probability)
            return
        context_cols = context_columns(order)
        ngrams = self.tables[f"ngrams_{order}"]
        contexts = self.tables[f"contexts_{order}"]
        joined = materialize_and_clean_shuffle(
            broadcast_hot_keys_join(
                tokens, ngrams, [*context_cols, "word"], "count", "left"
            )
        )
        scratch.append(joined)
        unseen = joined.where(F.col("count").isNull()).select(
            "document", *context_cols, "word"
        )
        yield joined.select("document", "probability").dropna()
        yield broadcast_hot_keys_join(unseen, contexts, context_cols, "total").select(
            "document", "backoff"
        )
        yield from self._factors(order - 1, unseen.drop(context_cols[-1]), scratch)

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Score the output of ``Vocabulary.encode``, then release that input."""
        order, scratch = self.parameters.order, [encoded]
        tokens = NgramExtractor(order, self.vocabulary.unigrams).rows(encoded)
        factors = reduce(DataFrame.union, self._factors(order, tokens, scratch))
        factors = factors.toDF("document", "factor").groupBy("document")
        scores = _join_scores(
            encoded, factors.agg(F.sum(F.log10("factor")).alias("score"))
        )
        release(*scratch)
        return scores

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents by joining the tables. The schema matches ``train_and_score``."""
        chunks = tokenise_into_chunks(documents, F.lit(False))
        encoded = self.vocabulary.encode(chunks)
        release(chunks)
        return self.score_encoded(encoded)

    def save(self, path: str) -> None:
        """Write the model to a new directory, with the discounts last as a completion marker."""
        for name, table in (
            self.tables | {"vocabulary": self.vocabulary.table}
        ).items():
            table.write.parquet(f"{path}/{name}")
        discounts = literal_array(self.parameters.discounts, "array<double>").alias(
            "discounts"
        )
        single_row_df = self.vocabulary.table.sparkSession.range(0, 1, 1, 1)
        single_row_df.select(discounts).write.parquet(f"{path}/discounts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        (discounts,) = spark.read.parquet(f"{path}/discounts").first()
        vocabulary = Vocabulary.of_table(spark.read.parquet(f"{path}/vocabulary"))
        sizes = vocabulary.unigrams.total, vocabulary.unigrams.unknown_id
        orders = range(2, len(discounts) + 2)
        table_names = [
            f"{kind}_{order}" for order in orders for kind in ("ngrams", "contexts")
        ]
        tables = {name: spark.read.parquet(f"{path}/{name}") for name in table_names}
        return cls(KatzParameters(*sizes, discounts), vocabulary, tables)

    def release(self) -> None:
        """Release the scratch files of a newly trained model, which is unusable afterwards."""
        release(*self.scratch)


class _KatzTrainer:
    """Builds the tables for orders 2 and up from an encoded corpus."""

    def __init__(
        self,
        encoded: DataFrame,
        extractor: NgramExtractor,
        shard_tokens: int,
        passes: int,
    ):
        self._ngrams = extractor
        self._orders = range(2, extractor.order + 1)
        self._corpus = ShardedCorpus(encoded, extractor, shard_tokens, passes)
        self.tables: dict[str, DataFrame] = {}
        self.scratch: list[DataFrame] = []

    def _id_columns(self, names: Iterable[str], type_template: str = "{}") -> str:
        return "".join(
            f"{name} {type_template.format(self._ngrams.id_type)}, " for name in names
        )

    def _parameters(self, shard_stats: DataFrame, masses: DataFrame) -> KatzParameters:
        all_masses = shard_stats.select("order", "mass").union(
            masses.select(F.size("context") + 1, "mass")
        )
        mass_by_order = dict(
            all_masses.groupBy("order").agg(_sum_mass_by_level("mass")).collect()
        )
        counts = np.maximum(np.arange(_NUM_COUNT_LEVELS), 1)
        unigrams = self._ngrams.unigrams
        discounts = [
            good_turing_discounts(mass_by_order.get(n, 0) // counts)
            for n in self._orders
        ]
        return KatzParameters(unigrams.total, unigrams.unknown_id, discounts)

    def _add_shared_tables(
        self, parameters: KatzParameters, contexts: DataFrame, buckets: DataFrame
    ) -> None:
        context = F.col("context").cast(f"array<{self._ngrams.id_type}>")
        for order in self._orders:
            context_cols, has_order = (
                context_columns(order),
                F.size("context") == order - 1,
            )
            context_ids = [
                context[i].alias(name) for i, name in enumerate(context_cols)
            ]
            ngrams = F.inline(F.arrays_zip("word", "count", "is_owned"))
            ngrams = (
                buckets.where(has_order)
                .select(*context_ids, "total", ngrams)
                .where("is_owned")
            )
            probability = (parameters.discounted_column(order) / F.col("total")).alias(
                "probability"
            )
            self.tables[f"ngrams_{order}"] = ngrams.select(
                *context_cols, "word", "count", probability
            )
            weights = contexts.where(has_order).select(*context_ids, "total", "backoff")
            self.tables[f"contexts_{order}"] = weights

    def settle_shared_contexts(self) -> tuple[KatzParameters, DataFrame]:
        """Return the model parameters and corpus-wide stats for each shard's shared contexts."""
        base_schema = (
            "shard int, order int, slot long, context array<long>, position array<int>,"
            f" word array<{self._ngrams.id_type}>, mass array<long>"
        )
        parts = self._corpus.apply(
            _compute_shard_stats,
            f"{base_schema}, count array<int>, head long, lane long",
        )
        shard_stats = _union(parts)
        unigrams = self._ngrams.unigrams
        bucket_counts = shard_stats.dropna(subset="lane").groupBy("head", "lane")
        bucket_counts = bucket_counts.applyInArrow(
            lambda rows: _aggregate_bucket_counts(unigrams, rows),
            f"{base_schema}, count array<long>, is_owned array<boolean>, shorter_mass array<long>",
        )
        bucket_counts = materialize_and_clean_shuffle(bucket_counts)
        masses = materialize_and_clean_shuffle(
            bucket_counts.groupBy("context").agg(
                _sum_mass_by_level("mass"), _sum_mass_by_level("shorter_mass")
            )
        )
        parameters = self._parameters(shard_stats, masses)
        contexts = materialize_and_clean_shuffle(
            _compute_shared_backoffs(parameters, masses)
        )
        release(*parts, masses)

        buckets = bucket_counts.join(broadcast_if_small(contexts, 128), "context")
        self._add_shared_tables(parameters, contexts, buckets)
        self.scratch += [contexts, bucket_counts]
        output_columns = (
            "shard",
            "order",
            "slot",
            "total",
            "backoff",
            "position",
            "count",
        )
        return parameters, buckets.select(*output_columns)

    def build_and_score(
        self, parameters: KatzParameters, shared_stats: DataFrame
    ) -> DataFrame:
        """Add the unshared contexts to the tables and return each document's score."""
        schema = (
            f"shard int, order int, {self._id_columns(self._ngrams.columns, 'array<{}>')}"
            "followers array<int>, backoff array<double>, count array<int>,"
            " document array<long>, score array<double>"
        )
        build_shard = partial(
            _build_tables_and_scores, parameters, self._ngrams.unigrams
        )
        parts = self._corpus.apply(build_shard, schema, shared_stats)
        self.scratch += parts
        shard_outputs = _union(parts)
        for order in self._orders:
            context_cols = context_columns(order)
            blocks = shard_outputs.where(F.col("order") == order)
            rows = blocks.select(
                *context_cols, "followers", "backoff", "word", "count"
            ).mapInArrow(
                partial(_explode_blocks, parameters, order),
                f"{self._id_columns(context_cols)}total long, backoff double,"
                f" {self._id_columns(['word'])}count long, probability double",
            )
            for name in (f"ngrams_{order}", f"contexts_{order}"):
                shared = self.tables[name]
                self.tables[name] = shared.union(rows.select(*shared.columns).dropna())
        terms = shard_outputs.where(F.col("order") == 0).select("document", "score")
        return _aggregate_document_scores(terms, Shards(self._corpus.count))


def train_and_score(
    documents: DataFrame,
    trained: Column,
    order: int = 2,
    shard_tokens: int = 2**20,
    passes: int = 4,
) -> tuple[KatzModel, DataFrame]:
    """Train a model on the ``documents`` where ``trained`` is true, and score all documents.

    The scores have one row per input row: ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (the
    tokens seen in training), ``base_score`` (log10 probability under an add-one unigram baseline)
    and ``score`` (log10 probability under the model). ``shard_tokens`` and ``passes`` bound task
    memory and disk usage, and do not affect the results.

    Null text is treated as empty and has only its end token. Long texts are not truncated. A null
    ``trained`` is treated as false, a null ``doc_id`` is passed through, duplicate rows are each
    counted and other columns are ignored. Empty input returns no rows. Without any training text,
    every token maps to the unknown word, whose probability is then 1.
    """
    if min(order, shard_tokens, passes) < 1:
        raise ValueError("order, shard_tokens and passes must be 1 or more")
    with temporary_settings(documents.sparkSession, _PARQUET_COMPRESSION_CONFIG):
        chunks = tokenise_into_chunks(documents, trained)
        vocabulary = Vocabulary.of_chunks(chunks)
        encoded = vocabulary.encode(chunks)
        unigrams = vocabulary.unigrams
        release(chunks)
        if order == 1:
            parameters = KatzParameters(unigrams.total, unigrams.unknown_id, [])
            model = KatzModel(parameters, vocabulary, {}, (vocabulary.table,))
            return model, model.score_encoded(encoded)

        trainer = _KatzTrainer(
            encoded, NgramExtractor(order, unigrams), shard_tokens, passes
        )
        parameters, shared_stats = trainer.settle_shared_contexts()
        scores = _join_scores(
            encoded, trainer.build_and_score(parameters, shared_stats)
        )
    release(encoded)
    scratch = (vocabulary.table, *trainer.scratch)
    return KatzModel(parameters, vocabulary, trainer.tables, scratch), scores
