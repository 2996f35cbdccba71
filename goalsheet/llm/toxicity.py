"""Toxicity scoring with a linear model over character n-grams and naive Bayes feature scaling.

Following Wang and Manning (2012), each feature is a binary n-gram indicator scaled by its log-count
ratio between toxic and clean texts. Logistic regression on these features follows the naive Bayes
evidence unless the labels contradict it. Only n-grams significantly associated with the label are
selected, so a long clean text does not accumulate a high score from noise.

Toxic texts are rare and false negatives are the most costly error, so the fit uses balanced class
weights. A score is therefore the probability under equal priors, regardless of the class
distribution in the training data.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.llm.frames import (
    broadcast_if_small,
    make_arrow_udf,
    materialize_and_clean_shuffle,
)
from goalsheet.llm.regression import ScaledSets, fit_logistic, sigmoid
from goalsheet.llm.simhash import fingerprint, cluster_fingerprints
from goalsheet.llm.words import (
    GOLDEN_MULTIPLIER,
    to_large_binary,
    even_slices,
    sizes_to_offsets,
    find_runs,
)
from goalsheet.session import add_library_to_worker_path
from goalsheet.sources.scratch import release

NGRAM_LENGTHS = range(3, 7)

_BUCKET_BITS = 22
_NUM_BUCKETS = 1 << _BUCKET_BITS
# An extra bucket stores the text totals. N-grams that span two texts are discarded into it.
_TOTALS_BUCKET = _NUM_BUCKETS
_SLICE_BYTES = 2**17
_TEXT_CHUNK_CHARS = 2**18


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash bucket of every n-gram in the lowercased texts, in chunks."""
    padded = [
        f" {text.decode(errors='replace').lower()} "
        for text in to_large_binary(texts).to_pylist()
    ]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    all_rows = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    for start in range(0, len(characters), _TEXT_CHUNK_CHARS):
        chunk = slice(start, start + _TEXT_CHUNK_CHARS + NGRAM_LENGTHS[-1])
        # Treat line breaks and other control characters as spaces.
        codes = np.maximum(characters[chunk], 0x20).astype(np.uint64)
        rows = all_rows[chunk]
        hashes = codes * GOLDEN_MULTIPLIER
        for length in range(2, NGRAM_LENGTHS[-1] + 1):
            hashes = (hashes[:-1] + codes[length - 1 :]) * GOLDEN_MULTIPLIER
            if length in NGRAM_LENGTHS:
                buckets = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
                buckets[rows[: len(hashes)] != rows[length - 1 :]] = _TOTALS_BUCKET
                yield rows[: len(hashes)], buckets


def _distinct_pairs(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, value) pairs in sorted order."""

    def deduplicate(packed: np.ndarray) -> np.ndarray:
        packed.sort()
        return packed[find_runs(packed)[0]]

    parts = [np.empty(0, np.int64)]
    for rows, values in pairs:
        parts.append(rows.astype(np.int64) << 32 | values)
        if len(parts) > 16:
            parts = [deduplicate(np.concatenate(parts))]
    packed = deduplicate(np.concatenate(parts))
    return packed >> 32, packed & 0xFFFFFFFF


def _compute_duplicate_weights(texts: DataFrame) -> DataFrame:
    """Return weight 1 / n per ``fingerprint`` and ``label`` for n > 1 same-label near-duplicates."""
    # The texts have no IDs, so use the fingerprint as the document ID.
    nodes = texts.select(F.col("fingerprint").alias("doc_id"), "fingerprint").distinct()
    members = texts.groupBy("fingerprint", "label").count()
    members = materialize_and_clean_shuffle(
        members.join(cluster_fingerprints(nodes), "fingerprint")
    )
    cluster_weights = members.groupBy("component_id", "label").agg(
        (1 / F.sum("count")).alias("weight")
    )
    weights = members.join(
        cluster_weights.where(F.col("weight") < 1), ["component_id", "label"]
    )
    weights = materialize_and_clean_shuffle(
        weights.select("fingerprint", "label", "weight")
    )
    release(members)
    return weights


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's weighted clean and toxic document frequencies for one partition."""
    counts = np.zeros((_NUM_BUCKETS + 1, 2))
    label_totals = np.zeros(2)
    for batch in batches:
        labels = batch["label"].to_numpy()
        weights = batch["weight"].to_numpy()
        label_totals += np.bincount(labels, weights, minlength=2)
        for row_slice in even_slices(batch["text"], _SLICE_BYTES):
            rows, buckets = _distinct_pairs(_ngrams(batch["text"][row_slice]))
            np.add.at(
                counts.ravel(),
                2 * buckets + labels[row_slice][rows],
                weights[row_slice][rows],
            )
    counts[_TOTALS_BUCKET] = label_totals
    nonzero = np.flatnonzero(np.logical_or(counts[:, 0], counts[:, 1]))
    yield pa.record_batch(
        {"bucket": nonzero, "clean": counts[nonzero, 0], "toxic": counts[nonzero, 1]}
    )


def _extract_features(
    buckets: np.ndarray, texts: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each text slice's row count and the (row, feature) indices of its ``buckets`` matches."""
    bucket_to_feature = np.full(_NUM_BUCKETS + 1, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))

    def lookup_features(
        rows: np.ndarray, ngram_buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features = bucket_to_feature.take(ngram_buckets)
        hits = np.flatnonzero(features >= 0)
        return rows[hits], features[hits]

    for row_slice in even_slices(texts, _SLICE_BYTES):
        yield len(texts[row_slice]), *_distinct_pairs(
            lookup_features(*pair) for pair in _ngrams(texts[row_slice])
        )


def _g_statistic(clean_total: float, toxic_total: float) -> Column:
    """Return the G statistic for the contingency table of n-gram presence against label."""
    totals = (clean_total, toxic_total)
    present = (F.col("clean"), F.col("toxic"))
    # Clamp at zero because rounding can push a sum of weights slightly above its total.
    absent = [
        F.greatest(total - count, F.lit(0)) for total, count in zip(totals, present)
    ]
    terms = []
    for row_counts in (present, absent):
        for observed, label_total in zip(row_counts, totals):
            expected = sum(row_counts) * (label_total / sum(totals))
            terms.append(
                F.when(
                    observed > 0, 2 * observed * F.log(observed / expected)
                ).otherwise(0)
            )
    return sum(terms)


def _log_count_ratios(
    counts: DataFrame, clean_total: float, toxic_total: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly associated with the label and their log-count ratios."""
    counts = counts.where(F.col("bucket") != _TOTALS_BUCKET)
    smoothed_sums = [F.sum(F.col(label) + 1) for label in ("clean", "toxic")]
    num_buckets, clean_sum, toxic_sum = counts.agg(F.count("*"), *smoothed_sums).first()
    if not num_buckets:
        return np.empty(0, np.int64), np.empty(0)
    ratio = F.log(
        ((F.col("toxic") + 1) / toxic_sum) / ((F.col("clean") + 1) / clean_sum)
    )
    g_statistic = _g_statistic(clean_total, toxic_total).alias("evidence")
    scored = counts.select("bucket", ratio.alias("ratio"), g_statistic)
    # Among n features independent of the label, the largest G statistic is about 2 ln n.
    selected = (
        scored.where(F.col("evidence") > 2 * math.log(num_buckets))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _build_training_examples(labelled: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Return each text's ``label``, ``weight`` and active feature indices (``present``)."""

    def get_feature_indices(texts: pa.Array) -> pa.Array:
        index_arrays = []
        for num_rows, rows, features in _extract_features(buckets, texts):
            offsets = sizes_to_offsets(np.bincount(rows, minlength=num_rows))
            index_arrays.append(
                pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            )
        return pa.concat_arrays(index_arrays)

    feature_indices = make_arrow_udf(get_feature_indices, "array<int>")("text")
    return labelled.select("label", "weight", feature_indices.alias("present"))


class ConvergenceError(RuntimeError):
    """Raised when the fit does not converge within the iteration limit."""


def _fit_sample(
    ratios: np.ndarray,
    penalty: float,
    max_iterations: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fit with balanced class weights, yielding no rows if the fit does not converge."""
    sample = pa.Table.from_batches(batches)
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    weights = weights * weights.sum() / (2 * np.bincount(labels, weights)[labels])
    feature_matrix = ScaledSets(
        [indices.values.to_numpy() for indices in sample["present"]], ratios
    )
    coefficients = fit_logistic(
        feature_matrix, labels, weights, penalty, max_iterations
    )
    if coefficients is not None:
        yield pa.record_batch({"coefficient": coefficients})


def _fit_model(
    examples: DataFrame, ratios: np.ndarray, penalty: float, max_iterations: int
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept fitted on a sample small enough for a single task."""
    if examples.select("label").distinct().count() < 2:
        raise ValueError(
            "The sample lacks one of the labels; raise fit_rows or fit_bytes"
        )
    fit = partial(_fit_sample, ratios, penalty, max_iterations)
    coefficients = (
        examples.coalesce(1)
        .mapInArrow(fit, "coefficient double")
        .toArrow()[0]
        .to_numpy()
    )
    if not len(coefficients):
        raise ConvergenceError(
            f"No convergence in {max_iterations} iterations; allow more of them"
        )
    return coefficients[:-1], float(coefficients[-1])


def _compute_sample_fractions(
    texts: DataFrame, max_rows: int, max_bytes: int
) -> dict[int, float]:
    """Return the sampling fraction per label that keeps the expected sample within both limits."""
    sizes = (
        texts.groupBy("label")
        .agg(F.count("*"), F.sum(F.octet_length("text")))
        .collect()
    )
    return {
        label: min(max_rows / n, max_bytes / (size or 1), 1.0)
        for label, n, size in sizes
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model made of the selected n-gram hash ``buckets``, their weights and an intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        *,
        penalty: float = 4.0,
        fit_rows: int = 3000,
        fit_bytes: int = 2**24,
        max_iterations: int = 200,
    ) -> "ToxicityModel":
        """Train on the ``text`` and ``toxic`` columns with L2 regularisation strength ``penalty``.

        Feature selection and log-count ratios use all rows. The regression needs many passes, so it
        uses a random sample of whole texts, limited per label to about ``fit_rows`` rows and
        ``fit_bytes`` bytes. Memory use can reach 16 times the sample size. The fit runs until it
        converges, or raises ``ConvergenceError`` after ``max_iterations`` Newton steps.

        Rows with a null label are ignored, any nonzero label is toxic, and null text is treated as
        empty. Duplicates and SimHash near-duplicates are kept but share a total weight of 1 per
        label; otherwise all their n-grams would appear significant. If no n-gram discriminates
        between the labels, every text scores the add-one smoothed toxic rate, or 0 if there are no
        training examples.
        """
        if penalty <= 0:
            raise ValueError("penalty must be above 0")
        add_library_to_worker_path(labelled.sparkSession)
        label = F.col("toxic").cast("boolean").cast("int").alias("label")
        texts = labelled.select("text", label).dropna(subset="label")
        texts = materialize_and_clean_shuffle(
            texts.withColumn("fingerprint", fingerprint("text"))
        )
        duplicate_weights = _compute_duplicate_weights(texts)
        labelled = texts.join(
            broadcast_if_small(duplicate_weights), ["fingerprint", "label"], "left"
        )
        labelled = labelled.select("text", "label", "weight").fillna({"weight": 1.0})
        counts = labelled.mapInArrow(
            _count_document_frequencies, "bucket long, clean double, toxic double"
        )
        sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
        counts = materialize_and_clean_shuffle(counts.groupBy("bucket").agg(*sums))
        _, clean_total, toxic_total = counts.where(
            F.col("bucket") == _TOTALS_BUCKET
        ).first() or (None, 0, 0)
        buckets = np.empty(0, np.int64)
        ratios = np.empty(0)
        if clean_total and toxic_total:
            buckets, ratios = _log_count_ratios(counts, clean_total, toxic_total)
        release(counts)
        if not len(buckets):
            release(texts, duplicate_weights)
            log_odds = (
                math.log((toxic_total + 1) / (clean_total + 1))
                if clean_total or toxic_total
                else -math.inf
            )
            return cls(buckets, ratios, log_odds)

        fractions = _compute_sample_fractions(texts, fit_rows, fit_bytes)
        examples = materialize_and_clean_shuffle(
            _build_training_examples(
                labelled.sampleBy("label", fractions, seed=0), buckets
            )
        )
        release(texts, duplicate_weights)
        coefficients, intercept = _fit_model(examples, ratios, penalty, max_iterations)
        release(examples)
        return cls(buckets, coefficients * ratios, intercept)

    def probability(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic; null or empty text uses only the intercept."""

        def score_batch(texts: pa.Array) -> pa.Array:
            margins = [
                self.intercept + np.bincount(rows, self.weights[features], num_rows)
                for num_rows, rows, features in _extract_features(self.buckets, texts)
            ]
            return pa.array(sigmoid(np.concatenate(margins)))

        return make_arrow_udf(score_batch, "double")(text)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` and ``predicted`` (1 if ``score`` >= 0.5) columns.

        Long texts are not truncated, duplicate rows are each scored, and empty input gives no rows.
        """
        scored = documents.withColumn("score", self.probability("text"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
