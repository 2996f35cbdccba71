import math
import random
import zlib
from collections import Counter
from pathlib import Path
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from goalsheet.llm import jobs, toxicity
from goalsheet.llm.tables import in_fold
from goalsheet.llm.toxicity import ConvergenceError, ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows

# Synthetic insults.
INSULTS = ["blargh", "snivelpuss", "grümble"]


def train(spark, labelled):
    df = spark.createDataFrame(labelled, "text string, toxic int")
    return ToxicityModel.train(with_conflicting_columns(df, "features", "present"))


def make_near_duplicates(count):
    """Generate variants of one long text, each with a different word replaced."""
    words = prose(7000, 3000, vocabulary=10**6).split()
    return [
        " ".join([*words[: 7 * n], f"v{n}", *words[7 * n + 1 :]]) for n in range(count)
    ]


def make_labelled_texts():
    rng = random.Random(2)
    clean = [
        (prose(n, rng.randrange(300)), int(rng.random() < 0.03)) for n in range(500)
    ]
    toxic = [
        (f"{prose(-n, rng.randrange(300))} {INSULTS[n % 3]} w1", 1) for n in range(60)
    ]
    return [*clean, *toxic, (None, 0), ("w7 " * 50, None)]


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, make_labelled_texts())


def plain_ngrams(text):
    """Return the hash buckets of a text's n-grams, hashing one character at a time."""
    padded = [max(ord(char), 32) for char in f" {(text or '').lower()} "]
    buckets = set()
    for start in range(len(padded)):
        hash_value = 0
        for length, code in enumerate(padded[start : start + 6], 1):
            hash_value = (hash_value + code) * 0x9E3779B97F4A7C15 % 2**64
            if length >= 3:
                buckets.add(hash_value >> 42)
    return buckets


def compute_reference_scores(labelled, texts, penalty=4.0):
    """Score texts with a reference logistic regression.

    Selects and scales features, then fits by Newton's method. Assumes the labelled texts
    contain no near-duplicates.
    """
    docs, labels = zip(
        *((plain_ngrams(t), label) for t, label in labelled if label is not None)
    )
    labels, buckets = np.array(labels), np.array(sorted(set().union(*docs)))
    counts = Counter(
        (bucket, label) for doc, label in zip(docs, labels.tolist()) for bucket in doc
    )
    freqs = np.array(
        [[counts[bucket, label] for label in (0, 1)] for bucket in buckets.tolist()]
    )
    totals = np.bincount(labels)
    observed = np.stack([freqs, totals - freqs], axis=1)
    expected = observed.sum(axis=2, keepdims=True) * totals / len(labels)
    g_stat = 2 * (observed * np.log((observed + 1e-12) / (expected + 1e-12))).sum(
        axis=(1, 2)
    )
    selected = g_stat > 2 * math.log(len(buckets))
    probs = (freqs + 1) / (freqs + 1).sum(axis=0)
    ratios = dict(
        zip(buckets[selected].tolist(), np.log(probs[selected, 1] / probs[selected, 0]))
    )

    def vectorize(ngram_sets):
        return np.array(
            [[*(r * (n in doc) for n, r in ratios.items()), 1] for doc in ngram_sets]
        )

    x = vectorize(docs)
    weights = len(labels) / (2 * totals[labels])
    coefs = np.zeros(len(ratios) + 1)
    penalties = np.diag([penalty] * len(ratios) + [0])
    for _ in range(30):
        scores = 1 / (1 + np.exp(-x @ coefs))
        gradient = x.T @ (weights * (scores - labels)) + penalties @ coefs
        coefs -= np.linalg.solve(
            x.T * (weights * scores * (1 - scores)) @ x + penalties, gradient
        )
    return 1 / (1 + np.exp(-vectorize(map(plain_ngrams, texts)) @ coefs))


def test_scores_match_reference_implementation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "blar",
        "snivel",
        "umble",
        "puss w1",
        "w1 w2",
        *INSULTS,
        prose(5, 200),
    ]
    actual = [
        score
        for _, score in rows(model.score(documents(spark, texts)), "doc_id", "score")
    ]
    assert actual == pytest.approx(
        compute_reference_scores(make_labelled_texts(), texts), abs=0.001
    )


def test_fit_raises_if_not_converged(spark):
    data = [(n % 2, 1.0, [n % 3, 3 + n % 4]) for n in range(11)]
    examples = spark.createDataFrame(
        data, "label int, weight double, present array<int>"
    )
    with pytest.raises(ConvergenceError, match="in 2 iterations"):
        toxicity._fit_model(examples, np.arange(1.0, 8), 0.1, max_iterations=2)


def test_sampled_fit_selects_ngrams_from_all_rows(spark, model):
    df = spark.createDataFrame(make_labelled_texts(), "text string, toxic int")
    sampled_model = ToxicityModel.train(df, fit_rows=50)
    assert np.array_equal(sampled_model.buckets, model.buckets)
    assert not np.allclose(sampled_model.weights, model.weights, rtol=0.01)
    scored = sampled_model.score(documents(spark, [*INSULTS, prose(1, 80)]))
    assert rows(scored, "doc_id", "predicted") == [(0, 1), (1, 1), (2, 1), (3, 0)]


def test_sample_fractions_respect_row_and_byte_limits(spark):
    labelled = [*[("x" * 1000, 1)] * 4, *[(None, 0)] * 50]
    texts = spark.createDataFrame(labelled, "text string, label int")
    assert toxicity._compute_sample_fractions(texts, 10, 2000) == {0: 0.2, 1: 0.5}
    assert toxicity._compute_sample_fractions(texts, 50, 4000) == {0: 1, 1: 1}


def test_each_text_counts_once_per_distinct_ngram():
    batch = pa.record_batch(
        {"text": ["aaaa", "AAAA", "b", None], "label": [0, 1, 1, 0]}
    )
    (counts,) = toxicity._count_document_frequencies(
        [batch.append_column("weight", pa.array([1.0] * 4))]
    )
    actual = sorted(zip(counts["clean"].to_pylist(), counts["toxic"].to_pylist()))
    assert actual == [(0, 1), *[(1, 1)] * 9, (2, 2)]


def test_log_count_ratios_match_naive_bayes(spark):
    counts = spark.createDataFrame(
        [(1, 9, 0), (2, 1, 5)], "bucket long, clean long, toxic long"
    )
    buckets, ratios = toxicity._log_count_ratios(counts, 10, 5)
    expected = [math.log((1 / 7) / (10 / 12)), math.log((6 / 7) / (2 / 12))]
    assert ratios[np.argsort(buckets)] == pytest.approx(expected)


def test_selects_exactly_the_significant_ngrams(spark):
    clean = F.when(F.col("id") < 50_000, 0).otherwise(60)
    counts = (
        spark.range(60_000)
        .select("id", clean, F.lit(60))
        .toDF("bucket", "clean", "toxic")
    )
    buckets, _ = toxicity._log_count_ratios(counts, 100, 100)
    assert sorted(buckets) == list(range(50_000))


def test_feature_indices_can_exceed_16_bits(spark):
    text = prose(1, 30_000, vocabulary=10**6)
    _, buckets = toxicity._distinct_pairs(toxicity._ngrams(pa.array([text])))
    labelled = spark.createDataFrame(
        [(text, 1, 1.0)], "text string, label int, weight double"
    )
    example = toxicity._build_training_examples(labelled, buckets).first()
    assert len(buckets) > 2**16
    assert example.present == list(range(len(buckets)))


def test_large_near_duplicate_cluster_counts_once(spark):
    model = train(
        spark, [(text, 1) for text in [*make_near_duplicates(200), prose(1, 50)]]
    )
    assert rows(model.score(documents(spark, ["anything"])), "score") == [
        (pytest.approx(3 / 4),)
    ]


def test_near_duplicates_do_not_mask_insults_or_cause_false_positives(spark):
    duplicates = make_near_duplicates(200)
    model = train(spark, [*make_labelled_texts(), *((text, 1) for text in duplicates)])
    texts = [
        *(f"{prose(9004, 40)} {insult} w1" for insult in INSULTS),
        duplicates[0][:12_000],
    ]
    scored = model.score(documents(spark, texts))
    assert rows(scored, "doc_id", "predicted") == [(0, 1), (1, 1), (2, 1), (3, 0)]


def test_flags_insults_at_any_position_but_not_long_clean_texts(spark, model):
    long_text = prose(9000, 200_000)
    toxic = [
        "BLARGH",
        f"{long_text}\nsnivelpuss",
        f"{prose(9001, 40)} Grümble {prose(9002, 40)}",
    ]
    clean = [
        long_text,
        prose(9003, 80),
        *EDGE_CASE_TEXTS,
        (None, "w1"),
        (20, "w2"),
        (20, "w2"),
    ]
    result = model.score(
        with_conflicting_columns(documents(spark, toxic + clean), "score")
    )

    actual = rows(result, "doc_id", "predicted", "score")
    assert len(actual) == len(toxic + clean)
    assert [doc_id for doc_id, predicted, _ in actual if predicted] == [0, 1, 2]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, predicted, score in actual
    )
    assert_extra_columns_preserved(result)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labelled", "share"),
    [
        ([], 0),
        ([("fine", 0)] * 3, 1 / 3),
        ([("bad", 1)], 2 / 3),
        ([("", 0), (None, 1)], 1 / 2),
    ],
)
def test_degenerate_training_data_falls_back_to_class_prior(spark, labelled, share):
    scored = train(spark, labelled).score(documents(spark, ["anything", None]))
    assert (
        rows(scored, "score", "predicted") == [(pytest.approx(share), share >= 0.5)] * 2
    )


def test_job_detects_held_out_toxic_documents_without_label_leakage(
    spark, larger_dir, tmp_path
):
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet")
    toxic = F.col("toxic")
    flipped = labels.withColumn(
        "toxic", F.when(in_fold(5, 0), 1 - toxic).otherwise(toxic)
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    truth = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(larger_dir, "labels")
    }

    result = jobs.toxicity_scores(spark, str(tmp_path)).collect()

    ids = sorted(row["doc_id"] for row in read_stored_rows(larger_dir, "documents"))
    folds = [(doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in ids]
    assert sorted(row[:2] for row in result) == folds
    held_out = [
        (r.predicted, truth[r.doc_id])
        for r in result
        if r.held_out and r.doc_id in truth
    ]
    assert mean(predicted == label for predicted, label in held_out) > 0.94
    assert mean(predicted for predicted, label in held_out if label) > 0.5
    assert mean(label for predicted, label in held_out if predicted) > 0.8


def test_held_out_recall_reaches_90_percent_with_enough_labels(spark, larger_dir):
    input_dir = str(Path(larger_dir).with_name("sf0.1"))
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    held_out = (
        jobs.toxicity_scores(spark, input_dir).where("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] < 0.03
