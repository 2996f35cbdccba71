"""Test the Katz model against a recursive reference implementation and check normalisation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from goalsheet.llm import jobs, ngrams
from goalsheet.llm.katz import KatzModel, good_turing_discounts, train_and_score
from goalsheet.llm.records import Shards
from goalsheet.llm.vocabulary import Vocabulary, tokenise_into_chunks
from goalsheet.sources.scratch import get_checkpoint_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_words,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows

START, END = "<the start>", "<the end>"


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][token] += 1
        self.types = Counter(
            (len(context), count)
            for context, tokens in self.followers.items()
            for count in tokens.values()
        )
        self.seen_probabilities, self.backoff = cache(self.seen_probabilities), cache(
            self.backoff
        )

    def events(self, text):
        context_length = self.order - 1
        tokens = [*[START] * context_length, *lower_words(text), END]
        for pos in range(context_length, len(tokens)):
            yield tuple(tokens[pos - context_length : pos]), tokens[pos]

    def discounted(self, context_length, count):
        if count > 5:
            return count
        n_1, n_r, n_r_plus_1, n_6 = (
            self.types[context_length, r] for r in (1, count, count + 1, 6)
        )
        if 6 * n_6 < n_1:
            correction = 6 * n_6 / n_1
            adjusted_count = ((count + 1) * n_r_plus_1 / n_r - count * correction) / (
                1 - correction
            )
            if 0 < adjusted_count < count:
                return adjusted_count
        return count - 0.5

    def seen_probabilities(self, context):
        counts = self.followers[context]
        adjusted_counts = {
            w: self.discounted(len(context), c) if context else c
            for w, c in counts.items()
        }
        total = counts.total() + (adjusted_counts == counts)
        return {token: count / total for token, count in adjusted_counts.items()}

    def backoff(self, context):
        seen = self.seen_probabilities(context)
        if not context:
            return 1 / (self.followers[()].total() + 1)
        lower_order_mass = math.fsum(
            self.probability(context[1:], token) for token in seen
        )
        return (1 - math.fsum(seen.values())) / (1 - lower_order_mass)

    def probability(self, context, token):
        if token in (seen := self.seen_probabilities(context)):
            return seen[token]
        return self.backoff(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = [f"W{n}" for n in range(400)]
    weights = [1 / (n + 1) for n in range(400)]
    sampled_texts = [
        " ".join(rng.choices(words, weights, k=rng.randrange(120))) for _ in range(60)
    ]
    return sampled_texts + EDGE_CASE_TEXTS + ["only ever in this order"] * 12


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(1, 2**20), (2, 700), (3, 2**20), (4, 20)]
)
def test_scores_match_reference_model(spark, monkeypatch, texts, order, shard_tokens):
    monkeypatch.setattr(
        ngrams, "Shards", partial(Shards, fan_out=3 if order == 2 else 8192)
    )
    corpus = with_conflicting_columns(documents(spark, texts), "trained", "score")
    _, scores = train_and_score(
        corpus, F.col("doc_id") % 4 != 0, order, shard_tokens, passes=2
    )
    reference = ReferenceKatz([text for n, text in enumerate(texts) if n % 4], order)
    expected = [
        (n, pytest.approx(reference.score(text), rel=1e-9))
        for n, text in enumerate(texts)
    ]
    assert rows(scores, "doc_id", "score") == expected


def test_reference_probabilities_sum_to_one_per_context(texts):
    reference = ReferenceKatz(texts, 3)
    tokens = [*reference.followers[()], "<an unknown word>"]
    for context in [
        *list(reference.followers)[::20],
        ("ever", "in"),
        ("never", "seen"),
    ]:
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1)


def test_saved_model_scores_unseen_and_very_long_texts(spark, texts, output_dir):
    model, _ = train_and_score(
        documents(spark, texts), F.lit(True), order=3, shard_tokens=200
    )
    model.save(output_dir)
    unseen_texts = [
        "w1 w0 unheard w0 w0",
        "only ever in that order",
        None,
        "w0 w1 w2 " * 40_000,
    ]
    scores = KatzModel.load(spark, output_dir).score(documents(spark, unseen_texts))
    reference = ReferenceKatz(texts, 3)
    expected = [
        (n, pytest.approx(reference.score(text), rel=1e-9))
        for n, text in enumerate(unseen_texts)
    ]
    assert rows(scores, "doc_id", "score") == expected


def test_model_tables_contain_all_counts_and_backoff_weights(spark, texts):
    model, _ = train_and_score(
        documents(spark, texts), F.lit(True), order=3, shard_tokens=200
    )
    reference = ReferenceKatz(texts, 3)
    id_to_token = [
        *(token or END for _, token in rows(model.vocabulary.table, "id", "token")),
        None,
        START,
    ]
    counts, weights = defaultdict(Counter), {}
    for order in (2, 3):
        for *context, word_id, count, _ in rows(model.tables[f"ngrams_{order}"]):
            counts[tuple(id_to_token[n] for n in reversed(context))][
                id_to_token[word_id]
            ] += count
        for *context, _, backoff in rows(model.tables[f"contexts_{order}"]):
            weights[tuple(id_to_token[n] for n in reversed(context))] = backoff
    assert counts == {
        context: token_counts
        for context, token_counts in reference.followers.items()
        if context
    }
    assert weights == {
        context: pytest.approx(reference.backoff(context)) for context in counts
    }


def test_hot_ngram_is_spread_across_shards(spark, texts):
    chunks = tokenise_into_chunks(
        documents(spark, [*texts, *["a " * 10] * 200]), F.lit(True)
    )
    vocabulary = Vocabulary.of_chunks(chunks)
    trigrams = ngrams.NgramExtractor(3, vocabulary.unigrams)
    corpus = ngrams.ShardedCorpus(vocabulary.encode(chunks), trigrams, 200, passes=1)
    (shard_sizes,) = corpus.apply(
        lambda shard: pa.table({"n": [len(shard.tokens["word"])]}), "n long"
    )
    assert max(rows(shard_sizes)) < (400,)


def test_tuple_encoding_preserves_sort_order_for_large_ids():
    columns = np.random.default_rng(0).choice([0, 1, 2**39, 2**40 - 1], (4, 300))
    order = np.argsort(ngrams._encode_tuples(list(columns)), kind="stable")
    assert order.tolist() == np.lexsort(columns[::-1]).tolist()


def test_discounts_use_good_turing_when_valid():
    discounts = good_turing_discounts(np.array([0, 100, 20, 8, 9, 2, 0, 0]))
    assert discounts == pytest.approx([1, 0.4, 0.6, 2.5 / 3, 10 / 36, 0.9, 1])


def test_null_ids_and_duplicate_rows_are_each_scored_and_counted(spark):
    corpus = documents(spark, [(1, "A b"), (1, "A b"), (None, "a c")])
    model, scores = train_and_score(corpus, F.col("doc_id") > 0)
    assert (model.parameters.train_tokens, model.parameters.vocabulary_size) == (6, 3)
    training_row = (1, True, 3, 3, pytest.approx(3 * math.log10(0.3)))
    held_out_row = (None, False, 3, 2, pytest.approx(2 * math.log10(0.3) - 1))
    assert rows(scores.drop("score")) == [held_out_row, training_row, training_row]


@pytest.mark.parametrize(
    ("corpus", "expected"), [([], []), (["a"], [(0, False, 2, 0, 0, 0)])]
)
def test_empty_training_set(spark, corpus, expected):
    assert rows(train_and_score(documents(spark, corpus), F.lit(False))[1]) == expected


def test_job_matches_reference_and_outperforms_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    reference = ReferenceKatz(
        [text for n, text in texts.items() if n not in held_out], 3
    )
    counts = reference.followers[()]
    total = counts.total()

    existing_checkpoints = set(Path(get_checkpoint_folder(spark)).iterdir())
    result = rows(jobs.language_model_scores(spark, sample_dir))

    assert (
        len(set(Path(get_checkpoint_folder(spark)).iterdir()) - existing_checkpoints)
        == 1
    )
    assert [row[0] for row in result] == sorted(texts)
    for doc_id, *metrics in result:
        token_counts = [counts[token] for _, token in reference.events(texts[doc_id])]
        baseline = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert metrics[:4] == [
            doc_id in held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        ]
        assert metrics[4:] == pytest.approx(
            [baseline, reference.score(texts[doc_id])], rel=1e-9
        )
    assert (
        sum(
            score - baseline
            for doc_id, *_, baseline, score in result
            if doc_id in held_out
        )
        > 0
    )
