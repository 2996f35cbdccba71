import random
from fractions import Fraction
from functools import cache
from itertools import product

import pytest
import regex

from goalsheet.llm import frames, jobs
from goalsheet.llm.decontamination import (
    score_contamination,
    drop_contaminated,
    find_contained_items,
)
from goalsheet.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force(texts, items, threshold=Fraction(4, 5)):
    @cache
    def tokenise(text):
        spaced = regex.sub(
            r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \g<0> ", text or ""
        )
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", spaced.lower())

    @cache
    def get_shingles(text, length):
        return set(zip(*(tokenise(text)[shift:] for shift in range(length))))

    matches = []
    for (doc_id, text), (item_id, item) in product(texts, items):
        item_shingles, doc_shingles = (
            get_shingles(content, min(len(tokenise(item)), 5))
            for content in (item, text)
        )
        if item_shingles and len(item_shingles & doc_shingles) >= threshold * len(
            item_shingles
        ):
            matches.append(
                (
                    doc_id,
                    item_id,
                    len(item_shingles & doc_shingles) / len(item_shingles),
                )
            )
    return sorted(matches)


def test_matches_brute_force_for_short_items_and_unspaced_scripts(spark):
    # Synthetic benchmark questions.
    items = [
        "Who wrote Moby Dick?",
        "paris",
        "blue whale",
        "2 + 2 = 4",
        prose(1, 5),
        prose(2, 30),
    ]
    items += [
        "世界上最高的山是哪一座？",
        "长江",
        "日本で一番高い山はどこですか",
        "แม่น้ำสายใดยาวที่สุด",
        "GPU是什么",
    ]
    rng = random.Random(7)

    def make_text_with_item_prefix(index):
        item = rng.choice(items)
        filler = rng.choice([f" {prose(100 + index, 9)} ", "请回答", "x"])
        return filler + item[: len(item) - rng.choice([0, 0, 1, 2, 6])] + filler

    texts = [*items, *map(make_text_with_item_prefix, range(300)), *EDGE_CASE_TEXTS]
    matches_df = find_contained_items(
        documents(spark, texts), benchmark(spark, [*items, "?!", ""])
    )
    expected = brute_force(enumerate(texts), list(enumerate(items)))
    assert {item_id for doc_id, item_id, _ in expected if doc_id >= len(items)} == set(
        range(len(items))
    )
    assert rows(matches_df, "doc_id", "item_id", "containment") == expected


@pytest.mark.parametrize(
    ("threshold", "may_broadcast"), [("0.8", True), ("0.5", False)]
)
def test_containment_threshold_is_exact_for_all_item_sizes(
    spark, monkeypatch, threshold, may_broadcast
):
    rng = random.Random(4)
    items = [
        prose(n, size) for n, size in enumerate([5, 6, 9, 14, 21, 36, 37, 70, 300] * 2)
    ]

    def make_text_with_item_prefix(index):
        words = rng.choice(items).split()
        prefix = words[: rng.randint(len(words) // 2, len(words))]
        return " ".join([prose(100 + index, rng.choice([0, 3, 500])), *prefix])

    texts = [*map(make_text_with_item_prefix, range(200)), *EDGE_CASE_TEXTS]
    if not may_broadcast:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = find_contained_items(
            documents(spark, texts), benchmark(spark, items), 5, float(threshold)
        )
    expected = brute_force(
        enumerate(texts), list(enumerate(items)), Fraction(threshold)
    )
    assert 50 < len(expected) < 200
    assert rows(matches_df, "doc_id", "item_id", "containment") == expected


def test_handles_reformatted_items_long_texts_ties_nulls_and_duplicates(spark):
    # Synthetic benchmark questions.
    question = "Which river runs through the old town"
    other_question = "name the six colours of this flag"
    items = [
        (7, question),
        (3, question.upper()),
        (5, other_question),
        (8, None),
        (9, "too short"),
    ]
    null_id_row = (None, "a text that has no id")
    items = with_conflicting_columns(benchmark(spark, [*items, null_id_row]))
    reformatted = f"{prose(1, 200_000)} WHICH river, runs\nthrough the (old) town?"
    multi_match_row = (2, f"{other_question} {question}")
    texts = [
        (1, reformatted),
        multi_match_row,
        multi_match_row,
        (3, "Too short!"),
        (4, None),
        (5, "short too"),
        null_id_row,
    ]
    corpus = with_conflicting_columns(documents(spark, texts), "item_id", "containment")

    assert rows(score_contamination(corpus, items)) == [
        (None, True, 1, None, 1.0),
        (1, True, 2, 3, 1.0),
        *[(2, True, 3, 3, 1.0)] * 2,
        (3, True, 1, 9, 1.0),
        (4, False, 0, None, 0.0),
        (5, False, 0, None, 0.0),
    ]
    clean_df = drop_contaminated(corpus, items)
    assert rows(clean_df, "doc_id", "text") == [(4, None), (5, "short too")]
    assert_extra_columns_preserved(clean_df)


def test_empty_tables(spark):
    texts = [prose(1, 20)]
    assert (
        rows(score_contamination(documents(spark, []), benchmark(spark, texts))) == []
    )
    scores = score_contamination(documents(spark, texts), benchmark(spark, []))
    assert rows(scores) == [(0, False, 0, None, 0.0)]


def test_job_flags_same_documents_as_brute_force(spark, larger_dir):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(larger_dir, "documents")
    ]
    items = [tuple(row.values()) for row in read_stored_rows(larger_dir, "benchmark")]
    contaminated_ids = {doc_id for doc_id, _, _ in brute_force(texts, items)}
    assert contaminated_ids
    result = jobs.benchmark_contamination(spark, larger_dir)
    assert rows(result, "doc_id", "contaminated") == [
        (n, n in contaminated_ids) for n, _ in sorted(texts)
    ]
