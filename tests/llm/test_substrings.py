import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goalsheet.llm import jobs
from goalsheet.llm.records import Shards
from goalsheet.llm.statements import REPEATED_PASSAGES_SQL
from goalsheet.llm.substrings import ReferenceIndex, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    query_duckdb,
    with_conflicting_columns,
    words,
)
from tests.support import to_arrow_table, assert_same_table, rows

WORD_SEQUENCES = st.lists(st.sampled_from([b"a", b"b"]), max_size=40)


def windows(sequence, length):
    return list(zip(*(sequence[offset:] for offset in range(length))))


def get_covered_positions(sequence, seen_windows, length):
    starts = [
        pos
        for pos, window in enumerate(windows(sequence, length))
        if window in seen_windows
    ]
    return {start + offset for start in starts for offset in range(length)}


def brute_force(docs, length):
    seen_windows, result = set(), []
    for doc_id, text in sorted(docs):
        doc_words = words(text)
        removed = get_covered_positions(doc_words, seen_windows, length)
        result.append(
            (
                doc_id,
                len(doc_words),
                removed,
                [w for pos, w in enumerate(doc_words) if pos not in removed],
            )
        )
        seen_windows.update(windows(doc_words, length))
    return result


def outcome(df):
    records = []
    for row in df.orderBy("doc_id").collect():
        removed = {pos for span in row.spans for pos in range(*span)}
        assert row.n_removed == len(removed)
        records.append((row.doc_id, row.n_words, removed, words(row.text)))
    return records


@settings(max_examples=500, deadline=None)
@given(WORD_SEQUENCES, WORD_SEQUENCES, st.integers(1, 9))
def test_long_factors_cover_exactly_the_shared_windows(reference, target, length):
    spans = ReferenceIndex(reference, length).long_factors(target)
    expected = get_covered_positions(target, set(windows(reference, length)), length)
    assert {pos for span in spans for pos in range(*span)} == expected


def test_finds_match_spanning_greedy_factor_boundary():
    index = ReferenceIndex(b"x y a b c - a b c d e f".split(), 6)
    assert list(index.long_factors(b"x y a b c d e f".split())) == [(2, 8)]


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (13, {}),
        (5, {"block_windows": 4, "shards": Shards(7, fan_out=3)}),
        (13, {"block_windows": 32, "row_references": 3}),
    ],
)
def test_removal_matches_brute_force(spark, length, options):
    rng = random.Random(length)
    source = prose(0, 900).split()

    def make_overlapping_text(seed):
        starts = [rng.randrange(len(source)) for _ in range(rng.randrange(6))]
        passages = [
            " ".join(source[pos : pos + rng.choice([4, 12, 13, 14, 300])])
            for pos in starts
        ]
        return "\n".join([*passages, prose(seed, 40, vocabulary=2)])

    texts = [
        *map(make_overlapping_text, range(50)),
        *EDGE_CASE_TEXTS,
        "a " * 2000,
        "a " * 700,
        *[prose(1, 30)] * 30,
    ]
    docs = list(zip(rng.sample(range(-(10**18), 10**18), len(texts)), texts))
    docs += [(-(2**63), prose(2, 20)), (2**63 - 1, prose(2, 20))]
    result = remove_repeated_passages(documents(spark, docs), length, **options)
    assert outcome(result) == brute_force(docs, length)


def test_finds_duplicate_passage_at_end_of_long_text(spark):
    passage = prose(1, 60)
    texts = [f"{prose(2, 200_000)} {passage}", f"{prose(3, 200_000)} {passage}"]
    result = remove_repeated_passages(documents(spark, texts))
    assert rows(result, "doc_id", "spans") == [(0, []), (1, [(200_000, 200_060)])]


def test_removes_only_passages_copied_from_thousands_of_documents(spark):
    passages = [prose(seed, 13, vocabulary=10**6) for seed in range(2500)]
    docs = list(enumerate([*passages, " own ".join(passages)]))
    result = remove_repeated_passages(documents(spark, docs))
    assert outcome(result) == brute_force(docs, 13)


def test_distributed_factorisation_removes_spans_per_row_for_duplicate_ids(spark):
    input_rows = [(1, "a b c"), (2, "d e f"), (3, "a b c x y"), (3, "x y d e f")]
    result = remove_repeated_passages(
        documents(spark, input_rows), min_words=3, row_references=1
    )
    assert rows(result.where("doc_id = 3"), "text") == [("x y",)] * 2


@pytest.mark.parametrize("row_references", [0, 2048])
def test_handles_whitespace_nulls_duplicates_and_extra_columns(spark, row_references):
    later_doc = (2, " Title\n\none  two three\tNext\n line ")
    input_rows = [
        (1, "one two three"),
        (1, "one two three"),
        later_doc,
        later_doc,
        (None, "one two three"),
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*input_rows, (3, None)]), "spans", "n_words"
    )
    result = remove_repeated_passages(
        corpus, min_words=3, row_references=row_references
    )
    assert rows(result, "doc_id", "text", "n_words", "n_removed") == [
        (None, "one two three", 3, 0),
        *[(1, "one two three", 3, 0)] * 2,
        *[(2, "Title\n\nNext\n line", 6, 3)] * 2,
        (3, None, 0, 0),
    ]
    assert_extra_columns_preserved(result)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, larger_dir):
    result = to_arrow_table(jobs.repeated_passages(spark, larger_dir))
    assert_same_table(result, query_duckdb(larger_dir, REPEATED_PASSAGES_SQL))
