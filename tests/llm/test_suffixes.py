"""Test suffix-array deduplication against a brute-force reference that stores all windows in a set."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goalsheet.llm import jobs, suffixes
from goalsheet.llm.suffixes import multikey_quicksort, remove_repeated_bytes
from goalsheet.session import add_library_to_worker_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows

COLUMNS = ("doc_id", "n_bytes", "n_removed", "spans", "kept")


def brute_force(docs, length):
    seen_windows, result = set(), []
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        windows = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        removed_mask = bytearray(len(data))
        for pos, window in enumerate(windows):
            if window in seen_windows:
                removed_mask[pos : pos + length] = b"\x01" * length
        seen_windows.update(windows)
        spans = [run.span() for run in re.finditer(b"\x01+", removed_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result.append((doc_id, len(data), sum(removed_mask), spans, retained_bytes))
    return result


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**63, 2**64 - 1])] * 3), max_size=60
    )
)
def test_multikey_quicksort_is_a_stable_sort(keys):
    order = multikey_quicksort(np.array(keys, np.uint64).reshape(-1, 3))
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


@pytest.mark.parametrize(
    ("length", "bucket_rows"),
    [(50, 2**17), (50, 40), (1, 500), (8, 100), (30, 7), (100, 64)],
)
def test_removal_matches_brute_force_regardless_of_bucket_size(
    spark, length, bucket_rows
):
    rng = random.Random(length)
    source = prose(0, 200).replace("1", "é")

    def make_overlapping_text():
        sizes = [length - 1, length, length + 1, 3 * length]
        starts = [rng.randrange(len(source)) for _ in range(rng.randrange(5))]
        noise = "".join(rng.choices("a\x00", k=rng.randrange(150)))
        return "|".join(
            [*(source[pos : pos + rng.choice(sizes)] for pos in starts), noise]
        )

    periodic_texts = [
        "a" * 300,
        "a" * 49,
        "a" * 50,
        "\x00" * 120,
        "\x00" * 70,
        "abc" * 90,
        "bca" * 50,
    ]
    texts = [
        *(make_overlapping_text() for _ in range(60)),
        *EDGE_CASE_TEXTS,
        *periodic_texts,
        *[prose(1, 30)] * 30,
    ]
    docs = list(zip(rng.sample(range(-(10**18), 10**18), len(texts)), texts))
    docs += [(-(2**63), prose(2, 30)), (2**63 - 1, prose(2, 30))]
    result = remove_repeated_bytes(
        documents(spark, docs, 7), length, bucket_rows=bucket_rows
    )
    assert rows(result, *COLUMNS) == brute_force(docs, length)


def test_matches_do_not_cross_document_boundaries(spark):
    first, second = prose(1, 6), prose(2, 6)
    result = remove_repeated_bytes(documents(spark, [first, second, first + second], 1))
    assert rows(result, "n_removed") == [(0,)] * 3


def test_segments_are_independent_of_block_size(monkeypatch):
    def collect_segments():
        texts = pa.array(
            [prose(1, 300), "short", "", prose(2, 9), "a" * 200, prose(3, 400)]
        )
        return [
            tuple(segment)
            for segments, offsets in suffixes._RepeatedWindowSearch(50)._stretches(
                texts
            )
            for segment in np.column_stack(
                [
                    segments.rows,
                    *(pos - offsets[segments.rows] for pos in segments[1:4]),
                ]
            )
        ]

    expected = collect_segments()
    for block_size in (1, 37, 500):
        monkeypatch.setattr(suffixes, "_BLOCK_BYTES", block_size)
        assert collect_segments() == expected


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    texts = [f"{prose(0, 12)} {n}" for n in range(4000)]
    window_search = suffixes._RepeatedWindowSearch(50)
    add_library_to_worker_path(spark)
    splitters = suffixes._sample_splitters(documents(spark, texts), window_search, 256)
    bucket_ids = [
        splitters.ranges_of(window_search._keys(segments, np.arange(4000), offsets))
        for segments, offsets in window_search._stretches(pa.array(texts))
    ]
    assert np.bincount(np.concatenate(bucket_ids)).max() < 2 * 256


def test_finds_duplicate_passage_at_end_of_long_text(spark):
    passage = prose(1, 60)
    prefix = prose(3, 300_000) + "|"
    result = remove_repeated_bytes(
        documents(spark, [prose(2, 300_000) + passage, prefix + passage])
    )
    assert rows(result, "doc_id", "spans") == [
        (0, []),
        (1, [(len(prefix), len(prefix + passage))]),
    ]


def test_handles_nulls_duplicates_and_extra_columns(spark):
    later_doc = (2, "xabcdy abc")
    input_rows = [
        (1, "abcd abcd"),
        (1, "abcd abcd"),
        later_doc,
        later_doc,
        (None, "abcd"),
        (3, None),
        (4, ""),
    ]
    corpus = with_conflicting_columns(documents(spark, input_rows), "spans", "kept")
    result = remove_repeated_bytes(corpus, min_bytes=4)
    assert rows(result, *COLUMNS) == [
        (None, 4, 0, [], b"abcd"),
        *[(1, 9, 0, [], b"abcd abcd")] * 2,
        *[(2, 10, 8, [(1, 5), (6, 10)], b"xy")] * 2,
        (3, 0, 0, [], b""),
        (4, 0, 0, [], b""),
    ]
    assert_extra_columns_preserved(result)


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, larger_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(larger_dir, "documents")
    ]
    assert rows(jobs.repeated_bytes(spark, larger_dir)) == [
        (*doc_stats, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *doc_stats, spans, retained_bytes in brute_force(docs, 50)
    ]
