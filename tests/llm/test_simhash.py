import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from goalsheet.llm import jobs
from goalsheet.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    lower_words,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows


def plain_fingerprint(text):
    words = lower_words(text)
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def test_fingerprints_match_reference_simhash(spark):
    texts = [*EDGE_CASE_TEXTS, "Two WORDS", "a b c d", "a a a a a b", prose(1, 40_000)]
    actual = rows(documents(spark, texts).select("doc_id", fingerprint("text")))
    assert [value % 2**64 for _, value in actual] == list(map(plain_fingerprint, texts))


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (row,) = (
        documents(spark, ["é b c"])
        .select(fingerprint("text"), F.xxhash64("text"))
        .collect()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(2, 1024), (2, 40), (3, 200), (0, 50)]
)
def test_groups_match_brute_force_with_many_near_duplicates(
    spark, max_distance, cell_rows
):
    rng = random.Random(cell_rows)

    def flip_bits(value, num_flips, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(500):
        fingerprints.append(
            flip_bits(rng.choice(fingerprints[-100:]), rng.randrange(5))
        )
    fingerprints += [
        flip_bits(fingerprints[0], rng.randrange(7), bit_width=40) for _ in range(400)
    ]
    rng.shuffle(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")

    groups_df = cluster_fingerprints(df, max_distance, cell_rows=cell_rows)

    expected = brute_force_groups(fingerprints, max_distance)
    assert rows(groups_df, "doc_id", "component_id") == list(enumerate(expected))


def test_handles_nulls_duplicates_and_extra_columns(spark):
    text, other_text = prose(1, 3000), prose(2, 50)
    input_rows = [
        (5, text),
        (5, text),
        (6, text.upper()),
        (7, f"{text} end"),
        (8, None),
        (9, " "),
    ]
    corpus = documents(spark, [*input_rows, (None, text), (None, other_text)])
    corpus = with_conflicting_columns(corpus, "fingerprint", "component_id")

    groups = rows(find_near_duplicate_groups(corpus), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (6, 5),
        (7, 5),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = drop_near_duplicates(corpus)
    assert rows(deduplicated_df, "doc_id") == [(None,), (None,), (5,), (8,)]
    assert deduplicated_df.columns == corpus.columns
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    )
    fingerprints = [plain_fingerprint(text) for _, text in docs]
    assert rows(jobs.simhash_groups(spark, sample_dir)) == [
        (doc_id, f"{value:016x}", docs[group][0])
        for (doc_id, _), value, group in zip(
            docs, fingerprints, brute_force_groups(fingerprints, 2)
        )
    ]
