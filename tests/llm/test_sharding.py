import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from goalsheet.llm import jobs
from goalsheet.llm.sharding import assign_shards, write_shards
from goalsheet.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows


def size(text):
    return len((text or "").encode()) + 1


def assert_balanced_and_gapless(assignments, num_shards, max_group_size=0):
    """Assert balanced shards and contiguous slots, given sorted (shard, slot, size) tuples."""
    sizes = defaultdict(list)
    for shard, slot, doc_size in assignments:
        assert 0 <= shard < num_shards
        assert slot == len(sizes[shard])
        sizes[shard].append(doc_size)
    target_size = sum(row[2] for row in assignments) / num_shards
    tolerance = max(
        0.001 * target_size, max(row[2] for row in assignments) / 2, max_group_size / 2
    )
    for i, cumulative_size in enumerate(
        accumulate(sum(sizes[shard]) for shard in range(num_shards)), 1
    ):
        assert abs(cumulative_size - i * target_size) <= tolerance


def largest_group_size(texts):
    return max(
        size(text) * count
        for text, count in Counter(raw_text or "" for raw_text in texts).items()
    )


def collect_shard_assignments(sharded_df):
    return [
        (*position, size(text))
        for *position, text in rows(sharded_df, "shard", "slot", "text")
    ]


@pytest.mark.parametrize("shards", [1, 8, 50])
def test_splitting_groups_balances_skewed_input(spark, shards):
    rng = random.Random(shards)
    texts = [
        f"{n} {'é' * rng.randrange(20)}" if n % 3 else "the hot text"
        for n in range(30_000)
    ]
    result = assign_shards(documents(spark, texts), shards, part_groups=True)
    assert_balanced_and_gapless(collect_shard_assignments(result), shards)


@pytest.mark.parametrize("hot_rows", [0, 4000])
def test_assignment_matches_hash_order_split_at_group_boundaries(spark, hot_rows):
    texts = [f"group {n % 803:03}" for n in range(8030)] + ["the hot text"] * hot_rows
    result = assign_shards(documents(spark, texts), tolerance=0)

    hashes = [(xxh64_intdigest(text.encode(), 42) + 2**63) % 2**64 for text in texts]
    order = sorted(range(len(texts)), key=hashes.__getitem__)
    byte_offsets = [0, *accumulate(size(texts[n]) for n in order)]
    group_bounds = [
        0,
        *(i for i in range(1, len(texts)) if texts[order[i]] != texts[order[i - 1]]),
    ]
    group_bounds.append(len(texts))
    shard_bounds = [
        min(group_bounds, key=lambda i: abs(byte_offsets[i] - byte_offsets[-1] * n / 8))
        for n in range(9)
    ]
    assert rows(result, "shard", "slot", "doc_id") == [
        (shard, slot, doc_id)
        for shard in range(8)
        for slot, doc_id in enumerate(
            order[shard_bounds[shard] : shard_bounds[shard + 1]]
        )
    ]
    assert_balanced_and_gapless(
        collect_shard_assignments(result), 8, largest_group_size(texts)
    )


def test_large_group_stays_in_one_shard_but_spans_multiple_tasks(spark):
    texts = [str(n) if n % 3 else "the hot text" for n in range(9000)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = assign_shards(documents(spark, texts)).withColumn(
            "task", F.spark_partition_id()
        )
        hot_rows = [row for row in result.collect() if row.text == "the hot text"]
    assert (
        len({row.shard for row in hot_rows}) == 1 < len({row.task for row in hot_rows})
    )


def test_duplicate_texts_share_a_shard_regardless_of_partitioning(spark):
    texts = [f"text {n % 400}" for n in range(1200)] + ["x" * 100]
    first, second = (rows(assign_shards(documents(spark, texts, n))) for n in (1, 5))
    assert first == second
    assert len({(text, shard) for _, text, _, shard in first}) == 401


def test_handles_nulls_duplicates_oversized_text_and_extra_columns(spark):
    input_rows = [
        *EDGE_CASE_TEXTS,
        (None, "no id"),
        (None, None),
        *[(99, "twice")] * 2,
        "long " * 500_000,
    ]
    corpus = with_conflicting_columns(documents(spark, input_rows), "shard", "slot")
    result = assign_shards(corpus)
    assert rows(result, "doc_id", "text") == rows(corpus, "doc_id", "text")
    assert_balanced_and_gapless(collect_shard_assignments(result), 8)
    assert_extra_columns_preserved(result)


def test_identical_rows_use_one_shard_and_empty_input_returns_no_rows(spark):
    result = rows(assign_shards(documents(spark, [(1, "same")] * 40)), "slot", "shard")
    assert result == [(slot, result[0][1]) for slot in range(40)]
    assert assign_shards(documents(spark, [])).collect() == []


def test_writes_all_documents_with_single_shuffle(spark, sample_dir, output_dir):
    corpus = spark.read.parquet(f"{sample_dir}/documents.parquet")
    sharded_df = assign_shards(corpus, 4)
    write_shards(sharded_df, output_dir)
    assert rows(spark.read.parquet(output_dir), *sharded_df.columns) == rows(sharded_df)
    assert re.findall("Exchange|Python|Arrow", get_executed_plan(sharded_df)) == [
        "Exchange"
    ]


def test_job_reports_sizes_and_checksums(spark, larger_dir):
    result = jobs.balanced_shards(spark, larger_dir)
    assert rows(result.drop("shard", "slot")) == sorted(
        (
            row["doc_id"],
            size(row["text"]),
            zlib.crc32((row["text"] or "").encode()),
            "bytes",
            None,
        )
        for row in read_stored_rows(larger_dir, "documents")
    )
    max_group_size = largest_group_size(
        row["text"] for row in read_stored_rows(larger_dir, "documents")
    )
    assert_balanced_and_gapless(
        rows(result, "shard", "slot", "size"), 8, max_group_size
    )


def test_job_computes_sizes_and_checksums_after_shuffle(spark, sample_dir):
    post_shuffle_plan, pre_shuffle_plan = get_executed_plan(
        jobs.balanced_shards(spark, sample_dir)
    ).split("Exchange")
    for expr in ("crc32(", "octet_length("):
        assert expr in post_shuffle_plan
        assert expr not in pre_shuffle_plan
