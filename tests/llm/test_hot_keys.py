"""Test the corpus operators' joins on synthetic data skewed towards a single hot key."""

import pytest
from pyspark.sql import functions as F

from goalsheet.llm import frames
from goalsheet.llm.decontamination import find_contained_items
from goalsheet.llm.extraction import extract_main_text
from goalsheet.llm.simhash import find_near_duplicate_groups
from goalsheet.llm.substrings import remove_repeated_passages
from goalsheet.operators.skew import hot_keys
from goalsheet.session import temporary_settings
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

STATIC_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}
PASSAGE = prose(1, 20)


@pytest.fixture
def every_repeated_key_is_hot(monkeypatch):
    hot_key_results = []

    def find_hot_keys_with_min_threshold(df, keys, _):
        hot_key_results.append(hot_keys(df, keys, 1))
        return hot_key_results[-1]

    monkeypatch.setattr(frames, "hot_keys", find_hot_keys_with_min_threshold)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    yield
    assert hot_key_results and None not in hot_key_results


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    left_df = spark.range(0, 90, 1, 4).select(
        key.alias("key"), F.col("id").alias("salt_")
    )
    right_df = spark.sql(
        "VALUES (0L, 'a'), (0, 'b'), (4, 'c'), (5, 'd'), (NULL, 'e') t(key, salt)"
    )
    joined_df = frames.salted_join(left_df, right_df, ["key"], how, piece_rows=10)
    assert rows(joined_df) == rows(left_df.join(right_df, "key", how))


def test_salted_join_spreads_duplicate_rows_across_partitions_without_aqe(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).select(
        F.expr("id div 8000").alias("key")
    )
    with temporary_settings(spark, STATIC_SHUFFLE_CONF):
        joined_df = frames.salted_join(
            duplicates_df, spark.range(9).toDF("key"), ["key"], piece_rows=1000
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 3000


def test_passage_deduplication_handles_hot_passage(spark, every_repeated_key_is_hot):
    texts = [f"own{doc_id} {PASSAGE}" for doc_id in range(9)]
    result = remove_repeated_passages(documents(spark, texts))
    assert rows(result, "doc_id", "text") == [
        (0, texts[0]),
        *((n, f"own{n}") for n in range(1, 9)),
    ]


def test_near_duplicate_grouping_handles_hot_fingerprint(
    spark, every_repeated_key_is_hot
):
    groups = find_near_duplicate_groups(
        documents(spark, [prose(2, 20), *[PASSAGE] * 8])
    )
    assert rows(groups, "doc_id", "component_id") == [(n, min(n, 1)) for n in range(9)]


def test_decontamination_handles_hot_benchmark_item(spark, every_repeated_key_is_hot):
    benchmark_df = spark.createDataFrame([(7, PASSAGE)], "item_id long, text string")
    matches_df = find_contained_items(
        documents(spark, [prose(2, 20), *[PASSAGE] * 8]), benchmark_df
    )
    assert rows(matches_df, "doc_id", "item_id", "containment") == [
        (n, 7, 1.0) for n in range(1, 9)
    ]


def test_text_extraction_handles_hot_host(spark, every_repeated_key_is_hot):
    records = [
        (n, f"http://{min(n, 1)}.example", f"<article><p>Story {n}") for n in range(9)
    ]
    pages_df = spark.createDataFrame(records, "page_id long, url string, html string")
    result = extract_main_text(with_conflicting_columns(pages_df, "salt", "pieces"))
    assert rows(result, "page_id", "text") == [(n, f"Story {n}") for n in range(9)]
    assert_extra_columns_preserved(result)
