import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goalsheet.llm import frames
from goalsheet.llm.records import Shards, array_schema, records_of
from goalsheet.llm.words import even_slices, split_words
from goalsheet.session import add_library_to_worker_path, temporary_settings
from tests.llm.corpus import words
from tests.support import rows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x1c ", max_size=12), max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(0, 3))
def test_splits_words_on_ascii_whitespace_only(texts, offset):
    actual = split_words(pa.array(texts, pa.string())[offset:])
    expected = [words(text) for text in texts[offset:]]
    assert actual.counts.tolist() == list(map(len, expected))
    assert actual.vocabulary.take(actual.codes).to_pylist() == [
        w.encode() for w in sum(expected, [])
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 30))
def test_slices_cover_batch_exactly_once(texts, max_bytes):
    slices = even_slices(pa.array(texts, pa.string()), max_bytes)
    assert sum((texts[batch_slice] for batch_slice in slices), []) == texts


@pytest.mark.parametrize("shards", [Shards(11), Shards(11, fan_out=3)])
def test_records_are_sharded_by_key_with_or_without_intermediate_shuffles(
    spark, shards
):
    def get_shard_ids(records):
        return records["key"] % 11

    def scatter_batches(batches):
        for batch in batches:
            records = {
                "key": batch["id"].to_numpy() % 500,
                "value": batch["id"].to_numpy(),
            }
            scattered = shards.scatter(records, get_shard_ids(records))
            assert scattered.num_rows <= shards.fan_out
            yield from scattered.to_batches()

    def summarise_shard(shard_table):
        records = records_of(shard_table)
        (shard,) = {*get_shard_ids(records), *shard_table["shard"].to_pylist()}
        stats = [shard], [len(set(records["key"]))], [records["value"].sum()]
        return pa.table(stats, ["shard", "keys", "total"])

    add_library_to_worker_path(spark)
    schema = array_schema({"key": "long", "value": "long"})
    scattered_df = spark.range(0, 3000, 1, 4).mapInArrow(scatter_batches, schema)
    summary_df = shards.gather(scattered_df, get_shard_ids).applyInArrow(
        summarise_shard, "shard long, keys long, total long"
    )
    shard_ids, key_counts, totals = zip(*rows(summary_df))
    assert (shard_ids, sum(key_counts), sum(totals)) == (
        tuple(range(11)),
        500,
        sum(range(3000)),
    )


def test_broadcasts_only_tables_below_size_threshold(spark):
    df = spark.range(1000)
    assert frames.broadcast_if_small(df) is not df
    assert frames.broadcast_if_small(df, frames.BROADCAST_BYTES) is df


@pytest.mark.parametrize("count", [128, 8192, 30_000_000])
def test_scatter_overhead_is_bounded_regardless_of_shard_count(count):
    shard_ids = np.random.default_rng(0).integers(count, size=500_000)
    scattered = Shards(count).scatter({"value": shard_ids}, shard_ids)
    assert scattered.num_rows <= 8192
    assert scattered.nbytes < 1.05 * shard_ids.nbytes
    assert np.array_equal(np.sort(records_of(scattered)["value"]), np.sort(shard_ids))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_hot_keys_join_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    lookup_df = spark.range(100).withColumn(
        "frequency", F.floor(1000 / (F.col("id") + 1))
    )
    keys_df = spark.range(500).select((F.col("id") % 120).alias("id"))
    joined_df = frames.broadcast_hot_keys_join(
        keys_df, lookup_df, ["id"], "frequency", how
    )
    assert rows(joined_df) == rows(keys_df.join(lookup_df, "id", how))


def test_rows_are_numbered_in_order_across_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = frames.with_global_row_number(spark.range(1000), "rank", F.desc("id"))
    assert rows(result) == [(n, 999 - n) for n in range(1000)]
