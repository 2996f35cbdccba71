"""Test the generic operators against reference implementations on generated data."""

import statistics
from fractions import Fraction
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goalsheet.operators.changes import latest_per_key
from goalsheet.operators.clustering import _reseed_empty_clusters, with_clusters
from goalsheet.operators.graph import connected_components
from goalsheet.operators.joins import null_safe_join, with_summary_columns
from goalsheet.operators.pairs import count_pairs, generate_unordered_pairs
from goalsheet.operators.quantiles import cumulative_distribution, median, quantile
from goalsheet.operators.ranking import filter_max_rows, with_rank
from goalsheet.operators.reshape import unpivot_roles
from goalsheet.operators.sequences import split_sequences
from goalsheet.operators.similarity import find_one_edit_pairs
from goalsheet.operators.skew import hot_keys
from tests.support import rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
small_numbers = st.none() | st.integers(-2, 3)


@few_examples
@given(
    st.lists(st.tuples(st.sampled_from([None, "", "a"]), small_numbers)),
    st.integers(1, 4),
)
def test_rank_is_one_plus_count_of_higher_values(spark, values, limit):
    def expected_rank(group, value):
        group_values = [
            other for key, other in values if key == group and other is not None
        ]
        return 1 + sum(value is None or other > value for other in group_values)

    expected = [(n, *row, expected_rank(*row)) for n, row in enumerate(values)]
    df = spark.createDataFrame(
        [row[:3] for row in expected], "n long, key string, value long"
    )
    assert rows(with_rank(df, ["value"], ["key"])) == expected
    assert rows(with_rank(df, ["value"], ["key"], limit)) == [
        row for row in expected if row[3] <= limit
    ]
    assert rows(filter_max_rows(df, "value", ["key"])) == [
        r[:3] for r in expected if r[3] == 1
    ]


@few_examples
@given(st.lists(st.tuples(small_numbers, small_numbers, small_numbers, small_numbers)))
def test_unpivot_equals_union_of_projections(spark, values):
    df = spark.createDataFrame(values, "kept long, a long, b long, c long")
    unpivoted_df = unpivot_roles(df, ["kept"], {"x": "a"}, {"x": "b"}, {"x": "c"})
    first, second, third = (df.select("kept", column) for column in "abc")
    assert rows(unpivoted_df) == rows(first.union(second).union(third))


@few_examples
@given(st.lists(small_numbers))
def test_pair_operators_match_explicit_enumeration(spark, keys):
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    pairs = list(combinations(keys, 2))
    unequal_pairs = [(a, b) for a, b in pairs if None not in (a, b) and a != b]
    assert rows(count_pairs(df, "key")) == [(len(pairs), len(unequal_pairs))]
    actual = rows(
        generate_unordered_pairs(df.distinct(), "key"), "lower.key", "higher.key"
    )
    assert actual == list(combinations(sorted(set(keys) - {None}), 2))


@pytest.mark.parametrize("piece_rows", [4, 1000])
def test_quantiles_are_exact(spark, piece_rows):
    groups = {
        "even": [n * n % 37 / 4 for n in range(60)],
        "odd": [3.0, 1.0, 2.0],
        None: [5.0],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(data, "key string, value double")
    result = cumulative_distribution(df, "value", ["key"], piece_rows).groupBy("key")
    result = result.agg(median("value"), quantile("value", Fraction(1, 4))).collect()
    assert {key: tuple(quantiles) for key, *quantiles in result} == {
        key: (statistics.median(values), sorted(values)[(len(values) - 1) // 4])
        for key, values in groups.items()
    }


@pytest.mark.parametrize("count", [3, 3000])
def test_detects_all_hot_keys_regardless_of_key_count(spark, count):
    df = spark.range(5 * count + 2).select(F.floor(F.col("id") / 5).alias("key"))
    assert rows(hot_keys(df, ["key"], piece_rows=2)) == [
        (key, 3) for key in range(count)
    ]
    assert hot_keys(df, ["key"], piece_rows=5) is None


def test_hot_key_sequence_is_split_into_bounded_consecutive_chunks(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50)
    df = spark.range(30_000).select(key.alias("key"), F.lit(0).alias("day"), "id")
    sequences = split_sequences(df, ["key"], ["day", "id"], piece_rows=1000)

    chunks = rows(
        sequences.split.groupBy("piece").agg(F.count("*"), F.min("id"), F.max("id"))
    )
    chunk_ids, sizes, _, _ = zip(*chunks)
    assert chunk_ids == tuple(range(1, len(chunks) + 1))
    assert len(chunks) < 20
    assert max(sizes) <= 1000
    assert sum(sizes) == 10_000
    assert all(
        previous[3] < current[2] for previous, current in zip(chunks, chunks[1:])
    )
    assert sequences.whole.count() == 20_000


def test_joins_match_null_keys_and_empty_summary_yields_nulls(spark):
    left = spark.createDataFrame([(None,), (0,), (1,)], "key long")
    right = spark.createDataFrame([(None, "none"), (1, "one")], "key long, name string")
    assert rows(null_safe_join(left, right, ["key"])) == [
        (None, "none"),
        (0, None),
        (1, "one"),
    ]
    assert rows(null_safe_join(left, right, ["key"], "anti")) == [(0,)]
    assert set(
        rows(with_summary_columns(left, right.select("name").limit(0)), "name")
    ) == {(None,)}


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [
        (1, None, "stored"),
        (1, -5, None),
        (2, None, "only"),
        (3, 1, "old"),
        (3, 2, "new"),
    ]
    df = spark.createDataFrame(versions, "key long, version long, value string")
    assert rows(latest_per_key(df, ["key"], "version")) == [*versions[1:3], versions[4]]


def test_node_with_only_a_self_loop_forms_a_component(spark):
    edges = spark.createDataFrame(
        [(5, 5), (2, 1), (1, 2), (2, 2)], "source long, target long"
    )
    assert rows(connected_components(edges)) == [(1, 1, 2), (2, 1, 2), (5, 5, 1)]


def test_one_edit_pairs_are_exactly_those_at_distance_one(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    words = [
        "".join(word) for size in range(1, 5) for word in product("a～🏆", repeat=size)
    ]
    df = spark.createDataFrame(
        [(word,) for word in [*words, *words, "", None]], "word string"
    )
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert rows(find_one_edit_pairs(df, "word")) == expected


def test_one_edit_pairs_compare_long_strings_without_truncation(spark):
    text = "".join(f"ж{n}" for n in range(6000))
    texts = [
        text + "a",
        text + "b",
        text[:15_000] + "!" + text[15_000:] + "a",
        text + "cc",
    ]
    actual = rows(
        find_one_edit_pairs(spark.createDataFrame(zip(texts), "word string"), "word")
    )
    assert actual == [(texts[2], texts[0]), (texts[0], texts[1])]


@pytest.mark.parametrize(("distinct", "used"), [(1, 1), (3, 3), (5, 5), (6, 5)])
def test_no_cluster_is_empty_when_one_point_dominates(spark, distinct, used):
    points = [(0.0,)] * 3000 + [(n * 1e-9,) for n in range(distinct)]
    clustered_df = with_clusters(spark.createDataFrame(points, "x double"), ["x"], 5)
    assert set(rows(clustered_df, "cluster")) == {(n,) for n in range(used)}
    assert clustered_df.distinct().count() == distinct


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    points = spark.createDataFrame([(0.0,), (1.0,), (9.0,)], "x double")
    assert _reseed_empty_clusters(points, ["x"], [(0.5,), (100.0,)], 2) == [
        (0.5,),
        (9.0,),
    ]
