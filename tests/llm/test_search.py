import math

import numpy as np
import pyarrow as pa
import pytest

from goalsheet.llm import jobs, search
from goalsheet.llm.search import PivotIndex, quantize
from goalsheet.llm.statements import NEAREST_VECTORS_SQL
from tests.llm.corpus import query_duckdb, with_conflicting_columns
from tests.support import to_arrow_table, assert_same_table, rows


def brute_force(vectors, queries, k):
    results = []
    for query_id, query_vector in queries:
        scores = [
            (-sum(map(math.prod, zip(query_vector, v))), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def search_top_k(spark, vectors, queries, k=5, block_rows=8192, **options):
    def make_vector_df(input_rows, id_col):
        df = spark.createDataFrame(input_rows, f"{id_col} long, vector array<long>")
        return with_conflicting_columns(df, "pivot", "slab", "floor", "score")

    index = PivotIndex.build(make_vector_df(vectors, "vec_id"), **options)
    return rows(index.search(make_vector_df(queries, "query_id"), k, block_rows))


@pytest.mark.parametrize(
    "options", [{"max_pivots": 3}, {"slab_rows": 150, "block_rows": 25}]
)
def test_search_matches_brute_force_on_skewed_clusters_with_unequal_norms(
    spark, options
):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 100, (6, 8)) * rng.uniform(0.2, 2, (6, 1))
    points = (
        centres[rng.integers(6, size=3000)] + rng.normal(0, 15, (3000, 8))
    ).astype(int)
    points[::3] = points[1] * 2
    vectors = list(enumerate([[0] * 8, *points.tolist()], -100))
    assert search_top_k(spark, vectors, vectors[::50], **options) == brute_force(
        vectors, vectors[::50], 5
    )


def test_search_prunes_annuli_that_cannot_improve_top_k(monkeypatch):
    norms = np.arange(2560)
    offer_calls = []
    original_offer = search._TopK._offer
    slab = {"vec_id": norms, "vector": norms[:, None].tolist(), "pivot": norms * 0}
    slab = pa.table(slab | {"distance": norms * 1.0, "norm": norms * 1.0})
    top_k = search._TopK(
        pa.table({"query_id": [-1], "vector": [[3]], "floor": [0]}), 2, 1
    )
    monkeypatch.setattr(
        search._TopK,
        "_offer",
        lambda *args: offer_calls.append(1) or original_offer(*args),
    )

    top_k.expand(slab, np.zeros((1, 1)))

    assert (top_k.ids.tolist(), len(offer_calls)) == ([[2559, 2558]], 1)


def test_cluster_is_shuffled_only_for_queries_that_probe_it(spark, monkeypatch):
    noise = np.random.default_rng(2).integers(-5, 6, (1600, 8))
    vectors = list(
        enumerate((np.repeat(1000 * np.eye(8, dtype=int), 200, 0) + noise).tolist())
    )
    queries = vectors[:800:10]
    shuffled_row_counts = []
    original_visit = PivotIndex._visit

    def visit_spy(index, probes, block_rows, *args):
        sizes_df = original_visit(
            index, probes, block_rows, lambda s, _: pa.table({"n": [len(s)]}), "n long"
        )
        shuffled_row_counts.append(sum(size for (size,) in sizes_df.collect()))
        return original_visit(index, probes, block_rows, *args)

    monkeypatch.setattr(PivotIndex, "_visit", visit_spy)

    assert search_top_k(spark, vectors, queries, block_rows=20) == brute_force(
        vectors, queries, 5
    )
    assert len(shuffled_row_counts) == 2 and max(shuffled_row_counts) <= len(vectors)


def test_handles_nulls_ragged_vectors_duplicates_and_scores_beyond_double_precision(
    spark,
):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1]),
        (2, [2**30 + 1]),
        (3, []),
        (4, [-1, -1, 5]),
    ]
    invalid_rows = [(5, None), (6, [1, None]), (None, [1, 1])]
    actual = search_top_k(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, k=9
    )
    assert actual == brute_force(valid_rows, dict(valid_rows).items(), 9)


def test_empty_input_or_self_match_returns_no_results(spark):
    vectors = [(1, [1, 2])]
    assert (
        search_top_k(spark, [], vectors)
        == search_top_k(spark, vectors, [])
        == search_top_k(spark, vectors, vectors)
        == []
    )


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    embeddings = [[0.5, -0.001], [math.nan], [0.0, -math.inf], [1.0, None], None]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "id long, embedding array<float>"
    )
    actual = rows(df.select("id", quantize("embedding")))
    assert [vector for _, vector in actual] == [[128, -1], *[None] * 4]


def test_job_matches_reference_sql(spark, larger_dir):
    result = to_arrow_table(jobs.nearest_vectors(spark, larger_dir))
    assert_same_table(result, query_duckdb(larger_dir, NEAREST_VECTORS_SQL))
