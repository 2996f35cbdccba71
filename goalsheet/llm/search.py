"""Exact top-k inner product search over integer vectors with a pivot-distance index.

As in iDistance (Jagadish et al., 2005), each vector is keyed by its nearest pivot and its distance
to it. Sorted by that distance, a pivot's vectors form annuli, and the triangle inequality gives an
upper bound on the scores within each annulus. A query scans annuli in descending order of that
bound and stops when the bound falls below its k-th best score.

A query first searches near its nearest pivot, then uses the k-th score found there to prune the
other pivots. Each task processes one slab (a hash bucket of a pivot's vectors) against one block
of queries, both bounded in size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.llm.frames import (
    literal_array,
    make_arrow_udf,
    materialize_and_clean_shuffle,
    with_struct_fields,
)
from goalsheet.llm.words import sizes_to_offsets
from goalsheet.sources.scratch import release

_ANNULUS_ROWS = 256
_KMEANS_ITERATIONS = 5
_NO_SCORE, _TOP_SCORE = -(2**63), 2**63 - 1


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors into a matrix, truncating or zero-padding each to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using Python integers if doubles could lose precision."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**53:
        return (left @ right.T).astype(np.int64)
    scores = queries.astype(object) @ vectors.astype(object).T
    return np.clip(scores, _NO_SCORE + 1, _TOP_SCORE).astype(np.int64)


class _Annuli(NamedTuple):
    """Sets of vectors at distance ``inner`` to ``outer`` from a pivot, with maximum norm ``norm``."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        queries = queries.astype(float)
        query_norms = np.linalg.norm(queries, axis=1)[:, None]
        pivot_distances = _pivot_distances(queries, self.pivots)
        min_distance = np.maximum(
            np.maximum(self.inner - pivot_distances, pivot_distances - self.outer), 0
        )
        distance_bound = (query_norms**2 + self.norm**2 - min_distance**2) / 2
        radius_bound = queries @ self.pivots.T + query_norms * self.outer
        rounding_margin = 1e-6 * (query_norms + self.norm + self.outer) ** 2
        return np.maximum(
            np.minimum(distance_bound, radius_bound) + rounding_margin, _NO_SCORE
        )


class _TopK:
    """The running top-k scores and vector ids for each query in a block."""

    def __init__(self, queries: pa.Table, k: int, width: int):
        self.vectors = _to_padded_matrix(queries["vector"], width)
        self.query_ids = queries["query_id"].to_numpy()
        self.floors = queries["floor"].to_numpy().copy()
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def _offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = _inner_products(self.vectors[rows], vectors)
        scores[self.query_ids[rows, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= self.floors[rows]
        rows = rows[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[rows], scores])
        top_indices = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[rows] = np.take_along_axis(ids, top_indices, axis=1)
        self.floors[rows] = np.maximum(self.floors[rows], self.scores[rows, -1])

    def expand(self, slab: pa.Table, pivots: np.ndarray) -> None:
        """Scan a slab's annuli for each query, highest bound first, while its top k can improve."""
        slab = slab.sort_by("distance")
        ids = slab["vec_id"].to_numpy()
        distances = slab["distance"].to_numpy()
        vectors = _to_padded_matrix(slab["vector"], pivots.shape[1])
        starts = np.arange(0, len(slab), _ANNULUS_ROWS)
        outer, norm = (
            np.maximum.reduceat(v, starts) for v in (distances, slab["norm"].to_numpy())
        )
        pivot = pivots[[slab["pivot"][0].as_py()]]
        bounds = _Annuli(pivot, distances[starts], outer, norm).bounds(self.vectors)
        rows = np.arange(len(bounds))
        for next_annulus in np.argsort(-bounds, axis=1).T:
            rows = rows[bounds[rows, next_annulus[rows]] >= self.floors[rows]]
            for annulus in np.unique(next_annulus[rows]):
                members = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
                self._offer(
                    rows[next_annulus[rows] == annulus], ids[members], vectors[members]
                )


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    df = df.select(F.col(id_col).cast("long"), F.col("vector").cast("array<long>"))
    return df.where(
        F.col(id_col).isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return the centroids after a few k-means iterations over the deduplicated sample."""
    points = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])].astype(
        float
    )
    pivots = points[:num_pivots].copy()
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _pivot_distances(points, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = points[nearest == pivot].mean(axis=0)
    return pivots


def _with_nearest_pivot(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_pivot(vectors: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors, pivots.shape[1]).astype(float)
        nearest = _pivot_distances(points, pivots).argmin(axis=1)
        norms = [np.linalg.norm(v, axis=1) for v in (points - pivots[nearest], points)]
        fields = [nearest.astype(np.int32), *norms]
        return pa.StructArray.from_arrays(fields, ["pivot", "distance", "norm"])

    return with_struct_fields(
        df,
        make_arrow_udf(assign_pivot, "pivot int, distance double, norm double")(
            "vector"
        ),
    )


def _lookup_by_pivot(values: list[int]) -> Column:
    """Return the element of ``values`` indexed by each row's ``pivot``."""
    return F.get(literal_array(values, "long"), F.col("pivot"))


@dataclass(frozen=True)
class PivotIndex:
    """Materialised vectors keyed by pivot, with each pivot's extent and slab count."""

    entries: DataFrame
    extents: _Annuli
    slabs: list[int]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_pivots: int = 512,
        sample_rows: int = 10_000,
        slab_rows: int = 16_384,
    ) -> "PivotIndex":
        """Index all rows of ``vec_id`` and integer ``vector``, sampling only to choose the pivots.

        Rows with a null id, vector or component are dropped. Shorter vectors are padded with
        zeros, duplicate rows are separate candidates, and other columns are ignored.
        """
        vectors = _filter_valid_vectors(vectors, "vec_id")
        num_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        pivots = np.zeros((1, width or 1))
        is_sampled = F.pmod(F.xxhash64("vec_id"), F.lit(max(num_rows, 1))) < sample_rows
        sample = (
            vectors.where(is_sampled)
            .orderBy(F.hash("vec_id"))
            .limit(sample_rows)
            .toArrow()
        )
        if len(sample):
            num_pivots = min(max_pivots, math.ceil(math.sqrt(num_rows) / 4))
            pivots = _choose_pivots(
                _to_padded_matrix(sample["vector"], pivots.shape[1]), num_pivots
            )
        entries = materialize_and_clean_shuffle(_with_nearest_pivot(vectors, pivots))

        extents = np.zeros((3, len(pivots)))
        slab_counts = [1] * len(pivots)
        aggregates = F.count("*"), F.min("distance"), F.max("distance"), F.max("norm")
        for pivot, size, *extent in entries.groupBy("pivot").agg(*aggregates).collect():
            extents[:, pivot], slab_counts[pivot] = extent, math.ceil(size / slab_rows)
        return cls(entries, _Annuli(pivots, *extents), slab_counts)

    def _visit(
        self, queries: DataFrame, block_rows: int, func: Callable, schema: str
    ) -> DataFrame:
        """Cogroup each slab with each block of queries routed to it and apply ``func``.

        Queries are counted first so that a pivot's slabs are replicated only as often as its query
        load requires. Slabs of a pivot that every query has pruned are not shuffled at all.
        """
        query_counts = queries.groupBy("pivot", "slab").count()
        max_counts = dict(query_counts.groupBy("pivot").agg(F.max("count")).collect())
        num_blocks = _lookup_by_pivot(
            [
                math.ceil(max_counts.get(p, 0) / block_rows)
                for p in range(len(self.slabs))
            ]
        )
        entries = (
            self.entries.where(num_blocks > 0)
            .withColumn(
                "slab", F.pmod(F.xxhash64("vec_id"), _lookup_by_pivot(self.slabs))
            )
            .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        )
        queries = queries.withColumn("block", F.pmod(F.hash("query_id"), num_blocks))
        entry_groups, query_groups = (
            df.groupBy("pivot", "slab", "block") for df in (entries, queries)
        )
        return entry_groups.cogroup(query_groups).applyInArrow(func, schema)

    def search(
        self, queries: DataFrame, k: int = 5, block_rows: int = 8192
    ) -> DataFrame:
        """Find the top ``k`` matches for each ``query_id`` and ``vector``, or all if there are fewer.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``,
        and a query never matches the vector with its own id. Queries containing nulls are dropped,
        and the rest are deduplicated on ``query_id``. Scores saturate at the 64-bit limits. The
        result is empty if the index is empty or there are no queries.
        """
        if min(k, block_rows) < 1:
            raise ValueError("k and block_rows must be 1 or more")
        extents = self.extents

        def search_slab(slab: pa.Table, block: pa.Table) -> _TopK:
            top_k = _TopK(block, k, extents.pivots.shape[1])
            if len(slab) and len(block):
                top_k.expand(slab, extents.pivots)
            return top_k

        def select_candidate_pivots(slab: pa.Table, block: pa.Table) -> pa.Table:
            top_k = search_slab(slab, block)
            is_candidate = extents.bounds(top_k.vectors) >= top_k.floors[:, None]
            pivots = np.nonzero(is_candidate)[1].astype(np.int32)
            pivots = pa.ListArray.from_arrays(
                sizes_to_offsets(is_candidate.sum(axis=1)), pivots
            )
            columns = [block["query_id"], block["vector"], top_k.floors, pivots]
            return pa.table(columns, ["query_id", "vector", "floor", "pivots"])

        def find_matches(slab: pa.Table, block: pa.Table) -> pa.Table:
            top_k = search_slab(slab, block)
            indices = np.nonzero(
                (top_k.scores >= top_k.floors[:, None]) & (top_k.scores > _NO_SCORE)
            )
            columns = [
                top_k.query_ids[indices[0]],
                top_k.ids[indices],
                top_k.scores[indices],
            ]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        num_slabs = _lookup_by_pivot(self.slabs)
        queries = _filter_valid_vectors(queries, "query_id").dropDuplicates(
            ["query_id"]
        )
        initial_cols = {
            "slab": F.pmod(F.xxhash64("query_id"), num_slabs),
            "floor": F.lit(_NO_SCORE),
        }
        assigned = materialize_and_clean_shuffle(
            _with_nearest_pivot(queries, extents.pivots).withColumns(initial_cols)
        )
        schema = "query_id long, vector array<long>, floor long, pivots array<int>"
        candidates = materialize_and_clean_shuffle(
            self._visit(assigned, block_rows, select_candidate_pivots, schema)
        )
        release(assigned)
        routed = candidates.select(
            "query_id", "vector", "floor", F.explode("pivots").alias("pivot")
        )
        routed = routed.withColumn(
            "slab", F.explode(F.sequence(F.lit(0), num_slabs - 1))
        )
        matches = self._visit(
            routed, block_rows, find_matches, "query_id long, vec_id long, score long"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = matches.withColumn("rank", F.row_number().over(rank_window))
        return ranked.where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )
