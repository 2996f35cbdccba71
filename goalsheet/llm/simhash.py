"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance r, their distances to
any reference fingerprint (a pivot) differ by at most r. Each distinct fingerprint gets a row of
pivot distances. A candidate pair is pruned if any coordinate differs by more than r, and the rest
are verified by exact Hamming distance (Mico, Oncina and Vidal, 1994).

Pivots are also used for blocking. The 64 bits are split into r + 1 bands (the ``lane`` column). A
near-duplicate pair matches in at least one band, so both have the same difference of distances to
any two pivots that differ only in that band. A few such differences identify a bucket, or cell.
Oversized cells are split recursively, so no cell exceeds its size limit and no edge is lost.
"""

import itertools
import math
import random
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from goalsheet.llm.frames import (
    broadcast_if_small,
    make_arrow_udf,
    salted_join,
    materialize_and_clean_shuffle,
    unique_column_name,
)
from goalsheet.llm.words import to_large_binary
from goalsheet.operators.graph import connected_components
from goalsheet.session import add_library_to_worker_path, get_shuffle_partitions
from goalsheet.sources.scratch import release

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_PIVOTS_PER_SPLIT = 6
_ROWS_PER_TASK = 200_000


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxh64_digest, shingles, itertools.repeat(_HASH_SEED))
    votes = np.zeros(64, np.int64)
    while batch := b"".join(itertools.islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash, the bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lower-cased and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words is one shingle. A null text or one without words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(text.as_py(), shingle_words)
            for text in to_large_binary(texts)
        ]
        return pa.array(fingerprints, pa.int64())

    return make_arrow_udf(fingerprint_batch, "long")(text)


def _random_bits(count: int, seed: str) -> list[int]:
    rng = random.Random(seed)
    return [rng.getrandbits(64) for _ in range(count)]


def _signed_long_literal(value: int) -> Column:
    return F.lit(value - 2**64 if value >= 2**63 else value).cast("long")


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


@dataclass(frozen=True)
class _PivotJoin:
    max_distance: int
    pivots: int
    cell_rows: int

    def split(self, members: DataFrame, level: int) -> DataFrame:
        """Assign each member of a cell to one sub-cell per band.

        ``agreed`` is a mask of the bits that must match in the pairs a cell is meant to find.
        """
        num_bands = self.max_distance + 1
        bit_positions = random.Random(f"lanes {level}").sample(range(64), 64)
        band_masks = [
            _signed_long_literal(
                sum(1 << bit for bit in bit_positions[band::num_bands])
            )
            for band in range(num_bands)
        ]
        match_mask = F.col("agreed").bitwiseOR(F.col("lane"))
        base_pivot, *flip_masks = map(
            _signed_long_literal, _random_bits(_PIVOTS_PER_SPLIT + 1, f"cells {level}")
        )

        def hamming_distance(pivot: Column) -> Column:
            return F.bit_count(F.col("fingerprint").bitwiseXOR(pivot))

        pivots = [
            base_pivot.bitwiseXOR(flip_mask.bitwiseAND(match_mask))
            for flip_mask in flip_masks
        ]
        cell = F.xxhash64(
            "cell",
            "lane",
            *(
                hamming_distance(pivot) - hamming_distance(base_pivot)
                for pivot in pivots
            ),
        )
        members = members.withColumn("lane", F.explode(F.array(*band_masks)))
        return members.select(
            "node", "fingerprint", cell.alias("cell"), match_mask.alias("agreed")
        )

    def link_cells(self, members: pa.Table) -> pa.Table:
        """Return edges with the same connected components as all near-duplicate pairs in these cells."""
        fingerprints = members["fingerprint"].to_numpy().view(np.uint64)
        pivots = np.array(_random_bits(self.pivots, "table"), np.uint64)
        distance_table = np.array(
            [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], np.int8
        )
        order = np.lexsort((distance_table[0], members["cell"]))
        distance_table, fingerprints, cells = (
            distance_table[:, order],
            fingerprints[order],
            members["cell"].to_numpy()[order],
        )
        nodes, node_indices = np.unique(
            members["node"].to_numpy()[order], return_inverse=True
        )

        # Rows are sorted by cell and first pivot distance, so each row's candidates directly follow it.
        pairs, rows = [], np.arange(len(fingerprints))
        for offset in itertools.count(1):
            rows = rows[rows + offset < len(fingerprints)]
            in_range = (
                distance_table[0, rows + offset] - distance_table[0, rows]
                <= self.max_distance
            )
            left = rows = rows[in_range & (cells[rows + offset] == cells[rows])]
            for distances in distance_table[1:]:
                left = left[
                    np.abs(distances[left + offset] - distances[left])
                    <= self.max_distance
                ]
            left = left[
                np.bitwise_count(fingerprints[left + offset] ^ fingerprints[left])
                <= self.max_distance
            ]
            pairs.append(node_indices[np.stack([left, left + offset])].astype(np.int32))
            if not len(rows):
                break
        roots = nodes[_label_components(len(nodes), *np.hstack(pairs))]
        return pa.table(
            {"source": roots[roots != nodes], "target": nodes[roots != nodes]}
        )

    def links(self, nodes: DataFrame) -> DataFrame:
        """Return materialised edges connecting the ``node`` ids of distinct near-duplicate fingerprints."""
        members = nodes.withColumns(
            {"cell": _signed_long_literal(0), "agreed": _signed_long_literal(0)}
        )
        completed_dfs = []
        temp_dfs = []
        total_rows = 0
        pending_rows = nodes.count()
        for level in itertools.count():
            members = self.split(members, level)
            total_rows += pending_rows * (self.max_distance + 1)
            cell_sizes = members.groupBy("cell").count()
            temp_dfs.append(
                materialize_and_clean_shuffle(
                    cell_sizes.where(F.col("count") > self.cell_rows)
                )
            )
            pending_rows = temp_dfs[-1].agg(F.sum("count")).first()[0]
            if not pending_rows:
                break
            oversized_cells = broadcast_if_small(temp_dfs[-1].select("cell"))
            completed_dfs.append(members.join(oversized_cells, "cell", "anti"))
            temp_dfs.append(
                members := materialize_and_clean_shuffle(
                    members.join(oversized_cells, "cell", "semi")
                )
            )

        num_tasks = max(
            math.ceil(total_rows / _ROWS_PER_TASK),
            get_shuffle_partitions(nodes.sparkSession),
        )
        cells = reduce(DataFrame.unionByName, completed_dfs, members).drop("agreed")
        cells = cells.withColumn("task", F.pmod("cell", F.lit(num_tasks))).groupBy(
            "task"
        )
        edges = materialize_and_clean_shuffle(
            cells.applyInArrow(lambda t: self.link_cells(t), "source long, target long")
        )
        release(*temp_dfs)
        return edges


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    num_pivots: int = 16,
    cell_rows: int = 1024,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``. The input is read three times.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Fingerprints are deduplicated first, so a
    large group of exact duplicates is processed as one row.
    """
    if not 0 <= max_distance < 64 or min(num_pivots, cell_rows) < 1:
        raise ValueError(
            "max_distance must be from 0 to 63, and pivots and cell_rows 1 or more"
        )
    add_library_to_worker_path(fingerprints.sparkSession)
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("node")
    )
    nodes = materialize_and_clean_shuffle(nodes.dropna())
    components = connected_components(
        _PivotJoin(max_distance, num_pivots, cell_rows).links(nodes)
    )
    component_lookup = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    members = fingerprints.select("doc_id", "fingerprint")
    members = salted_join(members, component_lookup, ["fingerprint"], "left")
    return members.select("doc_id", "fingerprint", "component_id")


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Null and empty texts have fingerprint 0 and are grouped like any other. Duplicate rows are
    preserved. A row with a null ``doc_id`` adds no edges: it gets the group of an identical
    fingerprint, or null. Long texts are hashed in full, other columns are ignored, and empty input
    gives an empty result.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return cluster_fingerprints(
        materialize_and_clean_shuffle(documents.select("doc_id", fingerprint_col)),
        max_distance,
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row, the one with the lowest id, per group from ``find_near_duplicate_groups``.

    All columns are preserved, as are rows with a null ``doc_id``. Null and empty texts form one
    group and are reduced to one row. Only dropped or repeated ids are joined, so the texts are not
    shuffled as long as those ids are small enough to broadcast.
    """
    groups = find_near_duplicate_groups(documents, **options).dropna(subset="doc_id")
    is_first = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("is_first")
    id_stats = groups.groupBy("doc_id").agg(is_first, F.count("*").alias("rows"))
    duplicate_ids = materialize_and_clean_shuffle(
        id_stats.where(~F.col("is_first") | (F.col("rows") > 1))
    )
    join_key = unique_column_name(documents, "special_id")

    def filter_by_ids(ids_df: DataFrame, how: str) -> DataFrame:
        ids_df = broadcast_if_small(ids_df.select(F.col("doc_id").alias(join_key)))
        return documents.join(ids_df, F.col("doc_id") == F.col(join_key), how)

    unique_df = filter_by_ids(duplicate_ids, "anti")
    repeated_ids = duplicate_ids.where("is_first")
    if repeated_ids.isEmpty():
        return unique_df
    return unique_df.union(
        filter_by_ids(repeated_ids, "semi").dropDuplicates(["doc_id"])
    )
