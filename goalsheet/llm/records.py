"""Shuffle small per-word numeric records as array columns.

Stored as its own Spark row, such a record is several times larger than the word it represents.
Each task therefore batches all its records for a shard into one row, with one array per field.
Building these rows takes one stable sort by shard, so the cost is independent of the shard count.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from goalsheet.llm.frames import group_round_robin
from goalsheet.llm.words import list_array, find_runs

Records = dict[str, np.ndarray]
# Maps each record to its shard id.
Partitioner = Callable[[Records], np.ndarray]


def array_schema(fields: Mapping[str, str]) -> str:
    """Return the DDL schema for batched rows: a shard id and one array column per field."""
    return ", ".join(
        ["shard int", *(f"{name} array<{dtype}>" for name, dtype in fields.items())]
    )


def records_of(rows: pa.Table | pa.RecordBatch) -> Records:
    """Flatten the array columns of ``rows`` into a single set of records."""
    names = [field.name for field in rows.schema if pa.types.is_list(field.type)]
    return {name: pc.list_flatten(rows[name]).to_numpy() for name in names}


def select(records: Records, indices: np.ndarray) -> Records:
    return {name: column[indices] for name, column in records.items()}


@dataclass(frozen=True)
class Shards:
    """Shuffles records into ``count`` shards, numbered from 0.

    A task splits its records across at most ``fan_out`` rows, so rows do not shrink as the corpus
    grows. With more shards than that, records are first routed to a shard in the same block as
    their target, and each further shuffle divides the block size by ``fan_out``, as in a tree
    aggregation.
    """

    count: int
    fan_out: int = 8192

    def _first_reach(self) -> int:
        block_size = 1
        while block_size * self.fan_out < self.count:
            block_size *= self.fan_out
        return block_size

    def scatter(
        self, records: Records, shard_ids: np.ndarray, block_size: int | None = None
    ) -> pa.Table:
        """Batch ``records`` into one row per block of ``block_size`` shards, routed to that block."""
        block_size = block_size or self._first_reach()
        block_ids = (shard_ids // block_size).astype(
            np.min_scalar_type(self.count // block_size)
        )
        sort_indices = np.argsort(block_ids, kind="stable")
        starts, sizes = find_runs(block_ids[sort_indices])
        first_shards = block_ids[sort_indices[starts]].astype(np.int64) * block_size
        destinations = first_shards + shard_ids.sum() % np.minimum(
            block_size, self.count - first_shards
        )
        arrays = {
            name: list_array(sizes, column[sort_indices])
            for name, column in records.items()
        }
        return pa.table({"shard": destinations.astype(np.int32), **arrays})

    def gather(
        self,
        rows: DataFrame,
        partitioner: Partitioner,
        combine: Callable[[Records], Records] = dict,
    ) -> GroupedData:
        """Shuffle the output of ``scatter`` and group it by each record's target shard.

        ``combine`` can pre-aggregate records at each intermediate shuffle stage.
        """
        block_size = self._first_reach()

        def make_stage(block_size: int) -> Callable[[pa.Table], pa.Table]:
            def combine_and_scatter(table: pa.Table) -> pa.Table:
                records = combine(records_of(table))
                return self.scatter(records, partitioner(records), block_size)

            return combine_and_scatter

        while block_size > 1:
            block_size //= self.fan_out
            rows = group_round_robin(rows, "shard", self.count).applyInArrow(
                make_stage(block_size), rows.schema
            )
        return group_round_robin(rows, "shard", self.count)
