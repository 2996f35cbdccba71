"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from goalsheet.session import is_local
from goalsheet.sources.filesystem import TemporaryFolder

_TABLES_PER_TIER = 8

_scratch_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_materialization_scopes: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "ledgers", default=()
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the warehouse folder in local mode only."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a uniquely named temporary folder under the checkpoint folder."""
    return TemporaryFolder(
        spark, f"{get_checkpoint_folder(spark)}/goalsheet-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. The result survives executor loss.

    The data is stored as Parquet until it is released or the application ends. Unlike a
    checkpoint, this preserves column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "scratch")
    df.write.parquet(f"{folder.location}/rows", partitionBy=partition_by or None)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.location}/rows")
    _scratch_folders[materialized_df] = folder
    for tracked_tables in _materialization_scopes.get():
        tracked_tables.append(materialized_df)
    return materialized_df


@contextmanager
def scratch_ledger() -> Iterator[list[DataFrame]]:
    """Track the DataFrames this thread materializes in a ``with`` block, for later release."""
    tracked_tables = []
    token = _materialization_scopes.set(
        (*_materialization_scopes.get(), tracked_tables)
    )
    try:
        yield tracked_tables
    finally:
        _materialization_scopes.reset(token)


def release(*tables: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again.

    Other DataFrames are ignored, so input data cannot be deleted this way.
    """
    for table in tables:
        if table in _scratch_folders:
            _scratch_folders.pop(table).remove()


class TieredTableBuffer:
    """A buffer for a loop's materialized tables, with tiered compaction to keep their count low.

    ``template_df`` defines the schema. Compaction sorts by ``sorted_by`` to enable data skipping.
    """

    def __init__(self, template_df: DataFrame, sorted_by: Sequence[str] = ()):
        self._empty = template_df.limit(0)
        self._sorted_by = sorted_by
        self._tiers: dict[int, list[DataFrame]] = {}

    def add(self, table: DataFrame, tier: int = 0) -> None:
        """Take ownership of a ``materialize`` result, which may be released from this call on."""
        self._tiers.setdefault(tier, []).append(table)
        if len(self._tiers[tier]) == _TABLES_PER_TIER:
            tables = self._tiers.pop(tier)
            merged_df = self._union(tables)
            merged_df = (
                merged_df.sortWithinPartitions(*self._sorted_by)
                if self._sorted_by
                else merged_df
            )
            self.add(materialize(merged_df), tier + 1)
            release(*tables)

    def rows(self) -> DataFrame:
        """Return all buffered rows. The result is only valid until the next ``add``."""
        return self._union(
            [table for tables in self._tiers.values() for table in tables]
        )

    def _union(self, tables: list[DataFrame]) -> DataFrame:
        aligned_tables = [table.select(*self._empty.columns) for table in tables]
        return (
            reduce(DataFrame.union, aligned_tables) if aligned_tables else self._empty
        )
