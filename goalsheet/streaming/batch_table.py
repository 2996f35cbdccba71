"""A stored table with exactly-once writes per streaming micro-batch."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from goalsheet.sources.store import TableStore, TableVersion

COMPACT_EVERY = 16

_NUM_TIERS = 5


class _Tier(NamedTuple):
    """A compaction tier's storage name and its active parts, newest first."""

    name: str
    parts: list[TableVersion]


class BatchTable:
    """A table built from micro-batch outputs, stored under ``<name>_batches`` by batch ID.

    Without ``merge`` the table is append-only. With it, each batch holds partial aggregates that
    ``merge`` combines into rows of the same schema, so a batch writes only its delta.

    Once a tier has ``compact_every`` parts, they are compacted into one part of the next tier. Each
    row is rewritten once per tier, and a reader opens fewer than ``compact_every`` parts per tier.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int | None = None,
    ):
        self._store = store
        self._name = name
        self._schema = schema
        self._merge = merge
        self._compact_every = compact_every or COMPACT_EVERY

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return its stored rows. Idempotent when the batch is replayed."""
        latest_part = max(self._parts(), default=None)
        if latest_part and latest_part.number > batch_id:
            raise RuntimeError(
                f"{latest_part.folder} is ahead of the stream's checkpoint"
            )
        batch_tier_name = self._tiers(before=batch_id)[0].name
        if latest_part and latest_part.number == batch_id:
            # A replayed batch must still be executed for Spark to commit the streaming state.
            df.write.format("noop").mode("append").save()
            stored_df = self._scan([self._store.latest(batch_tier_name)])
        else:
            stored_df = self._store.write_version(batch_tier_name, batch_id, df)
        for level in range(_NUM_TIERS - 1):
            if len(self._tiers()[level].parts) < self._compact_every:
                break
            self._fold_into(level + 1)
        return stored_df

    def compact(self) -> None:
        """Merge all partial aggregates and write the result as the base table ``name``."""
        if self._merge and any(tier.parts for tier in self._tiers()[:_NUM_TIERS]):
            self._store.write_version(
                self._name, max(self._parts()).number, self.read()
            )

    def contributions(self, before: float = math.inf) -> DataFrame:
        """Return rows from batches with an ID below ``before``. They may not be fully merged."""
        return self._scan(self._parts(before))

    def read(self) -> DataFrame:
        """Return the table as of the latest stored batch."""
        parts = self._parts()
        df = self._scan(parts)
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def _fold_into(self, level: int) -> None:
        tiers = self._tiers()
        parts = [part for tier in tiers[:level] for part in tier.parts]
        compacted_df = (
            self._merge(self._scan(parts)) if self._merge else self._scan(parts)
        )
        self._store.write_version(tiers[level].name, max(parts).number, compacted_df)

    def _tiers(self, before: float = math.inf) -> list[_Tier]:
        """Return the tiers from single batches up to the base table, omitting superseded parts.

        A tier starts a new directory after each compaction, so superseded parts are never listed.
        """
        base_version = self._store.latest(self._name, before)
        tiers = [_Tier(self._name, [base_version] if base_version else [])]
        last_compacted = base_version
        for level in reversed(range(_NUM_TIERS)):
            name = f"{self._name}_tier_{level}" if level else f"{self._name}_batches"
            name = f"{name}/after_{last_compacted.number}" if last_compacted else name
            tiers.insert(
                0, _Tier(name, list(self._store.versions(name, before=before)))
            )
            last_compacted = max(tiers[0].parts, default=last_compacted)
        return tiers

    def _parts(self, before: float = math.inf) -> list[TableVersion]:
        return [part for tier in self._tiers(before) for part in tier.parts]

    def _scan(self, parts: list[TableVersion]) -> DataFrame:
        return self._store.spark.read.schema(self._schema).parquet(
            *(part.folder for part in parts)
        )
