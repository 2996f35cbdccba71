"""Base class for tables maintained by the streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from goalsheet.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    temporary_settings,
)
from goalsheet.sources.store import TableStore
from goalsheet.streaming.batch_table import BatchTable

# Without a watermark, state grows with the data, so keep it on disk rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A streaming query copies the session config on startup, so serialize starts across threads.
_QUERY_START_LOCK = threading.Lock()
# Spark disables AQE for stateful streams, but the joins inside foreachBatch need it.
_BATCH_CONF = {"spark.sql.adaptive.enabled": "true"}


class StreamingTable(ABC):
    """A table in ``store`` that one stream keeps current, with that stream's checkpoint."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._table = BatchTable(store, name, schema, merge)
        self._checkpoint = store.path(f"{name}_checkpoint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the changes from one prepared micro-batch. Spark may replay it after a restart."""

    def read(self) -> DataFrame:
        """Return the stored table as of the latest batch. Safe to call while the query runs."""
        return self._table.read()

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query with the given trigger, e.g. ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_settings(batch_df.sparkSession, _BATCH_CONF):
                self.apply(batch_df, batch_id)

        writer = self.prepare(stream).writeStream.outputMode("update")
        writer = writer.foreachBatch(process_batch).trigger(**trigger)
        spark = stream.sparkSession
        with _QUERY_START_LOCK:
            settings = {
                **_STATE_STORE_CONF,
                SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
            }
            with temporary_settings(spark, settings):
                return writer.start(checkpointLocation=self._checkpoint)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new input since the last run, then stop and return the stored table."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self._table.compact()
        return self.read()
