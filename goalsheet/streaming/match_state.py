"""Per-match feed history, kept in Spark's state store.

A late message can change the meaning of any earlier one, so the state holds the messages
themselves. It is a streaming aggregation keyed by ``match_id``: a batch reads state only for its
own matches, each task pre-aggregates its messages before the shuffle, and no data leaves the JVM.

State per match has a fixed capacity. For the rare match that overflows it, the history is joined
from the stored message log instead, so that no single row or task has to hold all of it.
"""

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from goalsheet.operators.joins import null_safe_join
from goalsheet.sources.scratch import materialize, release
from goalsheet.sources.store import TableStore
from goalsheet.streaming.batch_table import BatchTable
from goalsheet.streaming.live_table import StreamingTable

# Maximum messages in state per match, including duplicates. Existing checkpoints depend on it.
STATE_CAPACITY = 1000

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _collect_prior_messages(incoming_df: DataFrame) -> DataFrame:
    """Collect each incoming match's messages from prior batches as ``earlier``; null on overflow."""
    batch_time = F.unix_millis(F.current_timestamp())
    capacity = F.lit(STATE_CAPACITY)
    entries = incoming_df.select(
        "match_id", F.struct("message", batch_time.alias("batch")).alias("entry")
    )
    entry_type = entries.schema["entry"].dataType
    # Unlike collect_list, this sketch has a bounded size. It is exact up to its capacity.
    items = F.call_function(
        "approx_top_k", F.to_json("entry", _JSON_OPTIONS), capacity, capacity
    )["item"]
    state_df = entries.groupBy("match_id").agg(
        items.alias("held"), F.count("*").alias("count")
    )
    json_array = F.concat(F.lit("["), F.array_join("held", ","), F.lit("]"))
    parsed = F.from_json(json_array, ArrayType(entry_type), _JSON_OPTIONS)
    prior_messages = F.filter(parsed, lambda entry: entry["batch"] != batch_time)[
        "message"
    ]
    return state_df.select(
        "match_id", F.when(F.col("count") <= capacity, prior_messages).alias("earlier")
    )


class FeedTable(StreamingTable):
    """A table maintained from the feed whose updates depend on each match's prior messages."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(store, name, schema, merge)
        self._store = store
        self._log_name = f"{name}_messages"

    @abstractmethod
    def messages(self, feed: DataFrame) -> DataFrame:
        """Select the messages and columns this table needs, including ``match_id``."""

    @abstractmethod
    def update(
        self, prior_df: DataFrame, incoming_df: DataFrame, batch_id: int
    ) -> None:
        """Write the changes from ``incoming_df``, given its matches' history in ``prior_df``.

        Duplicates may occur within and across both inputs. Spark may retry the call after a restart.
        """

    def still_needed(self, messages: DataFrame) -> DataFrame:
        """Return the stored messages that must be retained for later batches."""
        return messages.distinct()

    def prepare(self, stream: DataFrame) -> DataFrame:
        incoming_df = self.messages(stream).select(
            "match_id", F.struct("*").alias("message")
        )
        return incoming_df.unionByName(
            _collect_prior_messages(incoming_df), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_state_row = F.col("message").isNull()
        incoming_df = batch_df.where(~is_state_row).select("message.*")
        log = BatchTable(
            self._store, self._log_name, incoming_df.schema, self.still_needed
        )
        prior_df = batch_df.select(F.inline("earlier"))
        overflow_ids = batch_df.where(is_state_row & F.col("earlier").isNull()).select(
            "match_id"
        )
        if not overflow_ids.isEmpty():
            prior_df = prior_df.union(
                null_safe_join(
                    log.contributions(batch_id), overflow_ids, ["match_id"], "semi"
                )
            )
        self.update(prior_df, log.add(batch_id, incoming_df), batch_id)
        release(batch_df)
