"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from goalsheet.llm.words import CHUNK_BYTES, release_unused_memory
from goalsheet.operators.skew import MAX_CHUNK_ROWS, hot_keys
from goalsheet.session import (
    add_library_to_worker_path,
    get_shuffle_partitions,
    temporary_settings,
)
from goalsheet.sources.scratch import materialize, release

BROADCAST_BYTES = 64 * 2**20

_NARROW_ROW_BYTES = 64
# Round-robin grouping uses one task per group, capped at this multiple of the shuffle partitions.
_TASKS_PER_PARTITION = 4
# Number of low bits of monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33

_MATERIALIZE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES - 2**20),
    # A task's partial aggregates can depend on row order. If a retry after executor loss produces
    # different output, all downstream tasks must rerun to avoid mixing data from both attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and eagerly delete its shuffle files, which can exceed the corpus size."""
    with temporary_settings(df.sparkSession, _MATERIALIZE_CONFIG):
        return materialize(df)


def _fits_broadcast(df: DataFrame, row_bytes: Column | int) -> bool:
    return (df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Compute the size of ``df`` and add a broadcast hint if it fits in ``BROADCAST_BYTES``."""
    return F.broadcast(df) if _fits_broadcast(df, row_bytes) else df


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str = "inner",
    piece_rows: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """Run an inner or left join, salting keys that have more than ``piece_rows`` rows in ``df``.

    Keys are counted first. Each hot key's rows are spread across salt buckets, and the matching
    rows of ``table`` are replicated to every bucket. The salt is derived from the input partition
    ID, so it can separate even exact duplicates and is stable across task retries.
    """
    hot_keys_df = hot_keys(df, on, piece_rows)
    if hot_keys_df is None:
        return df.join(table, on, how)
    salt_col = unique_column_name(df.join(table, on), "salt")
    hot_keys_df = broadcast_if_small(
        hot_keys_df.toDF(*on, salt_col), F.octet_length(F.concat_ws("", *on)) + 32
    )
    num_buckets = F.coalesce(salt_col, F.lit(1))
    df = df.join(hot_keys_df, on, "left").withColumn(
        salt_col, F.spark_partition_id() % num_buckets
    )
    table = table.join(hot_keys_df, on, "left")
    table = table.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return df.join(table, [*on, salt_col], how).drop(salt_col)


def broadcast_or_salted_join(
    df: DataFrame,
    table: DataFrame,
    on: list[str],
    table_row_bytes: Column | int,
    how: str = "inner",
    piece_rows: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """Use a broadcast join if ``table`` is small enough, otherwise fall back to ``salted_join``."""
    if _fits_broadcast(table, table_row_bytes):
        return df.join(F.broadcast(table), on, how)
    return salted_join(df, table, on, how, piece_rows)


def broadcast_hot_keys_join(
    df: DataFrame,
    table: DataFrame,
    on: list[str],
    frequency_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, broadcasting the rows of ``table`` with the most frequent keys.

    ``table`` must be narrow and have one row per key, with the key's frequency in
    ``frequency_col``. As many of the most frequent keys as fit in ``BROADCAST_BYTES`` are
    broadcast. Only rows with rarer keys are shuffled, so no key in ``table`` skews the shuffle.
    """
    freq_bucket = F.floor(F.log2(F.col(frequency_col) + 1))
    bucket_bytes = dict(
        table.groupBy(freq_bucket).agg(F.count("*") * _NARROW_ROW_BYTES).collect()
    )
    buckets = sorted(bucket_bytes, reverse=True)
    cumulative_bytes = accumulate(map(bucket_bytes.get, buckets))
    cutoff = next(
        (
            bucket
            for bucket, size in zip(buckets, cumulative_bytes)
            if size > BROADCAST_BYTES
        ),
        None,
    )
    if cutoff is None:
        return df.join(F.broadcast(table), on, how)
    frequent = table.where(freq_bucket > cutoff)
    rare = table.where(freq_bucket <= cutoff)
    remaining_df = df.join(F.broadcast(frequent.select(*on)), on, "anti")
    return df.join(F.broadcast(frequent), on).unionByName(
        remaining_df.join(rare, on, how)
    )


def group_round_robin(df: DataFrame, number: str, count: int) -> GroupedData:
    """Group by the ``number`` column, assigning its ``count`` values to partitions round-robin.

    Hash partitioning would distribute the groups unevenly.
    """
    num_partitions = min(
        count, _TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    return df.repartitionById(num_partitions, number).groupBy(number)


def with_global_row_number(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Materialize ``df`` with a zero-based global row number in column ``name``.

    Rows are range-partitioned by ``order``, so each task sorts a single range.
    """
    sorted_df = materialize_and_clean_shuffle(
        df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
    ]
    row_number = (
        F.get(literal_array(offsets, "long"), partition_id) + F.col(name) % 2**_ROW_BITS
    )
    result = materialize_and_clean_shuffle(sorted_df.withColumn(name, row_number))
    release(sorted_df)
    return result


def total_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in one call regardless of length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, values: Column) -> DataFrame:
    """Add each field of the struct ``values`` as a column, replacing any of the same name."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, values)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes and returns Arrow arrays.

    The UDF is marked nondeterministic so that a filter on its result does not evaluate it twice.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = func(*columns)
        release_unused_memory()
        return result

    add_library_to_worker_path(SparkSession.active())
    return F.arrow_udf(process_batch, return_type).asNondeterministic()
