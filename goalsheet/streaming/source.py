"""Streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.sources.filesystem import is_file, list_folder
from goalsheet.sources.schemas import TABLE_SCHEMAS
from goalsheet.sources.store import TableStore
from goalsheet.sources.tables import read_table, table_path

DEFAULT_NUM_BATCHES = 3

_MAX_FILES_PER_BATCH = 2000
_MIN_ROWS_PER_TASK = 50_000


class SourceChangedError(ValueError):
    """Raised when a stream resumes from a single-file source whose contents have changed."""


def stream_table(
    store: TableStore, data_dir: str, name: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream an input table, reading its current contents in about ``num_batches`` micro-batches.

    A directory is read in place, and files added later arrive as additional batches. A single-file
    table cannot be read incrementally, so it is first split into staged files in ``store``.
    Resuming after that file changes raises an error, as its new rows cannot be identified.
    """
    spark = store.spark
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS[name]
    if is_file(spark, path):
        path = _split_into_files(
            store, read_table(spark, data_dir, name), name, num_batches
        )
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    files_per_batch = min(
        max(math.ceil(num_files / num_batches), 1), _MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).select(*schema.names)


def _split_into_files(
    store: TableStore, df: DataFrame, name: str, num_batches: int
) -> str:
    """Return the path of a multi-file copy, staged once so a resumed stream sees the same files."""
    row_count, checksum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(20,0)"))
    ).first()
    staging_prefix = f"{name}_deliveries"
    staging_table = f"{staging_prefix}/{row_count}_{checksum or 0}"
    if not store.exists(staging_table):
        fingerprints = list_folder(store.spark, store.path(staging_prefix))
        if any(
            store.exists(f"{staging_prefix}/{fingerprint}")
            for fingerprint in fingerprints
        ):
            raise SourceChangedError(
                f"{name} is a single file and has changed since {store.root} was started. Make it"
                " a folder that new files are added to, and start again with a new output folder"
            )
        rows_per_batch = math.ceil(row_count / num_batches)
        parallelism = store.spark.sparkContext.defaultParallelism
        num_tasks = min(rows_per_batch // _MIN_ROWS_PER_TASK + 1, parallelism)
        store.write(
            staging_table, df, maxRecordsPerFile=math.ceil(rows_per_batch / num_tasks)
        )
    return store.location(staging_table)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, no matter how late the duplicates arrive.

    Built-in streaming deduplication would shuffle all duplicates of a row to one task. Aggregation
    first reduces them to one per task. A row is new if its first and latest batch times are equal.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new)
        .where("_is_new")
        .drop("_is_new")
    )
