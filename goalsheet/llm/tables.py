"""Helpers for reading corpus tables and assigning documents to evaluation folds."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalsheet.sources.filesystem import file_size, is_file
from goalsheet.sources.tables import table_path

_MEGABYTE = 2**20
# A file up to this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * _MEGABYTE


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with all its columns, repartitioning it if it is a single small file."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    size_bytes = file_size(spark, path) if is_file(spark, path) else 0
    num_partitions = min(spark.sparkContext.defaultParallelism, size_bytes // _MEGABYTE)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _ROW_GROUP_BYTES
        else df
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Evaluates to false for a null id.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def default_tokenizer_file(filename: str = "word_bpe_49k.json") -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))
