"""CSV I/O, with fail-fast reads or line-by-line parsing that quarantines malformed records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalsheet.functions.csv_fields import is_well_formed, split_fields, cast_fields
from goalsheet.sources.filesystem import exists
from goalsheet.sources.schemas import CSV_LINES_SCHEMA
from goalsheet.sources.scratch import materialize, release
from goalsheet.sources.store import append, filter_new_rows

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read trusted CSV files with a header. A header mismatch or malformed line fails the job."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, enforceSchema=False, mode="FAILFAST")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder in the ``read_csv`` format, serializing arrays as JSON."""
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    df.withColumns(json_columns).write.options(**_CSV_OPTIONS).csv(path)


def stage_files(spark: SparkSession, source_path: str, staging_path: str) -> DataFrame:
    """Append the raw lines at ``source_path`` to the staging table and return the whole table.

    A file is skipped if the same lines were already staged from the same path, as tracked by the
    ``delivery`` column. Line ids continue from the current maximum, ordered by path and line, so
    a higher id always means a later arrival.
    """
    lines = spark.read.text(source_path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    max_line_id = 0
    if exists(spark, staging_path):
        staged_lines = spark.read.schema(CSV_LINES_SCHEMA).parquet(staging_path)
        max_line_id = staged_lines.agg(F.max("line_id")).first()[0] or 0

    # Lines are numbered within each input split, so a large file does not go through one task.
    block_keys = ["path", "block"]
    checksum = F.sum(F.xxhash64("line").cast("decimal(20,0)")).alias("checksum")
    delivery_key = F.concat_ws(
        "#", "path", F.sum("checksum").over(Window.partitionBy("path"))
    )
    blocks = lines.groupBy(*block_keys).agg(F.count("*").alias("count"), checksum)
    blocks = filter_new_rows(
        blocks.withColumn("delivery", delivery_key), staging_path, "delivery"
    )
    block_offset = (
        F.sum("count").over(Window.orderBy(*block_keys)) - F.col("count") + max_line_id
    )
    blocks = materialize(blocks.withColumn("before", block_offset))
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("read_order")
    )
    numbered_lines = lines.join(blocks, block_keys).withColumn(
        "line_id", F.col("before") + block_row_number
    )
    append(numbered_lines.select(*CSV_LINES_SCHEMA.names, "delivery"), staging_path)
    release(blocks)
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(staging_path)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse staged lines, adding an ``accepted`` flag and the columns of ``schema``.

    Blank and header lines are dropped. A line is accepted if it has one valid field per column,
    ignoring one trailing carriage return. Rejected lines keep their raw text and get null values.
    """
    line = F.col("line")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    fields = F.col("_fields")
    is_accepted = F.col("accepted")
    typed_values = cast_fields(fields, schema)
    # Parsing costs more than a shuffle, so rebalance first when there are few input files.
    if len(lines.inputFiles()) < lines.sparkSession.sparkContext.defaultParallelism:
        lines = lines.hint("rebalance")
    return (
        lines.where(~line.isin(_blank_and_header_lines(schema)))
        # Exploding a single-element array stops downstream filters from re-evaluating the split.
        .withColumn("_fields", F.explode(F.array(split_fields(stripped_line, schema))))
        .withColumn("accepted", is_well_formed(fields, schema))
        .withColumns(
            {name: F.when(is_accepted, value) for name, value in typed_values.items()}
        )
        .drop("_fields")
    )


def _blank_and_header_lines(schema: StructType) -> list[str]:
    return [
        text + ending for text in ("", ",".join(schema.names)) for ending in ("", "\r")
    ]
