"""Readers for input tables, each a ``<table>.parquet`` file or folder in a data folder.

If that path is missing, the latest version of the ``TableStore`` table with that name is read, so
the output folder of a job that updates tables can serve as a data folder for reports. A table that
exists in both layouts raises an error, since either copy might be stale.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from goalsheet.sources.filesystem import exists
from goalsheet.sources.schemas import TABLE_SCHEMAS
from goalsheet.sources.store import TableStore

# Stored types that Spark widens to the declared type on read.
_TYPE_WIDENING = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
}


class SchemaError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    store = TableStore(spark, data_dir)
    if latest_version := store.latest(name):
        store.require_no_plain_table(name)
        return latest_version.folder
    return table_path(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table's declared columns. No file is opened until the result is used."""
    schema = TABLE_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(_resolve_table_path(spark, data_dir, name))
        .select(*schema.names)
    )


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_results")


def read_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leagues")


def read_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_feed")


def read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read players with all stored columns, since the BMI table passes undeclared ones through."""
    return spark.read.parquet(_resolve_table_path(spark, data_dir, "player"))


def write_data_folder(
    store: TableStore, folder: str, matches: DataFrame, data_dir: str
) -> None:
    """Write ``matches`` to ``folder``, along with any league and team tables in ``data_dir``."""
    for name in ("leagues", "team"):
        if exists(store.spark, _resolve_table_path(store.spark, data_dir, name)):
            store.write(
                f"{folder}/{name}",
                read_table(store.spark, data_dir, name),
                overwrite=True,
            )
    store.write(f"{folder}/match_results", matches, overwrite=True)


def validate_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise one ``SchemaError`` listing any missing tables and missing or mistyped columns."""
    mismatches = [
        mismatch
        for name in names
        for mismatch in find_schema_mismatches(spark, data_dir, name)
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def find_schema_mismatches(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """List differences between a table's stored and declared schemas, ignoring extra columns."""
    try:
        actual_types = dict(
            spark.read.parquet(_resolve_table_path(spark, data_dir, name)).dtypes
        )
    except AnalysisException as error:
        return [f"{name} cannot be read ({error.getCondition()})"]
    expected_types = {
        field.name: field.dataType.simpleString() for field in TABLE_SCHEMAS[name]
    }
    return [
        f"{name}.{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if dtype
        not in (actual_types.get(column), _TYPE_WIDENING.get(actual_types.get(column)))
    ]
