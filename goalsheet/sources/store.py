"""Versioned result tables with atomic writes.

Every write goes to a new folder, ``<root>/<table>/<number>-<token>``, and is committed once Spark
writes its ``_SUCCESS`` marker there. Overwriting a table therefore deletes nothing: an interrupted
job leaves the previous version current, and a table can be rebuilt from its own data.
"""

import logging
import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from goalsheet.sources import filesystem
from goalsheet.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

_VERSION_FOLDER_PATTERN = re.compile(r"([0-9]+)-[0-9a-f]+")


class TableExistsError(FileExistsError):
    """Raised when a table already exists and overwriting was not requested."""


class LayoutConflictError(ValueError):
    """Raised when a folder has, or would have, both plain and versioned copies of a table."""

    def __init__(self, table: str):
        super().__init__(
            f"The plain table {table}.parquet and the stored table {table} would hide each other's"
            " rows. Use two folders, or consolidate_deliveries to combine files and feed in one"
        )


class TableVersion(NamedTuple):
    number: int
    folder: str


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"


class TableStore:
    """A store of versioned Parquet tables under ``root``, which defaults to a temporary folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else create_scratch_folder(spark, "output").location
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str, before: float = math.inf) -> Iterator[TableVersion]:
        """Yield a table's committed versions numbered below ``before``, newest first."""
        entries = filesystem.list_folder(self.spark, self.path(name))
        matches = filter(None, map(_VERSION_FOLDER_PATTERN.fullmatch, entries))
        all_versions = [
            TableVersion(int(match[1]), f"{self.path(name)}/{match[0]}")
            for match in matches
        ]
        for version in sorted(all_versions, reverse=True):
            success_marker = f"{version.folder}/_SUCCESS"
            if version.number < before and filesystem.exists(
                self.spark, success_marker
            ):
                yield version

    def latest(self, name: str, before: float = math.inf) -> TableVersion | None:
        return next(self.versions(name, before=before), None)

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def require_no_plain_table(self, name: str) -> None:
        if filesystem.exists(self.spark, f"{self.path(name)}.parquet"):
            raise LayoutConflictError(self.path(name))

    def plain_path(self, name: str) -> str:
        """Return the plain Parquet path for ``name``, or raise if a versioned table exists."""
        if self.exists(name):
            raise LayoutConflictError(self.path(name))
        return f"{self.path(name)}.parquet"

    def location(self, name: str) -> str:
        """Return the folder of the current version, which any Parquet reader can open."""
        current_version = self.latest(name)
        if current_version is None:
            raise FileNotFoundError(f"No complete table at {self.path(name)}")
        return current_version.folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def write(
        self, name: str, df: DataFrame, *, overwrite: bool = False, **options
    ) -> DataFrame:
        """Write ``df`` as the table's next version and return the written data.

        ``options`` are passed to ``write_version``.
        """
        self.require_no_plain_table(name)
        current_version = self.latest(name)
        if current_version and not overwrite:
            raise TableExistsError(
                f"{self.path(name)} exists and overwriting was not requested"
            )
        return self.write_version(
            name, current_version.number + 1 if current_version else 0, df, **options
        )

    def write_version(
        self,
        name: str,
        number: int,
        df: DataFrame,
        hidden: Mapping[str, DataFrame] | None = None,
        **options,
    ) -> DataFrame:
        """Write ``df`` as version ``number`` and return the written data.

        ``hidden`` sidecar datasets are committed with the version but invisible to table readers.
        ``options``, such as ``partitionBy``, are passed to the DataFrameWriter.
        """
        folder = f"{self.path(name)}/{number:08d}-{uuid.uuid4().hex[:12]}"
        for part_name, part_df in (hidden or {}).items():
            part_df.write.parquet(f"{folder}/_parts/{part_name}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(folder, "parquet", mode="append", **options)
        log.info("Stored %s at %s", name, folder)
        for entry in filesystem.list_folder(self.spark, self._names(name)):
            if self._serves(unquote(entry), name):
                self._point(unquote(entry), name)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read_hidden(self, name: str, part_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location(name)}/_parts/{part_name}")

    def ensure(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the table, building and writing it first if it has no committed version."""
        return self.read(name) if self.exists(name) else self.write(name, build_fn())

    def register(
        self, name: str, view_name: str, *, overwrite: bool = False
    ) -> DataFrame:
        """Register the table as a catalog view that is refreshed on every subsequent write."""
        if not overwrite and self.spark.catalog.tableExists(view_name):
            raise TableExistsError(
                f"{view_name} exists and overwriting was not requested"
            )
        filesystem.make_folder(
            self.spark, f"{self._names(name)}/{quote(view_name, safe='')}"
        )
        self._point(view_name, name)
        return self.spark.table(view_name)

    def _names(self, name: str) -> str:
        """Return the metadata folder that has one entry per view registered for the table."""
        return f"{self.path(name)}/_names"

    def _point(self, view_name: str, name: str) -> None:
        # Cast to strip stored column metadata, some of which Spark rejects in a view.
        column_types = {
            _quote_identifier(column): dtype for column, dtype in self.read(name).dtypes
        }
        select_list = ", ".join(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        )
        self.spark.sql(
            "CREATE OR REPLACE VIEW IDENTIFIER(:view) COMMENT :table"
            f" AS SELECT {select_list} FROM parquet.{_quote_identifier(self.location(name))}",
            args={"view": view_name, "table": self.path(name)},
        )

    def _serves(self, view_name: str, name: str) -> bool:
        """Return whether the view still exists and still refers to this table."""
        catalog = self.spark.catalog
        if not catalog.tableExists(view_name):
            return False
        return catalog.getTable(view_name).description == self.path(name)


def append(df: DataFrame, path: str) -> None:
    """Append to a plain Parquet table.

    A killed job leaves task output behind, which the next job with the same attempt id would
    commit along with its own. Each append therefore uses a random attempt id.
    """
    attempt_id = uuid.uuid4().int % 2**31
    df.write.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, mode="append"
    )


def filter_new_rows(df: DataFrame, path: str, key: str) -> DataFrame:
    """Return rows whose ``key`` is not in the plain Parquet table, or all rows if it is missing.

    This makes appends idempotent: a rerun after a failure adds only the missing rows.
    """
    spark = df.sparkSession
    if not filesystem.exists(spark, path):
        return df
    existing_keys = spark.read.schema(df.select(key).schema).parquet(path)
    return df.join(existing_keys.distinct(), key, "anti").select(*df.columns)
