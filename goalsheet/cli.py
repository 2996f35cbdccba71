"""Command-line interface: one subcommand per job, with its keyword parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from goalsheet.registry import Job, get_all_jobs
from goalsheet.session import build_session
from goalsheet.sources.csv_files import read_csv, stage_files, write_csv
from goalsheet.sources.filesystem import exists
from goalsheet.sources.schemas import CSV_LINES_SCHEMA, TABLE_SCHEMAS
from goalsheet.sources.store import LayoutConflictError, TableExistsError, TableStore
from goalsheet.sources.tables import (
    SchemaError,
    read_table,
    find_schema_mismatches,
    table_path,
)
from goalsheet.streaming.source import SourceChangedError

log = logging.getLogger(__name__)


def _argparse_options(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "*", "help": "default: %(default)s"}
    if parameter.name == "output_dir":
        return {"help": "default: a working folder that is removed at the end"}
    if default is None:
        return {"type": get_args(parameter.annotation)[0]}
    return {"type": type(default), "help": "default: %(default)s"}


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_command(subparsers, name: str, job: Job) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(job=job)
    command.add_argument(
        "data_dir", help="the folder that holds the <table>.parquet inputs"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is not parameter.empty:
            option = "--" + parameter.name.replace("_", "-")
            option_kwargs = _argparse_options(parameter)
            command.add_argument(option, default=parameter.default, **option_kwargs)
    command.add_argument(
        "--conf",
        type=setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    output = command.add_mutually_exclusive_group()
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print the first rows"
    )
    output.add_argument(
        "--to-parquet", metavar="PATH", help="write the result to a new folder"
    )
    output.add_argument(
        "--to-csv", metavar="PATH", help="write the result to a new folder"
    )
    return command


def _stage_csv(spark: SparkSession, data_dir: str, table: str, files: str) -> DataFrame:
    """Append the raw lines of newly delivered CSV files to a staging table for loading."""
    return stage_files(spark, files, table_path(data_dir, table))


def _import_csv(
    spark: SparkSession, data_dir: str, table: str, files: str
) -> DataFrame:
    """Create an input table from trusted CSV files; any malformed line fails the import."""
    path = TableStore(spark, data_dir).plain_path(table)
    read_csv(spark, files, TABLE_SCHEMAS[table]).write.parquet(path)
    return read_table(spark, data_dir, table)


def _warn_on_schema_mismatch(spark: SparkSession, data_dir: str) -> None:
    """Log schema mismatches, since missing columns are otherwise silently read as nulls."""
    for name in TABLE_SCHEMAS:
        if exists(spark, table_path(data_dir, name)):
            for mismatch in find_schema_mismatches(spark, data_dir, name):
                log.warning(mismatch)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "goalsheet", description="Football results analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(get_all_jobs().items()):
        _add_command(subparsers, name, job)
    staging_tables = [
        name for name, schema in TABLE_SCHEMAS.items() if schema is CSV_LINES_SCHEMA
    ]
    for name, job, tables in (
        ("stage_csv", _stage_csv, staging_tables),
        ("import_csv", _import_csv, sorted(TABLE_SCHEMAS.keys() - staging_tables)),
    ):
        command = _add_command(subparsers, name, job)
        command.add_argument("table", choices=tables)
        command.add_argument("files", help="a file, folder or glob pattern")
    return parser


def _run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    options = vars(parser.parse_args(argv))
    job, n_rows, parquet_path, csv_path = map(
        options.pop, ("job", "show", "to_parquet", "to_csv")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("goalsheet").setLevel(logging.INFO)

    spark = build_session(dict(options.pop("conf") or ()))
    _warn_on_schema_mismatch(spark, options["data_dir"])
    try:
        result_df = job(spark, **options)
    except (
        LayoutConflictError,
        SchemaError,
        SourceChangedError,
        TableExistsError,
    ) as error:
        raise SystemExit(f"goalsheet: {error}") from error
    if parquet_path:
        result_df.write.parquet(parquet_path)
    elif csv_path:
        write_csv(result_df, csv_path)
    else:
        result_df.show(n_rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    _run(_build_parser(), argv)


def run_jobs(
    program: str, jobs: Mapping[str, Job], argv: Sequence[str] | None = None
) -> None:
    """Run the same command-line interface for a different set of jobs."""
    parser = argparse.ArgumentParser(program)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_command(subparsers, name, job)
    _run(parser, argv)
