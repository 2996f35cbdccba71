"""Parse and load delivered CSV lines."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.operators.changes import latest_per_key
from goalsheet.plans.scoring.leaders import all_season_leaders
from goalsheet.plans.scoring.totals import season_totals
from goalsheet.sources.csv_files import parse_lines
from goalsheet.sources.schemas import CSV_LINES_SCHEMA, TABLE_SCHEMAS
from goalsheet.sources.scratch import materialize, release
from goalsheet.sources.store import TableStore, append, filter_new_rows
from goalsheet.sources.tables import table_path


def parse_and_materialize(lines: DataFrame, table: str) -> DataFrame:
    """Parse and materialize lines for ``table``; only rejected lines keep their raw text."""
    parsed = parse_lines(lines, TABLE_SCHEMAS[table])
    return materialize(
        parsed.withColumn("line", F.when(~F.col("accepted"), F.col("line")))
    )


def _quarantine_path(store: TableStore, table: str) -> str:
    return table_path(store.root, f"{table}_rejected")


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select(*CSV_LINES_SCHEMA.names)


def quarantine_rejected_lines(parsed: DataFrame, store: TableStore, table: str) -> None:
    """Append new rejected lines, with file name and raw text, to ``<table>_rejected.parquet``."""
    path = _quarantine_path(store, table)
    append(filter_new_rows(_rejected(parsed), path, "line_id"), path)


def load_lines(lines: DataFrame, store: TableStore, table: str) -> DataFrame:
    """Append new lines to ``table`` or its quarantine, and return every line's load status.

    The table has the layout of an input table, so the store root can be used as a data directory.
    """
    paths = store.plain_path(table), _quarantine_path(store, table)
    for path in paths:
        lines = filter_new_rows(lines, path, "line_id")
    parsed = parse_and_materialize(lines, table)
    columns = TABLE_SCHEMAS[table].names
    outputs = parsed.where("accepted").select(*columns, "line_id"), _rejected(parsed)
    for df, path in zip(outputs, paths):
        append(df, path)
    release(parsed)

    loaded, rejected = (
        store.spark.read.schema(df.schema).parquet(path)
        for df, path in zip(outputs, paths)
    )
    return loaded.select(
        "line_id", F.lit(True).alias("accepted"), *columns
    ).unionByName(
        rejected.select("line_id", F.lit(False).alias("accepted")),
        allowMissingColumns=True,
    )


def count_lines_by_status(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the accepted and rejected lines of each parsed input, by input name."""
    counts = [
        parsed.agg(
            F.lit(name).alias("input"),
            F.count_if("accepted").alias("nr_accepted"),
            F.count_if(~F.col("accepted")).alias("nr_rejected"),
        )
        for name, parsed in inputs.items()
    ]
    return reduce(DataFrame.union, counts)


def season_leaders_from_lines(
    match_lines: DataFrame, team_lines: DataFrame
) -> DataFrame:
    """Return each season's top-scoring teams from parsed lines.

    A team's name comes from the latest accepted line for its record with the lowest id.
    """
    teams = latest_per_key(
        team_lines.where("accepted"), ["team_api_id"], -F.col("id"), "line_id"
    )
    return all_season_leaders(season_totals(match_lines.where("accepted")), teams)
