import os
from pathlib import Path

import pytest

from goalsheet.session import build_session
from goalsheet.sources.schemas import TABLE_SCHEMAS
from tests.datasets import make_edge_case_tables, write_table, write_tables

# Small queries finish before the optimizing JIT compiler would pay off.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST and a large UTC offset expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(tmp_path_factory):
    """Return a function that writes rows by table name to a new directory. Other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds one Parquet file to each table's landing directory."""
    landing_dir = tmp_path / "landing"

    def append_files(**tables):
        file_index = len(list(landing_dir.glob("leagues.parquet/*")))
        for name, schema in TABLE_SCHEMAS.items():
            path = landing_dir / f"{name}.parquet" / f"{file_index}.parquet"
            # Spark ignores hidden files, so a running stream never reads a partial write.
            hidden_path = path.with_name(f".{path.name}")
            write_table(hidden_path, schema, tables.get(name, []))
            hidden_path.rename(path)
        return str(landing_dir)

    return append_files
