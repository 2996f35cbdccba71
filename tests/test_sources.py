from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from goalsheet.session import temporary_settings
from goalsheet.sources.csv_files import parse_lines, read_csv, stage_files, write_csv
from goalsheet.sources.filesystem import TemporaryFolder
from goalsheet.sources.schemas import (
    CSV_LINES_SCHEMA,
    LEAGUES_SCHEMA,
    MATCH_RESULTS_SCHEMA,
    TABLE_SCHEMAS,
)
from goalsheet.sources.scratch import (
    TieredTableBuffer,
    materialize,
    release,
    get_checkpoint_folder,
)
from goalsheet.sources.store import (
    TableExistsError,
    TableStore,
    append,
    filter_new_rows,
)
from goalsheet.sources.tables import SchemaError, validate_tables, read_table
from tests.datasets import make_lines
from tests.support import rows


def test_failed_write_preserves_previous_version(spark, output_dir):
    store = TableStore(spark, output_dir)
    store.write("numbers", spark.range(3))
    failing_df = spark.range(100).where(
        F.assert_true(F.col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        store.write("numbers", failing_df, overwrite=True)
    assert store.read("numbers").count() == 3

    store.write("numbers", store.read("numbers").union(spark.range(1)), overwrite=True)
    assert store.read("numbers").count() == 4


def test_registered_table_can_be_queried_with_sql(spark, output_dir):
    store = TableStore(spark, output_dir)
    df = spark.range(4).withColumn("season", F.lit("2015/2016"))
    store.write("numbers", df, partitionBy="season")
    store.register("numbers", "registered_numbers")
    assert rows(
        spark.sql("SELECT season, sum(id) FROM registered_numbers GROUP BY 1")
    ) == [("2015/2016", 6)]


def test_registered_name_tracks_overwrites_until_reassigned(spark, output_dir):
    store = TableStore(spark, output_dir)
    for name in ("numbers", "others"):
        store.write(name, spark.range(1))
    store.register("numbers", "followed")

    TableStore(spark, output_dir).write("numbers", spark.range(5, 6), overwrite=True)
    assert rows(spark.sql("FROM followed")) == [(5,)]
    with pytest.raises(TableExistsError):
        store.register("others", "followed")
    store.register("others", "followed", overwrite=True)
    store.write("numbers", spark.range(7, 8), overwrite=True)
    assert rows(spark.sql("FROM followed")) == [(0,)]


def test_append_adds_only_new_keys(spark, output_dir):
    for batch_df in (spark.range(3), spark.range(2, 5)):
        append(filter_new_rows(batch_df, output_dir, "id"), output_dir)
    assert rows(spark.read.parquet(output_dir)) == [(n,) for n in range(5)]


def test_append_ignores_uncommitted_files_from_killed_job(spark, output_dir):
    task_output_dir = f"{output_dir}/_temporary/0/task_201701010000_0001_m_000000"
    spark.range(2).coalesce(1).write.parquet(task_output_dir)
    append(filter_new_rows(spark.range(3), output_dir, "id"), output_dir)
    assert rows(spark.read.parquet(output_dir)) == [(0,), (1,), (2,)]


def test_scratch_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert TableStore(spark).root.startswith(checkpoint_dir)


def test_cluster_session_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse_dir():
    sc = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/house/"}, sparkContext=sc
    )
    assert get_checkpoint_folder(session) == "/house"


def test_release_deletes_only_scratch_files(spark, output_dir):
    scratch_df = materialize(spark.range(3))
    store = TableStore(spark, output_dir)
    dfs = [scratch_df, store.write("numbers", scratch_df)]
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in dfs]
    release(*dfs, scratch_df)
    assert [file.exists() for file in files] == [False, True]


def test_tiered_buffer_compacts_tables_without_losing_rows(spark):
    buffer = TieredTableBuffer(spark.range(1), sorted_by=["id"])
    assert rows(buffer.rows()) == []
    for n in range(10):
        buffer.add(materialize(spark.range(n, n + 1, 1, 1)))
    assert rows(buffer.rows()) == [(n,) for n in range(10)]
    assert len({Path(path).parent for path in buffer.rows().inputFiles()}) == 3


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))


def test_schema_validation_reports_all_errors(spark, tmp_path):
    spark.sql("SELECT 'x' AS id, 'y' AS name").write.parquet(
        str(tmp_path / "leagues.parquet")
    )
    with pytest.raises(SchemaError) as exc_info:
        validate_tables(spark, str(tmp_path), "leagues", "team")
    assert str(exc_info.value).split("; ") == [
        "leagues.id should be bigint but is string",
        "leagues.country_id should be bigint but is missing",
        "team cannot be read (PATH_NOT_FOUND)",
    ]


def test_narrower_integers_pass_validation_and_are_upcast_on_read(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 2, "Liga")], "id int, country_id smallint, name string"
    )
    df.write.parquet(str(tmp_path / "leagues.parquet"))
    validate_tables(spark, str(tmp_path), "leagues")
    assert rows(read_table(spark, str(tmp_path), "leagues")) == [(1, 2, "Liga")]


@pytest.mark.parametrize("name", ["leagues", "team", "player", "match_results"])
def test_csv_round_trip(spark, sample_dir, output_dir, name):
    df = read_table(spark, sample_dir, name)
    write_csv(df, output_dir)
    assert rows(read_csv(spark, output_dir, TABLE_SCHEMAS[name])) == rows(
        df.replace("", None)
    )


@pytest.mark.parametrize(
    "text", ["id,name,country_id\r\n", "id,country_id,name\r\nx,1,A\r\n"]
)
def test_read_csv_fails_on_invalid_header_or_value(spark, tmp_path, text):
    # Both inputs are intentionally malformed.
    (tmp_path / "leagues.csv").write_text(text)
    with pytest.raises(Exception, match="header does not conform|MALFORMED"):
        read_csv(spark, str(tmp_path), LEAGUES_SCHEMA).collect()


def parse(spark, schema, lines):
    parsed = parse_lines(
        spark.createDataFrame(make_lines(*lines), CSV_LINES_SCHEMA), schema
    ).collect()
    return {row.line: tuple(row[4:]) if row.accepted else None for row in parsed}


def test_parse_lines_enforces_strict_csv_format(spark):
    # Synthetic lines, most of them intentionally malformed.
    accepted = {
        '1,2,"A, ""B"""\r': (1, 2, 'A, "B"'),
        '"-007","",""': (-7, None, None),
        "1,, O'Ł \\ ": (1, None, " O'Ł \\ "),
        '1,2,""""': (1, 2, '"'),
        "1,2,A\r\r": (1, 2, "A\r"),
        "1,2,A ": (1, 2, "A "),
        f"{'9' * 18},2,A": (10**18 - 1, 2, "A"),
        '1,2,"' + 'x,""' * 50_000 + '"': (1, 2, 'x,"' * 50_000),
    }
    rejected = [
        ",2,A",
        '"",2,A',
        "1,2",
        "1,2,A,",
        "1;2;A",
        " 1,2,A",
        "+1,2,A",
        "1.0,2,A",
        "-,2,A",
    ]
    rejected += [
        "١,2,A",
        f"{'1' * 19},2,A",
        '1,2,"A',
        '1,2,A"B',
        '1,2,"A"B',
        '1,2, "A"',
        " ",
    ]
    rejected += ['"id","country_id","name"', "\r\r"]
    skipped = ["", "\r", "id,country_id,name", "id,country_id,name\r"]
    actual = parse(spark, LEAGUES_SCHEMA, [*accepted, *rejected, *skipped])
    assert actual == accepted | dict.fromkeys(rejected)


def test_only_valid_timestamps_are_accepted(spark):
    valid = ["2016-02-29 23:59:59", "2015-03-08 02:30:00", "1582-10-10 00:00:00"]
    invalid = [
        "2015-02-29 00:00:00",
        "2015-04-31 00:00:00",
        "2015-01-01 24:00:00",
        "2015-01-01",
    ]
    invalid += ["2015-01-01 23:59:60", "2015-1-01 00:00:00", "2015-01-01T00:00:00"]
    actual = parse(
        spark, MATCH_RESULTS_SCHEMA, [f"1,,,{time},,,," for time in valid + invalid]
    )
    assert [row and row[3] for row in actual.values()] == [
        *map(datetime.fromisoformat, valid),
        *[None] * len(invalid),
    ]


def test_lines_are_staged_once_and_numbered_in_arrival_order(
    spark, tmp_path, output_dir
):
    def write_and_stage(name, lines):
        Path(tmp_path, name).write_bytes(
            "".join(f"{text}\n" for text in lines).encode()
        )
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
            return rows(stage_files(spark, f"{tmp_path}/*.csv", output_dir))

    first_lines = [f"{n},1,Łiga {n}\r" for n in range(100)]
    second_lines = ["", "last"]
    write_and_stage("b.csv", first_lines)
    assert write_and_stage("a.csv", second_lines) == [
        *make_lines(*first_lines, file_name="b.csv"),
        *make_lines(*second_lines, first_id=101, file_name="a.csv"),
    ]


def test_distinct_files_with_same_name_are_all_staged(spark, tmp_path, output_dir):
    for month, text in (
        ("jan", "a"),
        ("feb", "b"),
        ("feb", "b"),
        ("feb", "c"),
        ("mar", "a"),
    ):
        Path(tmp_path, month).mkdir(exist_ok=True)
        Path(tmp_path, month, "team.csv").write_text(text)
        staged_df = stage_files(spark, f"{tmp_path}/*/team.csv", output_dir)
    assert rows(staged_df) == make_lines("a", "b", "c", "a", file_name="team.csv")
