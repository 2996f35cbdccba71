"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """key piece fields count size words hash rank range draw owner references others host
    wrapper prediction node cell label item shingle contaminated_id found row place a.b c`d""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Éa b\x1cc \x0b\x0c\r ÉA \U0001f600",
    "12 34 %%",
    "a\x00b",
]


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def documents(spark: SparkSession, rows: list, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, or from texts assigned IDs from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids, texts = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS]
    distinct_rows = result.select(*quoted_columns).distinct().collect()
    assert [set(row) for row in distinct_rows] == [{"extra"}]


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def query_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
