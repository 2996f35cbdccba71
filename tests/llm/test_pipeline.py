import random
import string
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from goalsheet.cli import run_jobs
from goalsheet.llm import jobs
from goalsheet.registry import discover_jobs
from goalsheet.sources.scratch import materialize, get_checkpoint_folder
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def table(spark, docs):
    input_rows = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in docs
    ]
    return with_conflicting_columns(
        spark.createDataFrame(input_rows, DOCUMENTS_SCHEMA), "n_words", "score"
    )


def test_each_stage_removes_expected_content(spark, sample_dir):
    benchmark_text = max(
        (row["text"] for row in read_stored_rows(sample_dir, "benchmark")), key=len
    )
    original = prose(1, 3000)
    passage = prose(2, 60)
    unique_text = prose(3, 100)
    long_text = prose(6, 60_000)
    texts = {
        1: original,
        2: "404 404 !!!",
        3: None,
        4: original,
        5: f"{original} again",
        6: f"{passage} {prose(4, 100)}",
        7: f"{unique_text}\n{passage}",
        8: passage,
        9: f"{prose(5, 60_000)} {benchmark_text}",
        10: f"{long_text} {passage}",
    }
    docs, doc_ids_by_stage = table(spark, texts.items()), {}
    for name, stage in corpus_pipeline.STAGES:
        stage_input, docs = docs, materialize(stage(spark, docs, sample_dir))
        doc_ids_by_stage[name] = sorted({doc_id for (doc_id,) in rows(docs, "doc_id")})
        assert name == "packing" or docs.dtypes == stage_input.dtypes

    assert doc_ids_by_stage == {
        "language_id": [1, 4, 5, 6, 7, 8, 9, 10],
        "simhash_dedup": [1, 6, 7, 8, 9, 10],
        "substring_dedup": [1, 6, 7, 9, 10],
        "decontamination": [1, 6, 7, 10],
        "packing": [1, 6, 7, 10],
    }
    assert rows(stage_input.where("doc_id = 10"), "text") == [(long_text,)]
    assert docs.where("doc_id = 10").agg(F.sum("length")).first()[0] > 60_000
    assert rows(stage_input, "doc_id", "text", "n_chars", "n_words")[2] == (
        7,
        unique_text,
        len(unique_text),
        "extra",
    )
    assert_extra_columns_preserved(stage_input)


def test_language_id_drops_noise_and_unseen_scripts_and_labels_clean_documents(
    spark, larger_dir
):
    def generate_noise(alphabet, length):
        return "".join(
            random.Random(length).choices(
                alphabet + " " * (len(alphabet) // 5), k=length
            )
        )

    # Synthetic texts: random characters, Russian, Chinese and Greek.
    outliers = [
        generate_noise(string.ascii_lowercase, length) for length in (300, 2000, 20_000)
    ]
    outliers += [
        generate_noise(string.ascii_letters + string.digits + "+/", 1000),
        generate_noise("qwxzjkv", 500),
    ]
    outliers += [
        text * 10
        for text in ("Вчера шёл дождь. ", "昨天下雨了。", "Χθες έβρεχε πολύ. ")
    ]
    sample_df = spark.read.parquet(f"{larger_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    unlabelled_rows = [(-1 - i, text, None) for i, text in enumerate(outliers)]
    docs = sample_df.withColumn("lang", F.when(F.col("doc_id") % 4 > 0, F.col("lang")))
    docs = docs.union(spark.createDataFrame(unlabelled_rows, sample_df.schema))

    actual_labels = dict(
        rows(corpus_pipeline.language_id(spark, docs, larger_dir), "doc_id", "lang")
    )

    true_labels = dict(rows(sample_df, "doc_id", "lang"))
    assert actual_labels.keys() <= true_labels.keys()
    assert len(actual_labels.items() & true_labels.items()) >= 0.99 * len(true_labels)


def test_language_id_leaves_unlabelled_corpus_unchanged(spark, sample_dir, caplog):
    docs = table(spark, [(1, prose(1, 50)), (2, None)]).replace("en", None, "lang")
    assert rows(corpus_pipeline.language_id(spark, docs, sample_dir)) == rows(docs)
    assert "No language was learned" in caplog.text


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 1, 1]),
        ("simhash_dedup", [None, 1, 2]),
        ("substring_dedup", [None, 1, 1, 2, 3]),
        ("decontamination", [None, 1, 1, 2, 3]),
        ("packing", [None, 1, 1, 2, 3]),
    ],
)
def test_stage_handles_nulls_duplicates_and_empty_input(
    spark, sample_dir, name, expected
):
    input_rows = [
        (1, prose(1, 50)),
        (1, prose(1, 50)),
        (None, prose(2, 50)),
        (2, None),
        (3, ""),
    ]
    result = STAGES[name](spark, table(spark, input_rows), sample_dir)
    assert [doc_id for (doc_id,) in rows(result, "doc_id")] == expected
    assert STAGES[name](spark, table(spark, []), sample_dir).collect() == []


def test_run_packs_most_texts_once_and_removes_intermediate_checkpoints(
    spark, sample_dir
):
    existing_checkpoints = set(Path(get_checkpoint_folder(spark)).iterdir())
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    packed_ids = {
        doc_id for (doc_id,) in rows(corpus_pipeline.run(spark, sample_dir), "doc_id")
    }
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.8 * len(texts)
    )
    assert (
        len(set(Path(get_checkpoint_folder(spark)).iterdir()) - existing_checkpoints)
        == 1
    )


def test_job_runs_from_cli(spark, sample_dir, output_dir):
    argv = ["balanced_shards", sample_dir, "--shards", "3", "--to-parquet", output_dir]
    run_jobs("goalsheet.llm", discover_jobs(jobs), argv)
    assert set(rows(spark.read.parquet(output_dir), "shard")) == {(0,), (1,), (2,)}
