import math
import random
import zlib
from statistics import mean

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goalsheet.llm import jobs
from goalsheet.llm.language import CrossParser, LanguageModel, count_phrases, normalise
from goalsheet.llm.tables import in_fold
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows

# Syllables used to generate text in each synthetic language.
SYLLABLES = {"ka": "ka ki ko ta to n", "li": "la li lo ra ri n", "ru": "да ни ро ша ми"}


def generate_text(language, length, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
    )


def train(spark, labelled_rows):
    train_df = spark.createDataFrame(labelled_rows, "lang string, text string")
    return LanguageModel.train(with_conflicting_columns(train_df, "passage", "texts"))


def reference_phrases(reference, text):
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
)
def test_count_phrases_matches_greedy_parse_of_full_text(reference, texts):
    texts = [*texts, texts[0] * 90, "a" * 256, "a" * 1000]
    counts, _ = count_phrases([CrossParser(reference.encode())], pa.array(texts))
    assert counts[:, 0].tolist() == [
        reference_phrases(reference, text) for text in texts
    ]


def test_long_reference_substring_counts_as_one_phrase():
    reference = generate_text("ka", 2000)
    counts, _ = count_phrases(
        [CrossParser(reference.encode())], pa.array([reference[77:5000]])
    )
    assert counts.tolist() == [[1]]


def test_predictions_match_naive_parser(spark):
    references = {
        "a": generate_text("ka", 300, 1),
        "b": generate_text("ka", 400, 2),
        "c": generate_text("li", 900),
    }
    model = LanguageModel(
        {
            lang: CrossParser(reference.encode())
            for lang, reference in references.items()
        }
    )
    texts = [
        f"{generate_text('ka', 1 + 7 * n, -n)} {generate_text('li', 1 + n * n % 90, -n)}"
        for n in range(40)
    ]

    def predict_naive(text):
        bits, lang = min(
            (reference_phrases(reference, text) * math.log2(len(reference)), lang)
            for lang, reference in references.items()
        )
        return lang, pytest.approx(bits / len(text))

    actual = rows(
        model.identify(documents(spark, texts)), "doc_id", "lang_pred", "bits_per_byte"
    )
    assert actual == [
        (doc_id, *predict_naive(text)) for doc_id, text in enumerate(texts)
    ]
    assert {row[1] for row in actual} == set(references)


def test_normalise_lowercases_and_collapses_digits_and_punctuation():
    normalised = normalise(pa.array(["Él, 12 AÑOS. ", " x", None]))
    assert [encoded.tobytes().decode() for encoded in normalised] == [
        "él años ",
        " x",
        "",
    ]


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"ka": 600, "li": 6, "ru": 1}
    labelled_rows = [
        (lang, generate_text(lang, 80, n))
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    return train(
        spark, [*labelled_rows, (None, "no label"), ("xx", None), ("yy", "1 2 3")]
    )


def test_identify_handles_rare_languages_long_texts_and_texts_without_letters(
    spark, model
):
    mostly_li = f"{generate_text('ka', 1000, -1)} {generate_text('li', 400_000, -2)}"
    texts = [
        *(generate_text(lang, 15, 999) for lang in SYLLABLES),
        mostly_li,
        None,
        "",
        "12 %% €",
    ]
    input_rows = [*texts, (None, texts[0]), (0, texts[0])]
    result = model.identify(
        with_conflicting_columns(documents(spark, input_rows), "score", "lang")
    )

    assert list(model.parsers) == ["ka", "li", "ru"]
    actual = rows(result, "doc_id", "lang_pred", "score")
    assert [row[1] for row in actual] == [*["ka"] * 3, "li", "ru", "li", *["und"] * 3]
    assert [row[2] for row in actual] == pytest.approx([1] * 6 + [0] * 3, abs=0.01)
    assert_extra_columns_preserved(result)


def test_tied_prediction_uses_first_language_and_is_filtered_out(spark):
    tied_model = train(
        spark, [("c", "same text"), ("a", "same text"), ("b", "same text")] * 2
    )
    corpus = documents(spark, ["same text"])
    assert rows(tied_model.identify(corpus), "lang_pred", "score") == [
        ("a", pytest.approx(1 / 3))
    ]
    assert tied_model.keep_identified(corpus).collect() == []


def test_filtering_keeps_identified_rows_with_their_language(spark, model):
    corpus = with_conflicting_columns(
        documents(spark, [generate_text("ka", 9, 7), None, "42"])
    )
    assert rows(model.keep_identified(corpus)) == [(*rows(corpus)[0], "ka")]


def test_rejects_noise_and_unseen_scripts_and_keeps_clean_text(spark, larger_dir):
    corpus = spark.read.parquet(f"{larger_dir}/documents.parquet")
    rng = random.Random(0)
    # Synthetic noise, plus sentences in scripts that are absent from the sample data.
    outliers = [
        "".join(rng.choices("qwertyuiopasdfghjklzxcvbnm ", k=n))
        for n in (60, 300, 9000)
    ]
    outliers += [
        "asdf jkl qwer uiop zxcv " * 9,
        "Сегодня хорошая погода.",
        "今天天气很好。",
    ]
    model = LanguageModel.train(corpus.where(~in_fold(4, 2)))
    assert max(rows(model.identify(documents(spark, outliers)), "score")) < (0.01,)
    assert model.keep_identified(corpus).count() >= 0.99 * corpus.count()


def test_handles_empty_input_and_unlabelled_training_data(spark, model):
    assert model.identify(documents(spark, [])).collect() == []
    untrained_model = train(spark, [(None, "no label")])
    corpus = documents(spark, ["a"])
    assert rows(untrained_model.identify(corpus)) == [(0, "a", "und", 0.0, None)]
    assert rows(untrained_model.keep_identified(corpus)) == rows(corpus)


def test_job_predicts_held_out_documents_without_label_leakage(
    spark, larger_dir, tmp_path
):
    corpus = spark.read.parquet(f"{larger_dir}/documents.parquet")
    masked_df = corpus.withColumn(
        "lang", F.when(in_fold(4, 2), "leak").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(larger_dir, "documents")
    }

    result = jobs.document_languages(spark, str(tmp_path)).collect()

    assert sorted(row[:2] for row in result) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(true_labels)
    ]
    assert all(0 <= row.score <= 1 and row.lang_pred != "leak" for row in result)
    assert (
        mean(row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out)
        > 0.98
    )
