"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including extra ones. Every stage processes long texts
without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalsheet.llm.decontamination import drop_contaminated
from goalsheet.llm.frames import materialize_and_clean_shuffle
from goalsheet.llm.language import LanguageModel
from goalsheet.llm.packing import pack_pieces
from goalsheet.llm.simhash import drop_near_duplicates
from goalsheet.llm.substrings import remove_repeated_passages
from goalsheet.llm.tables import default_tokenizer_file, read_corpus_table
from goalsheet.llm.tokens import tokenise_into_pieces
from goalsheet.sources.scratch import release, scratch_ledger


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop unidentified texts.

    Drops null texts, texts without letters, noise, scripts not seen in training, and texts where
    three or more languages tie. The remaining rows get their predicted language in ``lang``, with
    two-way ties broken alphabetically. Duplicate rows are either all kept or all dropped.

    Documents with a null ``lang`` are excluded from training but still classified. If no document
    is labelled, the input is returned unchanged and a warning is logged.
    """
    return LanguageModel.train(docs).keep_identified(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the lowest id. Rows with a null id are all kept.

    Null and empty texts count as duplicates of each other, so only one of them is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a lower id.

    ``n_chars`` is recomputed for shortened texts, and documents that lose all their words are
    dropped. All other rows, including those with a null id or text, are returned unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    deduped_df = remove_repeated_passages(nested_df, min_words=13)
    is_unchanged = F.col("n_removed") == 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("text")
        )
    filtered_df = deduped_df.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*(expr.alias(name) for name, expr in columns.items()))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's 5-word shingles.

    Items shorter than one shingle must appear in full. Rows with the same id are kept or dropped
    together, and null texts never match.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, shingle_words=5, threshold=0.8)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its pieces into 2048-token sequences. Null texts count as empty.

    Returns the pieces with their ``ids``, ready for ``assemble_sequences``. Duplicate rows are
    packed separately, and pieces of equal length are ordered by hash.
    """
    return pack_pieces(tokenise_into_pieces(docs, default_tokenizer_file(), 2048), 2048)


STAGES = [
    ("language_id", language_id),
    ("simhash_dedup", simhash_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    A stage's scratch tables and input are released as soon as its result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_ledger() as scratch_tables:
            result_df = stage(spark, docs, sf_dir)
        previous_docs = docs
        docs = materialize_and_clean_shuffle(result_df)
        release(previous_docs, *scratch_tables)
    return docs
