"""Jobs that run the corpus operators on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalsheet.llm.alignment import TokenizerPair
from goalsheet.llm.conversations import repair_conversations, report_with_digests
from goalsheet.llm.decontamination import score_contamination
from goalsheet.llm.extraction import extract_main_text
from goalsheet.llm.frames import broadcast_if_small
from goalsheet.llm.katz import train_and_score
from goalsheet.llm.language import LanguageModel
from goalsheet.llm.packing import pack_pieces
from goalsheet.llm.search import PivotIndex, quantize
from goalsheet.llm.sharding import assign_shards, document_size
from goalsheet.llm.simhash import find_near_duplicate_groups
from goalsheet.llm.substrings import remove_repeated_passages, tokenise_words
from goalsheet.llm.suffixes import remove_repeated_bytes
from goalsheet.llm.tables import default_tokenizer_file, in_fold, read_corpus_table
from goalsheet.llm.tokens import tokenise_into_pieces
from goalsheet.llm.toxicity import ToxicityModel


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page, removing menus, adverts, comments and markup."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, from 0 to 1.

    One fifth of the documents are marked ``held_out`` and excluded from training as a test set.
    """
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .where(~held_out)
    )
    model = ToxicityModel.train(documents.join(broadcast_if_small(labels), "doc_id"))
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = 3
) -> DataFrame:
    """Compute each document's log10 probability under a Katz backoff model of the corpus.

    One seventh of the documents are marked ``held_out``; they are scored but not used for training.
    """
    model, scores = train_and_score(
        _read_documents(spark, data_dir), ~in_fold(7, 2), order
    )
    model.release()
    return scores.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.parameters.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 13
) -> DataFrame:
    """Deduplicate passages against earlier documents and count the words removed per document.

    ``kept_sha256`` is the digest of the remaining words, joined by single spaces.
    """
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), min_words)
    digest = F.sha2(F.array_join(tokenise_words("text"), " "), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8
) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match by containment."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    documents = _read_documents(spark, data_dir)
    return score_contamination(
        documents, benchmark, shingle_words=shingle_words, threshold=threshold
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Compute each document's SimHash fingerprint and the lowest ID among its near-duplicates."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot so that shards are balanced by byte size.

    ``size`` and ``text_crc32`` are computed from the text after sharding.
    ``grown_shard`` is null because adding a shard moves every boundary when balancing by bytes.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    return assign_shards(_read_documents(spark, data_dir), shards).select(
        "doc_id",
        document_size("text").alias("size"),
        checksum.alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` embeddings by inner product for each ID divisible by ``query_step``.

    Components are first quantized to integers as floor(256 * x), so the scores are exact.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    queries = vectors.where(F.col("vec_id") % query_step == 0).toDF(
        "query_id", "vector"
    )
    return PivotIndex.build(vectors).search(queries, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document from its text alone.

    One quarter of the documents are marked ``held_out`` and excluded from training as a test set.
    """
    documents = _read_documents(spark, data_dir, "lang")
    held_out = in_fold(4, 2)
    predictions = LanguageModel.train(documents.where(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    max_length: int = 2048
) -> DataFrame:
    """Pack tokenised document pieces into training sequences and return each piece's position.

    ``tokenizer_file`` defaults to word_bpe_49k.json in TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    pieces = tokenise_into_pieces(
        _read_documents(spark, data_dir), tokenizer_file, max_length
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(pieces, max_length)


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the errors in each conversation and find the minimum-cost edits that fix its roles."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return report_with_digests(repair_conversations(turns), turns)


def repeated_bytes(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 50
) -> DataFrame:
    """Deduplicate substrings against earlier documents and count the bytes removed per document.

    ``n_spans`` counts the removed spans, and ``kept_sha256`` is the digest of the remaining bytes.
    """
    return remove_repeated_bytes(_read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    *,
    a_file: str | None = None,
    b_file: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency.

    ``a_file`` and ``b_file`` default to byte_bpe_50k.json and piece_bpe_32k.model in TOKENIZER_DIR.
    ``groups_sha256`` is the digest of the alignment groups, or an empty string if there are none.
    """
    tokenizers = TokenizerPair.from_files(
        a_file or default_tokenizer_file("byte_bpe_50k.json"),
        b_file or default_tokenizer_file("piece_bpe_32k.model"),
    )
    aligned = tokenizers.align(_read_documents(spark, data_dir))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = tokenizers.rate_links(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
