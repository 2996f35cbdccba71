"""Exact similarity join for strings at edit distance 1."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.session import get_shuffle_partitions


def _compute_edit_signatures(texts_df: DataFrame) -> DataFrame:
    """Hash each text with each character masked (``blanked``) and deleted (``removed``).

    A text's hash is the XOR of its (position, character) hashes, so both signatures are derived
    from cumulative XORs in time linear in its length. ``removed`` equals the ``whole`` hash of the
    text without that character.
    """
    position = F.col("position")
    character = F.col("character")
    char_hash = F.xxhash64(position, character)
    shifted_hash = F.xxhash64(position - 1, character)
    text_window = Window.partitionBy("text_id").orderBy("position")
    prefix_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    text_hash = F.bit_xor(char_hash).over(full_window)
    prefix_hash = F.bit_xor(char_hash).over(prefix_window).bitwiseXOR(char_hash)
    suffix_hash = (
        F.bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(prefix_window))
    )
    return texts_df.select(
        "text_id", F.posexplode(F.split("text", "")).alias("position", "character")
    ).select(
        "text_id",
        "position",
        text_hash.alias("whole"),
        text_hash.bitwiseXOR(char_hash)
        .bitwiseXOR(F.xxhash64(position))
        .alias("blanked"),
        prefix_hash.bitwiseXOR(suffix_hash).alias("removed"),
    )


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return all pairs ``lower`` < ``higher`` of a column's non-empty strings at edit distance 1.

    Strings are joined on shared signatures, which identify true pairs barring hash collisions, so
    the cost scales with the character count and the output size. Candidates are verified against
    the full strings.
    """
    texts_df = (
        df.select(F.col(column).alias("text"))
        .where(F.col("text") != "")
        .distinct()
        .withColumn("text_id", F.unhex(F.md5("text")))
        # Use a fixed partition count, since the data is small only until it is exploded.
        .repartition(get_shuffle_partitions(df.sparkSession), "text_id")
    )
    signatures_df = _compute_edit_signatures(texts_df)
    probes_df = signatures_df.select(
        F.col("text_id").alias("id_a"),
        F.explode(F.array("blanked", "removed")).alias("signature"),
    )
    first_row_text_hash = F.when(F.col("position") == 0, F.col("whole"))
    targets_df = signatures_df.select(
        F.col("text_id").alias("id_b"),
        F.explode(F.array("blanked", first_row_text_hash)).alias("signature"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    joined_df = probes_df.join(targets_df.hint("merge"), "signature")
    candidates_df = joined_df.where(F.col("id_a") != F.col("id_b"))
    id_cols = ("id_a", "id_b")
    return (
        candidates_df.select(
            F.least(*id_cols).alias("id_a"), F.greatest(*id_cols).alias("id_b")
        )
        .distinct()
        .join(texts_df.toDF("a", "id_a"), "id_a")
        .join(texts_df.toDF("b", "id_b"), "id_b")
        .where(F.levenshtein("a", "b", 1) == 1)
        .select(F.least("a", "b").alias("lower"), F.greatest("a", "b").alias("higher"))
    )
