"""Detect benchmark items in documents with a MinHash containment search, in pure Spark SQL.

A document contains an item if it has at least a ``threshold`` fraction of the item's distinct
shingles. Jaccard similarity cannot detect this when the document is a thousand times longer than
the item, and neither can a single fixed signature length. As in LSH Ensemble (Zhu et al., 2016),
the indexed sets are therefore partitioned by size, and each partition's signature length is derived
from its upper size bound. Items shorter than a shingle go into separate partitions whose shingle
length equals the item length.

Signatures are bottom-k sketches: the smallest hashes of a set under a single hash function. An
item's signature is longer than the number of shingles allowed to be missing, and a document's
signature includes every hash up to the items' maximum, so there are no false negatives. Candidate
pairs are then verified against the actual shingles.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.llm.frames import (
    broadcast_if_small,
    broadcast_or_salted_join,
    materialize_and_clean_shuffle,
    unique_column_name,
)
from goalsheet.operators.joins import null_safe_join
from goalsheet.sources.scratch import release

# A candidate pair must share at least this many min-hashes, which filters out coincidental matches.
_EXTRA_SIGNATURE_HASHES = 2
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, Kana and Han. The enclosing range
# lets the regex reject most other characters with a single comparison.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\u0E00-\x{323AF}&&[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
    r"\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{323AF}]]"
)


class _SizePartition(NamedTuple):
    """A partition of similarly sized items whose shingles have ``length`` words.

    ``min_words`` is the minimum word count a document needs to contain one of the items, and
    ``ceiling`` is the maximum hash in their signatures.
    """

    length: int
    min_words: int
    ceiling: int


def _words(df: DataFrame, id_col: str) -> DataFrame:
    """Tokenise text into lowercase alphanumeric words, so matching ignores case and punctuation.

    In scripts written without spaces, each character is treated as a word.
    """
    text = F.regexp_replace(F.lower("text"), _UNSPACED_SCRIPT_PATTERN, " $0 ")
    words = F.array_remove(F.split(text, r"[^\p{L}\p{M}\p{N}]+"), "")
    return df.select(id_col, words.alias("words"))


def _map_shingles(length: int, combine: Callable[..., Column]) -> Column:
    last_start = F.size("words") - length
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    return F.transform(
        starts,
        lambda start: combine(*(F.get("words", start + i) for i in range(length))),
    )


def _distinct_shingles(length: int) -> Column:
    return F.array_distinct(
        _map_shingles(length, lambda *words: F.concat_ws(" ", *words))
    )


def _shingle_hashes(length: int) -> Column:
    return _map_shingles(length, F.xxhash64)


def _select_by_length(
    lengths: Iterable[int], build_expr: Callable[[int], Column]
) -> Column:
    """Return ``build_expr(n)`` for the ``n`` in ``lengths`` that equals the row's ``length``."""
    return F.coalesce(*(F.when(F.col("length") == n, build_expr(n)) for n in lengths))


@dataclass(frozen=True)
class _ContainmentSearch:
    shingle_words: int
    threshold: float

    def may_lack(self, size: Column) -> Column:
        """Return how many of ``size`` shingles may be missing; the epsilon absorbs float error."""
        return F.least(F.floor(size * (1 - self.threshold) + 1e-9), size - 1).cast(
            "int"
        )

    def index(self, benchmark: DataFrame) -> DataFrame:
        """Deduplicate items and compute each one's partition, signature and minimum hit count."""
        size = F.col("size")
        signature = F.col("signature")
        upper_bound = F.pow(F.lit(2), F.col("partition"))
        lengths = range(1, self.shingle_words + 1)
        sorted_hashes = F.sort_array(
            F.array_distinct(_select_by_length(lengths, _shingle_hashes))
        )
        min_hashes = F.slice(
            sorted_hashes, 1, self.may_lack(upper_bound) + _EXTRA_SIGNATURE_HASHES
        )
        return (
            _words(benchmark, "item_id")
            .groupBy("words")
            .agg(F.min("item_id").alias("item_id"), F.count("*").alias("copies"))
            .where(F.size("words") > 0)
            .withColumn("item", F.unhex(F.md5(F.array_join("words", " "))))
            .withColumn("length", F.least(F.size("words"), F.lit(self.shingle_words)))
            .withColumn("shingles", _select_by_length(lengths, _distinct_shingles))
            .withColumn("size", F.size("shingles"))
            .withColumn("partition", F.ceil(F.log2(size)))
            .withColumn("signature", min_hashes)
            .withColumn("min_hits", F.size(signature) - self.may_lack(size))
            .drop("words")
        )

    def partitions(self, items: DataFrame) -> list[_SizePartition]:
        """Collect the size partitions, at most one per shingle length and power of two.

        Returns a single empty partition if there are no items.
        """
        min_words = F.col("size") - self.may_lack(F.col("size")) + F.col("length") - 1
        stats = items.groupBy("length", "partition")
        stats = stats.agg(F.min(min_words), F.max(F.array_max("signature"))).drop(
            "partition"
        )
        return [_SizePartition(*row) for row in stats.collect()] or [
            _SizePartition(1, 1, -(2**63))
        ]

    def candidates(
        self, documents: DataFrame, items: DataFrame, partitions: list[_SizePartition]
    ) -> DataFrame:
        """Return the (``doc_id``, ``item``) pairs that share at least ``min_hits`` min-hashes."""
        lengths = sorted({partition.length for partition in partitions})

        def build_ceiling_struct(length: int) -> Column:
            ceilings = [
                F.when(
                    F.size("words") >= partition.min_words,
                    F.lit(partition.ceiling).cast("long"),
                )
                for partition in partitions
                if partition.length == length
            ]
            ceiling = F.array_max(F.array(*ceilings))
            return F.struct(F.lit(length).alias("length"), ceiling.alias("ceiling"))

        signature = F.filter(
            _select_by_length(lengths, _shingle_hashes), lambda h: h <= F.col("ceiling")
        )
        doc_hashes = (
            _words(documents, "doc_id")
            .select("*", F.inline(F.array(*map(build_ceiling_struct, lengths))))
            .select("doc_id", F.explode(F.array_distinct(signature)).alias("hash"))
        )
        item_hashes = items.select(
            "item", "min_hits", F.explode("signature").alias("hash")
        )
        return (
            broadcast_or_salted_join(doc_hashes, item_hashes, ["hash"], 64)
            .groupBy("doc_id", "item", "min_hits")
            .count()
            .where(F.col("count") >= F.col("min_hits"))
            .select("doc_id", "item")
        )

    def verify(
        self,
        documents: DataFrame,
        items: DataFrame,
        candidates: DataFrame,
        lengths: list[int],
    ) -> DataFrame:
        candidate_docs = broadcast_if_small(candidates.select("doc_id"))
        candidate_docs = null_safe_join(documents, candidate_docs, ["doc_id"], "semi")
        shingle = F.explode(_select_by_length(lengths, _distinct_shingles)).alias(
            "shingle"
        )
        item_cols = ["item", "item_id", "copies", "size"]
        item_shingles = items.select(*item_cols, F.explode("shingles").alias("shingle"))
        hits = _words(candidate_docs, "doc_id").withColumn(
            "length", F.explode(F.lit(lengths))
        )
        hits = hits.select("doc_id", shingle)
        hits = broadcast_or_salted_join(
            hits, item_shingles, ["shingle"], F.octet_length("shingle") + 80
        )
        shared, size = F.col("shared"), F.col("size")
        return (
            null_safe_join(
                hits, broadcast_if_small(candidates, 48), ["doc_id", "item"], "semi"
            )
            .groupBy("doc_id", *item_cols)
            .agg(F.count_distinct("shingle").alias("shared"))
            .where(size - shared <= self.may_lack(size))
            .select("doc_id", "item_id", "copies", (shared / size).alias("containment"))
        )


def find_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per document and contained item: ``doc_id``, ``item_id``, ``containment``.

    Items with identical words are deduplicated to the lowest ``item_id`` and counted in ``copies``.
    An item with fewer than ``shingle_words`` words forms a single shingle, so it matches wherever
    its words appear consecutively. Text that is null or has no letters or digits never matches,
    long text is not truncated, and empty input returns no rows. Rows with the same ``doc_id``,
    including null, are treated as one document. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be 1 or more, and threshold above 0 and at most 1"
        )
    search = _ContainmentSearch(shingle_words, threshold)
    documents = documents.select("doc_id", "text")
    items = materialize_and_clean_shuffle(search.index(benchmark))
    partitions = search.partitions(items)
    candidates = materialize_and_clean_shuffle(
        search.candidates(documents, items, partitions)
    )
    lengths = sorted({partition.length for partition in partitions})
    matches = materialize_and_clean_shuffle(
        search.verify(documents, items, candidates, lengths)
    )
    release(items, candidates)
    return matches


def score_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each input row.

    The best match is the item with the highest ``containment``, with ties broken by the lowest
    ``item_id``. Clean documents get a null ``item_id`` and a ``containment`` of 0. See
    ``find_contained_items`` for ``options`` and edge cases.
    """
    best_item_id = F.min(F.struct(-F.col("containment"), "item_id"))["item_id"].alias(
        "item_id"
    )
    matches = find_contained_items(documents, benchmark, **options).groupBy("doc_id")
    matches = matches.agg(
        F.sum("copies").alias("n_items"),
        best_item_id,
        F.max("containment").alias("share"),
    )
    return null_safe_join(documents.select("doc_id"), matches, ["doc_id"]).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("share", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents matched by ``find_contained_items``, preserving all columns."""
    id_col = unique_column_name(documents, "contaminated_id")
    contaminated_ids = find_contained_items(documents, benchmark, **options).select(
        F.col("doc_id").alias(id_col)
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col))
    return documents.join(broadcast_if_small(contaminated_ids), join_condition, "anti")
