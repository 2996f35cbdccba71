import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from goalsheet.llm import jobs, tokens
from goalsheet.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from goalsheet.llm.tables import default_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def checked_sequence_lengths(packed_df, max_length):
    """Return each sequence's token count, asserting that sequence IDs and offsets are contiguous."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    assert max(token_counts.values()) <= max_length
    return list(token_counts.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_histogram_packing_matches_sequential_packing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        if not pack_lengths or pack_lengths[0] + length > 20:
            pack_lengths.insert(0, 0)
        pack_lengths[0] += length

    patterns = shortest_pack_first(histogram, 20)

    actual = [
        Counter(dict(runs))
        for runs, num_sequences in patterns
        for _ in range(num_sequences)
    ]
    assert sorted(sum(pack.elements()) for pack in actual) == sorted(pack_lengths)
    assert sum(actual, Counter()) == histogram
    assert len(patterns) <= 3 * len(histogram)


def test_planning_cost_is_independent_of_piece_counts():
    patterns = shortest_pack_first({6: 10**12, 2: 2 * 10**12, 1: 3}, 10)
    assert patterns == [(((6, 1), (2, 2)), 10**12), (((1, 3),), 1)]
    with pytest.raises(ValueError, match="from 1 to 10"):
        shortest_pack_first({11: 1}, 10)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(default_tokenizer_file()).read_text(encoding="utf-8")
    return tokens._CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


TEXT_FRAGMENTS = [*"aΣİ's1. \n\x0b\x1c\x85 ́", "<|endoftext|>", "'ll"]


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    caching_encoder, tokenizer = encoders
    ids, offsets = caching_encoder.encode(pa.array(texts, pa.string()))
    actual = [[*ids[start:end], 1] for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    path = str(Path(os.environ["TOKENIZER_DIR"], vocabulary))
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (62, 63, 64)),
        *(prose(n, n) for n in range(40)),
    ]
    texts.append(prose(99, 20_000))
    corpus = with_conflicting_columns(documents(spark, texts), "ids", "length")
    packed_df = pack_pieces(tokens.tokenise_into_pieces(corpus, path, 64), 64)

    sequences = rows(assemble_sequences(packed_df, 64, pad_id=7))
    sequence_tokens = [np.frombuffer(ids, "<u4").tolist() for _, ids, _ in sequences]
    for ids, token_count in zip(
        sequence_tokens, checked_sequence_lengths(packed_df, 64), strict=True
    ):
        assert ids[token_count:] == [7] * (64 - token_count)
    tokens_by_doc = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.offset in sequences[piece.sequence_id][2]
        tokens_by_doc[piece.doc_id] += sequence_tokens[piece.sequence_id][
            piece.offset :
        ][: piece.length]
    tokenizer = Tokenizer.from_file(path)
    assert list(tokens_by_doc.values()) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_packing_is_partition_independent_with_skew_duplicates_and_nulls(spark):
    rng = random.Random(3)
    input_rows = [(n, 0, rng.randint(1, 100) if n % 3 else 17) for n in range(3000)]
    input_rows += [(None, None, 5), (7, 0, 9), (7, 0, 9), (8, 0, None)]
    pieces_df = spark.createDataFrame(
        input_rows, "doc_id long, start long, length long"
    )
    pieces_df = with_conflicting_columns(pieces_df, "offset", "repeats")

    first, second = (pack_pieces(pieces_df.repartition(n), 100) for n in (1, 5))

    assert rows(first) == rows(second)
    token_counts = checked_sequence_lengths(first, 100)
    histogram = Counter(length for _, _, length in input_rows if length)
    assert sum(token_counts) == sum(histogram.elements())
    assert len(token_counts) == sum(
        pattern.sequences for pattern in shortest_pack_first(histogram, 100)
    )
    assert_extra_columns_preserved(first)


def test_handles_empty_input(spark):
    pieces_df = tokens.tokenise_into_pieces(
        documents(spark, []), default_tokenizer_file()
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []


def test_job_packs_all_tokens_with_little_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    for row in read_stored_rows(sample_dir, "documents"):
        ids = np.array(reference_token_ids(tokenizer, row["text"]), "<u4")
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (row["doc_id"], start, len(piece), zlib.crc32(piece), len(ids))
            )

    result = jobs.packed_pieces(spark, sample_dir)

    assert rows(result.drop("sequence_id", "offset")) == sorted(expected)
    assert np.mean(checked_sequence_lengths(result, 2048)) > 0.97 * 2048
