"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a suffix automaton built from a reference text. A document is greedily split into
the longest phrases found in the reference. Encoding a phrase costs log2 of the reference length in
bits, which makes references of different lengths comparable. The language that needs the fewest
bits is predicted.

The best match does not prove that a text is in any known language, so the score also depends on
its bits per byte. Each language is calibrated on held-out text and on a random shuffle of the same
characters. A text whose cost is closer to that of the shuffled text scores near 0.

Texts are compared as lower-cased UTF-8 bytes, with each run of ASCII non-letters collapsed to one
space.
"""

import logging
import math
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalsheet.llm.frames import (
    broadcast_if_small,
    make_arrow_udf,
    materialize_and_clean_shuffle,
    unique_column_name,
    with_struct_fields,
)
from goalsheet.llm.words import (
    even_slices,
    sizes_to_offsets,
    struct_array,
    to_byte_buffer,
)
from goalsheet.sources.scratch import release

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Parsing is vectorised over fixed-size lanes of bytes. Each lane's start state is speculatively
# computed from the last bytes of the previous lane, and then verified.
_LANE_BYTES, _RUN_UP_BYTES = 256, 64

# Every Nth passage is held out of the reference to measure the language's cross-entropy.
_HOLDOUT_DIVISOR = 8
_PASSAGE_CHARS = 256
_PARSE_BYTES = 2 * 2**20
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
_PADDING, _SPACE = 0x00, 0x20
_BYTE_NORMALISATION_TABLE = np.array(
    [b if b >= 0x80 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)


def normalise(texts: pa.Array) -> list[np.ndarray]:
    """Return each text as lower-cased bytes, collapsing runs of ASCII non-letters to one space."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = _BYTE_NORMALISATION_TABLE[data]
    keep_mask = np.ones(len(data) + 1, bool)
    keep_mask[1:-1] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    keep_mask[offsets] = True
    return [
        data[start:end][keep_mask[start:end]]
        for start, end in zip(offsets, offsets[1:])
    ]


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 are exactly the text's substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class CrossParser:
    """A reference's suffix automaton as a transition table, where a mismatch starts a new phrase.

    Each entry holds twice the row offset of the next state, plus 1 if a phrase starts there.
    ``max_rate`` is the maximum phrases per byte expected for a long text in the language.
    """

    def __init__(self, reference: bytes):
        self.max_rate = 1.0
        self.phrase_bits = math.log2(max(len(reference), 256))
        alphabet = sorted(set(reference))
        self._columns = np.ones(256, np.int32)
        self._columns[_PADDING] = 0
        self._columns[alphabet] = np.arange(len(alphabet)) + 2
        transitions = build_suffix_automaton(reference)
        symbol_to_column = self._columns.tolist()

        # Append a state with no transitions, entered after a byte that is not in the reference.
        width = len(alphabet) + 2
        dead_state = len(transitions)
        targets = np.full((dead_state + 1, width), dead_state, np.int32)
        for state, edges in enumerate(transitions):
            for symbol, target in edges.items():
                targets[state, symbol_to_column[symbol]] = target
        table = np.where(
            targets < dead_state, targets * (2 * width), targets[0] * (2 * width) + 1
        )
        table[:, 0] = dead_state * 2 * width
        self._table = table.ravel()
        self._start = dead_state * width

    @classmethod
    def calibrated(cls, passages: list[str]) -> "CrossParser":
        """Build a parser from most of the ``passages`` and calibrate ``max_rate`` on the rest.

        If there are too few passages to hold any out, ``max_rate`` is the rate of shuffled text.
        """
        training = list(passages)
        holdout = passages[_HOLDOUT_DIVISOR - 1 :: _HOLDOUT_DIVISOR]
        del training[_HOLDOUT_DIVISOR - 1 :: _HOLDOUT_DIVISOR]
        parser = cls(normalise(pa.array([" ".join(training)]))[0].tobytes())
        sample_text = " ".join(holdout or training)
        shuffled = "".join(random.Random(0).sample(sample_text, len(sample_text)))
        calibration_texts = pa.array([sample_text, shuffled] if holdout else [shuffled])
        phrase_counts, sizes = count_phrases([parser], calibration_texts)
        parser.max_rate = np.mean(phrase_counts[:, 0] / sizes)
        return parser

    def _run(
        self, lanes: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase count and final state for each lane (column) of a byte matrix."""
        phrase_counts = np.zeros_like(states)
        for symbols in lanes:
            states = self._table.take(states + self._columns.take(symbols))
            phrase_counts += states & 1
            states >>= 1
        return phrase_counts, states

    def _run_one(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self._table), 0
        for column in self._columns[lane].tolist():
            entry = table[state + column]
            phrase_count = phrase_count + (entry & 1)
            state = entry >> 1
        return phrase_count, state

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases starting in each lane, as if all lanes were parsed sequentially."""
        start_states = np.full(lanes.shape[1], self._start, np.int32)
        start_states[1:] = self._run(lanes[-_RUN_UP_BYTES:], start_states)[1][:-1]
        phrase_counts, end_states = self._run(lanes, start_states)
        for lane in np.flatnonzero(start_states[1:] != end_states[:-1]) + 1:
            while (
                lane < len(start_states) and start_states[lane] != end_states[lane - 1]
            ):
                start_states[lane] = end_states[lane - 1]
                phrase_counts[lane], end_states[lane] = self._run_one(
                    lanes[:, lane], int(start_states[lane])
                )
                lane += 1
        return phrase_counts


def count_phrases(
    parsers: list[CrossParser], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase counts per text (row) and parser (column), and normalised sizes in bytes."""
    normalised_texts = normalise(texts)
    sizes = np.array(list(map(len, normalised_texts)))
    lane_offsets = sizes_to_offsets(sizes // _LANE_BYTES + 1)
    # Each text ends with at least one padding byte, which resets the parser to its start state.
    padded = np.full(lane_offsets[-1] * _LANE_BYTES, _PADDING, np.uint8)
    for start, text_bytes in zip(lane_offsets * _LANE_BYTES, normalised_texts):
        padded[start : start + len(text_bytes)] = text_bytes
    lanes = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
    phrase_counts = [
        np.add.reduceat(parser.phrases(lanes), lane_offsets[:-1]) for parser in parsers
    ]
    return np.column_stack(phrase_counts), sizes


def _predict_languages(parsers: dict[str, CrossParser], texts: pa.Array) -> pa.Array:
    lang_indices = np.full(len(texts), len(parsers))
    scores = np.zeros(len(texts))
    entropies = np.full(len(texts), np.nan)
    phrase_bits = np.array([parser.phrase_bits for parser in parsers.values()])
    max_rates = np.array([parser.max_rate for parser in parsers.values()])
    for rows in even_slices(texts, _PARSE_BYTES) if parsers else ():
        phrase_counts, sizes = count_phrases(list(parsers.values()), texts[rows])
        bits = phrase_counts * phrase_bits
        best = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        # Add "no known language" as a candidate, with a margin because a short text may exceed
        # the maximum rate by chance.
        max_phrases = max_rates[best] * sizes + 1
        candidate_bits = np.column_stack(
            [bits, (max_phrases + np.sqrt(max_phrases)) * phrase_bits[best]]
        )
        confidence = np.exp2(
            -np.logaddexp2.reduce(min_bits[:, None] - candidate_bits, axis=1)
        )
        has_letter = pc.match_substring_regex(texts[rows], r"\pL").fill_null(False)
        lang_indices[rows] = np.where(has_letter, best, len(parsers))
        scores[rows] = np.where(has_letter, confidence, 0)
        entropies[rows] = np.where(has_letter, min_bits / np.maximum(sizes, 1), np.nan)
    return struct_array(
        lang_pred=pa.array([*parsers, UNDETERMINED]).take(lang_indices),
        score=scores,
        bits_per_byte=pa.array(entropies, from_pandas=True),
    )


def _sample_passages(
    labelled: DataFrame, lang_stats: DataFrame, max_passages: int
) -> DataFrame:
    """Sample up to ``max_passages`` distinct passages per language from about as many texts."""
    text_hash = F.xxhash64("text")
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    sample_window = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    return (
        labelled.join(broadcast_if_small(lang_stats), "lang")
        .where(
            (F.pmod(text_hash, F.col("texts")) < max_passages)
            | (text_hash == F.col("lowest_draw"))
        )
        .select("lang", F.explode(passages).alias("passage"))
        .distinct()
        .withColumn("place", F.row_number().over(sample_window))
        .where(F.col("place") <= max_passages)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with one ``CrossParser`` per language, in alphabetical order."""

    parsers: dict[str, CrossParser]

    @classmethod
    def train(
        cls, labelled: DataFrame, reference_chars: int = 2**16, total_chars: int = 2**19
    ) -> "LanguageModel":
        """Build the automata from a sample of the ``text`` of each ``lang``.

        Each reference is limited to ``reference_chars`` characters, or fewer if their combined size
        would exceed ``total_chars``. The model uses about 250 bytes per character. Rows with a null
        language or no letters are ignored, and repeated text is deduplicated.
        """
        labelled = labelled.select("lang", "text")
        labelled = labelled.where(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        min_hash = F.min(F.xxhash64("text")).alias("lowest_draw")
        lang_stats = materialize_and_clean_shuffle(
            labelled.groupBy("lang").agg(F.count("*").alias("texts"), min_hash)
        )
        chars_per_lang = min(reference_chars, total_chars // max(lang_stats.count(), 1))
        max_passages = (
            max(chars_per_lang // _PASSAGE_CHARS, 1)
            * _HOLDOUT_DIVISOR
            // (_HOLDOUT_DIVISOR - 1)
        )
        sample = _sample_passages(labelled, lang_stats, max_passages).groupBy("lang")
        ordered_passages = F.sort_array(F.collect_list(F.struct("place", "passage")))[
            "passage"
        ]
        passages_by_lang = sorted(sample.agg(ordered_passages).collect())
        release(lang_stats)
        return cls(
            {
                lang: CrossParser.calibrated(passages)
                for lang, passages in passages_by_lang
            }
        )

    def prediction(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``bits_per_byte``.

        The score is the predicted language's probability, normalised over all languages and a
        "no known language" candidate, so it is near 0 for noise and for scripts not trained on.

        Text that is null or has no letters gets ``und``, a score of 0 and null ``bits_per_byte``,
        as does all text if the model has no languages. Long texts are not truncated. Ties are
        broken by language in alphabetical order.
        """
        broadcast_parsers = SparkSession.active().sparkContext.broadcast(self.parsers)
        predict_udf = make_arrow_udf(
            lambda texts: _predict_languages(broadcast_parsers.value, texts),
            _PREDICTION_SCHEMA,
        )
        return predict_udf(F.make_valid_utf8(text))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add the ``prediction`` fields as columns, overwriting any with the same names.

        Duplicate rows are preserved, and empty input returns no rows.
        """
        return with_struct_fields(documents, self.prediction("text"))

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.4
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score`` and set ``lang`` to the predicted language.

        A model with no languages cannot classify any text, and returns all rows unchanged.
        """
        if not self.parsers:
            log.warning("No language was learned, so all documents are kept")
            return documents
        temp_column = unique_column_name(documents, "prediction")
        prediction = F.col(temp_column)
        is_identified = (prediction["lang_pred"] != UNDETERMINED) & (
            prediction["score"] >= min_score
        )
        identified_df = documents.withColumn(
            temp_column, self.prediction("text")
        ).where(is_identified)
        return identified_df.withColumn("lang", prediction["lang_pred"]).drop(
            temp_column
        )
