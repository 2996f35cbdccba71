"""Minimum-cost repair of the turn structure of chat conversations.

A conversation is well formed if its role initials match ``(s?(ua)+)?``: an optional system turn,
then alternating user and assistant turns. Each turn is kept (K), assigned a new role (R) or deleted
(D), and empty turns can be inserted (I). These edits form a lattice over turns and automaton
states. Its minimum-cost path is the repair, and that path's edit codes form the audit string.

No task collects all texts of a conversation. Turns are range-partitioned, sorted and split into
segments of bounded length, and the search only sees two characters per turn. Interior segments are
solved for all 16 entry and exit state pairs, and a second search selects one option per segment.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache, partial
from itertools import groupby, islice, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalsheet.llm.frames import make_arrow_udf, materialize_and_clean_shuffle
from goalsheet.llm.lattice import Lattice, Step
from goalsheet.operators.joins import null_safe_join
from goalsheet.sources.scratch import release

REPORT_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# Transition table of the pattern's automaton: (state, role initial) -> next state.
_TRANSITIONS = {
    (_START, "s"): _AFTER_SYSTEM,
    (_START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}
# Transitions available when inserting a turn or changing its role.
_NON_SYSTEM_TRANSITIONS = [
    (source, target)
    for (source, initial), target in _TRANSITIONS.items()
    if initial != "s"
]
_FAULT_CODES = {"blank": "b", "duplicate": "d", "truncated": "t"}
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SORT_PREFIX_CHARS = 64

_EDIT_TYPE = pa.struct(
    [("row", pa.int32()), ("edit", pa.string()), ("state", pa.int32())]
)
_REPAIR_OPTION_TYPE = pa.struct(
    [
        ("audit", pa.string()),
        ("cost", pa.int64()),
        ("source", pa.int32()),
        ("target", pa.int32()),
        ("turns", pa.list_(_EDIT_TYPE)),
    ]
)
_REPAIR_OPTIONS_SCHEMA = (
    "array<struct<audit: string, cost: long, source: int, target: int,"
    " turns: array<struct<row: int, edit: string, state: int>>>>"
)


class EditCosts(NamedTuple):
    """Cost of each edit, plus the penalty for a truncated turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def _build_insertion_steps(costs: EditCosts) -> list[Step]:
    return [
        Step("I", costs.insert, *edge, advance=0) for edge in _NON_SYSTEM_TRANSITIONS
    ]


@cache
def _build_layer_steps(costs: EditCosts, initial: str, fault: str) -> list[Step]:
    """Return the candidate edits for a turn, including insertions before it."""
    steps = _build_insertion_steps(costs) + [
        Step("D", costs.delete, state, state) for state in _STATES
    ]
    if fault in (_FAULT_CODES["blank"], _FAULT_CODES["duplicate"]):
        return steps
    penalty = costs.truncated if fault == _FAULT_CODES["truncated"] else 0
    steps += [
        Step("R", costs.rerole + penalty, *edge) for edge in _NON_SYSTEM_TRANSITIONS
    ]
    keep_edges = (
        (source, target)
        for (source, symbol), target in _TRANSITIONS.items()
        if symbol == initial
    )
    return steps + [Step("K", penalty, *edge) for edge in keep_edges]


def _compute_repair_options(
    costs: EditCosts, initials: str, faults: str, is_first: bool, is_last: bool
) -> list:
    """Return a segment's minimum-cost repair per entry and exit state, sorted by audit string."""
    layers = [_build_layer_steps(costs, *turn) for turn in zip(initials, faults)]
    if is_last:
        final_steps = [
            Step("", 0, state, _START) for state in (_START, _AFTER_ASSISTANT)
        ]
        layers.append(_build_insertion_steps(costs) + final_steps)
    lattice, options = Lattice(layers), []
    for endpoints in product(
        *([_START] if is_fixed else _STATES for is_fixed in (is_first, is_last))
    ):
        if path := lattice.cheapest_path(*endpoints):
            turns, row = [], 0
            for step in path:
                if step.audit in ("I", "K", "R"):
                    turns.append((row, step.audit, step.target))
                row += step.advance
            audit = "".join(step.audit for step in path)
            cost = sum(step.cost for step in path)
            options.append((audit, cost, *endpoints, turns))
    return sorted(options)


def _solve_segment_batch(costs: EditCosts, *columns: pa.Array) -> pa.Array:
    solve = lru_cache(maxsize=4096)(partial(_compute_repair_options, costs))
    return pa.array(
        map(solve, *(column.to_pylist() for column in columns)),
        pa.list_(_REPAIR_OPTION_TYPE),
    )


def _select_repair_options(segments: pa.Table) -> pa.Table:
    """Select the repair option for each segment of one conversation.

    Only the last segment can end with an insertion, so none of a segment's audit strings is a
    prefix of another. Breaking ties by rank is thus equivalent to comparing concatenated audits.
    """
    segments = segments.sort_by("segment")
    columns = (segments[name].to_pylist() for name in ("cost", "source", "target"))
    layers = [
        [Step(rank, *option) for rank, option in enumerate(zip(*row))]
        for row in zip(*columns)
    ]
    choices = [step.audit for step in Lattice(layers).cheapest_path(_START, _START)]
    return pa.table(
        {"segment": segments["segment"], "choice": pa.array(choices, pa.int32())}
    )


def _order_turns(turns_df: DataFrame) -> DataFrame:
    """Sort turns, adding an increasing ``place`` id and the columns used for fault detection."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    return (
        turns_df.select("conv_id", F.col("turn").cast("long"), "role", "text")
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
        # A unique final sort key lets range partitioning split duplicate rows, avoiding skew.
        .withColumn("place", F.monotonically_increasing_id())
        .orderBy(
            "conv_id",
            "turn",
            "role",
            F.left("text", F.lit(_SORT_PREFIX_CHARS)),
            "digest",
            "place",
        )
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("ending", F.coalesce(last_char, F.lit("")))
    )


def _build_segments(ordered_df: DataFrame, segment_turns: int) -> DataFrame:
    """Group turns into segments keyed by first ``place``, with a role and fault code per turn."""
    first_seen_df = ordered_df.groupBy("conv_id", "role", "digest").agg(
        F.min("place").alias("place")
    )
    first_seen_df = first_seen_df.select("place", F.lit(True).alias("is_new"))
    fault = (
        F.when(F.col("ending") == "", _FAULT_CODES["blank"])
        .when(F.col("is_new").isNull(), _FAULT_CODES["duplicate"])
        .when(~F.col("ending").isin(*".!?"), _FAULT_CODES["truncated"])
        .otherwise("-")
    )
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*"sua"), initial).otherwise("-")
    turn = F.struct("place", "turn", initial.alias("initial"), fault.alias("fault"))
    return (
        ordered_df.join(first_seen_df, "place", "left")
        .groupBy("conv_id", F.col("place") - F.col("place") % segment_turns)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.array_min("turns.place").alias("segment"),
            F.array_join("turns.initial", "").alias("initials"),
            F.array_join("turns.fault", "").alias("faults"),
            F.array_min("turns.turn").alias("min_turn"),
            F.array_max("turns.turn").alias("max_turn"),
            F.size(F.array_distinct(F.array_compact("turns.turn"))).alias("numbers"),
        )
    )


def _with_repair_options(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add repair ``options`` and the previous segment's last role initial and turn number."""
    window = Window.partitionBy("conv_id").orderBy("segment")
    boundaries_df = segments.withColumn("last", F.right("initials", F.lit(1))).select(
        "segment",
        F.lag("last", default="").over(window).alias("initial_before"),
        F.lag("max_turn").over(window).alias("turn_before"),
        F.lead("segment").over(window).isNull().alias("is_last"),
    )
    solve_udf = make_arrow_udf(
        partial(_solve_segment_batch, costs), _REPAIR_OPTIONS_SCHEMA
    )
    options = solve_udf("initials", "faults", F.col("initial_before") == "", "is_last")
    return segments.join(boundaries_df, "segment").withColumn("options", options)


def _with_best_repair(options_df: DataFrame) -> DataFrame:
    """Replace ``options`` with the ``repair`` on the conversation's minimum-cost path."""
    multi_segment_df = options_df.where(
        (F.col("initial_before") != "") | ~F.col("is_last")
    )
    multi_segment_df = multi_segment_df.select(
        "conv_id", "segment", "options.cost", "options.source", "options.target"
    )
    choices_df = multi_segment_df.groupBy("conv_id").applyInArrow(
        _select_repair_options, "segment long, choice int"
    )
    repair = F.get("options", F.coalesce("choice", F.lit(0)))
    return (
        options_df.join(choices_df, "segment", "left")
        .withColumn("repair", repair)
        .drop("options")
    )


def _build_report(segments: DataFrame) -> DataFrame:
    def count_matches(column: Column | str, pattern: str) -> Column:
        return F.sum(F.regexp_count(column, F.lit(pattern)))

    n_distinct_turns = F.sum("numbers") - F.count_if(
        F.col("turn_before") == F.col("min_turn")
    )
    gaps = F.try_subtract(F.max("max_turn") - (n_distinct_turns - 1), F.min("min_turn"))
    audits = F.sort_array(F.collect_list(F.struct("segment", "repair.audit")))
    return segments.groupBy("conv_id").agg(
        F.when(n_distinct_turns > 0, gaps).otherwise(0).alias("gaps"),
        *(
            count_matches("faults", code).alias(name)
            for name, code in _FAULT_CODES.items()
        ),
        count_matches(
            F.concat("initial_before", "initials"), "(?!su|ua|au).(?=.)"
        ).alias("illegal"),
        F.sum("repair.cost").alias("cost"),
        F.array_join(audits["audit"], "").alias("audit"),
    )


def _apply_repairs(ordered_df: DataFrame, segments: DataFrame) -> DataFrame:
    size = F.size("repair.turns")
    edit = F.col("own.edit")
    turn_offset = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("segment")
    ) - F.col("size")
    offsets_df = segments.withColumn("size", size).select(
        "segment", turn_offset.alias("earlier")
    )
    edits_df = segments.join(offsets_df, "segment").select(
        "conv_id",
        "segment",
        "earlier",
        F.posexplode("repair.turns").alias("number", "own"),
    )
    edits_df = edits_df.withColumn("place", F.col("segment") + F.col("own.row"))
    new_role = F.when(F.col("own.state") == _AFTER_USER, "user").otherwise("assistant")
    return edits_df.join(ordered_df.drop("conv_id"), "place", "left").select(
        "conv_id",
        (F.col("earlier") + F.col("number")).alias("turn"),
        F.when(edit == "K", F.col("role")).otherwise(new_role).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"),
        edit.alias("edit"),
        F.when(edit != "I", ordered_df["turn"]).alias("source_turn"),
    )


class RepairResult(NamedTuple):
    """The repaired ``turns`` and a ``report`` with one row per conversation.

    Each turn has ``conv_id``, ``turn`` (zero-based), ``role``, ``text``, its ``edit`` code and
    ``source_turn``. The report counts ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns, and ``illegal`` pairs of adjacent roles, all measured before the repair.
    It also includes the repair's ``cost`` and ``audit`` string.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 1024
) -> RepairResult:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn gets the first fault that applies: blank if its text is null or only whitespace,
    duplicate if the same role and text occur earlier in the conversation, or truncated if it does
    not end in one of ``.!?``. Blank and duplicate turns are always deleted. Cost ties are broken by
    the lexicographically smallest audit string, and a conversation may end up with no turns.

    Null turn numbers sort first. Ties are ordered by role, text prefix and text digest, so a
    repeated row counts as a duplicate. Null or unknown roles cannot be kept, and rows with a null
    ``conv_id`` form one conversation. Long texts are compared in full, other columns are ignored,
    and empty input returns empty results. ``gaps`` is null if it overflows 64 bits.
    """
    if min(costs) < 0 or min(costs.insert, segment_turns) < 1:
        raise ValueError(
            "No cost may be negative, and insert and segment_turns must be 1 or more"
        )
    ordered_df = materialize_and_clean_shuffle(_order_turns(turns_df))
    segments = materialize_and_clean_shuffle(_build_segments(ordered_df, segment_turns))
    options_df = materialize_and_clean_shuffle(_with_repair_options(segments, costs))
    repairs_df = materialize_and_clean_shuffle(_with_best_repair(options_df))
    release(segments, options_df)
    return RepairResult(
        _apply_repairs(ordered_df, repairs_df), _build_report(repairs_df)
    )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash sorted lines incrementally, so that a whole conversation is never held in memory."""

    def hash_lines(rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(rows)[1])
        for _, line in rows:
            hasher.update(b"\n" + line)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(batch[0], batch[1].to_pylist()))
    digests = (
        (conv_id, hash_lines(group))
        for conv_id, group in groupby(rows, key=lambda row: row[0])
    )
    while chunk := list(islice(digests, 10_000)):
        conv_ids, hashes = zip(*chunk)
        yield pa.record_batch(
            {"conv_id": pa.array(conv_ids), "repaired_sha256": pa.array(hashes)}
        )


def report_with_digests(repair: RepairResult, conversations_df: DataFrame) -> DataFrame:
    """Return a report row per ``conv_id`` in ``conversations_df``, with zeros for missing ones.

    ``repaired_sha256`` is the digest of the repaired turns, formatted as ``role:text`` lines.
    """
    line = F.concat_ws(":", "role", "text").cast("binary")
    sorted_df = repair.turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn"
    )
    schema = f"conv_id {dict(sorted_df.dtypes)['conv_id']}, repaired_sha256 string"
    result_df = conversations_df.select("conv_id").distinct()
    for right_df in (
        repair.report,
        sorted_df.select("conv_id", line).mapInArrow(_compute_digests, schema),
    ):
        result_df = null_safe_join(result_df, right_df, ["conv_id"])
    is_reported = F.col("audit").isNotNull()
    filled_metrics = {
        name: F.when(is_reported, F.col(name)).otherwise(0) for name in REPORT_METRICS
    }
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return result_df.withColumns(filled_metrics).fillna(defaults)
