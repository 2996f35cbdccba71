"""Test conversation repair against a brute-force search of edit scripts, using synthetic turns."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goalsheet.llm import conversations, jobs
from goalsheet.llm.conversations import (
    EditCosts,
    repair_conversations,
    report_with_digests,
)
from goalsheet.llm.lattice import Lattice, Step
from tests.llm.corpus import read_stored_rows, with_conflicting_columns
from tests.support import rows

ROLES = {"u": "user", "a": "assistant"}
WELL_FORMED = re.compile("(s?(ua)+)?")
MAY_GO_ON = re.compile("s?(ua)*u?")


def table(spark, turns):
    schema = "conv_id long, turn long, role string, text string"
    return spark.createDataFrame(turns, schema).repartition(3)


def candidate_edits(initial, fault, costs):
    """Return (edit, cost, resulting role initial) for each edit allowed on a turn."""
    penalty = costs.truncated * (fault == "t")
    keep_edits = [
        ("K", penalty, initial),
        *(("R", costs.rerole + penalty, new) for new in "ua"),
    ]
    return [("D", costs.delete, ""), *([] if fault in "bd" else keep_edits)]


def brute_force_repair(initials, faults, costs):
    inserts = [
        ("I" * len(new), costs.insert * len(new), new) for new in ("", "u", "a", "ua")
    ]
    slots = [
        edits
        for turn in zip(initials, faults)
        for edits in (inserts, candidate_edits(*turn, costs))
    ]
    scripts = (zip(*script) for script in product(*slots, inserts))
    return min(
        (sum(step_costs), "".join(audit))
        for audit, step_costs, result in scripts
        if WELL_FORMED.fullmatch("".join(result))
    )


def reference_repair(initials, faults, costs=EditCosts()):
    """Return the optimal (cost, audit, role initials) by dynamic programming over suffixes."""

    @cache
    def repair_suffix(index, prefix):
        candidates = []
        for inserted in ("", "u", "a", "ua"):
            insert_cost = costs.insert * len(inserted)
            audit = "I" * len(inserted)
            if index == len(initials):
                candidates += [(insert_cost, audit, inserted)] * bool(
                    WELL_FORMED.fullmatch(prefix + inserted)
                )
                continue
            for edit, cost, new in candidate_edits(
                initials[index], faults[index], costs
            ):
                if MAY_GO_ON.fullmatch(next_prefix := prefix + inserted + new):
                    suffix = repair_suffix(
                        index + 1, re.sub("(ua)+", "ua", next_prefix)
                    )
                    step = (insert_cost + cost, audit + edit, inserted + new)
                    candidates.append(
                        tuple(head + tail for head, tail in zip(step, suffix))
                    )
        return min(candidates)

    for index in reversed(range(len(initials))):
        for prefix in ("", "s", "u", "ua", "uau", "su", "sua", "suau"):
            repair_suffix(index, prefix)
    return repair_suffix(0, "")


def reference_report(turns):
    turns = sorted(turns, key=lambda row: [(value is not None, value) for value in row])
    seen, faults = set(), ""
    for _, role, text in turns:
        last_char = (text or "").strip(" \t\n\x0b\x0c\r")[-1:]
        faults += (
            "b"
            if not last_char
            else "d" if (role, text) in seen else "t-"[last_char in ".!?"]
        )
        seen.add((role, text))
    initials = "".join((role or "?")[0] for _, role, _ in turns)
    cost, audit, result = reference_repair(initials, faults)
    lines = []
    input_turns = iter(turns)
    result = iter(result)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(input_turns)
        if edit != "D":
            initial = next(result)
            lines.append(f"{role if edit == 'K' else ROLES[initial]}:{text}")
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_reports(turns, extra_conv_ids=()):
    grouped = defaultdict(list, {conv_id: [] for conv_id in extra_conv_ids})
    for conv_id, *turn in turns:
        grouped[conv_id].append(turn)
    sorted_ids = sorted(grouped, key=lambda conv_id: (conv_id is not None, conv_id))
    return [(conv_id, *reference_report(grouped[conv_id])) for conv_id in sorted_ids]


TURN_STRATEGY = st.tuples(st.sampled_from("sua-"), st.sampled_from("--bt"))
COSTS_STRATEGY = st.just(EditCosts()) | st.builds(
    EditCosts, *[st.integers(1, 4)] * 3, st.integers(0, 3)
)


@settings(deadline=None, max_examples=150)
@given(st.lists(TURN_STRATEGY, min_size=1, max_size=3), COSTS_STRATEGY)
def test_search_finds_lexicographically_smallest_min_cost_script(turns, costs):
    initials, faults = map("".join, zip(*turns))
    ((audit, cost, *_),) = conversations._compute_repair_options(
        costs, initials, faults, True, True
    )
    assert (cost, audit) == brute_force_repair(initials, faults, costs)
    assert (cost, audit) == reference_repair(initials, faults, costs)[:2]


def test_cheapest_path_breaks_ties_by_first_step_regardless_of_meeting_node():
    layers = [
        [Step("a", 5, 0, 1), Step("b", 0, 0, 2)],
        [Step("z", 0, 1, 0), Step("a", 5, 2, 0)],
    ]
    assert [step.audit for step in Lattice(layers).cheapest_path(0, 0)] == ["a", "z"]
    assert Lattice(layers).cheapest_path(0, 1) is None


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (2, "assistant", "Hello!"),
        (3, "user", " \n"),
        (4, "user", "What time is it?"),
        (4, "user", "What time is it?"),
        (7, "user", "Noon."),
    ]
    repair = repair_conversations(table(spark, [(9, *turn) for turn in turns]))
    assert rows(repair.report) == [(9, 3, 1, 1, 0, 4, 14, "KIKDKDR")]
    assert rows(repair.turns.drop("conv_id")) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "", "I", None),
        (2, "assistant", "Hello!", "K", 2),
        (3, "user", "What time is it?", "K", 4),
        (4, "assistant", "Noon.", "R", 7),
    ]


@pytest.mark.parametrize("segment_turns", [1, 3, 1024])
def test_reports_match_reference_for_any_segment_size(spark, segment_turns):
    rng = random.Random(segment_turns)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "usher", "User", "", None]
    texts = [
        None,
        "",
        " \t",
        "\xa0",
        "cut",
        "Why?\n",
        "é!",
        *(f"Turn {n}." for n in range(20)),
    ]
    turns = [
        (
            conv_id,
            rng.choice([None, *range(-2, 12)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(150)]
        for _ in range(rng.randint(1, 12))
    ]
    input_df = with_conflicting_columns(
        table(spark, turns), "digest", "segment", "cost", "audit"
    )
    all_turns_df = table(spark, [*turns, (999, 0, "user", "lost")])
    result = report_with_digests(
        repair_conversations(input_df, segment_turns=segment_turns), all_turns_df
    )
    assert rows(result) == reference_reports(turns, [999])


def test_handles_skewed_conversations_and_very_long_texts(spark):
    rng = random.Random(5)
    long_text = "word " * 300_000
    turns = [
        (1, n // 2, rng.choice(list(ROLES.values())), f"{n % 2900}.")
        for n in range(3000)
    ]
    turns += [
        (2, n, "user", long_text + suffix)
        for n, suffix in enumerate(["a.", "b.", "a."])
    ]
    turns += [(3, 0, "user", "Again.")] * 1500
    input_df = table(spark, turns)
    result = report_with_digests(
        repair_conversations(input_df, segment_turns=64), input_df
    )
    assert rows(result) == reference_reports(turns)


def test_handles_extreme_turn_numbers_string_ids_and_empty_input(spark):
    turns = [("x", -(2**63), "user", "First."), ("x", 2**63 - 1, "assistant", "Last.")]
    input_df = spark.createDataFrame(
        turns, "conv_id string, turn long, role string, text string"
    )
    result = report_with_digests(repair_conversations(input_df), input_df)
    assert rows(result, "conv_id", "gaps", "audit") == [("x", None, "KK")]
    assert [df.collect() for df in repair_conversations(table(spark, []))] == [[], []]


def test_repaired_conversations_are_well_formed_and_numbered_without_gaps(
    spark, larger_dir
):
    repair = repair_conversations(
        spark.read.parquet(f"{larger_dir}/conversations.parquet")
    )
    initials_by_conv = defaultdict(str)
    for conv_id, turn, role in rows(repair.turns, "conv_id", "turn", "role"):
        assert turn == len(initials_by_conv[conv_id])
        initials_by_conv[conv_id] += role[0]
    assert all(map(WELL_FORMED.fullmatch, initials_by_conv.values()))
    assert set(rows(repair_conversations(repair.turns).report, "gaps", "illegal")) == {
        (0, 0)
    }


def test_job_matches_reference_reports(spark, larger_dir):
    turns = [
        tuple(row.values()) for row in read_stored_rows(larger_dir, "conversations")
    ]
    assert rows(jobs.conversation_repairs(spark, larger_dir)) == reference_reports(
        turns
    )
