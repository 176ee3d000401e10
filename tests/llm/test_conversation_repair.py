"""Tests for conversation repair. All conversations are synthetic."""

import random
from itertools import chain, product

import pytest

from marketlake.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from marketlake.llm.survivors import SurvivorPaths, decode
from marketlake.llm.turn_edits import START, EditCosts
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    select_values_by_key,
    select_values,
    to_records,
)

COSTS = EditCosts()


def decode_repair(messages):
    steps = (
        (None, COSTS.row_step(role, violation))
        for (role, _), violation in zip(
            messages, brute_force.find_turn_violations(messages)
        )
    )
    transitions = [
        transition
        for _, transition in decode(
            chain(steps, [(None, COSTS.closing_step())]), START, COSTS.margin
        )
    ]
    return sum(transition.cost for transition in transitions), "".join(
        edit.letter for transition in transitions for edit in transition.label
    )


def test_decoder_matches_brute_force_on_all_short_conversations():
    message_templates = list(
        product(["system", "user", "assistant", "tool"], ["{}.", "{}", ""])
    )
    for templates in chain.from_iterable(
        product(message_templates, repeat=length) for length in range(5)
    ):
        messages = [
            (role, text.format(position))
            for position, (role, text) in enumerate(templates)
        ]
        assert decode_repair(messages) == brute_force.find_min_cost_repair(messages)[:2]


def test_last_turn_can_break_tie_at_first_turn():
    def decode_audit(length):
        return decode_repair([("user", f"{n}.") for n in range(length)])[1]

    assert decode_audit(2000) == "KR" * 1000
    assert decode_audit(2001) == "KI" + "KR" * 1000


def test_edits_are_emitted_once_survivor_paths_converge():
    rng = random.Random(3)
    survivors = SurvivorPaths(START, COSTS.margin)
    n_emitted = 0
    max_buffered = 0
    for position in range(20_000):
        role = rng.choices([("user", "assistant")[position % 2], "user"], [9, 1])[0]
        n_emitted += len(
            survivors.advance(
                COSTS.row_step(role, rng.choices([None, "blank"], [9, 1])[0])
            )
        )
        max_buffered = max(max_buffered, len(survivors))
    assert max_buffered < 50 and n_emitted + len(survivors) == 20_000


@pytest.mark.parametrize("segment_turns", [1, 3, 1024])
def test_reports_match_brute_force_for_any_segment_size(
    spark, configure, segment_turns
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 29})
    rng = random.Random(segment_turns)
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "agent", "", None]
    turns = [
        (
            conv_id,
            rng.choice([turn] * 12 + [None, 2, turn + 3]),
            rng.choice(roles),
            rng.choice(
                [
                    f"Said {turn}.",
                    f"Asked {turn}? \n",
                    f"Cut {turn}",
                    "Again!",
                    EDGE_CASE_TEXTS[turn % 7],
                ]
            ),
        )
        for conv_id in [None, *range(150)]
        for turn in range(-2, rng.choice([-1, 2, 6, 40]))
    ]
    turns += turns[::9] + [
        (200, None, rng.choice(roles), f"{n % 50}.") for n in range(70)
    ]
    turns_df = with_conflicting_columns(
        table(spark, "conversations", turns),
        "segment",
        "fault",
        "border",
        "edits",
        "cost",
    )
    repairs = repair_conversations(turns_df, segment_turns=segment_turns)
    report = build_repair_report(repairs, expected=table(spark, "conv_id int", [[999]]))
    assert_same_rows(report, brute_force.build_repair_reports(turns, [999]))


def test_long_conversation_is_repaired_with_bounded_row_size_and_renumbered(spark):
    messages = [
        ("system", "Be brief."),
        *((("user", "assistant")[n % 7 % 2], f"Line {n % 290}.") for n in range(300)),
    ]
    turns = [(1, turn, *message) for turn, message in enumerate(messages)] + [
        (2, 5, "assistant", "Hi.")
    ]
    repairs = repair_conversations(
        table(spark, "conversations", turns), segment_turns=32
    )
    assert (
        max(select_values(to_records(repairs.selectExpr("size(edits) AS n")), "n"))
        <= 64
    )
    expected = [
        (1, turn, *message)
        for turn, message in enumerate(brute_force.find_min_cost_repair(messages)[2])
    ]
    expected += [(2, 0, "user", ""), (2, 1, "assistant", "Hi.")]
    assert (
        select_values(
            to_records(extract_repaired_turns(repairs)),
            "conv_id",
            "turn",
            "role",
            "text",
        )
        == expected
    )


def test_valid_conversation_is_unchanged_and_costs_are_configurable(spark):
    turns = [
        (1, 0, "system", "Help."),
        (1, 1, "user", "Why?"),
        (1, 2, "assistant", "So!"),
        (2, 0, "user", "Well?"),
    ]
    turns_df = table(spark, "conversations", turns)
    for costs, expected_repair in (
        (EditCosts(), ("KI", 3)),
        (EditCosts(insert=9), ("D", 4)),
    ):
        report = to_records(build_repair_report(repair_conversations(turns_df, costs)))
        assert select_values_by_key(report, "conv_id", "audit", "cost") == {
            1: ("KKK", 0),
            2: expected_repair,
        }


def test_empty_input_returns_no_rows(spark):
    assert (
        to_records(
            build_repair_report(repair_conversations(table(spark, "conversations", [])))
        )
        == []
    )
