import random
from itertools import product

import pytest

from paperloom.llm import min_plus
from paperloom.llm.conversation_digests import compute_repair_digests
from paperloom.llm.conversation_repair import repair_conversations
from paperloom.llm.min_plus import EditCosts, RoleAutomaton
from paperloom.operators import groups
from tests.comparing import assert_same_rows, executed_plan, rows
from tests.llm.chats import (
    generate_malformed_turns,
    brute_force_repair,
    group_by_conversation,
    make_turns_df,
)
from tests.llm.corpus import with_clashing_columns


def expected_repairs(turns: list[tuple]) -> list[dict]:
    return [
        {"conv_id": conv_id, **brute_force_repair(conv_turns)}
        for conv_id, conv_turns in group_by_conversation(turns).items()
    ]


def build_full_script(
    automaton: RoleAutomaton, runs: min_plus.Runs
) -> min_plus.EditScript:
    script = automaton.script(runs, min_plus.START, automaton.at_end)
    return script.then(automaton.endings[int(script.states[-1])])


def test_cost_and_audit_match_brute_force_for_all_short_sequences():
    automaton = RoleAutomaton(EditCosts())
    roles = ["tool", "system", "user", "assistant"]
    for symbols in (
        symbols
        for length in range(1, 5)
        for symbols in product(range(9), repeat=length)
    ):
        turns = [
            (n, roles[symbol % 4], [f"{n}.", f"{n}", ""][symbol // 4])
            for n, symbol in enumerate(symbols)
        ]
        script = build_full_script(
            automaton, min_plus.run_length_encode(symbols, [1] * 4)
        )
        expected = brute_force_repair(turns)
        assert (script.cost, script.audit) == (expected["cost"], expected["audit"])


def test_long_run_uses_logarithmic_number_of_matrix_products(monkeypatch):
    calls, original_product = [], min_plus._product
    monkeypatch.setattr(
        min_plus,
        "_product",
        lambda *matrices: calls.append(1) or original_product(*matrices),
    )
    script = build_full_script(
        RoleAutomaton(EditCosts()), ((min_plus.USER, 1_000_001),)
    )
    assert (script.cost, script.audit) == (500_002, "D" + "KR" * 500_000)
    assert len(calls) == 19


def test_repairs_match_brute_force_with_single_shuffle(spark):
    rng = random.Random(1)
    turns = [
        row
        for conv_id in [None, *range(300)]
        for row in generate_malformed_turns(rng, conv_id, rng.randrange(1, 12))
    ]
    turns += [*turns[:40], (900, 0, "user", "word " * 200_000 + "end.")]
    repaired_df = repair_conversations(
        with_clashing_columns(make_turns_df(spark, turns))
    )
    assert_same_rows(rows(compute_repair_digests(repaired_df)), expected_repairs(turns))
    assert executed_plan(repaired_df).count("Exchange") == 1


def test_splitting_large_conversations_does_not_change_repairs(spark, monkeypatch):
    monkeypatch.setattr(groups, "CROWDED_ROWS", 16)
    rng = random.Random(2)
    turns = [
        row
        for conv_id in [None, *range(30)]
        for row in generate_malformed_turns(rng, conv_id, rng.randrange(5, 60))
    ]
    turns += (
        [(40, None, "user", "Again.")] * 50
        + [(41, n, "user", f"{n}.") for n in range(33)]
        + turns[:200]
    )
    repaired_df = repair_conversations(make_turns_df(spark, turns), part_rows=5)
    assert_same_rows(rows(compute_repair_digests(repaired_df)), expected_repairs(turns))
    conv_parts = rows(repaired_df.filter("conv_id = 41").orderBy("part"))
    assert [part["part"] for part in conv_parts] == list(range(len(conv_parts)))
    assert max(len(part["turns"]) for part in conv_parts) == 5


def test_repair_respects_edit_costs(spark):
    # A synthetic conversation with a missing turn.
    turns = make_turns_df(
        spark, [(1, 0, "system", "Be brief."), (1, 2, "assistant", "Why?")]
    )
    [default_repair] = rows(repair_conversations(turns))
    [insert_repair] = rows(
        repair_conversations(turns, EditCosts(rerole=9, delete=9, insert=1))
    )
    assert (
        default_repair["audit"],
        [turn["role"] for turn in default_repair["turns"]],
    ) == ("RK", ["user", "assistant"])
    assert (insert_repair["audit"], insert_repair["turns"][1]) == (
        "KIK",
        {"role": "user", "text": ""},
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_empty_input_and_gap_count_overflow(spark):
    assert compute_repair_digests(
        repair_conversations(make_turns_df(spark, []))
    ).isEmpty()
    overflow_df = make_turns_df(
        spark, [(1, -(2**63), "user", "a."), (1, 2**63 - 1, "assistant", "b.")]
    )
    assert [
        (row["gaps"], row["audit"]) for row in rows(repair_conversations(overflow_df))
    ] == [(None, "KK")]
