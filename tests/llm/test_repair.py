"""Tests for conversation repair against a brute-force edit search. All turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest

from nearwake.llm import edit_search, repair
from tests.builders import values
from tests.llm.corpus import table, with_extra_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLE_ORDER = re.compile("(s?(ua)+)?")
ROLES = ("user", "assistant")


def choices(row):
    """Yield the code, cost and output turns of each edit that consumes a ``(role, text, fault)``."""
    role, text, fault = row
    yield "D", 3, ()
    if fault in (None, "truncated"):
        yield "K", bool(fault), ((role, text),)
        yield from (("R", 2 + bool(fault), ((new_role, text),)) for new_role in ROLES)


def find_min_cost_repair(rows):
    """Return the minimum ``(cost, audit, turns)`` using uniform-cost search over all edits."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, offset, turns = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        if offset == len(rows) and VALID_ROLE_ORDER.fullmatch(role_codes):
            return cost, audit, turns
        if (offset, role_codes) in visited or not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        visited.add((offset, role_codes))
        for role in ROLES:
            heapq.heappush(queue, (cost + 2, f"{audit}I", offset, (*turns, (role, ""))))
        for edit, edit_cost, new_turns in (
            choices(rows[offset]) if offset < len(rows) else ()
        ):
            heapq.heappush(
                queue, (cost + edit_cost, audit + edit, offset + 1, turns + new_turns)
            )


def brute_force_repair(conv_id, turns) -> tuple[tuple, tuple]:
    """Return the audit row and repaired turns for a conversation of ``(turn, role, text)`` tuples."""
    turns = sorted(
        (n is not None, n or 0, role or "", text or "") for n, role, text in turns
    )
    rows = []
    for _, _, role, text in turns:
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        checks = {
            "blank": not stripped,
            "duplicate": any((role, text) == row[:2] for row in rows),
            "truncated": not stripped.endswith((".", "!", "?")),
        }
        rows.append(
            (role, text, next((fault for fault in checks if checks[fault]), None))
        )
    turn_numbers = {n for has_number, n, _, _ in turns if has_number}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(
        [row[2] for row in rows].count, ("blank", "duplicate", "truncated")
    )
    n_illegal = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, repaired = find_min_cost_repair(rows)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (conv_id, n_gaps, *fault_counts, n_illegal, cost, audit, digest), repaired


def make_malformed_turns(seed: int, n_turns: int) -> list[tuple]:
    rng = random.Random(seed)
    turns = []
    for turn in range(n_turns):
        role = rng.choice(
            [*[ROLES[turn % 2]] * 6, *ROLES, "system", "tool", "admin", "", None]
        )
        text = rng.choice(
            [*[f"{turn}."] * 6, f"🙂{turn}? \x0b", f"{turn}", "Again!", " \n", None]
        )
        turns.append((rng.choice([*[2 * turn] * 9, 2 * turn - 2, None]), role, text))
    return turns


def test_edit_search_matches_brute_force():
    fault_codes = {None: ".", "truncated": "~", "blank": "x"}
    turn_types = [(role, "", fault) for role in "sua?" for fault in (None, "truncated")]
    for n in range(5):
        for rows in product([*turn_types, ("u", "", "blank")], repeat=n):
            codes = [role + fault_codes[fault] for role, _, fault in rows] + [
                edit_search.END
            ]
            path = edit_search.build_segment_block(codes).cheapest_path(
                edit_search.START, edit_search.DONE
            )
            actual = sum(edge.cost for edge in path), "".join(
                edge.label for edge in path
            )
            assert actual == find_min_cost_repair(rows)[:2]


def test_repair_matches_hand_computed_example(spark):
    texts = ["Be brief.", "Hello?", "Hello?", "Anyone", " ", "Yes.", "Thanks!"]
    roles = ["system", "user", "user", "user", "assistant", "assistant", "user"]
    turns = table(spark, zip([7] * 7, [0, 1, 1, 2, 3, 6, 7], roles, texts), TURN_SCHEMA)
    plan = repair.plan_repairs(turns)
    # Keeping "Anyone" after an insertion costs the same as deleting it; the tie-break sorts D before I.
    assert values(repair.audit_repairs(plan).drop("repaired_sha256")) == [
        (7, 2, 1, 1, 1, 3, 11, "KKDDDKKI")
    ]
    assert values(repair.apply_repairs(plan).drop("conv_id")) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hello?", "K", 1),
        (2, "assistant", "Yes.", "K", 6),
        (3, "user", "Thanks!", "K", 7),
        (4, "assistant", "", "I", None),
    ]


@pytest.mark.parametrize(("turns_per_segment", "pieces_per_run"), [(50, 32), (3, 3)])
def test_repairs_are_independent_of_segment_size(
    spark, monkeypatch, turns_per_segment, pieces_per_run
):
    monkeypatch.setattr(repair, "TURNS_PER_SEGMENT", turns_per_segment)
    monkeypatch.setattr(repair, "PIECES_PER_RUN", pieces_per_run)
    conversations = {
        None: make_malformed_turns(-1, 11),
        **{n: make_malformed_turns(n, 1 + n % 40) for n in range(160)},
    }
    conversations |= {
        200: [(5, "user", "Same.")] * 50,
        201: [(None, "user", "x" * 300_000)],
    }
    conversations |= {202: [(n, None, None) for n in range(10)], 203: []}
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = with_extra_columns(
        table(spark, rows, TURN_SCHEMA), "conv", "place", "steps", "cost", "n_turns"
    )
    plan = repair.plan_repairs(turns.repartition(3))
    expected = [
        brute_force_repair(*conversation) for conversation in conversations.items()
    ]
    conv_ids_df = table(spark, zip(conversations), "conv_id bigint")
    assert values(repair.audit_repairs(plan, conv_ids_df)) == [
        audit for audit, _ in expected
    ]
    assert values(repair.apply_repairs(plan), "conv_id", "turn", "role", "text") == [
        (audit[0], n, *turn)
        for audit, repaired in expected
        for n, turn in enumerate(repaired)
    ]
    segment_sizes = values(plan, "size(filter(steps, step -> step.edit != 'I'))")
    assert max(segment_sizes) <= (turns_per_segment,)


def test_skewed_conversation_is_split_into_segments(spark):
    role_expr = "IF(id % 2 = 0 OR id = 7777, 'user', 'assistant') AS role"
    turns = spark.range(10_000).selectExpr(
        "1L conv_id", "id turn", role_expr, "id || '.' AS text"
    )
    plan = repair.plan_repairs(turns)
    assert plan.count() == 313
    audit = "K" * 7777 + "R" + "K" * 2222
    assert values(repair.audit_repairs(plan), "illegal", "cost", "audit") == [
        (2, 2, audit)
    ]


def test_handles_empty_input(spark):
    plan = repair.plan_repairs(table(spark, [], TURN_SCHEMA))
    assert (
        repair.audit_repairs(plan).collect()
        == repair.apply_repairs(plan).collect()
        == []
    )
