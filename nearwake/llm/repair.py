"""Repair conversations so that user and assistant turns alternate, after at most one system turn.

Turns are rows with ``conv_id``, ``turn``, ``role`` and ``text``. Spark detects faults and applies
the edits, which :mod:`nearwake.llm.edit_search` chooses from a two-character code per turn.

Long conversations are split into segments to bound the size of each search. Each segment is first
summarised by its cheapest transitions between all possible start and end states. Runs of summaries
are merged recursively until one run covers the conversation, and the states on its cheapest path
are then propagated back down to the segments.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from nearwake.llm import edit_search as search
from nearwake.operators.frames import aggregate, evaluate_once
from nearwake.operators.joins import join_lookup
from nearwake.operators.ordered import (
    window_over_blocks,
    window_over_ranges,
    lag_value,
    running_sum,
)
from nearwake.workspace import ScratchSpace, materialize

TURNS_PER_SEGMENT = 32
PIECES_PER_RUN = 32

_NEIGHBOUR_EXPR = "struct(turn, left(role, 1) AS initial)"
_TRANSITIONS_SCHEMA = "array<struct<cost bigint, before int, after int>>"
_EDITS_SCHEMA = "array<struct<edit string, cost int, turn_index int, new_role string>>"
_NEW_ROLES = {search.AFTER_USER: "user", search.AFTER_ASSISTANT: "assistant"}
_FAULTS = ("blank", "duplicate", "truncated")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Plan each conversation's minimum-cost edits, one row per ``conv_id`` and 0-based ``segment``.

    A turn gets the first *fault* that applies: ``blank``, ``duplicate`` (same role and text as an
    earlier turn), or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Keeping a turn (K) is
    free, changing its role (R) or inserting an empty turn (I) costs 2, and deleting it (D) costs 3.
    Blank and duplicate turns must be deleted, and retaining a truncated turn costs 1. Ties go to
    the lexicographically smallest edit sequence. Roles are identified by their first letter.

    ``steps`` lists each ``edit`` with its ``cost``, the original ``turn`` and ``fault``, and the
    resulting ``role`` and ``text``. ``n_illegal`` counts invalid role transitions, ``n_numbers``
    counts distinct turn numbers, and ``n_segments`` counts the conversation's segments.

    Turns are ordered by number with nulls first, then by role and text. Null roles and texts are
    treated as empty, null ids form one conversation, and repeated rows count as duplicates. Empty
    input gives empty output, and other columns are ignored.
    """
    rows = turns.selectExpr(
        "struct(conv_id) AS conv",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    with ScratchSpace() as scratch:
        turn_counts = aggregate(rows, ["conv"], "count(*) AS n_turns")
        long_conversations = scratch.keep(
            turn_counts.where(f"n_turns > {TURNS_PER_SEGMENT}")
        )
        if long_conversations.isEmpty():
            return _with_edits(_as_single_segments(rows))
        joined = join_lookup(
            rows, long_conversations, ["conv"], ["turn", "text"], "left"
        )
        segments = _split_long_conversations(
            joined.where("n_turns IS NOT NULL"), scratch
        )
    return _with_edits(
        _as_single_segments(joined.where("n_turns IS NULL")).unionByName(segments)
    )


def apply_repairs(plan: DataFrame) -> DataFrame:
    """Return the repaired turns, renumbered from 0, with their ``edit`` and ``source_turn``."""
    retained_steps_expr = "filter(steps, step -> step.edit != 'D') AS steps"
    segments = materialize(
        plan.selectExpr("struct(conv_id) AS conv", "segment", retained_steps_expr)
    )
    with_offsets = window_over_blocks(
        segments, ["conv"], "segment", ["segment"], end=running_sum("size(steps)")
    )
    return with_offsets.selectExpr(
        "conv", "end - size(steps) AS start", "posexplode(steps)"
    ).selectExpr(
        "conv.conv_id",
        "start + pos AS turn",
        "col.role",
        "col.text",
        "col.edit",
        "col.turn AS source_turn",
    )


def audit_repairs(plan: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Summarise a plan's faults and edits, one row per conversation.

    ``gaps`` counts the numbers missing between the first and last turn. ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` count faults, ``audit`` is the edit sequence and ``cost`` is its
    total cost. ``repaired_sha256`` hashes the repaired ``role:text`` lines. A ``conv_id`` found
    only in ``expected`` is reported as a conversation with no turns.

    The digest cannot be computed per segment, so each repaired conversation must fit in one row.
    """
    lines_expr = (
        "transform(filter(steps, s -> s.edit != 'D'), s -> concat(s.role, ':', s.text))"
    )
    digest_template = "sha2(array_join({}, chr(10)), 256)"
    metric_exprs = {
        fault: f"size(filter(steps, s -> s.fault = '{fault}'))" for fault in _FAULTS
    }
    metric_exprs |= {
        "illegal": "n_illegal",
        "cost": "aggregate(steps, 0L, (sum, s) -> sum + s.cost)",
    }
    # Text is only shuffled for multi-segment conversations.
    segments = plan.selectExpr(
        "conv_id",
        "n_numbers",
        "array_min(steps.turn) AS first_turn",
        "array_max(steps.turn) AS last_turn",
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
        f"IF(n_segments = 1, {digest_template.format(lines_expr)}, NULL) AS digest",
        f"""struct(segment, array_join(steps.edit, '') AS audit,
                   IF(n_segments > 1, {lines_expr}, array()) AS lines) AS part""",
    )
    if expected is not None:
        segments = segments.unionByName(expected.select("conv_id").distinct(), True)
    conversations = aggregate(
        segments,
        ["conv_id"],
        "coalesce(max(last_turn) - min(first_turn) + 1 - sum(n_numbers), 0) AS gaps",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metric_exprs),
        "max(digest) AS digest",
        "sort_array(collect_list(part) FILTER (WHERE part.segment IS NOT NULL)) AS parts",
    )
    return conversations.selectExpr(
        "conv_id",
        "gaps",
        *metric_exprs,
        "array_join(parts.audit, '') AS audit",
        f"coalesce(digest, {digest_template.format('flatten(parts.lines)')}) AS repaired_sha256",
    )


def _as_single_segments(rows: DataFrame) -> DataFrame:
    """Collect each conversation into one segment that runs from the start to the final state."""
    turns_expr = "sort_array(collect_list(struct(turn, role, text))) AS turns"
    annotated_turns_expr = """transform(turns, (t, i) -> struct(
        t.turn AS turn, t.role AS role, t.text AS text,
        exists(slice(turns, 1, i), e -> e.role = t.role AND e.text = t.text) AS repeats,
        IF(i = 0, NULL, struct(turns[i - 1].turn AS turn, left(turns[i - 1].role, 1) AS initial))
            AS before))"""
    segments = aggregate(rows, ["conv"], turns_expr).selectExpr(
        "conv", "0L AS piece", "1L AS n_pieces", f"{annotated_turns_expr} AS turns"
    )
    return _with_faults(segments).selectExpr(
        "*", f"{search.START} before", f"{search.DONE} after"
    )


def _split_long_conversations(rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Split long conversations into segments, each with its ``before`` and ``after`` states."""
    # A materialized row id breaks ties, so identical turns can go to different range partitions.
    rows = scratch.keep(rows.withColumn("row_no", F.monotonically_increasing_id()))
    order_by = ["turn", "role", "text", "row_no"]
    ranked = window_over_ranges(
        rows,
        ["conv"],
        order_by,
        place=running_sum("1"),
        before=lag_value(_NEIGHBOUR_EXPR),
    )
    hashed = ranked.selectExpr("*", "sha2(text, 256) AS digest")
    occurrences = window_over_ranges(
        hashed, ["conv", "role", "digest"], ["place"], copy=running_sum("1")
    )
    segmented_turns = occurrences.selectExpr(
        "conv",
        f"(place - 1) DIV {TURNS_PER_SEGMENT} AS piece",
        f"(n_turns - 1) DIV {TURNS_PER_SEGMENT} + 1 AS n_pieces",
        "struct(place, struct(turn, role, text, copy > 1 AS repeats, before) AS turn) AS placed",
    )
    turns_expr = "sort_array(collect_list(placed)).turn AS turns"
    segments = scratch.keep(
        _with_faults(
            aggregate(segmented_turns, ["conv", "piece", "n_pieces"], turns_expr)
        )
    )
    transitions = _apply_row_udf(
        lambda codes: search.build_segment_block(codes).ways_through(),
        _TRANSITIONS_SCHEMA,
        "codes",
    )
    summaries = segments.select("conv", "piece", "n_pieces", transitions.alias("ways"))
    return materialize(
        segments.join(_resolve_boundary_states(summaries, scratch), ["conv", "piece"])
    )


def _resolve_boundary_states(summaries: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find each piece's ``before`` and ``after`` states on the cheapest path through ``ways``."""
    grouped = summaries.selectExpr(
        "conv",
        f"piece DIV {PIECES_PER_RUN} AS piece",
        f"(n_pieces - 1) DIV {PIECES_PER_RUN} + 1 AS n_pieces",
        "struct(piece AS place, ways) AS part",
    )
    parts_expr = "sort_array(collect_list(part)).ways AS parts"
    runs = scratch.keep(aggregate(grouped, ["conv", "piece", "n_pieces"], parts_expr))
    resolved_runs = runs.where("n_pieces = 1").withColumns(
        {"before": F.lit(search.START), "after": F.lit(search.DONE)}
    )
    partial_runs = runs.where("n_pieces > 1")
    if not partial_runs.isEmpty():
        transitions = _apply_row_udf(
            lambda parts: search.concat_blocks(parts).ways_through(),
            _TRANSITIONS_SCHEMA,
            "parts",
        )
        run_states = _resolve_boundary_states(
            partial_runs.withColumn("ways", transitions), scratch
        )
        resolved_runs = resolved_runs.unionByName(
            partial_runs.join(run_states, ["conv", "piece"])
        )
    path = _apply_row_udf(
        _find_best_path_states,
        "array<struct<before int, after int>>",
        "parts",
        "before",
        "after",
    )
    return resolved_runs.select("conv", "piece", F.posexplode(path)).selectExpr(
        "conv", f"piece * {PIECES_PER_RUN} + pos AS piece", "col.*"
    )


def _with_faults(segments: DataFrame) -> DataFrame:
    """Add a ``fault`` to each turn, and the counts and turn ``codes`` to each segment."""
    last_char_expr = "right(btrim(t.text, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))), 1)"
    fault_expr = f"""
        CASE WHEN {last_char_expr} = '' THEN 'blank'
             WHEN t.repeats THEN 'duplicate'
             WHEN {last_char_expr} NOT IN ('.', '!', '?') THEN 'truncated' END"""
    is_illegal_transition = (
        "t.before.initial || left(t.role, 1) NOT IN ('su', 'ua', 'au')"
    )
    is_new_turn_number = "t.turn IS NOT NULL AND t.turn IS DISTINCT FROM t.before.turn"
    annotated = segments.selectExpr(
        "conv",
        "piece",
        "n_pieces",
        f"size(filter(turns, t -> {is_illegal_transition})) AS n_illegal",
        f"size(filter(turns, t -> {is_new_turn_number})) AS n_numbers",
        f"""transform(turns, t -> struct(
            t.turn AS turn, t.role AS role, t.text AS text, {fault_expr} AS fault)) AS turns""",
    )
    code_expr = f"""IF(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), '?') ||
        CASE WHEN t.fault IS NULL THEN '{search.SOUND}'
             WHEN t.fault = 'truncated' THEN '{search.TRUNCATED}'
             ELSE '{search.UNUSABLE}' END"""
    end_marker_expr = f"IF(piece = n_pieces - 1, array('{search.END}'), array())"
    encoded = annotated.selectExpr(
        "*", f"concat(transform(turns, t -> {code_expr}), {end_marker_expr}) AS codes"
    )
    return evaluate_once(encoded, "turns", "codes")


def _with_edits(segments: DataFrame) -> DataFrame:
    step_expr = """struct(
        e.edit AS edit, e.cost AS cost,
        get(turns, e.turn_index).turn AS turn, get(turns, e.turn_index).fault AS fault,
        coalesce(e.new_role, get(turns, e.turn_index).role) AS role,
        coalesce(get(turns, e.turn_index).text, '') AS text)"""
    segment_edits = segments.withColumn(
        "edits",
        _apply_row_udf(_find_cheapest_edits, _EDITS_SCHEMA, "codes", "before", "after"),
    )
    plan = segment_edits.selectExpr(
        "conv.conv_id",
        "piece AS segment",
        "n_pieces AS n_segments",
        "n_illegal",
        "n_numbers",
        f"transform(edits, e -> {step_expr}) AS steps",
    )
    return evaluate_once(plan, "steps")


def _find_cheapest_edits(codes: list[str], before: int, after: int) -> list[tuple]:
    edits, turn_index = [], 0
    for edge in search.build_segment_block(codes).cheapest_path(before, after):
        if edge.label:
            new_role = _NEW_ROLES[edge.after] if edge.label in "IR" else None
            edits.append(
                (edge.label, edge.cost, turn_index if edge.advances else None, new_role)
            )
        turn_index += edge.advances
    return edits


def _find_best_path_states(
    parts: list[list[dict]], before: int, after: int
) -> list[tuple[int, int]]:
    return [
        (edge.before, edge.after)
        for edge in search.concat_blocks(parts).cheapest_path(before, after)
    ]


def _apply_row_udf(func: Callable, return_type: str, *columns: str) -> Column:
    """Apply ``func`` row by row to ``columns`` using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(map(func, *(array.to_pylist() for array in arrays)), arrow_type)

    return apply(*columns)
