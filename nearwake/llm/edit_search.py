"""Executor-side search for the minimum-cost edits to a block of a conversation.

A conversation is valid if the initials of its roles match ``(s?(ua)+)?``. A *state* tracks how much
of that pattern has been matched. The search is iterative-deepening A* (Korf, 1985): a depth-first
search with a cost bound that is raised until a path is found. Transitions are tried in the ASCII
order of their edits, so the first path found is the lexicographically smallest minimum-cost path.
Failed states are memoized so that no pass revisits them with an insufficient budget.

A block is either a *segment* of turns or a sequence of sub-blocks. An insertion belongs to the turn
after it. Every path through a block therefore ends on its last turn, no path is a prefix of
another, and full paths are ordered by the first block in which they differ.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate, product, starmap
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)

# Keyed by the initial of each edit operation: delete, insert, keep and reassign role.
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATION_COST = 1

# A turn is encoded as its role's initial plus a status flag. END terminates the conversation.
SOUND, TRUNCATED, UNUSABLE = ".", "~", "x"
END = "$$"

_EXPECTED_TRANSITIONS = {
    START: ("u", AFTER_USER),
    AFTER_SYSTEM: ("u", AFTER_USER),
    AFTER_USER: ("a", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("u", AFTER_USER),
}


class Transition(NamedTuple):
    """One step of a path. Its ``label`` is an edit, or the rank of a path through a sub-block."""

    label: str | int
    cost: int
    before: int
    after: int
    advances: bool = True


class SearchBlock:
    """A sequence of items, each with a minimum cost and ordered ``transitions(position, state)``."""

    def __init__(
        self,
        transitions: Callable[[int, int], Sequence[Transition]],
        min_costs: Sequence[int],
    ):
        self._moves = transitions
        self._n_items = len(min_costs)
        self._estimates = list(accumulate(reversed(min_costs), initial=0))[::-1]
        # Lower bound on the remaining cost for each (position, state, goal) whose search failed.
        self._failed: dict[tuple[int, int, int], float] = {}

    def cheapest_path(self, start: int, goal: int) -> list[Transition] | None:
        """Return the first minimum-cost path between two states, or None if there is no path."""
        while (budget := self._rest_at_least(0, start, goal)) < math.inf:
            if path := self._path_within(budget, start, goal):
                return path
        return None

    def ways_through(self) -> list[dict]:
        """Return the minimum ``cost`` per ``before`` and ``after`` state pair, ordered by edits."""
        final_steps = [
            step
            for state in _EXPECTED_TRANSITIONS
            for step in self._moves(self._n_items - 1, state)
        ]
        goals = sorted({step.after for step in final_steps if step.advances})
        paths = filter(
            None, starmap(self.cheapest_path, product(_EXPECTED_TRANSITIONS, goals))
        )
        return [
            {
                "cost": sum(step.cost for step in path),
                "before": path[0].before,
                "after": path[-1].after,
            }
            for path in sorted(paths, key=lambda path: [step.label for step in path])
        ]

    def _path_within(
        self, budget: float, state: int, goal: int
    ) -> list[Transition] | None:
        """Run one depth-first pass within ``budget``, recording a lower bound on each backtrack."""
        path, position = [], 0
        while position < self._n_items:
            lower_bound = math.inf
            for step in self._moves(position, state):
                next_position = position + step.advances
                lower_bound = min(
                    lower_bound,
                    step.cost + self._rest_at_least(next_position, step.after, goal),
                )
                if lower_bound <= budget:
                    path.append(step)
                    position = next_position
                    state = step.after
                    budget = budget - step.cost
                    break
            else:
                self._failed[position, state, goal] = lower_bound
                if not path:
                    return None
                step = path.pop()
                position = position - step.advances
                state = step.before
                budget = budget + step.cost
        return path

    def _rest_at_least(self, position: int, state: int, goal: int) -> float:
        # The initial states cannot be re-entered; prune here to avoid trying insertions forever.
        has_passed_goal = goal < min(state, AFTER_USER)
        if has_passed_goal or (position == self._n_items and state != goal):
            return math.inf
        return self._failed.get((position, state, goal), self._estimates[position])


def build_segment_block(codes: Sequence[str]) -> SearchBlock:
    """Build a block of encoded turns with edits as transitions. Consuming ``END`` has label ""."""
    min_cost_by_status = {UNUSABLE: EDIT_COSTS["D"], TRUNCATED: TRUNCATION_COST}
    min_costs = [min_cost_by_status.get(code[1], 0) for code in codes]
    return SearchBlock(
        lambda position, state: _EDITS[codes[position], state], min_costs
    )


def concat_blocks(blocks: Sequence[Sequence[dict]]) -> SearchBlock:
    """Concatenate blocks, using their :meth:`SearchBlock.ways_through` results as transitions."""
    transitions = [
        [Transition(rank, **path) for rank, path in enumerate(block)]
        for block in blocks
    ]
    return SearchBlock(
        lambda position, state: [
            step for step in transitions[position] if step.before == state
        ],
        [min(step.cost for step in block) for block in transitions],
    )


def _candidate_edits(code: str, state: int) -> list[Transition]:
    expected_role, next_state = _EXPECTED_TRANSITIONS[state]
    insert = Transition("I", EDIT_COSTS["I"], state, next_state, advances=False)
    if code == END:
        return [
            (
                Transition("", 0, state, DONE)
                if state in (START, AFTER_ASSISTANT)
                else insert
            )
        ]
    role, status = code
    transitions = [Transition("D", EDIT_COSTS["D"], state, state), insert]
    if status != UNUSABLE:
        penalty = TRUNCATION_COST * (status == TRUNCATED)
        if (state, role) == (START, "s"):
            transitions.append(
                Transition("K", EDIT_COSTS["K"] + penalty, state, AFTER_SYSTEM)
            )
        edit = "K" if role == expected_role else "R"
        transitions.append(
            Transition(edit, EDIT_COSTS[edit] + penalty, state, next_state)
        )
    return transitions


_CODES = [END, *map("".join, product("sua?", (SOUND, TRUNCATED, UNUSABLE)))]
_EDITS = {
    (code, state): _candidate_edits(code, state)
    for code, state in product(_CODES, _EXPECTED_TRANSITIONS)
}
