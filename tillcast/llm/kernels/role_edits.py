"""Minimum-cost repair of the role sequence in a conversation segment, using depth-first branch-and-bound.

A sequence is valid if its role initials match ``(s?(ua)+)?``. A segment is encoded as a ``shape`` string with two
characters per turn: the role initial (``s``, ``u``, ``a`` or any other character) and a defect code. An ``audit`` is an
edit script with one letter per operation: D (delete), I (insert), K (keep) or R (reassign the role).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched
from math import inf
from operator import itemgetter
from typing import NamedTuple

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

# Conversation states: no turns, only a system turn, last turn from the user, last turn from the assistant, terminal.
EMPTY, INSTRUCTED, ASKED, ANSWERED, CLOSED = range(5)

_DELETE_COST = 4
_INSERT_COST = 3
_REROLE_COST = 3
_TRUNCATED_COST = 3
# Indexed by state: the expected next role, the resulting state, and the inserts needed to end the conversation.
_DUE = ("user", "user", "assistant", "user")
_AFTER_DUE = (ASKED, ASKED, ANSWERED, ASKED)
_INSERTS_TO_CLOSE = (0, 2, 1, 0)

_PASSAGES = [
    (entry, goal)
    for entry in range(CLOSED)
    for goal in range(min(entry, ASKED), CLOSED + 1)
]
_IMPOSSIBLE = (inf, "")
_BY_BOUND = itemgetter(0)
_BY_AUDIT = itemgetter(1)


class Transition(NamedTuple):
    """The minimum cost of traversing a segment from state ``entry`` to state ``goal``."""

    entry: int
    goal: int
    cost: int


def find_min_cost_edits(
    shape: str, entry: int = EMPTY, goal: int = CLOSED
) -> tuple[float, str]:
    """Return the minimum ``(cost, edit script)`` from ``entry`` to ``goal``, with infinite cost if infeasible.

    The first pass explores edits by lower bound to find the minimum cost. The second starts from that incumbent and
    explores them alphabetically to find the lexicographically smallest script. Both revisit a node only at a lower
    cost, so the many ties between scripts cannot cause a combinatorial explosion.
    """
    turns = list(batched(shape, 2))
    search = partial(_branch_and_bound, turns, _suffix_bounds(turns), entry, goal)
    return search(search(_IMPOSSIBLE, _BY_BOUND), _BY_AUDIT)


def iter_edited_turns(
    shape: str, entry: int, audit: str
) -> Iterator[tuple[int | None, str | None]]:
    """Apply an edit script, yielding each output turn's source index (None if inserted) and new role (None if kept)."""
    position, state = 0, entry
    for edit in audit:
        if edit != "D":
            yield None if edit == "I" else position, (
                None if edit == "K" else _DUE[state]
            )
            state = (
                INSTRUCTED
                if edit == "K" and shape[2 * position] == "s"
                else _AFTER_DUE[state]
            )
        position += edit != "I"


def ways_through(shape: str) -> list[Transition]:
    """Return a segment's minimum-cost transition for each feasible state pair, sorted by edit script."""
    solutions = {
        state_pair: find_min_cost_edits(shape, *state_pair)
        for state_pair in _PASSAGES
        if state_pair[1] != CLOSED
    }
    for (entry, goal), solution in list(solutions.items()):
        solutions[entry, CLOSED] = min(
            solutions.get((entry, CLOSED), _IMPOSSIBLE),
            _append_closing_inserts(*solution, goal),
        )
    return _sorted_transitions(solutions)


def chain_transitions(segments: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Compose the transitions of consecutive segments into the ``ways_through`` result for their concatenation."""
    return _sorted_transitions(
        {
            state_pair: choose_transitions(segments, *state_pair)
            for state_pair in _PASSAGES
        }
    )


def choose_transitions(
    segments: Sequence[Sequence[Transition]], entry: int, goal: int
) -> tuple[float, list[int]]:
    """Return the minimum cost from ``entry`` to ``goal`` and the index of the transition to take in each segment.

    Ties are broken by the lexicographically smallest edit script. Every script but the last ends on its segment's final
    turn, so none is a prefix of an alternative. Greedily taking the first transition that can still achieve the minimum
    cost therefore gives the smallest concatenated script.
    """
    suffix_costs = [[0 if state == goal else inf for state in range(CLOSED + 1)]]
    for transitions in reversed(segments):
        min_costs = [inf] * (CLOSED + 1)
        for transition in transitions:
            min_costs[transition.entry] = min(
                min_costs[transition.entry],
                transition.cost + suffix_costs[-1][transition.goal],
            )
        suffix_costs.append(min_costs)
    cost, chosen_indices, state = suffix_costs.pop()[entry], [], entry
    for transitions in segments if cost < inf else ():
        next_costs = suffix_costs.pop()
        _, index = min(
            (transition.cost + next_costs[transition.goal], index)
            for index, transition in enumerate(transitions)
            if transition.entry == state
        )
        chosen_indices.append(index)
        state = transitions[index].goal
    return cost, chosen_indices


def _branch_and_bound(
    turns: Sequence[tuple[str, str]],
    bounds: Sequence[Sequence[int]],
    entry: int,
    goal: int,
    incumbent: tuple[float, str],
    order: Callable,
) -> tuple[float, str]:
    """Run a depth-first search over (turn position, state) nodes and return the best solution.

    A partial script is pruned if its lower bound cannot beat the incumbent, or if an earlier one reached the same node
    at no greater cost. The search ends only when every partial script has been completed or pruned by these rules.
    """
    best_costs, stack = {}, [(0, "", 0, 0, entry)]
    while stack:
        lower_bound, audit, cost, position, state = stack.pop()
        if (lower_bound, audit) >= incumbent or cost >= best_costs.get(
            (position, state), inf
        ):
            continue
        best_costs[position, state] = cost
        if position < len(turns):
            branches = [
                (
                    cost + edit_cost + bounds[position + step][next_state],
                    audit + edit,
                    cost + edit_cost,
                    position + step,
                    next_state,
                )
                for edit, edit_cost, step, next_state in _candidate_edits(
                    state, *turns[position]
                )
                if goal >= min(next_state, ASKED)
            ]
            stack += sorted(branches, key=order, reverse=True)
        elif goal in (state, CLOSED):
            incumbent = min(
                incumbent,
                (
                    _append_closing_inserts(cost, audit, state)
                    if goal == CLOSED
                    else (cost, audit)
                ),
            )
    return incumbent


def _candidate_edits(
    state: int, initial: str, defect: str
) -> Iterator[tuple[str, int, int, int]]:
    """Yield ``(edit code, cost, turns consumed, next state)`` for each edit allowed at a turn."""
    yield "D", _DELETE_COST, 1, state
    yield "I", _INSERT_COST, 0, _AFTER_DUE[state]
    if defect not in (BLANK, DUPLICATE):
        truncation_penalty = _TRUNCATED_COST * (defect == TRUNCATED)
        if initial == _DUE[state][0]:
            yield "K", truncation_penalty, 1, _AFTER_DUE[state]
        else:
            yield "R", _REROLE_COST + truncation_penalty, 1, _AFTER_DUE[state]
        if initial == "s" and state == EMPTY:
            yield "K", truncation_penalty, 1, INSTRUCTED


def _suffix_bounds(turns: Sequence[tuple[str, str]]) -> list[tuple[int, ...]]:
    """Return a lower bound on the cost of the remaining turns, for each position and state.

    Each turn costs at least its cheapest edit. Adjacent turns with the same role need an extra edit, which is counted
    for disjoint pairs only. In the ``EMPTY`` state, one system turn may keep its role.
    """
    base_costs = [0] * (len(turns) + 1)
    conflict_costs = [0] * (len(turns) + 1)
    next_turn = None
    for position, (initial, defect) in reversed(list(enumerate(turns))):
        keep_cost = _TRUNCATED_COST * (defect == TRUNCATED) + _REROLE_COST * (
            initial not in "ua"
        )
        turn_cost = (
            _DELETE_COST
            if defect in (BLANK, DUPLICATE)
            else min(keep_cost, _DELETE_COST)
        )
        base_costs[position], conflict_costs[position] = (
            base_costs[position + 1] + turn_cost,
            conflict_costs[position + 1],
        )
        if defect not in (BLANK, DUPLICATE):
            repair_cost = min(_INSERT_COST, _REROLE_COST, _DELETE_COST - turn_cost)
            if next_turn and initial == next_turn[1] and initial in "ua":
                conflict_costs[position] = max(
                    conflict_costs[position],
                    min(repair_cost, next_turn[2]) + conflict_costs[next_turn[0] + 1],
                )
            next_turn = position, initial, repair_cost
    return [
        (total - _REROLE_COST, total, total, total)
        for total in map(sum, zip(base_costs, conflict_costs))
    ]


def _append_closing_inserts(cost: float, audit: str, state: int) -> tuple[float, str]:
    return (
        cost + _INSERT_COST * _INSERTS_TO_CLOSE[state],
        audit + "I" * _INSERTS_TO_CLOSE[state],
    )


def _sorted_transitions(
    found: dict[tuple[int, int], tuple[float, Sequence]],
) -> list[Transition]:
    feasible = sorted(
        (sort_key, state_pair, cost)
        for state_pair, (cost, sort_key) in found.items()
        if cost < inf
    )
    return [Transition(*state_pair, cost) for _, state_pair, cost in feasible]
