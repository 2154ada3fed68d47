"""Minimum-cost edits that make conversation turns alternate, by dynamic programming over a grammar.

A four-state automaton accepts the role sequences ``(s?(ua)+)?``. Each run of turns has a transfer
matrix: the minimum cost of editing the run so that it moves the automaton from one state to another.
A rule's matrix is the min-plus product of its two children's matrices, so it is computed once and
shared by all conversations that use the rule. Edit scripts are stored as a rope: a rule records only
the intermediate state between its children, and a script is built only for the requested entry.

Insertions are attached to the following turn. As a result, no edit script for a run is a prefix of
another, so scripts can be compared by their left halves first and then by their right halves.
Storing a rank with each cost is therefore enough to break ties lexicographically.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

from fundsieve.llm.re_pair import re_pair

OPENING, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)

# A turn is encoded as its role's initial, or x for any other role, in upper case if truncated.
# DOOMED marks a turn that must be deleted, and END marks the end of a conversation.
ROLES = "sua"
OTHER_ROLE = "x"
DOOMED = "-"
END = "$"

_TERMINALS = f"{ROLES}{OTHER_ROLE}{(ROLES + OTHER_ROLE).upper()}{DOOMED}{END}"
_TRANSITIONS = {
    (OPENING, "s"): INSTRUCTED,
    (OPENING, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
_INFINITE_COST = 2**56


class EditCosts(NamedTuple):
    """The cost of each edit operation, and the penalty for keeping a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class TransferMatrix(NamedTuple):
    """State-to-state matrices of minimum ``cost`` and the edit script's lexicographic ``rank``."""

    cost: np.ndarray
    rank: np.ndarray

    def then(self, other: TransferMatrix) -> tuple[TransferMatrix, np.ndarray]:
        """Return the min-plus product and the optimal intermediate state for each entry."""
        total_costs = np.minimum(
            self.cost[..., None] + other.cost[..., None, :, :], _INFINITE_COST
        )
        mid_states = np.argmin(
            total_costs * len(STATES) + self.rank[..., None], axis=-2
        )
        sort_keys = self.rank[..., None] * len(STATES) + other.rank[..., None, :, :]
        best_keys = np.take_along_axis(sort_keys, mid_states[..., None, :], axis=-2)[
            ..., 0, :
        ]
        return (
            TransferMatrix(total_costs.min(axis=-2), best_keys.argsort().argsort()),
            mid_states,
        )


class EditGrammar:
    """A grammar shared by many runs of turns, with a transfer matrix and a rope for each rule."""

    def __init__(self, runs: Iterable[str], costs: EditCosts = EditCosts()) -> None:
        distinct_runs = dict.fromkeys(runs)
        sequences = ([*map(_TERMINALS.index, run)] for run in distinct_runs)
        self.rules, roots = re_pair(sequences, len(_TERMINALS))
        self._roots = dict(zip(distinct_runs, roots))

        shape = (len(_TERMINALS) + len(self.rules), len(STATES), len(STATES))
        self._cost = np.full(shape, _INFINITE_COST)
        self._rank = np.zeros(shape, np.int64)
        self._between = np.zeros(shape, np.int8)
        self._spelt: dict[tuple[int, int, int], str] = {}
        self._evaluate_terminals(costs)
        self._evaluate_rules()

    def transfer(self, run: str) -> TransferMatrix:
        """Return the transfer matrix for one of the grammar's input runs."""
        return self._transfers(self._roots[run])

    def edits(self, run: str, start: int, end: int) -> tuple[int, str]:
        """Return the minimum cost and edit script for ``run`` from state ``start`` to ``end``.

        Each step is two characters: the initials of the operation and of the resulting role, if any.
        """
        root_entry = (self._roots[run], start, end)
        stack, fragments = [root_entry], []
        while stack:
            symbol, from_state, to_state = entry = stack.pop()
            if entry in self._spelt:
                fragments.append(self._spelt[entry])
            else:
                (left, right), mid_state = (
                    self.rules[symbol - len(_TERMINALS)],
                    self._between[entry],
                )
                stack += [
                    (right, int(mid_state), to_state),
                    (left, from_state, int(mid_state)),
                ]
        self._spelt[root_entry] = "".join(fragments)
        return int(self._cost[root_entry]), self._spelt[root_entry]

    def _transfers(self, symbols: np.ndarray | int) -> TransferMatrix:
        return TransferMatrix(self._cost[symbols], self._rank[symbols])

    def _evaluate_terminals(self, costs: EditCosts) -> None:
        for (symbol, turn), start in product(enumerate(_TERMINALS), STATES):
            paths = sorted(_enumerate_edit_paths(turn, start, costs), reverse=True)
            best_paths = {end: (steps, cost, end) for cost, steps, end in paths}
            for rank, (steps, cost, end) in enumerate(sorted(best_paths.values())):
                entry = (symbol, start, end)
                self._cost[entry], self._rank[entry], self._spelt[entry] = (
                    cost,
                    rank,
                    steps,
                )

    def _evaluate_rules(self) -> None:
        """Compute rule matrices bottom-up, batching rules of the same height into one product."""
        heights = [0] * len(_TERMINALS)
        for left, right in self.rules:
            heights.append(1 + max(heights[left], heights[right]))
        children = np.array(self.rules)
        heights = np.array(heights)
        for height in range(1, heights.max() + 1):
            symbols = np.flatnonzero(heights == height)
            left, right = map(self._transfers, children[symbols - len(_TERMINALS)].T)
            (self._cost[symbols], self._rank[symbols]), self._between[symbols] = (
                left.then(right)
            )


def find_boundary_states(transfers: Sequence[TransferMatrix]) -> list[int]:
    """Return the optimal states before and after each run of a conversation ending in ``END``."""
    prefix_product, backpointers = transfers[0], []
    for transfer in transfers[1:]:
        prefix_product, mid_states = prefix_product.then(transfer)
        backpointers.append(mid_states[OPENING].tolist())
    states = [ANSWERED]
    for mid_states in reversed(backpointers):
        states.append(mid_states[states[-1]])
    return [OPENING, *reversed(states)]


def _enumerate_edit_paths(
    turn: str, state: int, costs: EditCosts
) -> Iterator[tuple[int, str, int]]:
    """Yield (cost, steps, final state) for each way to edit a turn after up to two insertions."""
    insertion_cost, steps = 0, ""
    role = turn.lower()
    penalty = costs.truncated * turn.isupper()
    for _ in range(3):
        expected_role = "a" if state == ASKED else "u"
        if turn == END and state in (OPENING, ANSWERED):
            yield insertion_cost, steps, ANSWERED
        if turn != END:
            yield insertion_cost + costs.delete, f"{steps}D{DOOMED}", state
        if turn not in (END, DOOMED):
            yield insertion_cost + costs.rerole + penalty, f"{steps}R{expected_role}", _TRANSITIONS[
                state, expected_role
            ]
        if (state, role) in _TRANSITIONS:
            yield insertion_cost + penalty, f"{steps}K{role}", _TRANSITIONS[state, role]
        insertion_cost = insertion_cost + costs.insert
        steps = f"{steps}I{expected_role}"
        state = _TRANSITIONS[state, expected_role]
