"""Find minimum-cost edits that make conversation roles alternate, using dynamic programming with sqrt(n) checkpointing.

A valid conversation is either empty, or an optional system message followed by user/assistant message pairs. A backward
pass computes the remaining cost from each state of that grammar, checkpointing the cost vector once per block of about
sqrt(n) rows. The forward pass recomputes one block at a time and picks the alphabetically first optimal edit. An edit's
one-letter code determines the next state, so this yields the lexicographically smallest audit string of minimum cost.

Rows are encoded as a *shape* string with two characters per row: the role's initial and a fault code (b, d, t, or - for
none).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Indexed by state: the role required for an insertion or role change, and the resulting state.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_UNREACHABLE = 1 << 60

Vector = Sequence[int]
"""Minimum cost of editing the rest of a conversation, indexed by state."""


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no cost may be negative"
            )


class EditPath(NamedTuple):
    """Edits for a sequence of rows.

    `messages` holds (row index, new role) pairs. The index is None for insertions, and the role is None for kept rows.
    """

    audit: str
    cost: int
    exit_state: int
    messages: list[tuple[int | None, str | None]]


class ConversationEditor:
    """Computes edits for a whole conversation, or for the pages of a conversation split across tasks."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._ending: Vector = (0, 2 * costs.insert, costs.insert, 0)

    def walk(
        self, shape: str, state: int = START, checkpoint: Vector | None = None
    ) -> EditPath:
        """Return the minimum-cost edit path starting from `state`.

        `checkpoint` is the cost vector after these rows, or None if they end the conversation.
        """
        steps = []
        for row, (costs_before, costs_after) in enumerate(
            self._vectors(shape, checkpoint or self._ending)
        ):
            edit = "I"
            while edit == "I":
                transitions = [
                    *self._moves(state, shape[2 * row : 2 * row + 2]),
                    self._insertion(state),
                ]
                edit, cost, target = min(
                    (edit, cost, target)
                    for edit, cost, target in transitions
                    if cost + (costs_before if edit == "I" else costs_after)[target]
                    == costs_before[state]
                )
                steps.append(
                    (
                        edit,
                        cost,
                        None if edit == "I" else row,
                        None if edit == "K" else _EXPECTED_ROLE[state],
                    )
                )
                state = target
        while checkpoint is None and self._ending[state]:
            steps.append(("I", self._costs.insert, None, _EXPECTED_ROLE[state]))
            state = _NEXT_STATE[state]
        messages = [(row, role) for edit, _, row, role in steps if edit != "D"]
        return EditPath(
            "".join(step[0] for step in steps),
            sum(step[1] for step in steps),
            state,
            messages,
        )

    def transfer(self, shape: str) -> list[Vector]:
        """Return a page's transfer matrix of minimum costs, indexed by exit state and then entry state."""
        terminal_costs = (
            [0 if state == exit_state else _UNREACHABLE for state in STATES]
            for exit_state in STATES
        )
        return [
            self._block_vectors(shape, costs_after)[0] for costs_after in terminal_costs
        ]

    def checkpoints(self, transfers: Sequence[Sequence[Vector]]) -> list[Vector | None]:
        """Return the cost vector after each page (None for the last), given every page's transfer matrix."""

        def apply_transfer(costs: Vector, transfer: Sequence[Vector]) -> Vector:
            return [
                min(
                    transfer[exit_state][state] + costs[exit_state]
                    for exit_state in STATES
                )
                for state in STATES
            ]

        backward_costs = list(
            accumulate(reversed(transfers[1:]), apply_transfer, initial=self._ending)
        )
        return [*reversed(backward_costs[1:]), None]

    def _insertion(self, state: int) -> tuple[str, int, int]:
        return "I", self._costs.insert, _NEXT_STATE[state]

    def _moves(self, state: int, row: str) -> Iterator[tuple[str, int, int]]:
        """Yield (edit code, cost, next state) for each edit that consumes a row."""
        role, fault = row
        yield "D", self._costs.delete, state
        if fault not in "bd":
            penalty = self._costs.truncated if fault == "t" else 0
            if role == _EXPECTED_ROLE[state][0]:
                yield "K", penalty, _NEXT_STATE[state]
            elif role == "s" and state == START:
                yield "K", penalty, AFTER_SYSTEM
            yield "R", penalty + self._costs.rerole, _NEXT_STATE[state]

    def _before(self, costs_after: Vector, row: str) -> Vector:
        costs = [
            min(
                cost + costs_after[target]
                for _, cost, target in self._moves(state, row)
            )
            for state in STATES
        ]
        for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
            costs[state] = min(
                costs[state], self._costs.insert + costs[_NEXT_STATE[state]]
            )
        return costs

    def _block_vectors(self, shape: str, costs_after: Vector) -> list[Vector]:
        """Return the cost vector before each row of a block, followed by `costs_after`."""
        rows = (shape[end - 2 : end] for end in range(len(shape), 0, -2))
        return list(accumulate(rows, self._before, initial=costs_after))[::-1]

    def _vectors(
        self, shape: str, costs_after: Vector
    ) -> Iterator[tuple[Vector, Vector]]:
        """Yield the cost vectors before and after each row, in order, keeping about 2 sqrt(n) vectors in memory."""
        block_size = 2 * (math.isqrt(len(shape) // 2) + 1)
        starts = range(0, len(shape), block_size)
        checkpoints = [costs_after]
        for start in reversed(starts[1:]):
            checkpoints.append(
                self._block_vectors(shape[start : start + block_size], checkpoints[-1])[
                    0
                ]
            )
        for start in starts:
            vectors = self._block_vectors(
                shape[start : start + block_size], checkpoints.pop()
            )
            yield from zip(vectors, vectors[1:])


def entry_states(exit_states: Sequence[Sequence[int]]) -> list[int]:
    """Return each page's entry state, given each page's mapping from entry state to exit state."""
    return list(
        accumulate(
            exit_states[:-1],
            lambda state, transitions: transitions[state],
            initial=START,
        )
    )
