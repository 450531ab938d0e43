"""Greedily parse texts into the longest phrases found in a reference text, using its suffix automaton."""

from array import array

import numpy as np

PADDING = 0
"""Byte used to pad lanes. It never starts a phrase and must not occur in the reference text."""


def _build_transition_table(symbols: list[int], width: int) -> np.ndarray:
    """Build the suffix automaton for the substrings of `symbols` with the online algorithm of Blumer et al. (1985).

    The table has one row per state and `width` columns. No transition targets the root, so 0 marks a missing one.
    """
    empty_row = array("i", [0]) * width
    transitions = empty_row[:]
    suffix_links = array("i", [-1])
    lengths = array("i", [0])
    last = 0

    def add_state(row: array, suffix_link: int, length: int) -> int:
        transitions.extend(row)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(suffix_links) - 1

    for symbol in symbols:
        state = last
        last = add_state(empty_row, 0, lengths[last] + 1)
        while state >= 0 and not transitions[state * width + symbol]:
            transitions[state * width + symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state * width + symbol]
        if lengths[target] > lengths[state] + 1:
            cloned_row = transitions[target * width : (target + 1) * width]
            suffix_links[last] = suffix_links[target] = add_state(
                cloned_row, suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state * width + symbol] == target:
                transitions[state * width + symbol] = suffix_links[last]
                state = suffix_links[state]
    return np.frombuffer(transitions, np.int32).reshape(-1, width)


class SuffixAutomaton:
    """Suffix automaton stored sparsely, at about 20 bytes per reference byte. The dense table is rebuilt per call."""

    def __init__(self, reference: bytes):
        self.known_bytes = len(reference)
        alphabet = sorted(set(reference))
        unknown_col = len(alphabet)
        padding_col = len(alphabet) + 1
        self._width = len(alphabet) + 2
        self._columns = np.full(256, unknown_col, np.int32)
        self._columns[alphabet], self._columns[PADDING] = (
            np.arange(len(alphabet)),
            padding_col,
        )

        transitions = _build_transition_table(
            self._columns[list(reference)].tolist(), self._width
        )
        self._cells = np.flatnonzero(transitions).astype(np.int32)
        self._start = transitions.size
        self._targets = transitions.take(self._cells) * self._width
        self._missing = -np.where(
            transitions[0], transitions[0] * self._width, self._start
        )
        self._missing[padding_col] = self._start

    def _table(self) -> np.ndarray:
        """Build the dense transition table, with states encoded as row offsets.

        A missing transition is stored as the negated first transition of the next phrase.
        """
        table = np.tile(self._missing, self._start // self._width + 1)
        table[self._cells] = self._targets
        return table

    def count_phrases(
        self, lanes: np.ndarray, is_continuation: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the phrases that start in each lane (column) of a byte matrix, vectorized across lanes.

        A lane flagged in `is_continuation` is parsed as a continuation of the previous lane's text.
        """
        table = self._table()
        states = np.full(lanes.shape[1], self._start, np.int32)
        counts = np.zeros(lanes.shape[1], np.int32)
        for row in lanes:
            states += self._columns.take(row)
            next_states = table.take(states)
            counts += next_states < 0
            np.abs(next_states, out=states)
        if is_continuation is not None:
            self._mend_seams(table, lanes, is_continuation, states, counts)
        return counts

    def _mend_seams(
        self,
        table: np.ndarray,
        lanes: np.ndarray,
        is_continuation: np.ndarray,
        exit_states: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Reparse each continuation lane from the previous lane's exit state until the old and new parses converge.

        This usually takes a few phrases. If a lane never converges, the following lanes are reparsed byte by byte.
        """
        active_lanes = np.flatnonzero(is_continuation)
        entry_states = np.roll(exit_states, 1)
        state_pairs = np.stack(
            (
                np.full(len(active_lanes), self._start, np.int32),
                entry_states[active_lanes],
            )
        )
        for row in lanes:
            if not len(active_lanes):
                return
            state_pairs = table.take(
                state_pairs + self._columns.take(row.take(active_lanes))
            )
            counts[active_lanes] += (state_pairs[1] < 0).astype(np.int32) - (
                state_pairs[0] < 0
            )
            unconverged = np.flatnonzero(
                np.not_equal(*np.abs(state_pairs, out=state_pairs))
            )
            active_lanes = active_lanes.take(unconverged)
            state_pairs = state_pairs.take(unconverged, axis=1)
        exit_states[active_lanes], table_view = state_pairs[1], memoryview(table)
        for lane in (active_lanes + 1).tolist():
            while (
                lane < len(exit_states)
                and is_continuation[lane]
                and entry_states[lane] != exit_states[lane - 1]
            ):
                state, count = int(exit_states[lane - 1]), 0
                for column in self._columns.take(lanes[:, lane]).tolist():
                    state = table_view[abs(state) + column]
                    count += state < 0
                entry_states[lane], exit_states[lane], counts[lane] = (
                    exit_states[lane - 1],
                    abs(state),
                    count,
                )
                lane += 1
