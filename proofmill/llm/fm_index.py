"""A bidirectional FM-index over a delimited word list, with batched search.

A pattern is represented by two equal-sized suffix array intervals, one in the text and one in the reversed text.
Extending it on either side narrows both. See Lam et al., "High Throughput Short Read Alignment via Bi-directional BWT"
(2009), and Kucherov et al., "Approximate String Matching Using a Bidirectional Index" (2016).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from proofmill.llm.batches import sizes_to_offsets

_DELIMITER = 0
_LEFT, _RIGHT = -1, 1


def _rank_rotations(text: np.ndarray) -> np.ndarray:
    """Rank the rotations of a text by prefix doubling. All rotations must be distinct."""
    ranks = text
    n_ranks = int(text.max()) + 1
    width = 1
    while n_ranks < len(text):
        while n_ranks < 1 << 31:
            ranks = ranks * n_ranks + np.roll(ranks, -width)
            n_ranks = n_ranks**2
            width = 2 * width
        values, ranks = np.unique(ranks, return_inverse=True)
        n_ranks = len(values)
    return ranks


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a cyclic text, stored as a wavelet matrix to handle large alphabets cheaply."""

    def __init__(self, text: np.ndarray):
        symbols = np.empty_like(text)
        symbols[_rank_rotations(text)] = np.roll(text, 1)
        self._levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_clear = symbols >> bit & 1 == 0
            self._levels.append((1 << bit, sizes_to_offsets(is_clear)))
            symbols = np.concatenate((symbols[is_clear], symbols[~is_clear]))
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._to_rank = sizes_to_offsets(np.bincount(text))[:-1]
        self._to_rank[symbols[run_starts]] -= run_starts

    def prepend(
        self, low: np.ndarray, size: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prepend a symbol to each interval. Return its new start, size and count of rows with a smaller BWT symbol."""
        high, n_smaller = low + size, np.zeros_like(low)
        for bit, zeros in self._levels:
            is_set = symbols & bit > 0
            zeros_low = zeros[low]
            zeros_high = zeros[high]
            n_smaller += is_set * (zeros_high - zeros_low)
            low = np.where(is_set, zeros[-1] + low - zeros_low, zeros_low)
            high = np.where(is_set, zeros[-1] + high - zeros_high, zeros_high)
        return low + self._to_rank[symbols], high - low, n_smaller

    def preceding(
        self, low: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols preceding each interval's rows, as parallel interval index and symbol arrays."""
        high, interval_idx, symbols = (
            low + size,
            np.arange(len(low)),
            np.zeros_like(low),
        )
        for bit, zeros in self._levels:
            low, high = (
                np.concatenate((zeros[end], zeros[-1] + end - zeros[end]))
                for end in (low, high)
            )
            non_empty = np.flatnonzero(low < high)
            interval_idx = np.tile(interval_idx, 2)[non_empty]
            symbols = np.concatenate((symbols, symbols | bit))[non_empty]
            low, high = low[non_empty], high[non_empty]
        return interval_idx, symbols


class _Matches(NamedTuple):
    """Partial matches, each with a query index, the next text position to read, and forward and backward intervals."""

    query: np.ndarray
    at: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    size: np.ndarray

    def pick(self, selection: np.ndarray) -> "_Matches":
        return _Matches(*(field[selection] for field in self))

    def moved(self, step: int) -> "_Matches":
        return self._replace(at=self.at + step)


def _concat_matches(parts: Sequence[_Matches]) -> _Matches:
    return _Matches(*map(np.concatenate, zip(*parts)))


class WordIndex:
    """An index over distinct, non-empty words in code-point order, so each word's id is also the rank of its suffix."""

    def __init__(self, words: Sequence[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = np.cumsum(np.bincount(code_points) > 0)[code_points]
        self._text = np.insert(symbols, sizes_to_offsets(self.lengths), _DELIMITER)
        self._starts = sizes_to_offsets(self.lengths + 1)[:-1] + 1
        self._transforms = {
            _LEFT: _BurrowsWheelerTransform(self._text[:-1]),
            _RIGHT: _BurrowsWheelerTransform(self._text[:0:-1]),
        }

    def one_edit_away(
        self, words: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each of `words` with the indexed words reachable by one substitution or insertion.

        Only matches whose first difference is at a position in [`low`, `high`) are returned. A word of m symbols has
        positions 0 to m, and the range must lie entirely on one side of its midpoint, (m + 1) // 2.
        """
        starts = self._starts[words]
        middle = starts + (self.lengths[words] + 1) // 2
        low = starts + low
        high = starts + high
        results = []
        for step, mask in ((_RIGHT, low >= middle), (_LEFT, low < middle)):
            query_idx = np.flatnonzero(mask)
            search_starts = middle - (step == _LEFT)
            zeros = np.zeros_like(query_idx)
            initial_matches = _Matches(
                query_idx,
                search_starts[query_idx] - step,
                zeros,
                zeros,
                zeros + len(self._text) - 1,
            )
            half_matches = self._read_to_delimiter(initial_matches, -step)
            edited_matches = self._make_one_error(
                half_matches._replace(at=search_starts[half_matches.query]),
                step,
                low,
                high,
            )
            results.append(
                self._read_to_delimiter(
                    _concat_matches(
                        [half_matches.pick(query_idx[:0]), *edited_matches]
                    ),
                    step,
                )
            )
        full_matches = _concat_matches(results)
        return words[full_matches.query], full_matches.forward

    def _extend(self, matches: _Matches, symbols: np.ndarray, step: int) -> _Matches:
        if step == _LEFT:
            forward, size, n_smaller = self._transforms[step].prepend(
                matches.forward, matches.size, symbols
            )
            return matches._replace(
                forward=forward, backward=matches.backward + n_smaller, size=size
            )
        backward, size, n_smaller = self._transforms[step].prepend(
            matches.backward, matches.size, symbols
        )
        return matches._replace(
            forward=matches.forward + n_smaller, backward=backward, size=size
        )

    def _read_to_delimiter(self, matches: _Matches, step: int) -> _Matches:
        """Extend each match through the rest of its word and the delimiter, keeping only exact extensions."""
        finished = [matches.pick(matches.query[:0])]
        while len(matches.query):
            symbols = self._text[matches.at]
            matches = self._extend(matches, symbols, step).moved(step)
            has_match = matches.size > 0
            at_delimiter = symbols == _DELIMITER
            if at_delimiter.any():
                finished.append(matches.pick(has_match & at_delimiter))
            matches = matches.pick(has_match & ~at_delimiter)
        return _concat_matches(finished)

    def _make_one_error(
        self, exact_matches: _Matches, step: int, low: np.ndarray, high: np.ndarray
    ) -> Iterator[_Matches]:
        """Scan the other half of each word, yielding substitution and insertion branches wherever the index differs."""
        while len(exact_matches.query):
            ranks = exact_matches.forward if step == _LEFT else exact_matches.backward
            match_idx, symbols = self._transforms[step].preceding(
                ranks, exact_matches.size
            )
            branches = self._extend(exact_matches.pick(match_idx), symbols, step)
            expected = self._text[branches.at]
            is_substitution, is_insertion = (
                (symbols != _DELIMITER)
                & (symbols != self._text[position])
                & (low[branches.query] <= position)
                & (position < high[branches.query])
                for position in (branches.at, branches.at + (step == _LEFT))
            )
            if is_substitution.any() or is_insertion.any():
                yield branches.pick(is_substitution & (expected != _DELIMITER)).moved(
                    step
                )
                yield branches.pick(is_insertion)
            exact_matches = branches.pick(
                (symbols == expected) & (expected != _DELIMITER)
            ).moved(step)
