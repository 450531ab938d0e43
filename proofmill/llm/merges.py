"""Apply the ranked merges of a BPE vocabulary to many independent fragments."""

import heapq
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pandas as pd

from proofmill.llm.batches import sizes_to_offsets

_DELETED = -1
_MATRIX_WIDTH = 40


class MergeTable:
    """BPE merge rules as (left id, right id, merged id), in priority order. Ties go to the leftmost pair."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        left, right, self._merged = np.array(list(merges), np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)

    @classmethod
    def of_model(cls, model: dict) -> "MergeTable":
        """Build a merge table from the `model` section of a `tokenizers` file."""
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each fragment `symbols[offsets[i]:offsets[i + 1]]`; return the flat ids and their offsets.

        Short fragments of equal width are batched into a matrix; after one merge per row, they join the next narrower
        matrix. The rare long fragments use a heap, which keeps their cost near linear.
        """
        starts, widths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(symbols), _DELETED, np.int32)
        is_long = widths > _MATRIX_WIDTH
        for start, width in zip(starts[is_long], widths[is_long]):
            ids[start : start + width] = self._merge_long(
                symbols[start : start + width]
            )

        row_starts = starts[:0]
        rows = np.empty((0, _MATRIX_WIDTH), np.int32)
        ranks = np.empty((0, _MATRIX_WIDTH - 1), np.uint32)
        for width in range(_MATRIX_WIDTH, 0, -1):
            new_starts = starts[widths == width]
            new_rows = symbols[new_starts[:, None] + np.arange(width)]
            row_starts = np.concatenate((row_starts, new_starts))
            rows = np.concatenate((rows, new_rows))
            ranks = np.concatenate(
                (ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:]))
            )
            can_merge = (ranks < len(self._merged)).any(axis=1)
            ids[row_starts[~can_merge, None] + np.arange(width)] = rows[~can_merge]
            if width > 1:
                row_starts, (rows, ranks) = row_starts[can_merge], self._merge_best(
                    rows[can_merge], ranks[can_merge]
                )
        is_valid = ids != _DELETED
        return ids[is_valid], sizes_to_offsets(is_valid)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Pairs without a merge rule get the maximum uint32 value."""
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge_best(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_idx = np.arange(len(rows))
        merge_pos = ranks.argmin(axis=1)
        before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
        rows = np.where(before_merge, rows[:, :-1], rows[:, 1:])
        rows[row_idx, merge_pos] = self._merged[ranks[row_idx, merge_pos]]
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for changed_pos in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((changed_pos >= 0) & (changed_pos < ranks.shape[1]))
            column = changed_pos[row]
            ranks[row, column] = self._ranks(rows[row, column], rows[row, column + 1])
        return rows, ranks

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        ids = symbols.tolist()
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < len(ids):
                left, right = ids[pos], ids[next_pos[pos]]
                if (rank := self._rank_of_pair.get(left << 32 | right)) is not None:
                    heapq.heappush(heap, (rank, pos, left, right))

        for pos in range(len(ids)):
            push_candidate(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if (
                ids[pos] == left
                and (right_pos := next_pos[pos]) < len(ids)
                and ids[right_pos] == right
            ):
                ids[pos], ids[right_pos] = int(self._merged[rank]), _DELETED
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return ids
