"""Per-cell pruning and verification for the similarity join. Pairs are materialized only here, in bounded batches.

An input batch holds complete cells of bounded size, sorted by `cell` and `side`. A cell compares one tile of a bucket
with itself (side SAME), or its LEFT tile with its RIGHT tile.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from proofmill.kernels.components import label_components
from proofmill.llm.batches import (
    enumerate_runs,
    slice_by_weight,
    slice_by_bytes,
    unpack_binary,
)
from proofmill.llm.minhash import CandidatePruner, SimilaritySettings

SAME, LEFT, RIGHT = 0, 1, 2

_PAIR_BATCH_SIZE = 1 << 17
_MAX_MATRIX_ELEMENTS = 1 << 22
_DENSE_PAIRS_PER_MEMBER = 4


def _get_cell_offsets(cells: pa.RecordBatch) -> np.ndarray:
    keys = cells["cell"].to_numpy()
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def _generate_candidate_pairs(
    cells: pa.RecordBatch, settings: SimilaritySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    pruner = CandidatePruner(
        unpack_binary(cells["signature"], np.uint16)[0].reshape(len(cells), -1),
        settings,
    )
    sides = cells["side"].to_numpy()
    bands = cells["band"].to_numpy()
    offsets = _get_cell_offsets(cells)
    cell_ends = np.repeat(offsets[1:], np.diff(offsets))
    right_counts = np.repeat(
        np.add.reduceat(sides == RIGHT, offsets[:-1]), np.diff(offsets)
    )
    pair_counts = np.select(
        [sides == SAME, sides == LEFT],
        [cell_ends - np.arange(len(cells)) - 1, right_counts],
    )
    for band in np.unique(bands):
        rows = np.flatnonzero(bands == band)
        for chunk in slice_by_weight(pair_counts[rows], _PAIR_BATCH_SIZE):
            row_idx, pair_idx = enumerate_runs(pair_counts[rows[chunk]])
            left = rows[chunk][row_idx]
            yield pruner.plausible(
                *pruner.first_met(left, cell_ends[left] - 1 - pair_idx, band)
            )


def filter_candidate_members(
    cells: pa.RecordBatch, settings: SimilaritySettings
) -> pa.RecordBatch:
    """Keep rows that belong to at least one candidate pair after pruning. Only their texts need to be fetched."""
    is_candidate = np.zeros(len(cells), bool)
    for left, right in _generate_candidate_pairs(cells, settings):
        is_candidate[left] = is_candidate[right] = True
    return cells.filter(is_candidate)


def compute_verified_links(
    batch: pa.RecordBatch, settings: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Yield each linked `text_key` with its neighbors' total `copies` as `links`, and its local component `root`."""
    offsets = _get_cell_offsets(batch)
    cell_costs = (
        np.add.reduceat(batch["shingles"].to_numpy(), offsets[:-1])
        + np.diff(offsets) ** 2
    )
    for chunk in slice_by_weight(cell_costs, 2 * _PAIR_BATCH_SIZE):
        cells = batch[offsets[chunk.start] : offsets[chunk.stop]]
        left, right = (
            np.concatenate(side)
            for side in zip(*_generate_candidate_pairs(cells, settings))
        )
        order = np.argsort(left, kind="stable")
        left, right = left[order], right[order]
        is_linked = (
            _compute_similarities(cells, left, right, settings) >= settings.threshold
        )
        if is_linked.any():
            yield _summarise_links(cells, left[is_linked], right[is_linked])


def _compute_similarities(
    cells: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    settings: SimilaritySettings,
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair. Pairs must be sorted by `left`."""
    shingle_sets = []
    for chunk in slice_by_bytes(cells["text"]):
        shingles, offsets = settings.shingles(cells["text"][chunk])
        shingle_sets += [
            pd.unique(shingles[start:end]) for start, end in pairwise(offsets)
        ]
    intersection_sizes = np.zeros(len(left))
    for start, end in pairwise(_get_cell_offsets(cells)):
        pairs = slice(*np.searchsorted(left, (start, end)))
        intersection_sizes[pairs] = _compute_intersection_sizes(
            shingle_sets[start:end], left[pairs] - start, right[pairs] - start
        )
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
):
    """Compute intersection sizes pair by pair, or with an incidence matrix product when there are many pairs."""
    if len(left) <= _DENSE_PAIRS_PER_MEMBER * len(sets):
        return [
            len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            for i, j in zip(left, right)
        ]
    set_idx, _ = enumerate_runs([len(shingles) for shingles in sets])
    codes, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    set_idx = set_idx[is_shared[codes]]
    col_idx = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(sets), len(sets)))
    block_width = min(is_shared.sum(), _MAX_MATRIX_ELEMENTS // len(sets)) + 1
    for block_start in range(0, is_shared.sum(), block_width):
        in_block = (block_start <= col_idx) & (col_idx < block_start + block_width)
        incidence = np.zeros((len(sets), block_width), np.float32)
        incidence[set_idx[in_block], col_idx[in_block] - block_start] = 1
        overlaps += incidence @ incidence.T
    return overlaps[left, right]


def _summarise_links(
    cells: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    copies = cells["copies"].to_numpy()
    keys = cells["text_key"]
    link_counts = np.bincount(left, copies[right], len(cells)) + np.bincount(
        right, copies[left], len(cells)
    )
    (forest,) = label_components(
        [pa.record_batch({"source": left, "target": right})], len(left)
    )
    vertices = forest["vertex"].to_numpy()
    roots = forest["component"]
    return pa.record_batch(
        {
            "text_key": keys.take(vertices),
            "links": link_counts[vertices].astype(np.int64),
            "root": keys.take(roots),
        }
    )
