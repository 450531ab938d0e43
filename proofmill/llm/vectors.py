"""Shared vector search utilities: input validation, columnar layout, candidate pruning and top-k selection."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofmill.llm.batches import repartition_by_keys, enumerate_runs

BLOCK_DIMENSIONS = 16
CELL_QUERIES = 4096
CELL_CANDIDATES = 8192

_TILE_PAIRS = 1 << 17
_SPARSE_DENSITY_THRESHOLD = 1 / 16
_EXACT_PAIRS = 1 << 12
_MAX_SCORE = 2**63 - 1
_WIDE_KEY_BYTES = 20

CandidateFilter = Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
"""Maps (block index, query indexes, candidate indexes, partial inner products) to a mask of pairs to keep."""


def filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Select `vec_id` and `embedding` from rows with a non-null id and only finite vector components."""
    all_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = df.filter(F.col("vec_id").isNotNull() & all_finite)
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )


def matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded or truncated to the candidates' `dimensions`."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    padded = np.zeros(
        (len(vectors), max(dimensions, lengths.max(initial=0))), values.dtype
    )
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded[:, :dimensions]


class ColumnarVectors:
    """Vectors in columnar layout: `blocks[b]` has one row per dimension in the block and one column per vector."""

    def __init__(self, vectors: np.ndarray):
        columns = np.ascontiguousarray(vectors.T, float)
        self.blocks = np.split(
            columns, range(BLOCK_DIMENSIONS, len(columns), BLOCK_DIMENSIONS)
        )
        self.block_mass = np.array(
            [np.einsum("dv,dv->v", block, block) for block in self.blocks]
        )


def prune_pairs(
    queries: ColumnarVectors,
    candidates: ColumnarVectors,
    query_tile: np.ndarray,
    candidate_tile: np.ndarray,
    candidate_filter: CandidateFilter,
) -> tuple[np.ndarray, np.ndarray]:
    """Accumulate inner products block by block, pruning query-candidate pairs after each block.

    Pairs start in a dense matrix, from which fully pruned candidates are dropped. Once few pairs remain, the scan
    switches to a sparse list of index pairs.
    """
    query_idx = query_tile[:, None]
    candidate_idx = candidate_tile
    partial_scores = 0.0
    keep_mask = True
    for block_idx, (left, right) in enumerate(zip(queries.blocks, candidates.blocks)):
        if query_idx.ndim == 1:
            partial_scores = partial_scores + np.einsum(
                "dp,dp->p", left[:, query_idx], right[:, candidate_idx]
            )
            keep_mask = candidate_filter(
                block_idx, query_idx, candidate_idx, partial_scores
            )
            query_idx = query_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
            partial_scores = partial_scores[keep_mask]
            continue
        partial_scores = (
            partial_scores + left[:, query_tile].T @ right[:, candidate_idx]
        )
        keep_mask = keep_mask & candidate_filter(
            block_idx, query_idx, candidate_idx, partial_scores
        )
        if (
            np.count_nonzero(keep_mask) <= _SPARSE_DENSITY_THRESHOLD * keep_mask.size
            or block_idx == len(queries.blocks) - 1
        ):
            row, column = np.nonzero(keep_mask)
            query_idx = query_tile[row]
            candidate_idx = candidate_idx[column]
            partial_scores = partial_scores[row, column]
        elif not (is_active := keep_mask.any(axis=0)).all():
            candidate_idx = candidate_idx[is_active]
            partial_scores = partial_scores[:, is_active]
            keep_mask = keep_mask[:, is_active]
    return query_idx, candidate_idx


class TopKCandidates:
    """Running top-k candidates per query in a cell. `thresholds` holds the minimum score to enter each top k."""

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
    ):
        self._query_ids = queries["vec_id"].to_numpy()
        self._ids = candidates["vec_id"].to_numpy()
        self._k = k
        self.queries, self.candidates = (
            matrix(table["embedding"], dimensions) for table in (queries, candidates)
        )
        self.thresholds = np.full(len(queries), -np.inf)
        self._score_type = _score_type(self.queries, self.candidates)
        self._entries = [
            (np.empty(0, int), np.empty(0, int), np.empty(0, self._score_type))
        ]
        self._unsorted = self._scanned = 0

    def tiles(
        self, query_idx: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split queries and a candidate range into tiles. Early tiles are narrow to initialize thresholds cheaply."""
        while start < end:
            candidate_tile = np.arange(
                start, min(end, start + min(max(self._scanned, 2 * self._k), 1024))
            )
            start, self._scanned = start + len(candidate_tile), self._scanned + len(
                candidate_tile
            )
            for offset in range(
                0,
                len(query_idx),
                queries_per_tile := _TILE_PAIRS // len(candidate_tile),
            ):
                yield query_idx[offset : offset + queries_per_tile], candidate_tile

    def offer(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        """Score pairs exactly on the original vectors and buffer them for top-k selection, excluding self-matches."""
        not_self = self._query_ids[query_idx] != self._ids[candidate_idx]
        query_idx = query_idx[not_self]
        candidate_idx = candidate_idx[not_self]
        for offset in range(0, len(query_idx), _EXACT_PAIRS):
            left, right = (
                query_idx[offset : offset + _EXACT_PAIRS],
                candidate_idx[offset : offset + _EXACT_PAIRS],
            )
            operands = (
                vectors.astype(self._score_type, copy=False)
                for vectors in (self.queries[left], self.candidates[right])
            )
            self._entries.append(
                (left, self._ids[right], np.einsum("pd,pd->p", *operands))
            )
        self._unsorted += len(query_idx)
        if self._unsorted >= len(self.thresholds) * self._k:
            self._settle()

    def table(self) -> pa.Table:
        """Return the top-k results as an Arrow table.

        An integer `score` is clamped to the 64-bit range. At those limits, `wide` holds the full value as an
        order-preserving binary sort key.
        """
        query_idx, ids, scores = self._settle()
        wide_keys = pa.nulls(len(scores), pa.binary())
        if scores.dtype == object:
            wide_keys = pa.array(map(_encode_wide_key, scores), pa.binary())
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        return pa.table(
            {
                "query_id": self._query_ids[query_idx],
                "vec_id": ids,
                "score": scores,
                "wide": wide_keys,
            }
        )

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, ids, scores = (
            np.concatenate(column) for column in zip(*self._entries)
        )
        order = np.lexsort((ids, -scores, query_idx))
        _, ranks = enumerate_runs(np.bincount(query_idx))
        kth_idx = order[ranks == self._k - 1]
        top_k_idx = order[ranks < self._k]
        self.thresholds[query_idx[kth_idx]] = scores[kth_idx]
        self._entries, self._unsorted = [
            (query_idx[top_k_idx], ids[top_k_idx], scores[top_k_idx])
        ], 0
        return self._entries[0]


def _score_type(queries: np.ndarray, candidates: np.ndarray) -> np.dtype:
    """Return the vectors' dtype, or object (Python ints) if an integer inner product could overflow 64 bits."""
    if queries.dtype.kind == "f":
        return queries.dtype
    max_norms = (
        np.linalg.norm(vectors, axis=1).max(initial=0)
        for vectors in (queries, candidates)
    )
    return queries.dtype if math.prod(max_norms) < _MAX_SCORE / 2 else np.dtype(object)


def _encode_wide_key(score: int) -> bytes | None:
    return (
        (score + 256**_WIDE_KEY_BYTES // 2).to_bytes(_WIDE_KEY_BYTES)
        if abs(score) >= _MAX_SCORE
        else None
    )


def search_cells(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    search_fn: Callable,
    score_type: str,
    k: int,
) -> DataFrame:
    """Cogroup both inputs by cell (`shard`, `block`), apply `search_fn` and merge the results into a top k per query."""
    # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
    aliased_dfs = (df.toDF(*df.columns) for df in (queries_df, candidates_df))
    query_groups, candidate_groups = (
        repartition_by_keys(df, "shard", "block").groupBy("shard", "block")
        for df in aliased_dfs
    )
    matches_df = query_groups.cogroup(candidate_groups).applyInArrow(
        search_fn, f"query_id long, vec_id long, score {score_type}, wide binary"
    )
    return top_k_per_query(matches_df, k, F.desc("wide"), "vec_id").select(
        "query_id", "rank", "vec_id", "score"
    )


def top_k_per_query(
    matches_df: DataFrame, k: int, *tie_breakers: Column | str
) -> DataFrame:
    """Return the k highest-scoring rows per query. Spark also applies this limit in each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), *tie_breakers)
    )
    return matches_df.withColumn("rank", rank).filter(F.col("rank") <= k)
