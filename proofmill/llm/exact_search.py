"""Exact top-k inner-product search by columnar branch and bound.

Inner products are accumulated over blocks of dimensions. The remaining dimensions contribute at most the product of
the two vectors' residual norms, so a candidate that cannot reach a query's k-th best score is pruned early.
See de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN Search on Vertically Decomposed Data" (2002).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from proofmill.llm.vectors import (
    CELL_CANDIDATES,
    CELL_QUERIES,
    ColumnarVectors,
    TopKCandidates,
    search_cells,
    prune_pairs,
    filter_valid_vectors,
)
from proofmill.scratch import materialize, materialize_with_metric

_ROUNDING_TOLERANCE = 1e-6


def _compute_residual_norms(vectors: ColumnarVectors) -> np.ndarray:
    """Compute each vector's norm over the dimensions after each block, padded to cover rounding error in a product."""
    suffix_norms = np.sqrt(np.cumsum(vectors.block_mass[::-1], axis=0)[::-1])
    return (
        np.vstack((suffix_norms[1:], np.zeros_like(suffix_norms[0])))
        + _ROUNDING_TOLERANCE * suffix_norms[0]
    )


def branch_and_bound(top_candidates: TopKCandidates) -> pa.Table:
    """Search one cell, processing the highest-weight dimensions first so that the bounds tighten early."""
    matrices = top_candidates.queries, top_candidates.candidates
    dimension_weights = math.prod(
        np.square(matrix, dtype=float).sum(axis=0) for matrix in matrices
    )
    queries, candidates = (
        ColumnarVectors(matrix[:, np.argsort(-dimension_weights)])
        for matrix in matrices
    )
    query_residuals = _compute_residual_norms(queries)
    candidate_residuals = _compute_residual_norms(candidates)

    def can_reach_threshold(
        block: int, query: np.ndarray, candidate: np.ndarray, partial_scores: np.ndarray
    ) -> np.ndarray:
        return (
            partial_scores
            + query_residuals[block][query] * candidate_residuals[block][candidate]
            >= top_candidates.thresholds[query]
        )

    for query_idx, tile in top_candidates.tiles(
        np.arange(len(top_candidates.queries)), 0, len(top_candidates.candidates)
    ):
        top_candidates.offer(
            *prune_pairs(queries, candidates, query_idx, tile, can_reach_threshold)
        )
    return top_candidates.table()


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    cell_queries: int = CELL_QUERIES,
    cell_candidates: int = CELL_CANDIDATES,
) -> DataFrame:
    """Return up to k candidates per query with the largest inner products, as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact integers if both embeddings
    are integral, and doubles otherwise. Ties go to the smaller id. Rows with a null id, a null vector or a null or
    non-finite component are dropped, and shorter vectors are zero-padded. A query never matches a row with its own id.
    Duplicate candidates are ranked separately, and queries with the same id share one ranking. Empty input gives empty
    output. An integer score that overflows 64 bits is ranked by its exact value and clamped in the output.

    Both inputs are hash-partitioned by a generated row id, so identical vectors cause no skew. Nothing is broadcast.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    score_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, candidates = (
        filter_valid_vectors(df, score_type).withColumn(
            "serial", F.monotonically_increasing_id()
        )
        for df in (queries, candidates)
    )
    queries, n_queries = materialize_with_metric(queries, "queries", "count(*)")
    candidates = materialize(candidates, "vectors")
    n_candidates, dimensions = candidates.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    n_blocks = math.ceil(n_queries / cell_queries) or 1
    n_shards = math.ceil(n_candidates / cell_candidates) or 1

    def assign_bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash("serial"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return branch_and_bound(
            TopKCandidates(query_table, candidate_table, dimensions or 1, k)
        )

    return search_cells(
        queries.select(
            "vec_id",
            "embedding",
            explode_buckets(n_shards).alias("shard"),
            assign_bucket(n_blocks).alias("block"),
        ),
        candidates.select(
            "vec_id",
            "embedding",
            assign_bucket(n_shards).alias("shard"),
            explode_buckets(n_blocks).alias("block"),
        ),
        search_cell,
        score_type,
        k,
    )
