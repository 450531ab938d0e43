"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index and ADSampling.

Each vector is assigned to the inverted list of its nearest centroid, and a query probes its nearest lists. After a
random rotation, the fraction of a squared distance that falls in the leading dimensions has a known distribution. A
hypothesis test can therefore prune candidates whose partial distance is too large for the top k. See Gao and Long,
"High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance Comparison Operations"
(2023).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofmill.llm.batches import sizes_to_offsets, lists, broadcast_model
from proofmill.llm.exact_search import top_k
from proofmill.llm.vectors import (
    BLOCK_DIMENSIONS,
    CELL_CANDIDATES,
    CELL_QUERIES,
    ColumnarVectors,
    TopKCandidates,
    top_k_per_query,
    matrix,
    search_cells,
    prune_pairs,
    filter_valid_vectors,
)
from proofmill.scratch import materialize
from proofmill.session import run_concurrently

_ROUNDING_TOLERANCE = 1e-12
_ROUTING_BATCH_ROWS = 1024
_MIN_SHARD_ROWS = 512
_SHARDS_PER_CORE = 2


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching an index.

    Up to `max_lists` centroids are fitted on at most `sample_rows` vectors, but every vector is indexed. The probe
    count is calibrated to reach `list_recall`, using at most `calibration_queries` indexed vectors as queries.
    Calibration runs once per index, for every k up to `calibration_depth`. `significance` is the probability that a
    single test prunes a candidate that only just qualifies for the top k.
    """

    sample_rows: int = 32_768
    max_lists: int = 2048
    list_recall: float = 0.97
    calibration_queries: int = 256
    calibration_depth: int = 32
    significance: float = 0.002
    cell_queries: int = CELL_QUERIES
    cell_candidates: int = CELL_CANDIDATES
    seed: int = 0


@dataclass(frozen=True)
class Index:
    """A sharded IVF index. `vectors` holds every indexed vector with its `list` and `shard`.

    List l occupies `spans[l]` shards starting at `first_shards[l]`. A top-k search probes `probes[k - 1]` lists.
    """

    vectors: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    first_shards: np.ndarray
    spans: np.ndarray
    probes: np.ndarray
    settings: IndexSettings


def _filter_searchable_vectors(rows: DataFrame) -> DataFrame:
    return filter_valid_vectors(rows, "double").filter(
        F.exists("embedding", lambda x: x != 0)
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), 1e-150)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]


def _sample_by_hash(vectors: DataFrame, rows: int, limit: int) -> DataFrame:
    """Sample at most `limit` of `rows` rows by hash. Prefiltering stops every task from sending `limit` rows."""
    row_hash = F.xxhash64("vec_id", "embedding")
    return (
        vectors.filter(F.pmod(row_hash, F.lit(max(rows, 1))) < 2 * limit)
        .orderBy(row_hash)
        .limit(limit)
    )


def _fit_spherical_kmeans(
    sample: np.ndarray, count: int, rounds: int = 8
) -> np.ndarray:
    centroids, sample_t = np.unique(sample[:count], axis=0), np.ascontiguousarray(
        sample.T
    )
    chunks = np.array_split(
        np.float32(sample), math.ceil(len(sample) / _ROUTING_BATCH_ROWS)
    )
    for _ in range(rounds):
        centroids_t = np.float32(centroids.T)
        nearest = np.concatenate(
            [(chunk @ centroids_t).argmax(axis=1) for chunk in chunks]
        )
        sums = np.column_stack(
            [np.bincount(nearest, feature, len(centroids)) for feature in sample_t]
        )
        centroids = _l2_normalize(centroids + sums)
    return centroids


def _lookup_by_list(values: np.ndarray, name: str = "list") -> Column:
    """Look up a per-list integer in an array literal. `max_lists` bounds the literal's size in the query plan."""
    return F.expr(f"array({','.join(f'{value}L' for value in values)})[{name}]")


def _score_centroids(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple]:
    """Yield bounded chunks of rows along with their inner products with every centroid."""
    for batch in batches:
        for offset in range(0, len(batch), _ROUTING_BATCH_ROWS):
            chunk = batch.slice(offset, _ROUTING_BATCH_ROWS)
            yield chunk, matrix(chunk["embedding"], centroids.shape[1]) @ centroids.T


def build_index(rows: DataFrame, settings: IndexSettings = IndexSettings()) -> Index:
    """Build an IVF index from `vec_id` and `embedding`, ignoring other columns.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Short vectors are
    zero-padded. To bound shard size, small lists share a shard and large lists are split across several. Small
    tables get smaller shards to keep all cores busy. An empty table produces an empty index.
    """
    vectors = _filter_searchable_vectors(rows)
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample_table = _sample_by_hash(vectors, count, settings.sample_rows).toArrow()
    sample = matrix(sample_table["embedding"], dimensions or 1)
    nlist = min(settings.max_lists, math.isqrt(count))
    centroids = (
        _fit_spherical_kmeans(_l2_normalize(sample), nlist)
        if len(sample)
        else np.ones((1, dimensions or 1))
    )
    centroids_bc = broadcast_model(rows.sparkSession, centroids)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, scores in _score_centroids(batches, centroids_bc.value):
            yield chunk.append_column(
                "list", pa.array(scores.argmax(axis=1), pa.int32())
            )

    assigned_df = vectors.mapInArrow(
        assign_lists, "vec_id long, embedding array<double>, list int"
    )
    assigned_df = materialize(
        assigned_df.withColumn("serial", F.monotonically_increasing_id()), "index"
    )
    # The first rows of the sample seeded the centroids, so use the last rows as calibration queries.
    query_sample = sample_table[-settings.calibration_queries :]
    list_counts, probes = run_concurrently(
        rows.sparkSession,
        assigned_df.groupBy("list").count().toArrow,
        lambda: _calibrate(
            assigned_df,
            centroids,
            query_sample,
            settings.calibration_depth,
            settings.list_recall,
        ),
    )
    sizes = np.bincount(
        list_counts[0].to_numpy(), list_counts[1].to_numpy(), len(centroids)
    ).astype(np.int64)
    target_shard_rows = math.ceil(
        count / _SHARDS_PER_CORE / rows.sparkSession.sparkContext.defaultParallelism
    )
    shard_rows = min(settings.cell_candidates, max(target_shard_rows, _MIN_SHARD_ROWS))
    first_shards = sizes_to_offsets(sizes)[:-1] // shard_rows
    spans = np.maximum(sizes // shard_rows, 1)
    shard = _lookup_by_list(first_shards) + F.pmod(
        F.hash("serial"), _lookup_by_list(spans)
    )
    sharded_df = assigned_df.select("vec_id", "embedding", "list", shard.alias("shard"))
    return Index(sharded_df, centroids, sizes, first_shards, spans, probes, settings)


def _calibrate(
    vectors: DataFrame,
    centroids: np.ndarray,
    queries: pa.Table,
    depth: int,
    recall: float,
) -> np.ndarray:
    """Return the probe count needed to reach `recall` on the sample queries, for each k up to `depth`.

    The small query sample is broadcast and each task returns only its top matches per query, so no vectors are
    shuffled.
    """
    ids = queries["vec_id"].to_numpy()
    query_vectors = matrix(queries["embedding"], centroids.shape[1])
    queries_bc = broadcast_model(vectors.sparkSession, query_vectors)

    def find_local_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, list_ids = np.full((len(ids), depth), -np.inf), np.zeros(
            (len(ids), depth), np.int32
        )
        for chunk, products in _score_centroids(batches, queries_bc.value):
            products[chunk["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            scores = np.hstack((scores, products.T))
            list_ids = np.hstack(
                (list_ids, np.broadcast_to(chunk["list"].to_numpy(), products.T.shape))
            )
            top_idx = np.argpartition(scores, -depth, axis=1)[:, -depth:]
            scores, list_ids = (
                np.take_along_axis(array, top_idx, axis=1)
                for array in (scores, list_ids)
            )
        valid_idx = np.nonzero(scores > -np.inf)
        yield pa.record_batch(
            {
                "query_id": valid_idx[0],
                "list": list_ids[valid_idx],
                "score": scores[valid_idx],
            }
        )

    schema = "query_id long, list int, score double"
    top_df = vectors.select("vec_id", "embedding", "list").mapInArrow(
        find_local_top_k, schema
    )
    query_idx, list_id, rank = (
        c.to_numpy()
        for c in top_k_per_query(top_df, depth, "list").drop("score").toArrow().columns
    )
    if not len(query_idx):
        return np.full(depth, len(centroids))
    list_ranks = np.argsort(np.argsort(-query_vectors @ centroids.T))[
        query_idx, list_id
    ]
    return np.array(
        [
            np.quantile(list_ranks[rank <= k], recall, method="higher") + 1
            for k in range(1, depth + 1)
        ]
    )


def estimate_probe_count(index: Index, queries: DataFrame, k: int) -> int:
    """Calibrate the probe count on a bounded query sample, for queries distributed unlike the indexed vectors."""
    queries = _filter_searchable_vectors(queries)
    settings = index.settings
    query_sample = _sample_by_hash(
        queries, queries.count(), settings.calibration_queries
    ).toArrow()
    return int(
        _calibrate(
            index.vectors, index.centroids, query_sample, k, settings.list_recall
        )[-1]
    )


def compute_rejection_thresholds(dimensions: int, significance: float) -> np.ndarray:
    """Return, per block, the cumulative fraction of squared norm that is exceeded with probability `significance`.

    For a randomly rotated vector, the fraction in d of D dimensions follows Beta(d / 2, (D - d) / 2). The density is
    integrated with the substitution fraction = sin(angle) ** 2, which removes its singularities.
    """
    angles = np.linspace(0, np.pi / 2, 8192)[1:-1]
    thresholds = []
    for scanned in range(BLOCK_DIMENSIONS, dimensions, BLOCK_DIMENSIONS):
        log_density = (scanned - 1) * np.log(np.sin(angles)) + (
            dimensions - scanned - 1
        ) * np.log(np.cos(angles))
        cumulative = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds.append(
            np.sin(
                angles[np.searchsorted(cumulative, (1 - significance) * cumulative[-1])]
            )
            ** 2
        )
    return np.array([*thresholds, 1])


def adaptive_scan(
    query_rows: pa.Table,
    index_rows: pa.Table,
    rotation: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> pa.Table:
    """Search one cell, scanning each inverted list against the queries that probe it."""
    index_rows = index_rows.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    query_rows = query_rows.sort_by("vec_id")
    top = TopKCandidates(query_rows, index_rows, len(rotation), k)
    queries, candidates = (
        ColumnarVectors(_l2_normalize(side) @ rotation)
        for side in (top.queries, top.candidates)
    )
    query_norms = _l2_norms(top.queries)
    candidate_norms = _l2_norms(top.candidates)
    query_half_sq, candidate_half_sq = (
        np.cumsum(side.block_mass, axis=0) / 2 for side in (queries, candidates)
    )

    def should_keep(
        block: int, query: np.ndarray, candidate: np.ndarray, partial: np.ndarray
    ) -> np.ndarray:
        """Test the partial distance against the top-k cutoff, both as half squared distances between unit vectors."""
        cutoff = (
            1
            + _ROUNDING_TOLERANCE
            - top.thresholds[query] / query_norms[query] / candidate_norms[candidate]
        )
        return (
            query_half_sq[block][query] + candidate_half_sq[block][candidate] - partial
            <= thresholds[block] * cutoff
        )

    probed_lists = query_rows["lists"].combine_chunks()
    query_idx = probed_lists.value_parent_indices().to_numpy()
    probed_lists = probed_lists.flatten().to_numpy()
    list_ids, starts, sizes = np.unique(
        index_rows["list"].to_numpy(), return_index=True, return_counts=True
    )
    for list_id, start, size in zip(list_ids, starts, sizes):
        for query_tile, candidate_tile in top.tiles(
            query_idx[probed_lists == list_id], start, start + size
        ):
            top.offer(
                *prune_pairs(
                    queries, candidates, query_tile, candidate_tile, should_keep
                )
            )
    return top.table()


def _route_queries(index: Index, queries: DataFrame, probes: int, k: int) -> DataFrame:
    """Return the `lists` to probe per query and shard range, adding more if the nearest hold too few candidates."""
    routing_bc = broadcast_model(
        queries.sparkSession,
        (index.centroids, index.sizes, index.first_shards, index.spans),
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, sizes, first_shards, spans = routing_bc.value
        for chunk, scores in _score_centroids(batches, centroids):
            order = np.argsort(-scores)
            rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            probe_mask = np.zeros(order.shape, bool)
            np.put_along_axis(
                probe_mask,
                order,
                (np.arange(len(sizes)) < probes) | (rows_before <= 4 * k),
                axis=1,
            )
            query_idx, list_ids = np.nonzero(probe_mask)
            # Lists are in shard order, so a query's lists that start in the same shard are adjacent.
            starts = np.flatnonzero(
                np.diff(query_idx, prepend=-1)
                | np.diff(first_shards[list_ids], prepend=-1)
            )
            routed = chunk.take(query_idx[starts]).append_column(
                "first", pa.array(first_shards[list_ids[starts]])
            )
            routed = routed.append_column(
                "span", pa.array(np.maximum.reduceat(spans[list_ids], starts))
            )
            yield routed.append_column(
                "lists",
                lists(list_ids.astype(np.int32), np.append(starts, len(list_ids))),
            )

    schema = "vec_id long, embedding array<double>, serial long, first long, span long, lists array<int>"
    return queries.mapInArrow(route, schema)


def search(
    index: Index, queries: DataFrame, k: int, probes: int | None = None
) -> DataFrame:
    """Return each query's approximate top k by inner product as `query_id`, `rank`, `vec_id`, `score`.

    Scores are exact, computed from the original vectors in double precision, and ties go to the smaller id. Invalid
    queries are dropped as in `build_index`. A query never matches a vector with its own id. Duplicate candidates are
    ranked separately, and queries with the same id share one ranking. `probes` defaults to the index's calibrated
    value, or to `estimate_probe_count` if k exceeds the calibration depth. An empty index or query set returns no rows.
    """
    settings = index.settings
    dimensions = index.centroids.shape[1]
    queries = materialize(
        _filter_searchable_vectors(queries).withColumn(
            "serial", F.monotonically_increasing_id()
        ),
        "queries",
    )
    probes = probes or (
        index.probes[k - 1]
        if k <= len(index.probes)
        else estimate_probe_count(index, queries, k)
    )
    routed_df = _route_queries(index, queries, probes, k)
    query_counts = dict(
        routed_df.groupBy("first").count().collect()
    )  # At most one row per list.
    blocks = np.array(
        [
            math.ceil(query_counts.get(shard, 0) / settings.cell_queries)
            for shard in index.first_shards
        ]
    )

    rotation = np.linalg.qr(
        np.random.default_rng(settings.seed).normal(size=(dimensions, dimensions))
    ).Q
    params_bc = broadcast_model(
        queries.sparkSession,
        (rotation, compute_rejection_thresholds(dimensions, settings.significance)),
    )

    def scan_cell(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        return adaptive_scan(query_rows, index_rows, *params_bc.value, k)

    shards = F.explode(F.sequence("first", F.col("first") + F.col("span") - 1)).alias(
        "shard"
    )
    query_block = F.pmod(F.hash("serial"), _lookup_by_list(blocks, "lists[0]")).alias(
        "block"
    )
    cell_queries_df = routed_df.select(
        "vec_id", "embedding", "lists", shards, query_block
    )
    all_blocks = F.explode(F.sequence(F.lit(0), _lookup_by_list(blocks) - 1))
    cell_candidates_df = index.vectors.filter(_lookup_by_list(blocks) > 0).withColumn(
        "block", all_blocks
    )
    return search_cells(cell_queries_df, cell_candidates_df, scan_cell, "double", k)


def measure_recall(
    index: Index, queries: DataFrame, results: DataFrame, k: int
) -> float:
    """Return recall@k of `results` against an exact search, or 1 if there are no true neighbours."""
    hits = results.select("query_id", "vec_id", F.lit(1.0).alias("hit")).distinct()
    exact = top_k(_filter_searchable_vectors(queries), index.vectors, k).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return exact.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]
