"""Test exact and approximate vector search against brute-force inner product search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from proofmill.llm import approximate_search, queries, queries_sql
from proofmill.llm.approximate_search import (
    IndexSettings,
    build_index,
    measure_recall,
    search,
)
from proofmill.llm.exact_search import branch_and_bound, top_k
from proofmill.llm.vectors import TopKCandidates
from tests.llm.support import with_conflicting_columns
from tests.models.common import table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.database import run_duckdb_query

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [-math.inf]),
    (None, [1.0]),
]


def create_vectors_df(spark, rows, element_type="double"):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), f"vec_id long, embedding array<{element_type}>"
        )
    )


def brute_force(query_rows, rows, k):
    def rank_candidates(query_id, query):
        negated_scores = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        return enumerate(sorted(negated_scores)[:k], 1)

    return [
        dict(query_id=query[0], rank=rank, vec_id=vec_id, score=-negated_score)
        for query in query_rows
        for rank, (negated_score, vec_id) in rank_candidates(*query)
    ]


def recall(actual, expected):
    pairs = [
        {(row["query_id"], row["vec_id"]) for row in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def test_exact_search_breaks_ties_by_id_across_cells(spark):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            rng.integers(-2, 3, (400, 40)).tolist()
            + [[2] * 40] * 200
            + [[], [0] * 40, [3], [1] * 50]
        )
    )
    rows += [
        rows[7],
        (700, [2**30 + 1, 1]),
        (701, [2**30 + 1, 0]),
        (702, [2**30 + 1, 2]),
    ]
    vectors_df = create_vectors_df(spark, rows, "long")
    result_df = top_k(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        5,
        cell_queries=12,
        cell_candidates=150,
    )
    assert_same_rows(
        collect_rows(result_df),
        brute_force([row for row in rows if row[0] % 20 == 0], rows, 5),
    )


def test_branch_and_bound_prunes_most_candidates_before_exact_scoring():
    class CountingTopKCandidates(TopKCandidates):
        scored = 0

        def offer(self, query, candidate):
            self.scored += len(query)
            super().offer(query, candidate)

    vectors = np.random.default_rng(1).normal(size=(5000, 64)) * 0.9 ** np.arange(64)
    rows = pa.table({"vec_id": range(5000), "embedding": list(vectors)})
    top_candidates = CountingTopKCandidates(rows[:20], rows[20:], 64, 3)
    neighbour_ids = branch_and_bound(top_candidates)["vec_id"].to_numpy().reshape(20, 3)
    assert (
        np.array_equal(
            neighbour_ids, 20 + np.argsort(-vectors[:20] @ vectors[20:].T)[:, :3]
        )
        and top_candidates.scored < 2000
    )


def test_scores_are_clamped_on_int64_overflow(spark):
    vectors_df = create_vectors_df(
        spark, enumerate([[2**40], [2**40], [-(2**40)], [1]]), "long"
    )
    actual = (
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5).orderBy("rank").collect()
    )
    assert [(row.vec_id, row.score) for row in actual] == [
        (1, 2**63 - 1),
        (3, 2**40),
        (2, 1 - 2**63),
    ]


@pytest.mark.parametrize("cell_candidates", [2, 100])
def test_overflowing_scores_rank_by_unclamped_value(spark, cell_candidates):
    big = 2**62
    rows = list(
        enumerate(
            [
                [big, 1],
                [big, 1],
                [big, 3],
                [big, 2],
                [8, 0],
                [-big, 1],
                [-big, 2],
                [-8, 0],
                [0, 5],
            ]
        )
    )
    vectors_df = create_vectors_df(spark, rows, "long")
    result_df = top_k(vectors_df, vectors_df, 7, cell_candidates=cell_candidates)
    expected = [
        row | dict(score=max(min(row["score"], 2**63 - 1), 1 - 2**63))
        for row in brute_force(rows, rows, 7)
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_both_searches_skip_invalid_rows_and_return_all_candidates_when_fewer_than_k(
    spark,
):
    rows = [
        (0, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (3, [-5.0]),
        (4, [0.5, 0.0, 9.0]),
    ]
    zero_row = (5, [0.0, 0.0])
    vectors_df = create_vectors_df(spark, [*rows, zero_row, *INVALID_VECTORS], "float")
    assert_same_rows(
        collect_rows(top_k(vectors_df, vectors_df, 20)),
        brute_force([*rows, zero_row], [*rows, zero_row], 20),
    )
    assert_same_rows(
        collect_rows(search(build_index(vectors_df), vectors_df, 20, probes=1)),
        brute_force(rows, rows, 20),
    )


def test_both_searches_return_no_rows_for_empty_table(spark):
    empty_df = create_vectors_df(spark, [])
    queries_df = create_vectors_df(spark, [(0, [1.0])])
    assert (
        top_k(queries_df, empty_df, 5).collect()
        == search(build_index(empty_df), queries_df, 5).collect()
        == []
    )


def test_false_rejection_rate_matches_significance_level():
    squares = np.random.default_rng(2).normal(size=(100_000, 49)) ** 2
    cumulative_fractions = np.cumsum(squares, axis=1)[:, [15, 31, 47]] / squares.sum(
        axis=1, keepdims=True
    )
    assert (
        cumulative_fractions
        > approximate_search.compute_rejection_thresholds(49, 0.02)[:-1]
    ).mean(axis=0) == pytest.approx([0.02] * 3, abs=0.004)


def test_recall_holds_with_varying_norms_and_skewed_inverted_lists(spark):
    rng = np.random.default_rng(3)
    directions = rng.normal(size=(12, 48))[rng.integers(0, 12, 1200)] + rng.normal(
        size=(1200, 48)
    )
    points = directions * rng.lognormal(0, 0.4, (1200, 1))
    rows = list(enumerate(points.tolist() + [points[1].tolist()] * 600))
    vectors_df = create_vectors_df(spark, rows)
    index = build_index(
        vectors_df,
        IndexSettings(
            sample_rows=800,
            calibration_queries=30,
            cell_queries=25,
            cell_candidates=150,
        ),
    )
    shard_sizes = [
        row["count"] for row in index.vectors.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) <= 3 * 150

    queries_df = vectors_df.filter("vec_id % 30 = 0")
    result_df = search(index, queries_df, 10)
    assert measure_recall(index, queries_df, result_df, 10) == pytest.approx(
        recall(collect_rows(result_df), brute_force(rows[::30], rows, 10))
    )
    assert recall(collect_rows(result_df), brute_force(rows[::30], rows, 10)) >= 0.9


def test_index_is_calibrated_once_and_probes_few_lists_for_clustered_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(50, 32))[rng.integers(0, 50, 5000)] + 0.3 * rng.normal(
        size=(5000, 32)
    )
    rows = list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    vectors_df = create_vectors_df(spark, rows)
    index = build_index(vectors_df, IndexSettings(calibration_depth=10))
    queries_df = vectors_df.filter("vec_id % 250 = 0")
    assert index.probes[-1] <= len(index.centroids) / 10
    assert (
        index.vectors.select("shard").distinct().count()
        >= spark.sparkContext.defaultParallelism
    )
    assert (
        recall(
            collect_rows(search(index, queries_df, 150)),
            brute_force(rows[::250], rows, 150),
        )
        >= 0.9
    )

    monkeypatch.delattr(approximate_search, "_calibrate")
    assert (
        recall(
            collect_rows(search(index, queries_df, 10)),
            brute_force(rows[::250], rows, 10),
        )
        >= 0.9
    )


def test_exact_query_matches_sql_and_brute_force(spark, sample):
    actual = collect_rows(queries.exact_top_k(spark, sample))
    assert_same_rows(actual, run_duckdb_query(queries_sql.EXACT_TOP_K, sample))
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in table(sample, "embeddings")
    ]
    assert_same_rows(
        actual, brute_force([row for row in rows if row[0] % 50 == 0], rows, 5)
    )


def test_approximate_query_reaches_90_percent_recall_with_exact_scores(
    spark, largest_sample
):
    rows = sorted(
        (row["vec_id"], row["embedding"]) for row in table(largest_sample, "embeddings")
    )
    actual = collect_rows(queries.nearest_neighbours(spark, largest_sample))
    expected = brute_force(rows[::20], rows, 20)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    vectors_by_id = dict(rows)
    inner_products = [
        np.dot(vectors_by_id[row["query_id"]], vectors_by_id[row["vec_id"]])
        for row in actual
    ]
    assert [row["score"] for row in actual] == pytest.approx(inner_products, abs=1e-14)
