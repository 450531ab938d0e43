"""Tests for near-duplicate detection: correctness guarantees and behaviour on large duplicate groups."""

import random
from datetime import date
from fractions import Fraction
from math import comb

import pytest

from proofmill.errors import DataQualityError
from proofmill.operators.dedup import banding, reports
from proofmill.operators.dedup.corpus import Corpus
from proofmill.operators.dedup.pairs import document_pairs
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.queries import dedup
from proofmill.sources.tables import WEB_DOCUMENTS
from tests.models import dedup as model
from tests.support.builders import create_df, words, write_parquet
from tests.support.compare import assert_same_rows, collect_rows


def documents(token_lists):
    return [
        dict(
            doc_id=f"d{n:05d}",
            body=" ".join(tokens),
            domain="a",
            crawled_at=date(2025, 1, 1),
        )
        for n, tokens in enumerate(token_lists)
    ]


def make_corpus(spark, rows, **settings):
    return Corpus(
        create_df(spark, WEB_DOCUMENTS, rows),
        DedupSettings(**settings),
        ("crawled_at", "domain"),
        signatures=True,
    )


def collect_cluster_assignments(corpus, edges_df):
    return collect_rows(
        corpus.assignments(edges_df).select(
            "doc_id", "cluster_id", "cluster_size", "is_representative"
        )
    )


def test_lsh_banding_matches_theoretical_recall(spark, larger_sample):
    detected_pairs = {
        (row["left_doc_id"], row["right_doc_id"])
        for row in collect_rows(dedup.duplicate_pairs(spark, larger_sample))
    }
    true_pairs = {
        pair: jaccard
        for pair, jaccard in model.web(larger_sample).similarities.items()
        if jaccard >= Fraction(7, 10)
    }
    exact_pairs = {pair for pair, jaccard in true_pairs.items() if jaccard == 1}
    assert exact_pairs <= detected_pairs <= true_pairs.keys()
    assert len(detected_pairs - exact_pairs) == pytest.approx(
        sum(model.chance(true_pairs[pair]) for pair in true_pairs.keys() - exact_pairs),
        rel=0.1,
    )


def test_minhash_slot_matches_have_binomial_mean_and_variance():
    match_counts = []
    for topic in range(400):
        left, right = (
            model.default_signature(set(words(topic, 40)[start : start + 30]))
            for start in (0, 10)
        )
        match_counts.append(sum(a == b for a, b in zip(left, right)))
    mean = sum(match_counts) / len(match_counts)
    assert mean == pytest.approx(32, abs=0.7)
    assert sum((count - mean) ** 2 for count in match_counts) / len(
        match_counts
    ) == pytest.approx(16, rel=0.25)


def test_portable_hash_candidates_match_reference_model(spark):
    rows = documents(words("chain", 120)[start : start + 40] for start in range(60))
    corpus = make_corpus(spark, rows, portable_hashes=True)
    pairs = collect_rows(
        document_pairs(corpus.candidates, corpus.members, corpus.settings)
    )
    assert_same_rows(
        pairs, model.Deduplication(rows, model.portable_signature).candidates
    )


def test_similarity_threshold_is_inclusive(spark):
    corpus = make_corpus(
        spark,
        documents(
            [words("at", 11), words("at", 14), words("below", 73), words("below", 104)]
        ),
    )
    assert [
        row.shingle_jaccard for row in corpus.exhaustive_census().set_pairs.collect()
    ] == [0.7]


def _make_mixed_clusters():
    rng = random.Random(3)
    template = words("template", 60)
    return documents(
        template[rng.randrange(6) :]
        + words(f"own{n}", rng.choice((1, 1, 4, 9, 14, 20)))
        for n in range(300)
    )


def _make_cluster_with_outliers():
    return documents(
        words("template", 60) + words(f"own{n}", 26 if n % 25 == 7 else 1)
        for n in range(300)
    )


@pytest.mark.parametrize(
    "rows",
    [_make_mixed_clusters(), _make_cluster_with_outliers()],
    ids=["mixed", "strays"],
)
@pytest.mark.parametrize("exhaustive", [False, True], ids=["banded", "exhaustive"])
def test_large_group_optimization_preserves_clusters(spark, rows, exhaustive):
    corpus = make_corpus(spark, rows, max_partners=4)
    edges_df = corpus.exhaustive_links() if exhaustive else corpus.banded_links()
    assert_same_rows(
        collect_cluster_assignments(corpus, edges_df),
        model.Deduplication(rows).clusters(exhaustive),
    )


def test_large_near_duplicate_cluster_has_linear_edge_count(spark):
    corpus = make_corpus(
        spark, documents([*words("footer", 40), f"own{n}"] for n in range(3000))
    )
    edges_df = corpus.banded_links()
    assert edges_df.count() <= 8 * 3000
    assert {
        row["cluster_size"] for row in collect_cluster_assignments(corpus, edges_df)
    } == {3000}


def test_counts_exact_duplicate_pairs_without_materializing_them(spark):
    corpus = make_corpus(
        spark, documents([words("footer", 99)] * 20_000 + [words("footer", 100)] * 3)
    )
    assert corpus.candidates.count() == 1
    summary = reports.domain_summary(corpus.candidate_census(), corpus.settings).first()
    assert summary.duplicate_pair_rows == comb(20_003, 2)


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_summary",
        "domain_summary",
        "candidate_summary",
        "banding_recall_audit",
    ],
)
def test_collapsing_equivalent_documents_preserves_counts(spark, tmp_path, name):
    rng = random.Random(8)
    rows = _make_mixed_clusters() + _make_cluster_with_outliers()[:150]
    rows = [
        row
        | dict(doc_id=f"d{index}")
        | {
            column: rng.choice((None, "", "a", "b"))
            for column in ("domain", "warc_record_id", "capture_url")
        }
        for index, row in enumerate(rows + rng.choices(rows, k=60))
    ]
    write_parquet(tmp_path, WEB_DOCUMENTS, rows)
    assert "twin_key" in make_corpus(spark, rows).candidate_census().members.columns
    assert_same_rows(
        collect_rows(getattr(dedup, name)(spark, str(tmp_path))),
        getattr(model, name)(str(tmp_path)),
    )


def test_counts_templated_document_pairs_with_few_comparisons(spark):
    corpus = make_corpus(
        spark, documents([*words("footer", 200), f"own{n}"] for n in range(5000))
    )
    pair_stats = corpus.candidate_census()
    assert pair_stats.set_pairs.count() < 5000
    assert reports.domain_summary(
        pair_stats, corpus.settings
    ).first().duplicate_pair_rows == comb(5000, 2)


def test_groups_exceeding_tile_size_emit_each_pair_once(spark):
    rows = documents(
        [words("same", 99)] * 300
        + [[*words("same", 99), f"own{n}"] for n in range(300)]
    )
    corpus = make_corpus(spark, rows)
    pairs_df = document_pairs(
        corpus.candidates, corpus.members, corpus.settings
    ).filter("left_doc_id < right_doc_id")
    assert (
        pairs_df.count()
        == pairs_df.select("left_doc_id", "right_doc_id").distinct().count()
        == comb(600, 2)
    )


def test_possible_pair_count_uses_decimal_to_avoid_overflow(spark):
    corpus = make_corpus(spark, documents([words("same", 9)] * 3))
    summary_df = reports.domain_summary(corpus.candidate_census(), corpus.settings)
    assert (
        dict(summary_df.dtypes)["possible_pair_rows"],
        summary_df.first().possible_pair_rows,
    ) == ("decimal(38,0)", 3)


@pytest.mark.parametrize("name", ["cluster_inspection_pages", "collision_bucket_pages"])
def test_paginated_large_group_reports_are_exact_without_materializing_pairs(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.delattr(Corpus, "candidates")
    rows = _make_mixed_clusters()[:160]
    duplicates = [
        row | dict(doc_id=f"copy{index}") for index, row in enumerate(rows[:2] * 40)
    ]
    write_parquet(tmp_path, WEB_DOCUMENTS, rows + duplicates + rows[:5])
    pages = collect_rows(getattr(dedup, name)(spark, str(tmp_path)))
    assert (
        max(len(row["member_doc_ids"]) for row in pages) == 50
        and max(row["page"] for row in pages) > 0
    )
    assert_same_rows(pages, getattr(model, name)(str(tmp_path)))


def test_paginates_large_buckets_and_clusters_without_losing_members(spark):
    rows = documents([words("same", 20)] * 100)
    corpus = Corpus(
        create_df(spark, WEB_DOCUMENTS, rows),
        carry=("crawled_at", "source", "domain", "warc_record_id", "capture_url"),
    )
    memberships_df = banding.explode_bands(corpus.sketches, "domain")
    buckets_df = banding.collision_buckets(
        memberships_df, banding.bucket_sizes(memberships_df), 25
    ).filter("band_index = 3")
    inspection_df = reports.cluster_inspection(
        corpus.assignments(corpus.duplicates), corpus.link_totals(), 25
    )
    for pages, total_col in (
        (collect_rows(buckets_df), "pair_slots"),
        (collect_rows(inspection_df), "duplicate_edge_rows"),
    ):
        assert sorted((page["page"], page[total_col]) for page in pages) == [
            (page, 4950) for page in range(4)
        ]
        assert sorted(
            doc_id for page in pages for doc_id in page["member_doc_ids"]
        ) == [row["doc_id"] for row in rows]


def test_pair_budget_is_inclusive_and_reports_largest_bucket_when_exceeded(spark):
    sizes_df = spark.sql(
        "SELECT 255L AS bucket, posexplode(array(3L, 4L)) AS (band_index, member_count)"
    )
    assert (
        banding.require_within_budget(banding.build_pair_budget_report(sizes_df, 9))[
            "candidate_pair_slots"
        ]
        == 9
    )
    with pytest.raises(
        DataQualityError, match="needs 9 slots.*001:0+ff, holds 4 documents"
    ):
        banding.require_within_budget(banding.build_pair_budget_report(sizes_df, 8))


@pytest.mark.parametrize(
    "settings", [dict(slots=60), dict(shingle_size=0), dict(threshold=0)]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        DedupSettings(**settings)
