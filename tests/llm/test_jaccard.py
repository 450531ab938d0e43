"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from proofmill.llm import queries
from proofmill.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from proofmill.llm.minhash import CandidatePruner, SimilaritySettings
from tests.llm.support import documents, prose, with_edge_case_rows, split_on_whitespace
from tests.models.common import table
from tests.support.compare import assert_same_rows, collect_rows


def brute_force(ids, texts):
    tokenized = [split_on_whitespace((text or "").lower()) for text in texts]
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized
    ]
    clusters = [{row} for row in range(len(shingles))]
    degrees = [0] * len(shingles)
    for left, right in combinations(range(len(shingles)), 2):
        if (shared := len(shingles[left] & shingles[right])) and 9 * shared >= 4 * (
            len(shingles[left]) + len(shingles[right])
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            if right not in clusters[left]:
                for row in (merged := clusters[left] | clusters[right]):
                    clusters[row] = merged
    cluster_ids = [
        min((ids[row] for row in members if ids[row] is not None), default=None)
        for members in clusters
    ]
    return [
        dict(
            doc_id=doc_id, class_id=cluster_id, class_size=len(members), n_links=degree
        )
        for doc_id, cluster_id, members, degree in zip(
            ids, cluster_ids, clusters, degrees
        )
    ]


def families():
    """Build a corpus of near-threshold variants, exact duplicates, a long revision chain and two very long texts."""
    rng = random.Random(1)
    template = prose("template", 80)
    chain = prose("chain", 400)
    long_words = prose("long", 140_000)
    texts = [
        template[rng.randrange(6) :] + prose(n, rng.choice((1, 4, 9, 14, 30)))
        for n in range(160)
    ]
    texts += (
        [template] * 40
        + [chain[start : start + 100] for start in range(0, 300, 8)]
        + [long_words, long_words[9000:]]
    )
    texts += [
        prose("at", 44),
        prose("at", 54),
        prose("below", 83),
        prose("below", 104),
        ["Two", "words"],
        ["two", "WORDS"],
    ]
    return with_edge_case_rows([" ".join(words) for words in texts])


def generate_pair_signatures(shared, own, n_pairs=300):
    settings = SimilaritySettings(shingle_words=1)
    texts = [
        " ".join(prose(pair, shared) + prose(f"{pair} {side}", own))
        for pair in range(n_pairs)
        for side in (0, 1)
    ]
    return settings.signatures(*settings.shingles(pa.array(texts)))


def test_posterior_matches_normalised_likelihood_above_threshold():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for n_matches in (12, 24, 32):
        likelihood = similarity**n_matches * (1 - similarity) ** (32 - n_matches)
        expected = likelihood[similarity >= 0.8].sum() / likelihood.sum()
        assert SimilaritySettings().chances_of_reaching(32)[n_matches] == pytest.approx(
            expected, rel=1e-4
        )


def test_minhash_match_counts_have_binomial_mean_and_variance():
    signatures = generate_pair_signatures(shared=40, own=20)
    match_counts = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert (match_counts.mean(), match_counts.var()) == (
        pytest.approx(64, abs=1),
        pytest.approx(32, rel=0.25),
    )


@pytest.mark.parametrize("shared, own, survivors", [(80, 10, 300), (40, 30, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, own, survivors
):
    left = np.arange(0, 600, 2)
    assert (
        len(
            CandidatePruner(
                generate_pair_signatures(shared, own), SimilaritySettings()
            ).plausible(left, left + 1)[0]
        )
        == survivors
    )


@pytest.mark.parametrize("tile_texts", [40, 512])
def test_counts_each_similar_pair_once_regardless_of_tile_size(spark, tile_texts):
    ids, texts = families()
    assert_same_rows(
        collect_rows(
            cluster_by_jaccard(documents(spark, texts, ids), tile_texts=tile_texts)
        ),
        brute_force(ids, texts),
    )


@pytest.mark.parametrize("tile_texts, broadcast_keys", [(2, 10**6), (40, 0)])
def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch, tile_texts, broadcast_keys
):
    monkeypatch.setattr("proofmill.llm.jaccard._BROADCAST_KEYS", broadcast_keys)
    ids, texts = families()
    docs_df = documents(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs_df, tile_texts=tile_texts)
    expected = {
        (row["doc_id"], text)
        for row, text in zip(brute_force(ids, texts), texts)
        if row["doc_id"] == row["class_id"]
    }
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        map(tuple, deduplicated_df.select("doc_id", "text").collect()), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample):
    ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in table(sample, "documents"))
    )
    assert_same_rows(
        collect_rows(queries.jaccard_join(spark, sample)), brute_force(ids, texts)
    )
