"""Test substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter

import pytest

from proofmill.llm import queries, queries_sql
from proofmill.llm.repeats import difference_cover, remove_duplicate_spans
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    with_edge_case_rows,
    split_on_whitespace,
)
from tests.models.common import sha256, table
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.database import run_duckdb_query


def brute_force(ids, texts, window):
    tokenized = [split_on_whitespace(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for doc_id, words, ngrams in zip(ids, tokenized, ngrams_by_doc):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield dict(
            doc_id=doc_id,
            n_words=len(words),
            n_removed=len(removed),
            text=remaining_words,
            removed_spans=sorted(removed),
        )


def assert_matches_brute_force(spark, ids, texts, window, period):
    actual = collect_rows(
        remove_duplicate_spans(
            documents(spark, texts, ids, n_words=texts), window, period
        )
    )
    for row in actual:
        assert {row.pop(name) for name in CONFLICTING_COLUMNS} == {"kept"}
        row["text"] = split_on_whitespace(row["text"])
        row["removed_spans"] = [
            span["first_word"] + offset
            for span in row["removed_spans"]
            for offset in range(span["n_words"])
        ]
    assert_same_rows(actual, list(brute_force(ids, texts, window)))


@pytest.mark.parametrize("period, size", [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5)])
def test_difference_cover_has_expected_size_and_covers_every_shift(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert all(
        any((residue + shift) % period in cover for residue in cover)
        for shift in range(period)
    )


def test_detects_window_length_duplicates_at_every_alignment_and_ignores_shorter_ones(
    spark,
):
    texts = [
        " ".join(
            prose(f"{pair} {side}", prefix_length)
            + prose(pair, length)
            + prose(f"{side} {pair}", pair % 3)
        )
        for pair in range(21 * 21 + 40)
        for length in [35 if pair < 21 * 21 else 34]
        for side, prefix_length in enumerate(divmod(pair, 21))
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, range(len(texts)), texts, 35, 21)


@pytest.mark.parametrize("window, period", [(1, 1), (9, 7), (13, 13)])
def test_handles_overlaps_within_document_repeats_and_edge_case_rows(
    spark, window, period
):
    texts = [
        " ".join(prose(seed, 15 + seed, vocabulary=2 + seed % 2)) for seed in range(50)
    ]
    assert_matches_brute_force(
        spark,
        *with_edge_case_rows([*texts, "la " * window, "lo " * (window + 1)]),
        window,
        period,
    )


def test_handles_very_long_text_and_span_shared_by_most_documents(spark):
    footer = prose("footer", 50)
    long_words = prose("long", 150_000)
    texts = [
        " ".join(long_words + long_words[70_000:70_040]),
        *(" ".join(prose(n, n % 30) + footer) for n in range(1500)),
    ]
    assert_matches_brute_force(spark, range(len(texts)), texts, 35, 21)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        " a\tb\n\nx y z\nc  d\n",
        "x y\nz e",
        "f\nx y z \n",
        " x y z ",
        " clean\n text ",
    ]
    actual = collect_by_key(
        remove_duplicate_spans(documents(spark, texts), 3, 2), "doc_id", "text"
    )
    assert actual == dict(
        enumerate([" a\tb\n\nc  d\n", "e", "f", "", " clean\n text "])
    )


def test_empty_input_returns_no_rows_and_period_exceeding_window_raises(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_duplicate_spans(documents(spark, []), window=5, period=7)


def test_query_matches_sql_and_brute_force_and_reuses_shuffle(spark, sample):
    result_df = queries.substring_dedup(spark, sample)
    assert_same_rows(
        actual := collect_rows(result_df),
        run_duckdb_query(queries_sql.SUBSTRING_DEDUP, sample),
    )
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()
    rows = table(sample, "documents")
    expected = brute_force(
        [row["doc_id"] for row in rows], [row["text"] for row in rows], 35
    )
    assert_same_rows(
        actual,
        [
            row | dict(kept_sha256=sha256(" ".join(row["text"]).encode()))
            for row in expected
        ],
    )
