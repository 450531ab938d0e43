"""Spelling variants against trying every edit. All words are made up for the tests."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from proofmill.llm import spelling
from proofmill.llm.fm_index import WordIndex
from tests.llm.support import (
    documents,
    deterministic_settings,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows


def reference_similar_words(words):
    neighbours = {word: set() for word in words}
    by_pattern = {}
    for word in words:
        for i in range(len(word)):
            by_pattern.setdefault((word[:i], word[i + 1 :]), set()).add(word)
            if (shorter := word[:i] + word[i + 1 :]) in neighbours:
                neighbours[word].add(shorter)
                neighbours[shorter].add(word)
    for matches in by_pattern.values():
        for word in matches:
            neighbours[word] |= matches - {word}
    return neighbours


def reference_variants(counts):
    neighbours = reference_similar_words(counts)
    rows = {}
    for word, n in sorted(counts.items(), key=lambda entry: -entry[1]):
        best = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        form = best if best and counts[best] >= 2 * n else None
        root = rows[form]["root"] if form else word
        rows[word] = dict(
            word=word,
            form=form,
            root=root,
            n=n,
            n_near=len(neighbours[word]),
            form_n=counts.get(form),
        )
    return list(rows.values())


def reference_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def create_word_counts_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "word string, n long")
    )


@deterministic_settings
@given(
    st.sets(
        st.text("ab\0é😀", min_size=1, max_size=5)
        | st.text("ab", min_size=1, max_size=7),
        min_size=1,
    )
)
def test_combined_search_schemes_find_each_pair_exactly_once(words):
    words = sorted(words)
    index = WordIndex(words)
    word_ids = np.arange(len(words))
    middle = (index.lengths + 1) // 2
    actual = index.one_edit_away(
        np.tile(word_ids, 2),
        np.r_[0 * middle, middle],
        np.r_[middle, index.lengths + 1],
    )
    expected = [
        (word, other)
        for word, neighbours in reference_similar_words(words).items()
        for other in neighbours
        if len(other) >= len(word)
    ]
    assert sorted((words[i], words[j]) for i, j in zip(*actual)) == sorted(expected)


@pytest.mark.parametrize("group_words", [spelling.MAX_GROUP_WORDS, 12])
def test_variants_match_brute_force_regardless_of_group_size(
    spark, configure, group_words
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("abé漢", k=rng.randint(1, 8))) for _ in range(4000)}
    )
    counts = {word: 2 ** rng.randrange(12) for word in words}
    variants_df = spelling.group_variants(
        create_word_counts_df(spark, counts.items()), group_words=group_words
    )
    assert_same_rows(collect_rows(variants_df), reference_variants(counts))


def test_words_with_common_prefix_are_split_into_bounded_groups(spark):
    skewed_df = create_word_counts_df(
        spark, [("common" + "".join(suffix), 1) for suffix in product("abcd", repeat=6)]
    ).select("word", "n")
    group_sizes_df = (
        spelling._build_candidate_groups(skewed_df, 300).groupBy("group").count()
    )
    assert max(row["count"] for row in group_sizes_df.collect()) <= 300


def test_resolves_roots_of_long_chains_and_breaks_ties_lexicographically(spark):
    chain_counts = {"x" * length: 2**length for length in range(1, 40)}
    tied_counts = {"cat": 1, "cät": 2, "cut": 2, "dog": 3, "dig": 5}
    rows = collect_by_key(
        spelling.group_variants(
            create_word_counts_df(spark, (chain_counts | tied_counts).items())
        ),
        "word",
    )
    assert {rows[word]["root"] for word in chain_counts} == {"x" * 39}
    assert [rows[word]["form"] for word in tied_counts] == [
        "cut",
        None,
        None,
        None,
        None,
    ]


def test_group_variants_handles_edge_case_inputs_and_long_words(spark):
    long_word = "".join(random.Random(1).choices("ab", k=3000))
    rows = [
        (None, 9),
        ("", 9),
        ("a", None),
        ("b", 0),
        ("c", 1),
        ("c", 1),
        ("cc", 1),
        (long_word, 1),
        (long_word[1:], 5),
    ]
    expected = reference_variants({"c": 2, "cc": 1, long_word: 1, long_word[1:]: 5})
    assert_same_rows(
        collect_rows(spelling.group_variants(create_word_counts_df(spark, rows))),
        expected,
    )
    assert spelling.group_variants(create_word_counts_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="dominance"):
        spelling.group_variants(create_word_counts_df(spark, rows), dominance=1)


def test_word_counts_cover_full_text_and_lowercase_only_ascii(spark):
    ids, texts = with_edge_case_rows(
        ["Étude ÉTUDE étude4ÉtuDe a×b÷c", "four " * 100_000 + "Final final FINAL"]
    )
    expected_counts = Counter(
        run for text in texts for run in reference_letter_runs(text)
    )
    occurrences_df = spelling.explode_words(
        documents(spark, texts, ids, word=["x"] * len(texts))
    )
    assert (
        collect_by_key(spelling.count_words(occurrences_df, 1, 1), "word", "n")
        == expected_counts
    )
    assert collect_by_key(spelling.count_words(occurrences_df), "word", "n") == {
        "Étude": 6,
        "final": 6,
        "endoftext": 3,
    }
