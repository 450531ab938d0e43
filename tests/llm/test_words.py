"""Test tokenization, hashing and slicing of text batches."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from proofmill.llm.batches import slice_by_weight, rebatch_by_group
from proofmill.llm.words import PhraseHashes, Words, split_letter_words
from tests.llm.support import deterministic_settings, split_on_whitespace

texts = st.lists(st.text() | st.text("ab \n\0é", max_size=90), max_size=6)


@deterministic_settings
@given(texts)
def test_splits_words_on_ascii_whitespace(batch):
    words = Words(pa.array(["skipped", *batch], pa.string())[1:])
    values = [value.decode() for value in words.values().to_pylist()]
    assert [values[start:end] for start, end in pairwise(words.bounds)] == [
        split_on_whitespace(text) for text in batch
    ]
    spaced_bytes, offsets = words.spaced()
    assert [
        spaced_bytes[start:end].tobytes().decode() for start, end in pairwise(offsets)
    ] == ["".join(f" {word}" for word in split_on_whitespace(text)) for text in batch]


def test_word_hash_depends_on_every_byte_at_any_length():
    variants = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(12)
        for char in "ab\0"
    }
    space_hashes, newline_tab_hashes = (
        Words(pa.array([sep.join(sorted(variants))])).hashes() for sep in (" ", "\n\t")
    )
    assert len(set(space_hashes)) == len(variants) and np.array_equal(
        space_hashes, newline_tab_hashes
    )


@deterministic_settings
@given(st.lists(st.sampled_from("abc"), min_size=4, max_size=60), st.integers(1, 4))
def test_phrase_hashes_match_iff_phrases_are_equal(words, length):
    starts = np.arange(len(words) - length + 1)
    hashes = PhraseHashes(Words(pa.array([" ".join(words)])).hashes()).at(
        starts, length
    )
    phrases = [tuple(words[start : start + length]) for start in starts]
    assert len(set(zip(phrases, hashes))) == len(set(phrases)) == len(set(hashes))


def test_split_letter_words_lowercases_and_drops_digits_and_unicode_punctuation():
    actual = split_letter_words(pa.array(["«Été»—x2y ДА。"])).values().to_pylist()
    assert [word.decode() for word in actual] == ["été", "x", "y", "да"]


@deterministic_settings
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_and_respect_weight_limit(weights):
    chunks = [
        weights[row_slice] for row_slice in slice_by_weight(np.array(weights, int), 20)
    ]
    assert sum(chunks, []) == weights and all(
        chunk and sum(chunk[:-1]) <= 20 for chunk in chunks
    )


def test_rebatch_does_not_split_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2], [2, 3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(iter(batches), "key")
    ] == [[1] * 3, [2, 2, 2, 3], [4]]
