"""Parity tests for the byte-level BPE and word tokenizers against the `tokenizers` library."""

import hashlib
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from proofmill.llm import bpe, queries
from proofmill.llm.merges import MergeTable
from proofmill.llm.vocabulary import WordTokenCache, get_tokenizer_path
from proofmill.llm.word_tokenizer import WordTokenizer
from proofmill.llm.words import Words
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    deterministic_settings,
    with_edge_case_rows,
)
from tests.models.common import table
from tests.support.compare import assert_same_rows, collect_rows

BYTE_FILE = get_tokenizer_path(queries.BYTE_TOKENIZER)
WORD_FILE = get_tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_FILE)

_TEXT_FRAGMENTS = [
    *"aAst'|<>.,!1 \n\t\r  éÉß漢",
    "  ",
    "'ll",
    "'re",
    "the",
    "aaaa",
    "<|endoftext|>",
    "endoftext",
]
texts = st.lists(
    st.text(st.characters(max_codepoint=0x5FF))
    | st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join),
    max_size=30,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.ByteBpe(BYTE_FILE)


@pytest.fixture(
    scope="module",
    params=[(bpe.ByteBpe, BYTE_FILE), (WordTokenizer, WORD_FILE)],
    ids=["bytes", "words"],
)
def ours_and_theirs(request):
    tokenizer_cls, path = request.param
    return tokenizer_cls(path), Tokenizer.from_file(path)


def assert_same_ids(tokenizer, reference, batch):
    ids, offsets = tokenizer.encode(pa.array(batch, pa.string()))
    for text, (start, end) in zip(batch, pairwise(offsets), strict=True):
        assert (
            ids[start:end].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        ), ascii(text[:80])


@deterministic_settings
@given(batch=texts)
def test_token_ids_match_reference(ours_and_theirs, batch):
    assert_same_ids(*ours_and_theirs, batch)


def test_unicode_character_classes_match_reference(ours_and_theirs):
    codepoints = [
        *range(0x80, 0xD800),
        *range(0xF900, 0x20000, 3),
        *range(0x20000, 0x34000, 61),
    ]
    assert_same_ids(
        *ours_and_theirs,
        [" ".join(f"{chr(cp)}'s" for cp in codepoints[i::400]) for i in range(400)],
    )


def test_long_text_is_encoded_in_chunks_with_bounded_memory(ours_and_theirs):
    tokenizer, reference = ours_and_theirs
    sentence = " It's  a naïve,\n\n long <|endoftext|> sentence of 12,345 words."
    tokenizer.encode(pa.array([sentence]))
    batch = pa.array([sentence, sentence * 300_000, "", sentence])
    tracemalloc.start()
    ids, offsets = tokenizer.encode(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    sentence_ids = reference.encode(sentence, add_special_tokens=False).ids
    assert np.array_equal(ids, np.tile(sentence_ids, 300_002))
    assert list(offsets // len(sentence_ids)) == [0, 1, 300_001, 300_001, 300_002]
    assert peak_bytes < 2 * ids.nbytes + 50_000_000


def test_forced_splits_fall_on_token_boundaries(vocabulary):
    text = "jqxzvkwqjzx thereafter qzjxq"
    token_ends = {end for _, end in REFERENCE_TOKENIZER.encode(text).offsets}
    split_points = {
        i
        for i in range(1, len(text))
        if vocabulary.forced_cuts[ord(text[i - 1]), ord(text[i])]
    }
    assert split_points <= token_ends and any(
        text[i - 1 : i + 1].isalpha() for i in split_points
    )


@pytest.mark.parametrize("length", [0, 1, 3, 39, 41, 1001])
def test_short_and_long_fragments_merge_leftmost_first(length):
    ids, _ = MergeTable([(0, 0, 1), (1, 1, 2)]).apply(
        np.zeros(length, np.int32), np.array([0, length])
    )
    assert ids.tolist() == [2] * (length // 4) + [1] * (length % 4 // 2) + [0] * (
        length % 2
    )


@pytest.mark.parametrize("slot_bits, asked_again", [(1, 6), (20, 3)])
def test_token_cache_skips_cached_words_and_is_correct_at_any_size(
    slot_bits, asked_again
):
    ids = {b"a": [1], b"a\0": [2], b"b": [], b"x" * 15: [3] * 7, b"x" * 14 + b"y": [4]}
    ids |= {b"x" * 16: [5], b"many": [6] * 8, b"wide": [1 << 16]}
    cache = WordTokenCache(slot_bits)
    words = Words(pa.array([b" ".join([*ids] * 2)]))
    miss_counts = []

    def encode_misses(misses):
        miss_counts.append(len(misses))
        return pa.array(
            [np.int32(ids[word]).tobytes() for word in misses.to_pylist()], pa.binary()
        )

    for _ in range(2):
        flat_ids, offsets = cache.encode(
            words.data, words.starts, words.ends, encode_misses
        )
        assert [flat_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            *ids.values()
        ] * 2
    assert miss_counts == [len(ids), asked_again]


def test_tokenizers_reject_incompatible_files():
    for tokenizer_cls, path in ((bpe.ByteBpe, WORD_FILE), (WordTokenizer, BYTE_FILE)):
        with pytest.raises(ValueError, match="supported"):
            tokenizer_cls(path)


@pytest.mark.parametrize("in_one_pass", [False, True])
def test_round_trip_preserves_edge_case_rows_and_extra_columns(
    spark, vocabulary, in_one_pass
):
    def run_round_trip(docs):
        return (
            bpe.round_trip(docs, vocabulary)
            if in_one_pass
            else bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
        )

    ids, batch = with_edge_case_rows(["first text", "very long " * 500_000])
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "kept")
    expected = [
        extra_columns | dict(doc_id=id_, decoded=text or "")
        for id_, text in zip(ids, batch)
    ]
    assert_same_rows(
        collect_rows(
            run_round_trip(documents(spark, batch, ids, token_ids=batch)).drop(
                "text", "token_ids"
            )
        ),
        expected,
    )
    assert run_round_trip(documents(spark, [])).collect() == []


def test_decoding_truncated_characters_and_unknown_ids_matches_reference(
    spark, vocabulary
):
    multibyte_ids = REFERENCE_TOKENIZER.encode("a漢😀").ids
    id_lists = [
        None,
        [],
        [None, -5, 10**6, 64],
        multibyte_ids[:-1],
        multibyte_ids[2:],
        multibyte_ids[::-1],
        [50256],
    ]
    decoded = bpe.decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>"),
        vocabulary,
    )
    for row in decoded.collect():
        positive_ids = [id_ for id_ in row.token_ids or [] if id_ and id_ > 0]
        assert row.decoded == REFERENCE_TOKENIZER.decode(
            positive_ids, skip_special_tokens=False
        )


def test_query_hashes_match_reference_ids_and_original_text(spark, sample):
    def build_expected_row(row):
        ids = REFERENCE_TOKENIZER.encode(row["text"]).ids
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        return dict(
            zip(("ids_sha256", "decoded_sha256"), digests),
            doc_id=row["doc_id"],
            n_tokens=len(ids),
        )

    assert_same_rows(
        collect_rows(queries.bpe_round_trip(spark, sample)),
        list(map(build_expected_row, table(sample, "documents"))),
    )
