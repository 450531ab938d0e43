"""Test best-fit packing against a list-based reference implementation and validate the packed sequences."""

import math
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from proofmill.llm import packing, queries
from proofmill.llm.vocabulary import get_tokenizer_path
from proofmill.llm.word_tokenizer import WordTokenizer
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    deterministic_settings,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.models.common import group_rows_by, table
from tests.support.compare import assert_same_rows, collect_rows

TOKENIZER_PATH = get_tokenizer_path(queries.WORD_TOKENIZER)


def expected_pieces(rows, capacity):
    reference_tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity].tobytes()
            yield dict(
                doc_id=doc_id,
                piece=chunk_index,
                start=start,
                length=len(chunk) // 4,
                token_ids=chunk,
                ids_crc32=zlib.crc32(chunk),
            )


def validate_packed_sequences(packed_rows, capacity):
    sequences = [
        sorted(chunks, key=lambda row: row["offset"])
        for chunks in group_rows_by(packed_rows, "sequence_id").values()
    ]
    for chunks in sequences:
        end_offsets = np.cumsum([row["length"] for row in chunks]).tolist()
        assert [row["offset"] for row in chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    return sequences


@deterministic_settings
@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 5))
def test_selects_best_fit_bin_and_closes_fullest_bin_first(lengths, max_open_bins):
    bins, free_capacities = packing.OpenBins(12, max_open_bins), []
    for length in lengths:
        available = min(
            (available for available in free_capacities if available >= length),
            default=12,
        )
        if available < 12:
            free_capacities.remove(available)
        elif len(free_capacities) == max_open_bins and length < 12:
            free_capacities.remove(min(free_capacities))
        free_capacities += [available - length] * (available > length)
        assert (
            bins.place(length)[1] == 12 - available
            and bins.open == len(free_capacities) <= max_open_bins
        )


def test_sequences_contain_exactly_the_input_token_ids(spark):
    ids, texts = with_edge_case_rows(
        ["a " * 63, "a " * 64, "long text, " * 5000, *("b " * n for n in range(40))]
    )
    packed_df = packing.pack_chunks(
        packing.chunk_documents(
            documents(spark, texts, ids), WordTokenizer(TOKENIZER_PATH), 1, 64
        ),
        64,
        8,
    )
    assert_same_rows(
        collect_rows(packed_df.drop("sequence_id", "offset")),
        list(expected_pieces(zip(ids, texts), 64)),
    )
    expected = [
        b"".join(row["token_ids"] for row in chunks)
        for chunks in validate_packed_sequences(collect_rows(packed_df), 64)
    ]
    assert sorted(
        row["token_ids"] for row in collect_rows(packing.assemble_sequences(packed_df))
    ) == sorted(expected)


def test_distributes_identical_rows_across_streams_and_preserves_columns(spark):
    chunks_df = with_conflicting_columns(
        spark.range(3000).selectExpr("5L AS length", "'old' AS offset")
    )
    packed_rows = collect_rows(
        packing.pack_chunks(chunks_df, capacity=20, stream_sequences=100)
    )
    assert 750 <= len(validate_packed_sequences(packed_rows, 20)) <= 758
    assert len({row["sequence_id"] % 8 for row in packed_rows}) == 8
    assert {row[name] for row in packed_rows for name in CONFLICTING_COLUMNS} == {
        "kept"
    }


def test_empty_input_returns_no_sequences_and_oversized_chunk_raises(spark):
    assert (
        packing.pack_chunks(
            packing.chunk_documents(
                documents(spark, []), WordTokenizer(TOKENIZER_PATH), 1
            )
        ).collect()
        == []
    )
    with pytest.raises(PySparkException, match="not in 1..10"):
        packing.pack_chunks(spark.range(10, 12).toDF("length"), capacity=10)


def test_query_sequence_count_is_within_one_of_lower_bound(spark, larger_sample):
    packed_rows = collect_rows(queries.best_fit_packing(spark, larger_sample))
    expected = list(
        expected_pieces(
            ((row["doc_id"], row["text"]) for row in table(larger_sample, "documents")),
            4096,
        )
    )
    assert_same_rows(
        [
            {name: row[name] for name in row.keys() & expected[0].keys()}
            for row in packed_rows
        ],
        expected,
    )
    assert (
        len(validate_packed_sequences(packed_rows, 4096))
        <= math.ceil(sum(row["length"] for row in packed_rows) / 4096) + 1
    )


@pytest.mark.parametrize("lookahead", [1, packing.LOOKAHEAD])
def test_online_packing_closes_bins_and_wastes_under_one_percent(spark, lookahead):
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.5, 1.2, 10_000)
        .astype(int)
        .clip(1, 4096)
        .tolist()
    )
    chunks_df = spark.createDataFrame(enumerate(lengths), "arrival long, length long")
    packed_rows = collect_rows(packing.pack_chunks(chunks_df, lookahead=lookahead))
    packed_rows.sort(
        key=lambda row: (row["arrival"] // lookahead, -row["length"], row["arrival"])
    )
    bounded = packing.OpenBins(4096, packing.OPEN_BINS)
    unbounded = packing.OpenBins(4096, len(packed_rows))
    assert [(row["sequence_id"], row["offset"]) for row in packed_rows] == [
        bounded.place(row["length"]) for row in packed_rows
    ]
    assert [row["offset"] for row in packed_rows] != [
        unbounded.place(row["length"])[1] for row in packed_rows
    ]
    assert bounded.used <= 1.01 * sum(row["length"] for row in packed_rows) / 4096
