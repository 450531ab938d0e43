"""The five stages on a corpus with planted faults. The planted documents are made up for the tests."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from proofmill.llm.queries import WORD_TOKENIZER
from proofmill.llm.vocabulary import get_tokenizer_path
from proofmill.scratch import materialize
from tests.llm.support import documents, prose, with_edge_case_rows, split_on_whitespace
from tests.models.common import table
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_only_its_target_defect(spark, sample):
    sample_rows = table(sample, "documents")
    english_words = [
        word
        for row in sample_rows
        if row["lang"] == "en"
        for word in split_on_whitespace(row["text"])
    ]

    def generate_words(seed, length):
        return [
            english_words[int(word[1:])]
            for word in prose(seed, length, len(english_words))
        ]

    base_doc = generate_words("story", 300)
    shared_passage = generate_words("passage", 60)
    injected_docs = {
        1001: [
            *generate_words(1, 80),
            "you",
            "stupid,",
            "pathetic",
            "idiot",
            "and",
            "moron",
        ],
        1002: ["12", "34", "€"],
        1003: base_doc,
        1004: base_doc,
        1005: [*base_doc[:150], "changed", *base_doc[151:]],
        1006: [*generate_words(6, 100), "first", *shared_passage],
        1007: [*shared_passage, "second", *generate_words(7, 100)],
    }
    rows = [
        dict(doc_id=id_, text=" ".join(words), lang="en", source="test", n_chars=0)
        for id_, words in injected_docs.items()
    ]
    docs = spark.createDataFrame(
        sample_rows + rows, spark.read.parquet(f"{sample}/documents.parquet").schema
    )
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, sample), name)
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            sorted(
                injected_docs.keys()
                & (
                    collect_by_key(input_docs, "doc_id").keys()
                    - collect_by_key(docs, "doc_id").keys()
                )
            )
        )
    assert dropped_ids == [[1001], [1002], [1004, 1005], []]

    rows_by_id = collect_by_key(docs, "doc_id")
    assert len(rows_by_id) > 0.7 * len(sample_rows) and rows_by_id[1003] == rows[2]
    assert (
        split_on_whitespace(rows_by_id[1006]["text"]),
        rows_by_id[1006]["n_chars"],
    ) == (injected_docs[1006][:101], len(rows_by_id[1006]["text"]))
    assert {
        row["doc_id"]
        for row in collect_rows(corpus_pipeline.pack_sequences(spark, docs, sample))
    } == rows_by_id.keys()


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(spark, sample, name):
    ids, texts = with_edge_case_rows(["the first text", "the second text"])
    docs = documents(
        spark,
        texts,
        ids,
        lang=["en", None, *["en"] * (len(texts) - 2)],
        rest=texts,
        absent=texts,
    )
    output_rows = collect_rows(STAGES[name](spark, docs, sample))
    input_rows = collect_rows(docs)
    if name == "best_fit_packing":
        assert_same_rows(
            [dict(doc_id=row["doc_id"]) for row in output_rows], input_rows
        )
        return
    dropped_indices = {
        "language_id": {2, 3, 4},
        "jaccard_join": {len(ids) - 4, len(ids) - 1},
    }.get(name, ())
    assert_same_rows(
        output_rows,
        [row for i, row in enumerate(input_rows) if i not in dropped_indices],
    )
    assert list(output_rows[0]) == docs.columns


def test_stages_process_long_texts_without_truncation(spark, sample):
    sample_rows = table(sample, "documents")
    english_words = [
        word
        for row in sample_rows
        if row["lang"] == "en"
        for word in split_on_whitespace(row["text"])
    ]
    common_words = [
        word for word, _ in Counter(filter(str.isalpha, english_words)).most_common(100)
    ]
    words_a, words_b, words_c = (
        random.Random(seed).choices(common_words, k=250_000) for seed in range(3)
    )
    injected_docs = {
        1001: [*words_b, "you", "stupid,", "pathetic", "idiot", "and", "moron"],
        1002: ["12"] * 250_000,
        1003: words_a,
        1004: [*words_a[:-1], "changed"],
        1005: [*words_c, *words_a[-60:]],
    }
    rows = [
        dict(doc_id=id_, text=" ".join(words), source="test", n_chars=0)
        for id_, words in injected_docs.items()
    ]
    docs = spark.createDataFrame(
        sample_rows + rows, spark.read.parquet(f"{sample}/documents.parquet").schema
    )
    remaining_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample), name)
        texts_by_id = collect_by_key(docs.filter("doc_id > 1000"), "doc_id", "text")
        remaining_ids.append(sorted(texts_by_id))
    assert remaining_ids == [
        [1002, 1003, 1004, 1005],
        [1003, 1004, 1005],
        [1003, 1005],
        [1003, 1005],
    ]
    assert (
        split_on_whitespace(texts_by_id[1003]) == words_a[:-60],
        split_on_whitespace(texts_by_id[1005]) == words_c,
    ) == (True, True)

    chunks = corpus_pipeline.pack_sequences(spark, docs, sample).filter("doc_id = 1003")
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_TOKENIZER)))
    num_tokens = (
        len(tokenizer.encode(texts_by_id[1003], add_special_tokens=False).ids) + 1
    )
    assert sum(collect_by_key(chunks, "piece", "length").values()) == num_tokens


def test_empty_corpus_produces_no_sequences(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sample}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"])
    assert spark.read.parquet(f"{tmp_path}/sequences").collect() == []
