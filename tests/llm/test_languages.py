"""Test cross-parsing against brute-force substring search, and language identification on held-out documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from proofmill.llm import queries
from proofmill.llm.languages import (
    LanguageModel,
    SampleSettings,
    fit_languages,
    identify_languages,
    filter_identified,
)
from proofmill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import documents, deterministic_settings
from tests.models.common import table
from tests.support.compare import collect_by_key, collect_rows

SYLLABLES = {"ka": "ka ki ku ta ti tu na ni", "lo": "lo le ro re mo me só sé"}


def generate_text(language, length, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(length)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(language, 900, seed))
        for language in SYLLABLES
        for seed in range(1, 30)
    ]
    rows += [("ka", "kakaka")] * 500 + [
        (None, generate_text("lo", 50)),
        ("mute", None),
        ("mute", "123"),
    ]
    languages, texts = zip(*rows)
    return fit_languages(
        documents(spark, texts, lang=languages),
        SampleSettings(documents=10, language_bytes=5000),
    )


def brute_force_phrases(reference, text):
    n_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        n_phrases, start = n_phrases + 1, stop
    return n_phrases


@deterministic_settings
@given(
    st.text("abc", max_size=40),
    st.text("abcd", max_size=40),
    st.integers(1, 9),
    st.integers(1, 45),
)
def test_phrase_count_matches_brute_force_for_any_lane_width(
    reference, text, repeats, width
):
    data = text.encode() * repeats
    lanes = (
        np.frombuffer(data + bytes(-len(data) % width), np.uint8).reshape(-1, width).T
    )
    counts = SuffixAutomaton(reference.encode()).count_phrases(
        lanes, np.arange(lanes.shape[1]) > 0
    )
    assert counts.sum() == brute_force_phrases(reference.encode(), data)


def test_predictions_and_scores_match_brute_force(model):
    texts = [
        generate_text("ka", 60 + extra, "one") + " " + generate_text("lo", 60, "other")
        for extra in range(-12, 25)
    ]
    references = [model.known_texts[language] for language in model.languages]
    bits = np.log2([len(reference) + 256 for reference in references])
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        costs = (
            np.array(
                [
                    brute_force_phrases(reference, f" {text}".encode())
                    for reference in references
                ]
            )
            * bits
            / bits.max()
        )
        score = (
            min(len(f" {text}".encode()) / costs.min() - 1, 1)
            / np.exp(costs.min() - costs).sum()
        )
        assert prediction == dict(
            lang_pred=model.languages[costs.argmin()], score=pytest.approx(score)
        )


def test_prediction_uses_full_text_and_edge_cases_score_zero(spark, model):
    texts = [
        generate_text("ka", 9),
        generate_text("lo", 9).upper(),
        generate_text("ka", 2000) + generate_text("lo", 400_000),
    ]
    texts += ["漢字 かな", None, "", "1 + 2 €"]
    docs_df = documents(spark, texts, lang=["wrong"] * 7)
    predictions = collect_by_key(
        identify_languages(docs_df, model).drop("text"), "doc_id"
    )
    assert (
        model.languages == ["ka", "lo"]
        and predictions[3]["lang_pred"] in model.languages
    )
    assert [predictions[doc_id]["lang_pred"] for doc_id in (0, 1, 2, 4, 5, 6)] == [
        "ka",
        "lo",
        "lo",
        "und",
        "und",
        "und",
    ]
    assert [predictions[doc_id]["score"] for doc_id in range(7)] == pytest.approx(
        [1, 1, 1, 0, 0, 0, 0]
    )
    filtered_df = filter_identified(docs_df.union(docs_df), model)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 0, 1, 1, 2, 2]


def test_mix_of_known_languages_is_identified_as_dominant_language(model):
    strict_model = LanguageModel(model.known_texts, dict.fromkeys(model.languages, 7.0))
    (prediction,) = strict_model.predict(
        pa.array([f"{generate_text('ka', 300)} {generate_text('lo', 200)}"])
    ).to_pylist()
    assert prediction["lang_pred"] == "ka" and prediction["score"] >= 0.5


def test_ties_are_broken_alphabetically():
    tied_model = LanguageModel({"b": b" same text", "a": b" same text"})
    assert tied_model.predict(pa.array(["same"])).to_pylist() == [
        dict(lang_pred="a", score=0.5)
    ]
    assert (
        tied_model.predict(pa.array(["", "?"])).to_pylist()
        == [dict(lang_pred="und", score=0)] * 2
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = fit_languages(documents(spark, [], lang=[]))
    docs_df = documents(spark, ["words", "123"])
    assert collect_by_key(
        identify_languages(docs_df, empty_model), "doc_id", "lang_pred"
    ) == {0: "und", 1: "und"}
    assert list(collect_by_key(filter_identified(docs_df, empty_model), "doc_id")) == [
        0
    ]


def test_distinguishes_hundreds_of_languages(spark):
    texts_by_language = {
        f"l{number}": chr(0x4E00 + 67 * number) * 9 for number in range(300)
    }
    docs_df = documents(
        spark, list(texts_by_language.values()), lang=list(texts_by_language)
    )
    assert (
        identify_languages(docs_df, fit_languages(docs_df))
        .filter("lang_pred = lang")
        .count()
        == 300
    )


@pytest.mark.parametrize("untaught", ["de", "en"])
def test_filter_drops_unseen_language_and_keeps_known_languages(
    spark, larger_sample, untaught
):
    docs_df = spark.read.parquet(f"{larger_sample}/documents.parquet")
    filtered_df = filter_identified(
        docs_df, fit_languages(docs_df.filter(docs_df.lang != untaught))
    )
    before, after = (
        Counter(row.lang for row in df.select("lang").collect())
        for df in (docs_df, filtered_df)
    )
    assert (
        after.pop(untaught, 0) <= 0.1 * before.pop(untaught)
        and after.total() >= 0.99 * before.total()
    )


def test_query_is_accurate_on_held_out_documents(spark, larger_sample):
    labels = {row["doc_id"]: row["lang"] for row in table(larger_sample, "documents")}
    predictions = collect_rows(queries.language_id(spark, larger_sample))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        id_: zlib.crc32(b"%d" % id_) % 3 == 1 for id_ in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )
