"""The label model on simulated voters, and toxicity on held-out documents. The abuse is made up for the tests."""

import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from proofmill.llm import queries
from proofmill.llm.label_model import (
    UNLABELLED,
    Features,
    LabelModel,
    fit_logistic,
    logistic,
)
from proofmill.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from proofmill.llm.toxicity_voters import (
    PATTERNS,
    REPEATS,
    SEED_LEXICONS,
    STEM_BYTES,
    WORD_LEXICONS,
    extract_term_hashes,
)
from proofmill.llm.words import split_letter_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.models.common import table
from tests.support.compare import collect_by_key, collect_rows

SLURS = ["zorblax", "quuxling", "snarfle"]


def generate_text(seed, length=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase[:8], k=3)) for _ in range(length)
    )


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def test_label_model_estimates_accuracies_without_labels_and_discounts_duplicate_voter():
    rng = np.random.default_rng(0)
    true_labels = rng.random(60_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.6, 0.5], [0.02, 0.05, 0.02, 0.1, 0.3]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)[
        :, [0, 1, 2, 3, 4, 3]
    ]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), UNLABELLED), rounds=300
    )
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.05
    )
    assert model.correlations[3, 5] > 0.99 and (
        model.parents[5] == 3 or model.parents[3] == 5
    )
    for pattern in ([0, 0, 0, 1, 0, 1], [1, 1, 0, 0, 0, 0]):
        observed_rate = true_labels[(votes == pattern).all(axis=1)].mean()
        assert model.posterior(np.array([pattern])) == pytest.approx(
            [observed_rate], abs=0.05
        )


def test_classifier_reproduces_probabilistic_labels():
    features = Features(
        np.ones((4000, 1)), np.arange(2000), np.zeros(2000, int), width=1
    )
    targets = np.repeat([0.8, 0.1], 2000)
    assert logistic(
        features.times(fit_logistic(features, targets, np.zeros(2)))
    ) == pytest.approx(targets, abs=0.01)


def test_learns_new_slurs_without_overfitting_to_near_duplicate_documents(spark):
    rng = random.Random(0)
    rows = [
        (f"{generate_text(n)} {' '.join(rng.choices(SLURS, k=3))}", 1)
        for n in range(60)
    ]
    rows += [
        (
            f"{generate_text('copied', 200)} harmless gardening tips zorblax snarfle {n}",
            1,
        )
        for n in range(80)
    ]
    rows += [(generate_text(-n), 0) for n in range(100, 700)] + [(None, 0), ("", 1)]
    labels = [
        *enumerate(label for _, label in rows),
        (0, 1),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    train_df = documents(spark, [text for text, _ in rows])
    model = fit_toxicity(
        train_df,
        create_labels_df(spark, labels),
        TrainingSettings(labelled_per_class=400, classifier_rows=500),
    )

    toxic_texts = [
        "You are such an idiot, you worthless moron",
        f"{generate_text('long', 300_000)} «Quuxling», SNARFLE! zorblax",
    ]
    test_df = documents(
        spark,
        [
            *toxic_texts,
            "harmless gardening tips",
            generate_text("new"),
            *EDGE_CASE_TEXTS,
        ],
    )
    predictions = collect_by_key(score_toxicity(test_df, model).drop("text"), "doc_id")
    assert [
        doc_id for doc_id in sorted(predictions) if predictions[doc_id]["predicted"]
    ] == [0, 1]
    assert predictions[4]["score"] == predictions[5]["score"] and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    filtered_df = drop_toxic(test_df.union(test_df), model)
    assert filtered_df.columns == test_df.columns and filtered_df.count() == 2 * (
        len(predictions) - 2
    )


def test_retains_large_predictive_vocabulary_and_scores_match_reference(spark):
    rng = random.Random(1)
    slurs = sorted(
        {"".join(rng.choices(string.ascii_lowercase[8:], k=4)) for _ in range(5000)}
    )
    texts = [" ".join(rng.sample(slurs, 500)) for _ in range(300)] + [
        generate_text(n) for n in range(900)
    ]
    model = fit_toxicity(
        documents(spark, texts),
        create_labels_df(spark, [(n, int(n < 300)) for n in range(1200)]),
    )
    assert (
        model.voters.observe(pa.array([" ".join(slurs)]))[0]["listed"].as_py()
        == len(slurs)
        > 4096
    )

    def hash_term(word):
        return int(extract_term_hashes(split_letter_words(pa.array([word])))[0][1][0])

    lexicons = [set(words.split()) for words in SEED_LEXICONS.values()]
    lexicons += [
        {word for word in slurs[:9] if hash_term(word) % WORD_LEXICONS == bucket}
        for bucket in range(WORD_LEXICONS)
    ]
    for text in (
        "",
        generate_text("new"),
        f"Shut up, {slurs[0]}! You are an idiot",
        " ".join(slurs[:9] * 2).upper(),
    ):
        words = re.findall("[a-z]+", text.lower())
        matched_words = [
            word for word in words if any(word in lexicon for lexicon in lexicons)
        ]
        votes = [not lexicon.isdisjoint(words) for lexicon in lexicons] + [False] * len(
            STEM_BYTES
        )
        votes += [len(matched_words) >= min_count for min_count in REPEATS] + [
            bool(re.search(pattern, text)) for pattern in PATTERNS.values()
        ]
        term_indicators = model.voters.terms.isin(
            [hash_term(word) for word in matched_words]
        )
        features = [
            1,
            *votes,
            np.log1p(len(words)) / 8,
            np.log1p(len(matched_words)),
            *term_indicators,
        ]
        assert model.scores(pa.array([text])) == pytest.approx(
            [1 / (1 + np.exp(-model.weights @ features))]
        )


def test_empty_training_set_falls_back_to_seed_voters(spark):
    model = fit_toxicity(documents(spark, []), create_labels_df(spark, []))
    test_df = documents(spark, ["Shut up, you stupid, pathetic idiot", "A fine day"])
    assert collect_by_key(score_toxicity(test_df, model), "doc_id", "predicted") == {
        0: 1,
        1: 0,
    }


def test_query_has_high_precision_and_recall_on_held_out_documents(
    spark, largest_sample
):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in table(largest_sample, "labels")
    }
    predictions = collect_rows(queries.toxicity_scores(spark, largest_sample))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    eval_rows = [
        row for row in predictions if row["held_out"] and row["doc_id"] in true_labels
    ]
    predicted, actual = np.array(
        [(row["predicted"], true_labels[row["doc_id"]]) for row in eval_rows]
    ).T
    assert predicted @ actual >= 0.9 * max(predicted.sum(), actual.sum())
