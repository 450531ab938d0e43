"""Test the attention network and the word unigram baseline against reference implementations."""

import math
import random
import tracemalloc
import uuid
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from proofmill.llm import language_model, queries
from proofmill.llm.attention import PADDING, Architecture, Network, descend
from proofmill.llm.bpe import ByteBpe
from proofmill.llm.language_model import TrainingSettings, score_texts
from proofmill.llm.vocabulary import get_tokenizer_path
from tests.llm.support import documents, prose, with_edge_case_rows, split_on_whitespace
from tests.models.common import table
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows

TINY = Architecture(classes=3, class_size=4, width=6, hidden=5, context=5, stride=3)
SMALL = Architecture(classes=8, class_size=8, width=16, hidden=16, context=8, stride=4)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe(get_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture
def parameters():
    return np.random.default_rng(0).normal(
        0, 0.5, len(TINY.initial_parameters(np.ones(12), 0))
    )


def log_probabilities(parameters, *texts):
    windows = TINY.windows(
        np.concatenate(texts), np.cumsum([0, *map(len, texts)]), start=0
    )
    return Network(TINY, parameters).log_probabilities(windows)


def softmax(logits):
    return np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()


def reference_token_scores(shape, parameters, text, start):
    """Yield each symbol's probability given its context, computed without windowing, masking or batching."""
    weights = shape.views(parameters.astype(float))
    padded = [start] * shape.lead + list(text)
    for position, symbol in enumerate(text):
        keys = weights.embedding[
            padded[position - position % shape.stride : position + shape.lead]
        ]
        attention = softmax(
            keys @ (keys[-1] @ weights.query_key)
            + weights.distance_bias[: len(keys)][::-1]
        )
        attended = keys[-1] + attention @ keys @ weights.value
        state = attended + np.maximum(attended @ weights.expand, 0) @ weights.contract
        class_id, member_id = divmod(symbol, shape.class_size)
        class_probs = softmax(weights.class_weights @ state + weights.class_bias)
        yield class_probs[class_id] * softmax(
            weights.member_weights[class_id] @ state + weights.member_bias[class_id]
        )[member_id]


def baseline(rows):
    tokenized = [
        [*split_on_whitespace((text or "").encode().lower().decode()), None]
        for _, text, _ in rows
    ]
    counts = Counter(
        token
        for tokens, (_, _, held_out) in zip(tokenized, rows)
        if not held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    return [
        dict(doc_id=doc_id, held_out=held_out, n_tokens=len(tokens), train_tokens=total)
        | dict(n_known=sum(token in counts for token in tokens))
        | dict(
            base_score=round(
                math.fsum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                ),
                3,
            )
        )
        for tokens, (doc_id, _, held_out) in zip(tokenized, rows)
    ]


def assert_matches_baseline(scores_df, rows):
    actual = collect_rows(
        scores_df.drop("n_subwords").withColumn("base_score", F.round("base_score", 3))
    )
    assert all(-math.inf < row.pop("score") < 0 for row in actual)
    assert_same_rows(actual, baseline(rows))


def test_overlapping_windows_predict_each_symbol_once_within_text_boundaries():
    windows = TINY.windows(np.arange(1, 10), np.array([0, 7, 8, 9]), start=0)
    assert windows.tolist() == [
        [0, 0, 0, 1, 2, 3],
        [1, 2, 3, 4, 5, 6],
        [4, 5, 6, 7, PADDING, PADDING],
        [0, 0, 0, 8, PADDING, PADDING],
        [0, 0, 0, 9, PADDING, PADDING],
    ]


def test_predictions_are_normalised_and_causal(parameters):
    prefix = [3, 1, 4, 1]
    assert sum(
        math.exp(log_probabilities(parameters, [*prefix, symbol])[-1])
        for symbol in range(12)
    ) == pytest.approx(1)
    prefix_log_probs = log_probabilities(parameters, prefix)
    assert log_probabilities(parameters, [7, 7], [*prefix, 9, 2])[2:6] == pytest.approx(
        prefix_log_probs
    )
    assert log_probabilities(parameters, [3, 2, 4, 1])[-1] != pytest.approx(
        prefix_log_probs[-1]
    )


def test_scores_are_finite_with_extreme_weights(parameters):
    assert np.isfinite(
        log_probabilities(np.float32(8 * parameters), [3, 1, 4, 1, 5, 9, 2, 6])
    ).all()


def test_gradient_matches_finite_differences(parameters):
    windows = TINY.windows(
        np.array([3, 1, 4, 1, 5, 9, 2, 6, 11, 8]), np.array([0, 8, 10]), start=0
    )
    steps = 1e-6 * np.eye(len(parameters))
    losses = [
        [
            -Network(TINY, parameters + sign * step).log_probabilities(windows).mean()
            for step in steps
        ]
        for sign in (1, -1)
    ]
    assert Network(TINY, parameters).gradient(windows) == pytest.approx(
        np.subtract(*losses) / 2e-6, abs=1e-6
    )


def test_adam_step_updates_only_rows_used_by_batch(parameters):
    texts = [3, 1, 4, 1, 5, 9], [2, 1, 2]
    first, second = (
        TINY.windows(np.array(text), np.array([0, len(text)]), start=0)
        for text in texts
    )
    after_one_step = descend(TINY, parameters, [first], np.array([0.1]))
    gradient = Network(TINY, parameters).gradient(first)
    assert after_one_step == pytest.approx(
        parameters - 0.1 * gradient / (np.abs(gradient) + 1e-4)
    )

    before = TINY.views(after_one_step)
    after = TINY.views(descend(TINY, parameters, [first, second], np.array([0.1, 0.1])))
    assert np.flatnonzero(
        (before.embedding != after.embedding).any(axis=1)
    ).tolist() == [0, 1, 2]
    assert (before.member_weights != after.member_weights).any(
        axis=(1, 2)
    ).tolist() == [True, False, False]


def test_repeated_gradient_call_peak_allocation_is_below_logits_size():
    shape = Architecture()
    windows = shape.windows(
        np.random.default_rng(0).zipf(1.5, 1536) % shape.symbols,
        np.array([0, 1536]),
        start=0,
    )
    network = Network(shape, shape.initial_parameters(np.ones(shape.symbols), 0))
    network.row_gradients(windows)
    tracemalloc.start()
    try:
        network.row_gradients(windows)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1536 * (shape.classes + shape.class_size) * 4


@pytest.mark.parametrize("shape", [SMALL, replace(SMALL, width=7)])
def test_state_does_not_leak_between_batches_of_different_sizes(shape):
    rng = np.random.default_rng(0)
    weights = np.float32(
        rng.normal(0, 0.3, len(shape.initial_parameters(np.ones(shape.symbols), 0)))
    )
    reused_network = Network(shape, weights)
    for size in (5, 1500, 9, 1500, 2100, 1):
        windows = shape.windows(
            rng.integers(0, shape.symbols, size), np.array([0, size]), start=0
        )
        for method in (Network.gradient, Network.log_probabilities):
            assert (
                method(reused_network, windows).tolist()
                == method(Network(shape, weights), windows).tolist()
            )


def test_optimizer_matches_reference_sparse_adam_over_multiple_steps(parameters):
    texts = [0, 1, 2, 3, 9, 9, 11], [4, 5, 4], [0, 1, 7, 2, 10, 3, 3, 8], [11]
    batches = [
        TINY.windows(np.array(text), np.array([0, len(text)]), start=0)
        for text in texts
    ]
    expected = parameters.copy()
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step, windows in enumerate(batches, 1):
        gradient = Network(TINY, expected).gradient(windows)
        update_mask = np.ones(len(parameters), bool)
        mask_views = TINY.views(update_mask)
        classes = windows[:, -TINY.stride :] // TINY.class_size
        mask_views.embedding[~np.isin(np.arange(TINY.symbols), windows[:, :-1])] = False
        for member_mask in (mask_views.member_weights, mask_views.member_bias):
            member_mask[~np.isin(np.arange(TINY.classes), classes)] = False
        first_moment[update_mask] = (0.9 * first_moment + 0.1 * gradient)[update_mask]
        second_moment[update_mask] = (0.99 * second_moment + 0.01 * gradient**2)[
            update_mask
        ]
        expected -= (
            update_mask
            * 0.1
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-5)
        )
    assert descend(TINY, parameters, batches, np.full(4, 0.1)) == pytest.approx(
        expected
    )


def test_scores_match_reference_per_token_forward_pass(spark, vocabulary, monkeypatch):
    trained = {}
    original_train = language_model._train

    def train_and_capture(train_data, symbols, shape, training):
        trained.update(
            shape=shape, parameters=original_train(train_data, symbols, shape, training)
        )
        return trained["parameters"]

    monkeypatch.setattr(language_model, "_train", train_and_capture)
    texts = [
        None,
        "Unseen  WORDS\nand 漢字",
        *(" ".join(prose(n, 20 * n + 1, 300)) for n in range(12)),
    ]
    scores = collect_by_key(
        score_texts(documents(spark, texts), vocabulary, F.col("doc_id") > 1),
        "doc_id",
        "score",
    )

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.BYTE_TOKENIZER)))
    eos_id = vocabulary.size
    normalised = (" ".join(split_on_whitespace(text)).lower() for text in texts)
    token_ids = [
        [*tokenizer.encode(text and f" {text}", add_special_tokens=False).ids, eos_id]
        for text in normalised
    ]
    counts = np.bincount(np.concatenate(token_ids[2:]), minlength=eos_id + 1)
    symbols = np.minimum(
        np.argsort(np.argsort(-counts, kind="stable")), trained["shape"].symbols - 1
    )
    smoothed = counts + len(counts) ** -0.5
    probs_given_symbol = smoothed / np.bincount(symbols, smoothed)[symbols]
    token_probs = [
        [*reference_token_scores(**trained, text=symbols[ids], start=symbols[eos_id])]
        * probs_given_symbol[ids]
        for ids in token_ids
    ]
    assert scores == pytest.approx(
        {doc_id: np.log10(probs).sum() for doc_id, probs in enumerate(token_probs)},
        rel=1e-5,
    )


def test_edge_case_rows_match_baseline_with_small_broadcast_vocabulary(
    spark, vocabulary
):
    ids, texts = with_edge_case_rows(
        [" ".join(prose(n, 5 * n + 1, 300)) for n in range(20)]
        + ["Long LONG É é " * 80_000]
    )
    train_filter = F.col("doc_id") % 4 != 2
    scores_df = score_texts(
        documents(spark, texts, ids),
        vocabulary,
        train_filter,
        SMALL,
        TrainingSettings(steps=5),
        frequent_words=40,
    )
    assert_matches_baseline(
        scores_df,
        [(id_, text, id_ is None or id_ % 4 == 2) for id_, text in zip(ids, texts)],
    )


def test_subword_distribution_is_uniform_without_training_rows(spark, vocabulary):
    scores_df = score_texts(
        documents(spark, [None, "the the"]), vocabulary, F.lit(False)
    )
    log_prob = -math.log10(vocabulary.size + 1)
    assert collect_by_key(scores_df, "doc_id", "score") == pytest.approx(
        {0: log_prob, 1: 3 * log_prob}, rel=1e-5
    )
    assert score_texts(documents(spark, []), vocabulary, F.lit(True)).collect() == []


def test_shard_averaging_learns_word_order_without_held_out_leakage(spark, vocabulary):
    rng = random.Random(0)
    sentences = ["the cat sat on the mat", "a dog ran in a park", "we like green tea"]
    texts = [" ".join(rng.choices(sentences, k=60)) for _ in range(800)]
    shuffled = " ".join(rng.sample(texts[0].split(), len(texts[0].split())))
    sharded_settings = TrainingSettings(rounds=2, steps=50, batch=16)

    def train_and_score(held_out_text):
        docs_df = documents(spark, [texts[0], shuffled, held_out_text, *texts[1:]])
        return collect_by_key(
            score_texts(
                docs_df, vocabulary, F.col("doc_id") > 2, SMALL, sharded_settings
            ),
            "doc_id",
        )

    scores = train_and_score("we like tea")
    other_scores = train_and_score("mat park dog " * 500)
    assert scores[1]["score"] < scores[0]["base_score"] < 2 * scores[0]["score"]
    assert other_scores[0]["score"] == pytest.approx(scores[0]["score"], rel=1e-5)


@pytest.mark.parametrize(
    ("training", "epochs"),
    [
        (TrainingSettings(steps=3, batch=7), 1),
        (TrainingSettings(), 1),
        (TrainingSettings(epochs=4), 4),
    ],
)
def test_training_uses_each_window_once_per_epoch(
    spark, vocabulary, monkeypatch, tmp_path, training, epochs
):
    def record_batches(shape, parameters, batches, rates):
        assert len(batches) == len(rates) and min(rates) > 0
        np.save(tmp_path / uuid.uuid4().hex, np.concatenate(batches))
        return parameters

    monkeypatch.setattr(language_model, "descend", record_batches)
    texts = [None, "the", *(" ".join(prose(n, 9 * n + 1, 300)) for n in range(20))]
    scores_df = score_texts(
        documents(spark, texts), vocabulary, F.col("doc_id") != 9, SMALL, training
    )
    sizes = [row.n_subwords for row in scores_df.filter("NOT held_out").collect()]
    recorded_windows = np.concatenate(
        [np.load(path) for path in tmp_path.glob("*.npy")]
    )
    assert len(recorded_windows) == epochs * sum(
        math.ceil(size / SMALL.stride) for size in sizes
    )
    assert (recorded_windows[:, -SMALL.stride :] != PADDING).sum() == epochs * sum(
        sizes
    )
    assert not (
        np.unique(recorded_windows, axis=0, return_counts=True)[1] % epochs
    ).any()


def test_order_of_rarest_subwords_affects_score(spark, vocabulary):
    common_text = "the of and to in is you that it he was for on are as with his they at be this have from or one"
    texts = [
        "the cat dog of",
        "the dog cat of",
        *[common_text] * 60,
        *["the cat dog of"] * 30,
    ]
    scores_df = score_texts(
        documents(spark, texts),
        vocabulary,
        F.col("doc_id") > 1,
        TINY,
        TrainingSettings(epochs=4, batch=16),
    )
    original_score, swapped_score = map(
        collect_by_key(scores_df, "doc_id", "score").get, (0, 1)
    )
    assert original_score > swapped_score + 1


def test_resized_network_distinguishes_all_subwords(vocabulary):
    shape = TINY.with_room_for(vocabulary.size + 1)
    text = np.array([1, 40_000, vocabulary.size])
    frequencies = np.random.default_rng(0).dirichlet(np.ones(shape.symbols))
    network = Network(shape, shape.initial_parameters(frequencies, 0))
    log_probs = network.log_probabilities(
        shape.windows(text, np.array([0, 3]), start=0)
    )
    assert log_probs == pytest.approx(np.log(frequencies[text]), rel=1e-5)


def test_query_holds_out_one_seventh_of_documents(spark, sample):
    rows = [
        (row["doc_id"], row["text"], zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2)
        for row in table(sample, "documents")
    ]
    assert_matches_baseline(queries.attention_lm_scores(spark, sample), rows)
