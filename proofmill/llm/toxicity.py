"""Toxicity scoring with weak supervision.

Labeling functions (seed lexicons, regex patterns and lexicons mined from labeled texts) vote on every document. A
generative label model, fitted on the vote patterns of the whole corpus, estimates their accuracies and correlations. A
linear classifier with one weight per term is then trained on its posteriors. Only a bounded sample of text is shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofmill.llm.batches import (
    map_slices,
    broadcast_model,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)
from proofmill.llm.jaccard import band_keys, row_key, sketch
from proofmill.llm.label_model import (
    UNLABELLED,
    Features,
    LabelModel,
    fit_logistic,
    logistic,
)
from proofmill.llm.minhash import SimilaritySettings
from proofmill.llm.toxicity_voters import (
    LabelingFunctions,
    distinct_pairs,
    extract_term_hashes,
)
from proofmill.llm.words import split_letter_words
from proofmill.operators.distribution import skew_safe_join, ensure_parallelism
from proofmill.scratch import materialize, materialize_with_metric, scratch_scope

THRESHOLD = 0.5

_OBSERVATION_SCHEMA = "votes long, words long, listed long, terms array<int>"
_NEAR_DUPLICATE_SIMILARITY = SimilaritySettings(hashes=64, bands=16)
_COUNT_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """Sample size limits and thresholds for training.

    Lexicons are mined from at most `labelled_per_class` documents per label. Mined terms must be at least `min_lift`
    times more likely in toxic texts. The classifier is fitted on at most `classifier_rows` documents.
    """

    labelled_per_class: int = 10_000
    min_lift: float = 10.0
    classifier_rows: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return logistic(
            _features(self.voters, self.voters.observe(texts)).times(self.weights)
        )


def _features(
    labeling_fns: LabelingFunctions, observations: pa.StructArray
) -> Features:
    """Build the features: intercept, votes, log word count, log lexicon match count and sparse term indicators."""
    votes, word_counts, match_counts, terms = observations.flatten()
    log_counts = (
        np.log1p(word_counts.to_numpy()) / 8,
        np.log1p(match_counts.to_numpy()),
    )
    dense = np.column_stack(
        (np.ones(len(observations)), labeling_fns.matrix(votes.to_numpy()), *log_counts)
    )
    return Features(
        dense,
        terms.value_parent_indices().to_numpy(),
        terms.flatten().to_numpy(),
        len(labeling_fns.terms),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model on all `docs` (`doc_id`, `text`), using `labels` (`doc_id`, `toxic`) where available.

    Labels with a null in either column or no matching document are ignored. Conflicting labels resolve to toxic.
    Without labels, the classifier is trained from the seed labeling functions alone. Other columns are ignored.
    """
    docs = docs.select("doc_id", sanitize_text("text").alias("text"))
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    with scratch_scope(docs.sparkSession):
        labels = materialize(
            labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
        )
        labeling_fns = LabelingFunctions(
            _mine_terms(_sample_labelled_docs(docs, labels, settings), settings)
        )
        labeling_fns_bc = broadcast_model(docs.sparkSession, labeling_fns)

        def apply_labeling_fns(texts: pa.Array) -> pa.Array:
            return labeling_fns_bc.value.observe(texts)

        observation_col = apply_text_kernel(
            apply_labeling_fns, _OBSERVATION_SCHEMA, docs.text
        )
        observations = docs.select(
            "doc_id", row_key().alias("lot"), observation_col.alias("seen")
        )
        observations, num_rows = materialize_with_metric(
            observations, "votes", "count(*)"
        )
        label_model = _fit_label_model(observations, labels, labeling_fns)
        candidates = observations.where(
            F.pmod("lot", F.lit(max(num_rows, 1))) < 2 * settings.classifier_rows
        )
        sample = (
            candidates.orderBy("lot")
            .limit(settings.classifier_rows)
            .toArrow()["seen"]
            .combine_chunks()
        )

    features = _features(labeling_fns, sample)
    # Prior: a text is clean unless several labeling functions fire.
    prior_weights = np.concatenate(
        ([-3.0], np.ones(len(labeling_fns.names)), np.zeros(2 + features.width))
    )
    targets = label_model.posterior(
        labeling_fns.matrix(sample.field("votes").to_numpy())
    )
    return ToxicityModel(
        labeling_fns, label_model, fit_logistic(features, targets, prior_weights)
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample labeled documents and drop near-duplicates, whose shared words would otherwise all appear predictive."""
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    toxic, clean = (
        labels.where(labels.toxic == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.labelled_per_class)
        for label in (1, 0)
    )
    sample = docs.join(F.broadcast(toxic.union(clean)), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    sample = ensure_parallelism(
        materialize(sample.agg(F.min("text").alias("text")), "labelled")
    )
    bands = sketch(sample, _NEAR_DUPLICATE_SIMILARITY).select(
        "doc_id", F.explode(band_keys(_NEAR_DUPLICATE_SIMILARITY)).alias("bucket")
    )
    min_id_counts = (
        bands.groupBy("bucket")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    deduped_ids = materialize(
        min_id_counts.where(F.col("count") == _NEAR_DUPLICATE_SIMILARITY.bands),
        "originals",
    )
    return sample.join(F.broadcast(deduped_ids), "doc_id", "left_semi")


def _mine_terms(sample: DataFrame, settings: TrainingSettings) -> list[tuple[int, int]]:
    """Return the words and stems significantly associated with toxic texts, using a likelihood-ratio test."""
    num_docs, num_toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not num_toxic or num_toxic == num_docs:
        return []

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_letter_words(batch["text"])
        count_batches = []
        word_rows, _ = words.places()
        for kind, (word_idx, hashes) in enumerate(extract_term_hashes(words)):
            terms, rows = distinct_pairs(hashes, word_rows[word_idx])
            starts = np.flatnonzero(np.diff(terms, prepend=-1))
            toxic = np.add.reduceat(
                batch["toxic"].to_numpy()[rows], starts, dtype=np.int64
            )
            columns = [
                terms[starts],
                np.full(len(starts), kind),
                toxic,
                np.diff(starts, append=len(terms)) - toxic,
            ]
            count_batches.append(
                pa.record_batch(columns, ["term", "kind", "toxic", "clean"])
            )
        return pa.concat_batches(count_batches)

    counts = map_slices(
        sample,
        count_terms,
        "term long, kind long, toxic long, clean long",
        limit=_COUNT_SLICE_BYTES,
    )
    counts = counts.groupBy("term", "kind").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = counts.toxic
    clean = counts.clean
    toxic_rate = num_toxic / num_docs
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (toxic + clean) / expected_rate)
        ).otherwise(0)
        for observed, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    lift = toxic / (clean + 0.5) * (1 - toxic_rate) / toxic_rate
    # Larger samples test more terms, so the threshold grows with sample size to correct for multiple comparisons.
    significant_terms = counts.where(
        (lift >= settings.min_lift) & (log_likelihood_ratio >= math.log(num_docs) + 2)
    )
    return sorted(map(tuple, significant_terms.select("term", "kind").collect()))


def _fit_label_model(
    observations: DataFrame, labels: DataFrame, labeling_fns: LabelingFunctions
) -> LabelModel:
    """Fit the label model on the driver.

    Only distinct vote patterns are collected, so the number of labeling functions bounds the data size.
    """
    labels = labels.withColumn(
        "doc_id", labels.doc_id.cast(observations.schema["doc_id"].dataType)
    )
    joined = skew_safe_join(
        observations.select("doc_id", "seen.votes"), labels, "doc_id"
    ).fillna({"toxic": UNLABELLED})
    patterns = (
        joined.groupBy("votes", "toxic")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values(["votes", "toxic"])
    )
    votes, known_labels, counts = patterns.to_numpy(np.int64).T
    return LabelModel.fit(labeling_fns.matrix(votes), counts, known_labels)


def _build_prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)

    def classify(texts: pa.Array) -> pa.Array:
        scores = model_bc.value.scores(texts)
        return pa.StructArray.from_arrays(
            [scores, (scores >= THRESHOLD).astype(np.int32)], ["score", "predicted"]
        )

    return apply_text_kernel(
        classify, "score double, predicted int", sanitize_text("text")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5), based only on the full `text`.

    Null text is scored as an empty string, on which no labeling function fires. Identical texts get identical scores.
    Existing `score` and `predicted` columns are overwritten. All other columns pass through.
    """
    return with_struct_fields(docs, _build_prediction_column(docs, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that `score_toxicity` predicts to be clean, unchanged."""
    return docs.where(_build_prediction_column(docs, model)["predicted"] == 0)
