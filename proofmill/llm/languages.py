"""Language identification by cross-parsing entropy.

Each text is greedily parsed into the longest phrases found in a language's reference text. The phrase count times the
log of the reference text's length estimates the cross entropy, and the language with the lowest estimate is predicted.
See Ziv and Merhav, "A Measure of Relative Entropy between Individual Sequences" (1993). Prediction does not shuffle.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofmill.llm.batches import (
    sizes_to_offsets,
    repartition_by_keys,
    enumerate_runs,
    broadcast_model,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)
from proofmill.llm.suffix_automaton import PADDING, SuffixAutomaton
from proofmill.llm.words import split_letter_words
from proofmill.operators.distribution import skew_safe_join
from proofmill.scratch import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.5

_LANE_BYTES = 256
_PARSE_SLICE_BYTES = 2 << 20

# Phrase length relative to the language's native phrase length: foreign up to the first ratio, native from the second.
_FOREIGN_SHARE, _NATIVE_SHARE = 0.4, 0.7
_MIN_SEGMENTS = 10
_PROSE_PHRASE_BYTES = 7.0
"""Longer phrases within a sample come from its boilerplate, so other texts are not expected to match them."""


@dataclass(frozen=True)
class SampleSettings:
    """Size limits for the training sample, which also bound the model size.

    Up to `documents` texts per language are sampled by hash. Each contributes an excerpt at a hash-derived offset, up
    to `language_bytes` in total. A worker holds about 20 times that per language, plus one language's table at a time.
    """

    documents: int = 400
    excerpt_chars: int = 4096
    language_bytes: int = 1 << 16


def _count_phrases(
    automata: Iterable[SuffixAutomaton], data: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return phrase counts per text: one row per automaton, and the total using the best automaton for each lane.

    Texts are parsed in full, split into fixed-width lanes that are processed in lockstep.
    """
    text_idx, lane_idx = enumerate_runs(-(-np.diff(offsets) // _LANE_BYTES))
    data_mask = (
        np.arange(_LANE_BYTES)
        < (np.diff(offsets)[text_idx] - lane_idx * _LANE_BYTES)[:, None]
    )
    lanes = np.full(data_mask.shape, PADDING, np.uint8)
    lanes[data_mask] = data
    lanes = np.ascontiguousarray(lanes.T)
    lane_counts = np.array(
        [automaton.count_phrases(lanes, lane_idx > 0) for automaton in automata]
    )
    *counts, mixed_counts = (
        np.bincount(text_idx, weights, len(offsets) - 1)
        for weights in (*lane_counts, lane_counts.min(axis=0))
    )
    return np.array(counts), mixed_counts


class LanguageModel:
    """A language classifier with one suffix automaton per language, sorted by language name.

    The reference texts are broadcast instead of the automata, which each worker builds lazily. `native_phrases` holds
    each language's expected bytes per phrase on its own held-out text.
    """

    def __init__(
        self,
        known_texts: Mapping[str, bytes],
        native_phrases: Mapping[str, float] | None = None,
    ):
        self.languages = sorted(known_texts)
        self.known_texts = known_texts
        self.native_phrases = np.array(
            [(native_phrases or {}).get(language, 1.0) for language in self.languages]
        )

    @cached_property
    def _automata(self) -> list[SuffixAutomaton]:
        return [
            SuffixAutomaton(self.known_texts[language]) for language in self.languages
        ]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            data, offsets = split_letter_words(texts.filter(has_letters)).spaced()
            counts, mixed_counts = _count_phrases(self._automata, data, offsets)
            phrase_bits = np.log2(
                [automaton.known_bytes + 256 for automaton in self._automata]
            )
            costs = counts * (phrase_bits / phrase_bits.max())[:, None]
            best_idx = costs.argmin(axis=0)
            min_costs = costs.min(axis=0)
            sizes = np.diff(offsets)
            # The last phrase is truncated by the end of the text, so count it as half a phrase.
            length_ratio = sizes / (mixed_counts - 0.5) / self.native_phrases[best_idx]
            confidence = np.minimum(
                sizes / min_costs - 1,
                (length_ratio - _FOREIGN_SHARE) / (_NATIVE_SHARE - _FOREIGN_SHARE),
            )
            labels[has_letters] = np.array(self.languages, object)[best_idx]
            scores[has_letters] = np.clip(confidence, 0, 1) / np.exp(
                min_costs - costs
            ).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_languages(
    labelled_df: DataFrame, settings: SampleSettings = SampleSettings()
) -> LanguageModel:
    """Fit a model for any number of languages, using a bounded sample of `text` for each `lang`.

    Rows with a null language or no letters are ignored.
    """

    @F.arrow_udf("known binary, native_phrase double")
    def build_profiles(samples: pa.Array) -> pa.Array:
        reference_texts = [
            _build_reference_text(excerpts.as_py(), settings.language_bytes)
            for excerpts in samples
        ]
        columns = pa.array(reference_texts, pa.binary()), pa.array(
            map(_estimate_native_phrase_length, reference_texts), pa.float64()
        )
        return pa.StructArray.from_arrays(columns, ["known", "native_phrase"])

    train_df = labelled_df.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text("text").alias("text")
    )
    train_df = train_df.filter(
        train_df.lang.isNotNull() & train_df.text.rlike(r"\p{L}")
    ).withColumn("lot", F.xxhash64("text"))
    sizes_df = materialize(
        train_df.groupBy("lang").agg(F.approx_count_distinct("lot").alias("size")),
        "language-sizes",
    )

    # Duplicate texts have the same hash (`lot`), so each distinct text is sampled at most once.
    start = (
        F.pmod(
            F.hash("lot"),
            F.greatest(F.length("text") - settings.excerpt_chars, F.lit(0)) + 1,
        )
        + 1
    )
    excerpt = F.struct(
        "lot", F.substring("text", start, settings.excerpt_chars).alias("text")
    )
    sampled_df = skew_safe_join(train_df, sizes_df, "lang", "inner").filter(
        F.pmod("lot", "size") < 2 * settings.documents
    )
    excerpts = F.slice(F.sort_array(F.collect_set(excerpt)), 1, settings.documents)[
        "text"
    ].alias("excerpts")
    profiles = (
        repartition_by_keys(sampled_df.groupBy("lang").agg(excerpts), "lang")
        .select("lang", build_profiles("excerpts"))
        .collect()
    )
    return LanguageModel(
        *(
            {language: profile[field_idx] for language, profile in profiles}
            for field_idx in range(2)
        )
    )


def _estimate_native_phrase_length(known: bytes) -> float:
    """Return the 20th percentile of bytes per phrase over held-out segments, capped at `_PROSE_PHRASE_BYTES`.

    The last eighth of the reference text is parsed against the rest. Returns 1 if there are too few segments.
    """
    held_out = np.frombuffer(known, np.uint8)[len(known) * 7 // 8 :]
    if (num_segments := len(held_out) // _LANE_BYTES) < _MIN_SEGMENTS:
        return 1.0
    offsets = np.arange(num_segments + 1) * _LANE_BYTES
    _, phrase_counts = _count_phrases(
        [SuffixAutomaton(known[: -len(held_out)])], held_out[: offsets[-1]], offsets
    )
    return min(
        float(np.quantile(_LANE_BYTES / phrase_counts, 0.2)), _PROSE_PHRASE_BYTES
    )


def _build_reference_text(excerpts: list[str], max_bytes: int) -> bytes:
    """Concatenate the first N words of each excerpt, with N chosen to fill at most `max_bytes`."""
    words = split_letter_words(pa.array(excerpts, pa.string()))
    (_, position), sizes = words.places(), words.ends - words.starts + 1
    words_per_excerpt = np.searchsorted(
        sizes_to_offsets(np.bincount(position, sizes).astype(np.int64)), max_bytes
    )
    return words.spaced()[0][np.repeat(position < words_per_excerpt, sizes)][
        :max_bytes
    ].tobytes()


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def cross_parse(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.predict(texts)

    return apply_text_kernel(
        cross_parse,
        "lang_pred string, score double",
        sanitize_text("text"),
        _PARSE_SLICE_BYTES,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, computed from the full `text` and no other column.

    The score is the predicted language's softmax probability over negated, weighted phrase counts. It is scaled below
    0.5 when phrases are little more than half the language's native phrase length, as with a language or script absent
    from the training data. This penalty does not apply to a mix of trained languages. Ties are broken by language name.
    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Empty input gives empty output. Existing `lang_pred` and `score` columns are overwritten; all others are preserved.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return rows scoring at least `min_score`, unchanged. With an empty model, drop only texts without letters."""
    if not model.languages:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    return docs.filter(_predict_language(docs, model)["score"] >= min_score)
