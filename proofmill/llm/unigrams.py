"""Unigram model with add-one (Laplace) smoothing, used as a baseline for language-model scores.

The vocabulary grows with the corpus, so it is stored as a DataFrame. The most frequent words, which would be hot keys
in a join, are looked up in a size-bounded broadcast; only the rare words of each text are joined.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofmill.llm.batches import sizes_to_offsets, lists, map_slices, slice_by_bytes
from proofmill.llm.words import Words
from proofmill.operators.distribution import skew_safe_join
from proofmill.scratch import materialize

MAX_FREQUENT_WORDS = 1_000_000
PARTIAL_SUMS_SCHEMA = (
    "n_words long, n_frequent long, frequent_log_counts double, rare_words array<long>"
)

_COUNT_SLICE_BYTES = 16 << 20


def split_lowercase_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts))


class FrequentWords:
    """In-memory lookup table of the most frequent words, broadcast to tasks."""

    def __init__(self, counts: pa.Table):
        self._words = pd.Index(counts["word"].to_numpy())
        self._log_counts = np.append(np.log10(counts["count"].to_numpy() + 1), 0)

    def partial_sums(self, words: Words) -> dict:
        """Compute the PARTIAL_SUMS_SCHEMA columns for each text."""
        hashes, (text_idx, _) = words.hashes().view(np.int64), words.places()
        vocab_idx = self._words.get_indexer(hashes)
        rare_offsets = sizes_to_offsets(vocab_idx < 0)[words.bounds]
        return {
            "n_words": words.counts,
            "n_frequent": words.counts - np.diff(rare_offsets),
            "frequent_log_counts": np.bincount(
                text_idx, self._log_counts[vocab_idx], len(words.counts)
            ).astype(float),
            "rare_words": lists(hashes[vocab_idx < 0], rare_offsets),
        }


@dataclass(frozen=True)
class Unigrams:
    """Training word counts, keyed by 64-bit word hash. Each text also contributes one end-of-text token."""

    counts: DataFrame
    frequent: FrequentWords
    texts: int
    tokens: int
    distinct: int

    @classmethod
    def count(
        cls, train_df: DataFrame, max_frequent_words: int = MAX_FREQUENT_WORDS
    ) -> "Unigrams":
        """Count the words in the `text` column, which must not contain nulls."""

        def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
            hashes = np.concatenate(
                [
                    split_lowercase_words(batch["text"][chunk]).hashes()
                    for chunk in slice_by_bytes(batch["text"])
                ]
            )
            return pa.record_batch(
                [*np.unique(hashes.view(np.int64), return_counts=True)],
                ["word", "count"],
            )

        partial_df = map_slices(
            train_df.select("text"),
            count_words,
            "word long, count long",
            limit=_COUNT_SLICE_BYTES,
        )
        counts_df = materialize(
            partial_df.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
        )
        log2_bucket = F.floor(F.log2("count"))
        histogram = (
            counts_df.groupBy(log2_bucket.alias("octave"))
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        vocab_size = n_tokens = 0
        cutoff = 64
        for bucket, n_words, n_occurrences in sorted(histogram, reverse=True):
            vocab_size = vocab_size + n_words
            n_tokens = n_tokens + n_occurrences
            cutoff = bucket if vocab_size <= max_frequent_words else cutoff
        n_texts = train_df.count()
        frequent = FrequentWords(counts_df.where(log2_bucket >= cutoff).toArrow())
        return cls(
            counts_df.where(log2_bucket < cutoff),
            frequent,
            n_texts,
            n_tokens + n_texts,
            vocab_size + (n_texts > 0),
        )

    def scores(self, sums_df: DataFrame, key: str) -> DataFrame:
        """Compute `n_tokens`, `n_known`, `train_tokens` and `base_score` from the PARTIAL_SUMS_SCHEMA columns.

        `key` must uniquely identify each row.
        """
        rare_df = skew_safe_join(
            sums_df.select(key, F.explode("rare_words").alias("word")),
            self.counts,
            "word",
            "inner",
        )
        rare_df = rare_df.select(
            key,
            F.lit(0).alias("n"),
            F.lit(1).alias("known"),
            F.log10(F.col("count") + 1).alias("logs"),
        )
        frequent_df = sums_df.select(
            key,
            F.col("n_words") + 1,
            F.col("n_frequent") + int(self.texts > 0),
            F.col("frequent_log_counts") + math.log10(self.texts + 1),
        )
        return (
            rare_df.union(frequent_df)
            .groupBy(key)
            .agg(
                F.sum("n").alias("n_tokens"),
                F.sum("known").alias("n_known"),
                F.lit(self.tokens).cast("long").alias("train_tokens"),
                (
                    F.sum("logs")
                    - F.sum("n") * math.log10(self.tokens + self.distinct + 1)
                ).alias("base_score"),
            )
        )
