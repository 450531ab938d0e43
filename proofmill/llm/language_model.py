"""Text scoring with a causal self-attention model trained on the corpus itself.

Subword frequencies, counted over all training texts, determine the network's symbols and initialize its output layer.
Training uses local gradient descent with parameter averaging: tasks train on their own shards of windows, and their
parameters are averaged after each round. Scoring covers each full text with overlapping sliding windows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofmill.llm.attention import PADDING, Architecture, Network, descend
from proofmill.llm.batches import (
    sizes_to_offsets,
    enumerate_runs,
    map_slices,
    pack_binary,
    broadcast_model,
    sanitize_text,
    slice_by_bytes,
    unpack_binary,
    rebatch_by_group,
)
from proofmill.llm.bpe import ByteBpe
from proofmill.llm.unigrams import (
    MAX_FREQUENT_WORDS,
    PARTIAL_SUMS_SCHEMA,
    Unigrams,
    split_lowercase_words,
)
from proofmill.llm.vocabulary import ENCODING_SLICE_BYTES
from proofmill.llm.words import mix64
from proofmill.operators.distribution import ensure_parallelism
from proofmill.scratch import materialize, materialize_with_cleanup

_SCORING_BATCH_WINDOWS = 1024
_PASSAGE_WINDOWS = 16
_SHARDS_PER_TASK = 256
_AGGREGATION_FAN_IN = 8


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Every training window is used `epochs` times, regardless of corpus size. A shard holds about
    `rounds` x `steps` x `batch` windows and runs as many steps as needed to cover them.
    """

    epochs: int = 1
    rounds: int = 3
    steps: int = 120
    batch: int = 96
    rate: float = 0.02
    seed: int = 0

    def __post_init__(self):
        if min(self.epochs, self.rounds, self.steps, self.batch) < 1:
            raise ValueError("epochs, rounds, steps and batch must be at least 1")


class _SymbolTable:
    """Maps each subword seen in training to its own network symbol. Unseen subwords that do not fit share the last."""

    def __init__(self, counts: np.ndarray, shape: Architecture):
        self._shape = shape
        self.id_type = _id_type(len(counts))
        smoothed = counts + 1 / len(counts) ** 0.5
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        self._of_id = np.minimum(ranks, shape.symbols - 1).astype(np.int32)
        totals = np.bincount(self._of_id, smoothed, shape.symbols)
        self.frequencies = totals / totals.sum()
        self._log_shares = np.log(smoothed / totals[self._of_id])

    def laid_out(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return padded symbols and window starts. The end token, which has the last id, is also the start token."""
        return self._shape.laid_out(self._of_id[ids], offsets, start=self._of_id[-1])

    def log10_probabilities(
        self, parameters: np.ndarray, packed_ids: pa.Array
    ) -> np.ndarray:
        ids, offsets = unpack_binary(packed_ids, self.id_type)
        (padded, starts), network = self.laid_out(ids, offsets), Network(
            self._shape, parameters
        )
        batches = np.array_split(
            starts, math.ceil(len(starts) / _SCORING_BATCH_WINDOWS)
        )
        log_probs = np.concatenate(
            [
                network.log_probabilities(self._shape.windows_at(padded, batch))
                for batch in batches
            ]
        )
        return np.add.reduceat(
            log_probs + self._log_shares[ids], offsets[:-1]
        ) / math.log(10)


def _id_type(ids: int) -> type:
    return np.uint16 if ids <= 1 << 16 else np.uint32


def score_texts(
    docs: DataFrame,
    vocabulary: ByteBpe,
    train_filter: Column,
    shape: Architecture = Architecture(),
    training: TrainingSettings = TrainingSettings(),
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score every `text` in full, training only on rows where `train_filter` is true.

    Both models see words split on ASCII whitespace with A-Z lowercased, followed by one end token. Returns `doc_id`,
    `held_out`, `n_subwords` and the network's log10 probability `score` for each row, plus `n_tokens`, `n_known`,
    `train_tokens` and `base_score` from the word unigram model with add-one smoothing.

    A null or empty text is encoded as just the end token. Duplicate rows and ids are each counted and returned. With
    no training data, all subwords are equally likely. Other columns are ignored. The network's `shape` is expanded so
    every subword in the training rows has its own symbol. Empty input returns no rows. A very long text is scored in
    full, in batches of about a thousand windows, and its passages are distributed across all training shards.
    """
    held_out = ~F.coalesce(train_filter, F.lit(False))
    texts = docs.select(
        "doc_id", held_out.alias("held_out"), sanitize_text("text").alias("text")
    )

    def train_and_score() -> DataFrame:
        unigrams = Unigrams.count(texts.filter("NOT held_out"), frequent_words)
        encoded = materialize(_encode(texts, vocabulary, unigrams), "subwords")
        train_docs = encoded.filter("NOT held_out").select(
            F.xxhash64("doc_id").alias("seed"), "n_subwords", "ids"
        )
        counts = _count_subwords(train_docs, vocabulary.size + 1)
        resized_shape = shape.with_room_for(np.count_nonzero(counts) + 1)
        symbols = _SymbolTable(counts, resized_shape)
        scored = _score(
            encoded, symbols, _train(train_docs, symbols, resized_shape, training)
        )
        return scored.join(unigrams.scores(encoded, "serial"), "serial").drop("serial")

    return materialize_with_cleanup(docs.sparkSession, train_and_score, "scores")


def _score(
    encoded: DataFrame, symbols: _SymbolTable, parameters: np.ndarray
) -> DataFrame:
    model_broadcast = broadcast_model(encoded.sparkSession, (symbols, parameters))

    def score_subwords(batch: pa.RecordBatch) -> pa.RecordBatch:
        local_symbols, local_parameters = model_broadcast.value
        scores = local_symbols.log10_probabilities(local_parameters, batch["ids"])
        return batch.drop_columns("ids").append_column("score", pa.array(scores))

    scoring_input = encoded.select("serial", "doc_id", "held_out", "n_subwords", "ids")
    output_schema = (
        scoring_input.drop("ids").withColumn("score", F.lit(None).cast("double")).schema
    )
    return map_slices(
        ensure_parallelism(scoring_input), score_subwords, output_schema, sized_by="ids"
    )


def _encode(texts: DataFrame, vocabulary: ByteBpe, unigrams: Unigrams) -> DataFrame:
    """Replace each text with its subword ids and unigram partial sums, and add a unique row id."""
    vocab_broadcast = broadcast_model(
        texts.sparkSession, (vocabulary, unigrams.frequent)
    )

    def encode_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe, frequent = vocab_broadcast.value
        words = split_lowercase_words(batch["text"])
        ids, offsets = bpe.encode(pack_binary(*words.spaced()))
        ids = np.insert(ids, offsets[1:], bpe.size)
        offsets = offsets + np.arange(len(offsets))
        columns = {
            "n_subwords": np.diff(offsets),
            "ids": pack_binary(ids.astype(_id_type(bpe.size + 1)), offsets),
        }
        passthrough_columns = {name: batch[name] for name in ("doc_id", "held_out")}
        return pa.record_batch(
            passthrough_columns | columns | frequent.partial_sums(words)
        )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    output_schema = f"doc_id {id_type}, held_out boolean, n_subwords long, ids binary, {PARTIAL_SUMS_SCHEMA}"
    encoded = map_slices(texts, encode_words, output_schema, limit=ENCODING_SLICE_BYTES)
    return encoded.withColumn("serial", F.monotonically_increasing_id())


def _count_subwords(learned: DataFrame, size: int) -> np.ndarray:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for packed_ids in (
            batch["ids"][chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["ids"])
        ):
            counts += np.bincount(
                unpack_binary(packed_ids, _id_type(size))[0], minlength=size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        learned.select("ids")
        .mapInArrow(count_ids, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size)


def _train(
    learned: DataFrame,
    symbols: _SymbolTable,
    shape: Architecture,
    training: TrainingSettings,
) -> np.ndarray:
    parameters = shape.initial_parameters(symbols.frequencies, training.seed)
    (num_windows,) = learned.agg(
        F.sum(F.ceil(F.col("n_subwords") / shape.stride))
    ).first()
    if not num_windows:
        return parameters
    num_shards = math.ceil(
        num_windows / (training.rounds * training.steps * training.batch)
    )
    # Each epoch covers `rounds` splits of the passages; the splits of all epochs are spread evenly across the rounds.
    schedule = np.tile(np.arange(training.rounds), training.epochs).reshape(
        training.rounds, training.epochs
    )
    for round_idx, splits in enumerate(schedule):
        passages = _shard_passages(
            learned,
            symbols,
            shape,
            num_shards,
            np.bincount(splits, minlength=training.rounds),
        )
        parameters = _run_training_round(
            passages, num_shards, parameters, round_idx, shape, training
        )
    return parameters


def _shard_passages(
    learned: DataFrame,
    symbols: _SymbolTable,
    shape: Architecture,
    num_shards: int,
    split_repeats: np.ndarray,
) -> DataFrame:
    """Chunk texts into passages of a few windows, and emit each passage `split_repeats[split]` times.

    A hash of a passage's document, position and content assigns it to one shard and one split. Only selected passages
    are copied, each as one contiguous symbol sequence, so overlapping windows add no duplicate data to the shuffle.
    """

    def extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = unpack_binary(batch["ids"], symbols.id_type)
        padded, starts = symbols.laid_out(ids, offsets)
        text_idx, window_idx = enumerate_runs(-(-np.diff(offsets) // shape.stride))
        first_windows = np.flatnonzero(window_idx % _PASSAGE_WINDOWS == 0)
        checksums = np.add.reduceat(
            ids,
            offsets[text_idx[first_windows]] + window_idx[first_windows] * shape.stride,
            dtype=np.int64,
        )
        passage_keys = (
            batch["seed"].to_numpy()[text_idx[first_windows]]
            + window_idx[first_windows]
            + (checksums << 32)
        )
        hashes = (mix64(passage_keys.view(np.uint64)) >> 1).astype(np.int64)
        selected = np.repeat(
            np.arange(len(hashes)),
            split_repeats[hashes // num_shards % len(split_repeats)],
        )
        sizes = (
            shape.lead
            + shape.stride * np.diff(first_windows, append=len(starts))[selected]
        )
        passage_idx, symbol_idx = enumerate_runs(sizes)
        sequences = (
            padded[starts[first_windows[selected]][passage_idx] + symbol_idx] - PADDING
        ).astype(_id_type(shape.symbols - PADDING))
        columns = {
            "shard": hashes[selected] % num_shards,
            "lot": hashes[selected],
            "run": pack_binary(sequences, sizes_to_offsets(sizes)),
        }
        return pa.record_batch(columns)

    return map_slices(
        learned.select("seed", "ids"),
        extract_passages,
        "shard long, lot long, run binary",
        sized_by="ids",
    )


def _run_training_round(
    passages: DataFrame,
    num_shards: int,
    start: np.ndarray,
    round_idx: int,
    shape: Architecture,
    training: TrainingSettings,
) -> np.ndarray:
    """Train each shard from `start` and average the parameters. The learning rate decays linearly over all rounds."""
    spark = passages.sparkSession
    params_broadcast = broadcast_model(spark, start)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        num_shards, num_cores * math.ceil(num_shards / _SHARDS_PER_TASK / num_cores)
    )

    def train_shard(shard: pa.RecordBatch) -> np.ndarray:
        sequences, offsets = unpack_binary(
            shard["run"], _id_type(shape.symbols - PADDING)
        )
        passage_idx, window_idx = enumerate_runs(
            (np.diff(offsets) - shape.lead) // shape.stride
        )
        starts = np.random.default_rng([training.seed, round_idx]).permutation(
            offsets[passage_idx] + window_idx * shape.stride
        )
        windows = shape.windows_at(sequences.astype(np.int32) + PADDING, starts)
        num_steps = math.ceil(len(windows) / training.batch)
        learning_rates = training.rate * (
            1 - (round_idx + np.arange(num_steps) / num_steps) / training.rounds
        )
        return descend(
            shape,
            params_broadcast.value,
            np.array_split(windows, num_steps),
            learning_rates,
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train one model per shard and emit only their parameter sum, since a model is larger than its shard."""
        num_models = 0
        param_sum = np.zeros(len(params_broadcast.value))
        for batch in rebatch_by_group(batches, "shard"):
            shard_ids, offsets, sizes = np.unique(
                batch["shard"].to_numpy(), return_index=True, return_counts=True
            )
            for offset, size in zip(offsets, sizes):
                param_sum += train_shard(batch.slice(offset, size))
            num_models += len(shard_ids)
        if num_models:
            yield pa.record_batch(
                {
                    "task": shard_ids[:1] % num_tasks,
                    "models": [num_models],
                    "total": [np.float32(param_sum).tobytes()],
                }
            )

    partitioned = passages.repartitionById(
        num_tasks, (F.col("shard") % num_tasks).cast("int")
    )
    ordered = partitioned.sortWithinPartitions("shard", "lot", "run")
    return _tree_average(
        ordered.mapInArrow(train_partition, "task long, models long, total binary"),
        num_tasks,
        start,
    )


def _tree_average(
    partial_sums: DataFrame, tasks: int, otherwise: np.ndarray
) -> np.ndarray:
    """Average parameters by tree aggregation of the per-task sums, so no process holds more than a few models."""

    def merge_sums(group: pa.Table) -> pa.Table:
        totals = unpack_binary(
            group.sort_by("task")["total"].combine_chunks(), np.float32
        )[0].reshape(len(group), -1)
        parent = group["task"][0].as_py() // _AGGREGATION_FAN_IN
        num_models = pc.sum(group["models"]).as_py()
        return pa.table(
            {
                "task": [parent],
                "models": [num_models],
                "total": [totals.sum(axis=0).tobytes()],
            }
        )

    while tasks > _AGGREGATION_FAN_IN:
        partial_sums = partial_sums.groupBy(
            F.floor(F.col("task") / _AGGREGATION_FAN_IN)
        ).applyInArrow(merge_sums, partial_sums.schema)
        tasks = math.ceil(tasks / _AGGREGATION_FAN_IN)
    if not len(collected_sums := partial_sums.toArrow()):
        return otherwise
    (root,) = merge_sums(collected_sums).to_pylist()
    return np.frombuffer(root["total"], np.float32) / np.float32(root["models"])
