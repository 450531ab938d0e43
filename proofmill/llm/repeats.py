"""Remove duplicate text spans using difference-cover sampling.

A difference cover modulo a period is a set of residues whose pairwise differences yield every residue. For any two
identical windows, there is therefore an offset smaller than the period at which both reach a covered position. The
first pass hashes only the short anchors at covered positions. The second pass expands each duplicate anchor to the
windows containing it and matches those. Occurrences are counted without generating pairs. See Burkhardt and
Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking" (2003).
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from proofmill.llm.batches import (
    sizes_to_offsets,
    lists,
    map_slices,
    pack_binary,
    sanitize_text,
    slice_by_bytes,
    unpack_binary,
)
from proofmill.llm.words import PhraseHashes, Words

WINDOW_WORDS = 35
PERIOD = 21

_BLOCK_BYTES = 8 << 20
_BUCKET_TEXT_BYTES = 16 << 20
_HASH_BATCH_SCHEMA = {"bucket": "int", "hashes": "binary", "addresses": "binary"}
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<first_word:long,n_words:long>>"

_Kernel = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum difference cover modulo `period`. Uses brute-force search, so keep the period small."""
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


class _WindowScanner:
    """Scans a batch of texts for anchors and windows. Start positions are word offsets into the whole batch."""

    def __init__(self, batch: pa.RecordBatch, window: int, cover_mask: np.ndarray):
        self._batch = batch
        self._window = window
        self._covered = cover_mask
        self._anchor = window - len(cover_mask) + 1
        self._words = Words(batch["text"])
        self._phrases = PhraseHashes(self._words.hashes())
        self._row, self._position = self._words.places()
        self._words_left = self._words.counts[self._row] - self._position

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        return self._addressed(self._anchor_starts(), self._anchor)

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        return self._addressed(self._candidate_starts(), self._window)

    def without_repeats(self) -> pa.RecordBatch:
        words = self._words
        starts = self._candidate_starts()
        starts = starts[~self._among("single_windows", starts, self._window)]
        is_removed = self._mark(starts, starts + self._window)
        first_idx = np.flatnonzero(
            is_removed & (~np.roll(is_removed, 1) | (self._position == 0))
        )
        last_idx = np.flatnonzero(
            is_removed & (~np.roll(is_removed, -1) | (self._words_left == 1))
        )
        rows = self._row[first_idx]

        # Remove each span with its trailing whitespace. At the end of a text, remove its leading whitespace too.
        at_end = self._words_left[last_idx] == 1
        at_start = self._position[first_idx] == 0
        prev_ends = np.where(
            at_start, words.text_bounds[rows] + 1, words.ends[first_idx - 1]
        )
        cut_starts = np.where(at_end, prev_ends, words.starts[first_idx])
        cut_ends = np.where(
            at_end,
            words.text_bounds[rows + 1],
            words.starts.take(last_idx + 1, mode="clip"),
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[words.text_bounds] = False
        for start, end in zip(cut_starts, cut_ends):
            keep_mask[start:end] = False

        span_offsets = np.searchsorted(first_idx, words.bounds)
        removed_bytes = sizes_to_offsets(cut_ends - cut_starts)[
            span_offsets
        ] + np.arange(len(span_offsets))
        spans = pa.StructArray.from_arrays(
            [self._position[first_idx], last_idx - first_idx + 1],
            ["first_word", "n_words"],
        )
        return pa.record_batch(
            {
                "row": self._batch["row"],
                "text": pack_binary(
                    words.data[keep_mask], words.text_bounds - removed_bytes
                ).cast(pa.string()),
                "n_words": words.counts,
                "n_removed": np.diff(
                    sizes_to_offsets(last_idx - first_idx + 1)[span_offsets]
                ),
                "removed_spans": lists(spans, span_offsets),
            }
        )

    def _anchor_starts(self) -> np.ndarray:
        return np.flatnonzero(
            self._covered[self._position % len(self._covered)]
            & (self._words_left >= self._anchor)
        )

    def _candidate_starts(self) -> np.ndarray:
        """Return the start positions of windows that contain a duplicate anchor."""
        anchors = self._anchor_starts()
        anchors = anchors[self._among("recurring_anchors", anchors, self._anchor)]
        lookback = np.minimum(self._position[anchors], self._window - self._anchor)
        return np.flatnonzero(
            self._mark(anchors - lookback, anchors + 1)
            & (self._words_left >= self._window)
        )

    def _addressed(
        self, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._phrases.at(starts, length),
            self._batch["address"].to_numpy()[self._row[starts]],
        )

    def _among(self, hash_col: str, starts: np.ndarray, length: int) -> np.ndarray:
        hashes, _ = unpack_binary(self._batch[hash_col].drop_null(), np.uint64)
        return pd.Index(self._phrases.at(starts, length)).isin(hashes)

    def _mark(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size = len(self._words) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )


def _pack_by_key(keys: np.ndarray, *columns: np.ndarray) -> list:
    """Group by key and return the distinct keys, followed by each column packed into one binary value per key."""
    order = np.argsort(keys)
    unique_keys, sizes = np.unique(keys, return_counts=True)
    return [
        unique_keys.astype(np.int32),
        *(pack_binary(column[order], sizes_to_offsets(sizes)) for column in columns),
    ]


def _unpack_hash_batches(
    hash_batches: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened hashes and addresses, and the size of each hash batch."""
    hashes, offsets = unpack_binary(hash_batches["hashes"].combine_chunks(), np.uint64)
    return (
        hashes,
        unpack_binary(hash_batches["addresses"].combine_chunks(), np.int32)[0],
        np.diff(offsets),
    )


def _add_hashes_by_recurrence(
    texts: DataFrame,
    kernel: _Kernel,
    num_buckets: int,
    output_col: str,
    recurring: bool,
) -> DataFrame:
    """Add a column with each text's hashes that are duplicated in the corpus, or unique if `recurring` is false.

    Hashes are shuffled in packed batches: first one per text block and bucket, then one per pair of buckets.
    A hash duplicated within a block is flagged map-side, and only one representative is sent to its hash bucket.
    If its occurrences are needed in the output, they are partitioned by address instead, so even a span that
    appears in every document causes no skew.
    """

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch["text"], _BLOCK_BYTES)
        ):
            outputs = [kernel(block[part]) for part in slice_by_bytes(block["text"])]
            hashes, addresses = (np.concatenate(column) for column in zip(*outputs))
            is_duplicate = pd.Index(hashes).duplicated(keep=False)
            dup_idx = np.flatnonzero(is_duplicate)
            routes = [
                (False, ~is_duplicate, hashes),
                (True, dup_idx[~pd.Index(hashes[dup_idx]).duplicated()], hashes),
            ]
            for dup_flag, selected, key in (
                routes + [(True, dup_idx, addresses)] * recurring
            ):
                packed = _pack_by_key(
                    key[selected] % num_buckets, hashes[selected], addresses[selected]
                )
                yield pa.record_batch(
                    [*packed, np.full(len(packed[0]), dup_flag)],
                    [*_HASH_BATCH_SCHEMA, "settled"],
                )

    def filter_by_recurrence(hash_batches: pa.Table) -> pa.Table:
        hashes, addresses, sizes = _unpack_hash_batches(hash_batches)
        is_duplicate = np.repeat(hash_batches["settled"].to_numpy(), sizes) | pd.Index(
            hashes
        ).duplicated(keep=False)
        mask = is_duplicate == recurring
        return pa.table(
            _pack_by_key(addresses[mask] % num_buckets, hashes[mask], addresses[mask]),
            list(_HASH_BATCH_SCHEMA),
        )

    def group_by_address(hash_batches: pa.Table) -> pa.Table:
        hashes, addresses, _ = _unpack_hash_batches(hash_batches)
        is_first = ~pd.Index(hashes + addresses.astype(np.uint64)).duplicated()
        return pa.table(
            _pack_by_key(addresses[is_first], hashes[is_first]), ["address", output_col]
        )

    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in _HASH_BATCH_SCHEMA.items()
    )
    # An occurrence's target bucket depends on its block, so blocks must be deterministic across task retries.
    ordered = texts.sortWithinPartitions("address", "text") if recurring else texts
    filtered = (
        ordered.mapInArrow(partition_hashes, f"{schema}, settled boolean")
        .groupBy("bucket")
        .applyInArrow(filter_by_recurrence, schema)
    )
    hashes_by_address = filtered.groupBy("bucket").applyInArrow(
        group_by_address, f"address int, {output_col} binary"
    )
    # Force a sort-merge join: Spark cannot estimate the kernel's output size, so a broadcast is unsafe.
    return texts.join(hashes_by_address.hint("merge"), "address", "left")


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, period: int = PERIOD
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Duplicates are detected on
    the original input, and all occurrences are removed. `text` is replaced by the remaining text, preserving its line
    breaks. `n_words`, `n_removed` and `removed_spans` are added or overwritten. All other columns pass through.

    Null text becomes an empty string. Texts shorter than a window are unchanged, while exact copies of longer texts,
    including duplicate rows, lose all their words. Empty input gives empty output. The texts are shuffled once, and
    all later stages reuse that shuffle.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must be from 1 to the window's length")
    cover_mask = np.isin(np.arange(period), difference_cover(period))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(text_bytes / _BUCKET_TEXT_BYTES),
    )

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_cols = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in docs.drop(*result_schema.names).columns
    ]
    # Matches are identified by hash rather than position, so address collisions between rows are harmless.
    texts = docs.select(
        F.hash("doc_id", "text").alias("address"),
        F.struct(*passthrough_cols).alias("row"),
        sanitize_text("text").alias("text"),
    )

    def scan(batch: pa.RecordBatch) -> _WindowScanner:
        return _WindowScanner(batch, window, cover_mask)

    def remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        return scan(batch).without_repeats()

    with_anchors = _add_hashes_by_recurrence(
        texts,
        lambda batch: scan(batch).anchors(),
        num_buckets,
        "recurring_anchors",
        recurring=True,
    )
    # Most candidate windows are duplicates, so it is cheaper to return the unique ones.
    with_windows = _add_hashes_by_recurrence(
        with_anchors,
        lambda batch: scan(batch).candidates(),
        num_buckets,
        "single_windows",
        recurring=False,
    )
    return map_slices(
        with_windows, remove_spans, StructType([texts.schema["row"], *result_schema])
    ).select("row.*", *result_schema.names)
