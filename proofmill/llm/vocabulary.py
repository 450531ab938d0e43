"""Tokenizer file helpers and a per-task cache that avoids re-encoding frequent words."""

import os
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa

from proofmill.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    enumerate_runs,
    pack_binary,
    slice_by_weight,
    unpack_binary,
)
from proofmill.llm.words import slice_byte_ranges, read_leading_bytes, mix64

ENCODING_SLICE_BYTES = 2 << 20
"""Bytes of input text encoded per output batch."""

LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
"""Latin-1 letters, whose category, case mapping and normalization are stable across Unicode versions."""

Encoded = tuple[np.ndarray, np.ndarray]
"""Flattened token ids for a batch of texts, and each text's offsets into them."""

_SLOT_WORD, _SLOT_IDS, _COUNT = 15, 7, 8


def _build_byte_names() -> list[str]:
    substitutes = map(chr, count(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


BYTE_NAMES = _build_byte_names()
"""Byte-to-Unicode mapping used in vocabulary files: visible characters map to themselves, others to U+0100 and up."""


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory` (default: TOKENIZER_DIR). Executors never open the file."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def encode_in_chunks(
    texts: pa.Array,
    encode_fn: Callable[[pa.Array], Encoded],
    is_safe_split: Callable[[np.ndarray], np.ndarray],
) -> Encoded:
    """Encode texts in chunks of about 1 MB, so that working memory does not grow with the longest text.

    `is_safe_split` returns a mask of the byte positions that no token spans. A range with no such position is
    encoded without splitting.
    """
    data, offsets = unpack_binary(texts)
    if len(data) <= SLICE_BYTES:
        return encode_fn(texts)
    starts = np.arange(SLICE_BYTES, len(data), SLICE_BYTES)
    stops = np.minimum(
        offsets[np.searchsorted(offsets, starts, "right")], starts + SLICE_BYTES
    )
    split_points = [
        start + np.flatnonzero(is_safe_split(data[start:stop]))[:1]
        for start, stop in zip(starts, stops)
    ]
    segments = pack_binary(
        data, boundaries := np.union1d(offsets, np.concatenate(split_points))
    )
    ids, chunk_offsets = zip(
        *(
            encode_fn(segments[chunk])
            for chunk in slice_by_weight(np.diff(boundaries), SLICE_BYTES)
        )
    )
    token_counts = np.concatenate(
        [np.diff(token_offsets) for token_offsets in chunk_offsets]
    )
    return (
        np.concatenate(ids),
        sizes_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)],
    )


class WordTokenCache:
    """Fixed-size, direct-mapped cache from words to token ids. A new entry evicts the one in its slot.

    Each 32-byte slot stores a word of up to 15 bytes with its length, then up to seven 16-bit ids with their count.
    Lookups compare the word's bytes, so hash collisions cannot cause false hits. Words that do not fit in a slot
    are encoded once per call.
    """

    def __init__(self, slot_bits: int = 20):
        self._slot_bits, self._table = slot_bits, None

    def __getstate__(self) -> dict:
        return {**vars(self), "_table": None}

    def encode(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        encode_misses: Callable[[pa.Array], pa.Array],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word offsets for the words `data[starts[i]:ends[i]]`.

        `encode_misses` converts the distinct uncached words, as binary values, to packed 32-bit ids.
        """
        if self._table is None:
            self._table = np.zeros((1 << self._slot_bits, 4), np.uint64)
        data = np.pad(data, (0, 16))
        lengths = np.minimum(ends - starts, _SLOT_WORD + 1)
        head = read_leading_bytes(data, starts, lengths)
        tail = (
            read_leading_bytes(data, starts + 8, np.clip(lengths - 8, 0, 7))
            | lengths.view(np.uint64) << 56
        )
        slots = (mix64(head + mix64(tail)) >> 64 - self._slot_bits).view(np.int64)
        rows = self._table.take(slots, axis=0)
        misses = np.flatnonzero((rows[:, 0] != head) | (rows[:, 1] != tail))

        uncached_words = slice_byte_ranges(
            data, starts[misses], ends[misses]
        ).dictionary_encode()
        new_ids, new_offsets = unpack_binary(
            encode_misses(uncached_words.dictionary).take(uncached_words.indices),
            np.int32,
        )
        word_idx, positions = enumerate_runs(new_counts := np.diff(new_offsets))

        cached = rows.view(np.uint16)
        counts = cached[:, _COUNT].astype(np.int64)
        counts[misses] = new_counts
        offsets = sizes_to_offsets(counts)
        id_starts = np.arange(len(rows)) * cached.shape[1] + _COUNT + 1
        ids = cached.take(
            np.arange(offsets[-1]) + np.repeat(id_starts - offsets[:-1], counts),
            mode="clip",
        ).astype(np.int32)
        ids[offsets[misses][word_idx] + positions] = new_ids

        is_cacheable = (lengths[misses] <= _SLOT_WORD) & (new_counts <= _SLOT_IDS)
        is_cacheable[word_idx[new_ids >= 1 << 16]] = False
        entries = np.zeros((len(misses), 4), np.uint64)
        entries[:, 0], entries[:, 1], entries.view(np.uint16)[:, _COUNT] = (
            head[misses],
            tail[misses],
            new_counts,
        )
        entries.view(np.uint16)[word_idx, _COUNT + 1 + positions % _SLOT_IDS] = new_ids
        self._table[slots[misses[is_cacheable]]] = entries[is_cacheable]
        return ids, offsets
