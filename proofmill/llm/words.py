"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from proofmill.llm.batches import (
    sizes_to_offsets,
    enumerate_runs,
    pack_binary,
    unpack_binary,
)

WHITE_SPACE = b" \t\n\v\f\r"

_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 32
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a uint64. `data` must extend eight bytes past the last start."""
    unaligned = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return unaligned[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte ranges as a binary array. The ranges must be ascending and non-overlapping."""
    gaps_and_ranges = pack_binary(data, np.append(0, np.column_stack((starts, ends))))
    return gaps_and_ranges.take(np.arange(1, len(gaps_and_ranges), 2))


class Words:
    """A batch of texts split into words on `separators`, which must include the space character.

    Word i is `data[starts[i]:ends[i]]`. Text t contains the words `bounds[t]:bounds[t + 1]` and is stored in `data`
    after a padding space at `text_bounds[t]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        text_bytes, offsets = unpack_binary(texts)
        self.data = np.insert(
            text_bytes,
            np.concatenate((offsets[:-1], np.full(8, len(text_bytes)))),
            ord(" "),
        )
        self.text_bounds = offsets + np.arange(len(offsets))
        is_word_byte = bytes(code not in separators for code in range(256))
        self._inside = np.frombuffer(self.data.tobytes().translate(is_word_byte), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its position within that text."""
        return enumerate_runs(self.counts)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        return slice_byte_ranges(self.data, self.starts, self.ends)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each prefixed with a single space, and the per-text offsets."""
        keep_mask = self._inside | np.roll(self._inside, -1)
        normalized = self.data[keep_mask]
        word_offsets = sizes_to_offsets(self.ends - self.starts + 1)
        normalized[word_offsets[:-1]] = ord(" ")
        return normalized, word_offsets[self.bounds]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over its full length."""
        lengths = self.ends - self.starts
        hashes = mix64(
            read_leading_bytes(self.data, self.starts, lengths)
            + lengths.view(np.uint64) * np.uint64(_HASH_BASE)
        )
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            next_bytes = read_leading_bytes(
                self.data,
                self.starts[pending_idx] + offset,
                lengths[pending_idx] - offset,
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ next_bytes)
            pending_idx = pending_idx[lengths[pending_idx] > offset + 8]
        hashes[pending_idx] = [
            xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
            for i in pending_idx
        ]
        return hashes


def split_letter_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words made of letters and combining marks, in any script."""
    return Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " "),
        _ASCII_NON_LETTERS,
    )


class PhraseHashes:
    """64-bit polynomial rolling hashes of word n-grams, each computed from prefix sums in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        self._powers = np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(word_hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(word_hashes * inverse_powers))
        )

    def at(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._powers[starts]
        )
