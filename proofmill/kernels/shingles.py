"""Tokenization, shingle hashing and MinHash signatures for batches of text."""

import re
import unicodedata
from collections.abc import Callable
from hashlib import blake2b
from itertools import filterfalse, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LETTERS_AND_NUMBERS = re.compile(r"[^\W_]+")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _tokenize_word(word: str) -> list[str]:
    if not word.isascii():
        word = "".join(
            filterfalse(unicodedata.combining, unicodedata.normalize("NFD", word))
        )
    return _LETTERS_AND_NUMBERS.findall(word.lower())


def _tokens(texts: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.ListArray:
    """Tokenize each text and encode the tokens. Each distinct word in the batch is processed in Python only once."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    vocabulary = words.values.dictionary_encode()
    normalized = pa.array(
        map(_tokenize_word, vocabulary.dictionary.to_numpy(False)),
        pa.list_(pa.string()),
    )
    word_tokens = pa.ListArray.from_arrays(
        normalized.offsets, encode(normalized.values)
    ).take(vocabulary.indices)
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(words.offsets), word_tokens.values
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize each text to lowercase, accent-stripped tokens joined by single spaces."""
    return pc.binary_join(_tokens(texts, lambda tokens: tokens), " ")


def count_tokens(texts: pa.Array) -> pa.Array:
    """Count the tokens in each text."""
    return (
        _tokens(texts, lambda tokens: pa.nulls(len(tokens)))
        .value_lengths()
        .cast(pa.int64())
    )


def _hash_tokens(tokens: pa.Array) -> pa.Array:
    return pa.array(
        np.fromiter(map(xxhash.xxh3_64_intdigest, tokens.to_numpy(False)), np.uint64)
    )


def _mix_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    state = (state + value) * _GOLDEN_RATIO
    return state ^ (state >> np.uint64(32))


def _hash_shingles(
    tokens: pa.ListArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes as a flat array with per-text offsets."""
    token_offsets = tokens.offsets.to_numpy()
    token_counts = np.diff(token_offsets)
    shingle_counts = np.maximum(token_counts - shingle_size + 1, token_counts > 0)
    offsets = np.concatenate(([0], np.cumsum(shingle_counts)))

    # Zero-pad each text so that one shorter than `shingle_size` forms a shingle without reading into the next text.
    padding = shingle_size - 1
    padded = np.insert(
        tokens.values.to_numpy(), np.repeat(token_offsets[1:], padding), 0
    )
    window_hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
    for position in range(shingle_size):
        window_hashes = _mix_hash(
            window_hashes, padded[position : position + len(window_hashes)]
        )
    text_starts = token_offsets[:-1] + padding * np.arange(len(tokens))
    hashes = window_hashes[
        np.repeat(text_starts - offsets[:-1], shingle_counts) + np.arange(offsets[-1])
    ]

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_mask = hashes != np.roll(hashes, 1)
    unique_mask[offsets[:-1][shingle_counts > 0]] = True
    return hashes[unique_mask], np.concatenate(([0], np.cumsum(unique_mask)))[offsets]


def least_shingles(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return each text's minimum shingle hash, or 0 if it has no shingles.

    Two texts share this value with probability equal to their Jaccard similarity.
    """
    hashes, offsets = _hash_shingles(_tokens(texts, _hash_tokens), shingle_size)
    return pa.array(
        _compute_minhashes(lambda slot: hashes, offsets, 1).ravel().view(np.int64)
    )


def _compute_minhashes(
    get_slot_hashes: Callable[[int], np.ndarray], offsets: np.ndarray, slots: int
) -> np.ndarray:
    """Return the minimum hash for each text and signature slot. Texts without shingles get zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, slots), np.uint64)
    for slot in range(slots if non_empty.size else 0):
        signatures[non_empty, slot] = np.minimum.reduceat(
            get_slot_hashes(slot), offsets[non_empty]
        )
    return signatures


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(f"i{matrix.itemsize}"))


def _blake2b_with_prefix(prefix: str, messages: list[bytes]) -> np.ndarray:
    """Hash `prefix` plus each message with 64-bit BLAKE2b. Copying the hasher is cheaper than creating a new one."""
    copy_hasher = blake2b(prefix.encode(), digest_size=8).copy
    digests = []
    for message in messages:
        hasher = copy_hasher()
        hasher.update(message)
        digests.append(hasher.digest())
    return np.frombuffer(b"".join(digests), "<u8")


def _portable_signatures(
    texts: pa.Array, shingle_size: int, slots: int, seed: int
) -> np.ndarray:
    shingle_to_id: dict[bytes, int] = {}
    shingle_ids, offsets = [], [0]
    for tokens in _tokens(texts, lambda tokens: tokens.cast(pa.binary())).to_pylist():
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens))):
            shingle_ids.append(
                shingle_to_id.setdefault(
                    b" ".join(tokens[start : start + shingle_size]), len(shingle_to_id)
                )
            )
        offsets.append(len(shingle_ids))
    unique_shingles = list(shingle_to_id)
    indices = np.array(shingle_ids)
    return _compute_minhashes(
        lambda slot: _blake2b_with_prefix(f"{seed + slot}:", unique_shingles)[indices],
        np.array(offsets),
        slots,
    )


def portable_fingerprints(
    texts: pa.Array, shingle_size: int, slots: int, band_rows: int, seed: int
) -> pa.StructArray:
    """Compute BLAKE2b MinHash signatures and LSH band keys that any system can reproduce from the text alone."""

    def make_band_key(band: int, values: list[int]) -> str:
        message = f"{band}:{','.join(map(str, values))}"
        return f"{band:03d}:{blake2b(message.encode(), digest_size=8).hexdigest()}"

    signatures = _portable_signatures(texts, shingle_size, slots, seed)
    band_keys = [
        (
            list(
                starmap(
                    make_band_key, enumerate(signature.reshape(-1, band_rows).tolist())
                )
            )
            if signature.any()
            else []
        )
        for signature in signatures
    ]
    return pa.StructArray.from_arrays(
        [_matrix_to_list_array(signatures), pa.array(band_keys, pa.list_(pa.string()))],
        ["signature", "lsh_bands"],
    )


def _fast_signatures(
    hashes: np.ndarray, offsets: np.ndarray, slots: int, seed: int
) -> np.ndarray:
    multipliers = [
        np.uint64(xxhash.xxh3_64_intdigest(f"{seed}:{slot}") | 1)
        for slot in range(slots)
    ]
    return _compute_minhashes(lambda slot: hashes * multipliers[slot], offsets, slots)


def sign_sets(sets: pa.ListArray, slots: int, seed: int) -> pa.ListArray:
    """Compute MinHash signatures from shingle hash sets, matching `sketch_texts` with `portable=False`."""
    hashes = sets.flatten().to_numpy().view(np.uint64)
    offsets = sets.offsets.to_numpy()
    return _matrix_to_list_array(
        _fast_signatures(hashes, offsets - offsets[0], slots, seed).astype(np.uint32)
    )


def sketch_texts(
    texts: pa.Array,
    shingle_size: int,
    slots: int,
    band_rows: int,
    seed: int,
    portable: bool,
) -> pa.StructArray:
    """Compute each text's token count, shingle hash set and its digest, LSH band keys and MinHash signature."""
    tokens = _tokens(texts, _hash_tokens)
    hashes, offsets = _hash_shingles(tokens, shingle_size)
    if portable:
        signatures = _portable_signatures(texts, shingle_size, slots, seed)
    else:
        signatures = _fast_signatures(hashes, offsets, slots, seed)

    band_keys = np.arange(slots // band_rows, dtype=np.uint64)
    for row in range(band_rows):
        band_keys = _mix_hash(band_keys, signatures[:, row::band_rows])
    set_keys = [
        xxhash.xxh3_128_digest(hashes[start:end]) if end > start else None
        for start, end in pairwise(offsets.tolist())
    ]
    columns = {
        "token_count": tokens.value_lengths().cast(pa.int64()),
        "set_key": pa.array(set_keys, pa.binary()),
        "shingles": pa.ListArray.from_arrays(
            offsets.astype(np.int32), hashes.view(np.int64)
        ),
        "bands": _matrix_to_list_array(band_keys),
        "signature": _matrix_to_list_array(signatures.astype(np.uint32)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
