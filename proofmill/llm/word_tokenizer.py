"""Word-by-word BPE encoding for `tokenizers` files that use an end-of-word suffix."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from proofmill.llm.batches import pack_binary, slice_by_bytes, unpack_binary
from proofmill.llm.merges import MergeTable
from proofmill.llm.vocabulary import (
    BYTE_NAMES,
    LATIN_LETTERS,
    Encoded,
    WordTokenCache,
    encode_in_chunks,
)
from proofmill.llm.words import WHITE_SPACE, Words

# Letters, optionally followed by ASCII punctuation that cannot start a contraction or a special token.
_PLAIN_WORD = rf"^[{LATIN_LETTERS}]+[!-&(-/:;=?@]*$"
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'

_CALL_BYTES = 4096
_PROBE_TEXT = "Überall TWO,\n it's 42 naïvetés?!"


class WordTokenizer:
    """Lowercasing BPE tokenizer with an end-of-word suffix. Whitespace is dropped, so words encode independently.

    Plain words, the bulk of any Latin-script corpus, take a NumPy fast path. All others fall back to `tokenizers`.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        model = json.loads(self._library.to_str())["model"]
        suffixes = ("", model.get("end_of_word_suffix") or "")
        byte_ids = [
            [model["vocab"][char + suffix] for char in BYTE_NAMES]
            for suffix in suffixes
        ]
        self._inner_ids, self._last_ids = np.array(byte_ids, np.int32)
        self._merges = MergeTable.of_model(model)
        self._memo = WordTokenCache()
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._library.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "only BPE with word ends that lower-cases and drops white space is supported"
            )

    def encode(self, texts: pa.Array) -> Encoded:
        """Return flattened token ids and per-text offsets. `texts` must not contain nulls."""
        return encode_in_chunks(
            texts, self._encode_part, lambda data: np.isin(data, list(WHITE_SPACE))
        )

    def _encode_part(self, texts: pa.Array) -> Encoded:
        words = Words(texts)
        ids, word_offsets = self._memo.encode(
            words.data, words.starts, words.ends, self._encode_words
        )
        return ids, word_offsets[words.bounds]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        fallback_words = words.filter(~is_plain)
        fallback_ids = [
            self._by_library(fallback_words[chunk])
            for chunk in slice_by_bytes(fallback_words, _CALL_BYTES)
        ]
        original_order = (
            np.where(
                is_plain,
                len(fallback_words) + np.cumsum(is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )
        return pa.concat_arrays(
            [*fallback_ids, self._by_merges(words.filter(is_plain))]
        ).take(original_order)

    def _by_merges(self, words: pa.Array) -> pa.Array:
        words = pc.utf8_lower(words)
        data, offsets = unpack_binary(words)
        split_points = np.repeat(offsets, 2)[:-1]
        split_points[1::2] += pc.binary_length(
            pc.ascii_rtrim(words, _PUNCTUATION)
        ).to_numpy()
        symbols = self._inner_ids[data]
        last_byte_idx = split_points[1:] - 1
        symbols[last_byte_idx] = self._last_ids[data[last_byte_idx]]
        ids, fragment_offsets = self._merges.apply(symbols, split_points)
        return pack_binary(ids, fragment_offsets[0::2])

    def _by_library(self, words: pa.Array) -> pa.Array:
        encoding = self._library.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        return pack_binary(
            np.array(encoding.ids, np.int32),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )
