"""Byte-level BPE encoding by forced-boundary splitting, and decoding.

No merge can span two adjacent bytes that never occur together in a vocabulary token. Splitting at those boundaries,
and at the pre-tokenizer's regex boundaries, yields short fragments that are encoded independently and concatenated.
The ids match those of the `tokenizers` library. Neither encoding nor decoding requires a shuffle.
"""

import json
import re
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from proofmill.llm.batches import (
    sizes_to_offsets,
    lists,
    pack_binary,
    broadcast_model,
    slice_by_weight,
    apply_text_kernel,
    sanitize_text,
    unpack_binary,
    with_struct_fields,
)
from proofmill.llm.merges import MergeTable
from proofmill.llm.vocabulary import (
    BYTE_NAMES,
    ENCODING_SLICE_BYTES,
    LATIN_LETTERS,
    Encoded,
    WordTokenCache,
    encode_in_chunks,
)

# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"

_DECODE_BATCH_IDS = 1 << 20


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        )
        or any(re.search(r"\s", token["content"]) for token in spec["added_tokens"])
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, word markers or spaced added tokens is supported"
        )


def _build_byte_pair_table(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that are adjacent in at least one token."""
    table = np.zeros((256, 256), bool)
    for pair in {pair for token in tokens for pair in pairwise(token)}:
        table[pair] = True
    return table


def _build_split_table() -> np.ndarray:
    """Build a lookup table of the ASCII pairs that the pre-tokenizer splits regardless of context."""
    alphanumerics = string.ascii_letters + string.digits
    punctuation = string.punctuation
    split_rules = (
        (alphanumerics, punctuation),
        (alphanumerics + punctuation, string.whitespace),
        (punctuation.replace("'", ""), alphanumerics),
    )
    table = np.zeros((256, 256), bool)
    for before, after in split_rules:
        table[np.ix_(list(before.encode()), list(after.encode()))] = True
    return table


def _lookup_byte_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Look up each adjacent byte pair in `table`, padding the result with False at both ends."""
    entries = np.zeros(len(data) + 1, bool)
    entries[1:-1] = table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    return entries


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file. Truncation and padding are ignored."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = {char: byte for byte, char in enumerate(BYTE_NAMES)}
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocab.items()
            if token not in self.added
        }
        added_tokens = {id_: content.encode() for content, id_ in self.added.items()}

        self.forced_cuts = ~_build_byte_pair_table(tokens.values())
        self._word_cuts = _build_split_table() & ~_build_byte_pair_table(
            added_tokens.values()
        )
        self._merges = MergeTable.of_model(spec["model"])
        self._byte_ids = np.array([vocab[char] for char in BYTE_NAMES], np.int32)
        tokens |= added_tokens
        self.size = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(id_, b"") for id_ in range(self.size + 1)], pa.binary()
        )
        # Use the library's pre-tokenizer because regex engines disagree on recently added Unicode letters.
        self._splitter = ByteLevel(add_prefix_space=False)
        longest_first = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._memo = WordTokenCache()

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode non-null texts, returning the flattened token ids and each text's offsets into them."""
        return encode_in_chunks(texts, self._encode_part, self._certain_word_cuts)

    def _encode_part(self, texts: pa.Array) -> Encoded:
        data, offsets = unpack_binary(texts)
        is_boundary = self._certain_word_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = self._memo.encode(
            data, boundaries[:-1], boundaries[1:], self._encode_words
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to text. Unknown ids are skipped, and incomplete characters become U+FFFD."""
        data, token_offsets = unpack_binary(
            self._tokens.take(np.where((ids >= 0) & (ids < self.size), ids, self.size))
        )
        encoded = pack_binary(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in encoded], pa.string()
        )

    def _certain_word_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark pre-tokenizer boundaries decidable from a few bytes. The words between them recur and are cached."""
        is_boundary = _lookup_byte_pairs(self._word_cuts, data)
        whitespace_idx = np.flatnonzero(data[:-1] <= ord(" "))
        whitespace_idx = whitespace_idx[
            np.isin(
                data[whitespace_idx + 1],
                list(_WHITESPACE_LEAD_BYTES),
                invert=True,
                kind="table",
            )
        ]
        # Before a non-whitespace character, a space starts the next word and a single newline is its own pre-token.
        is_boundary[
            whitespace_idx[
                (data[whitespace_idx] == ord("\n")) & is_boundary[whitespace_idx]
            ]
            + 1
        ] = True
        is_boundary[whitespace_idx[data[whitespace_idx] == ord(" ")]] = True
        return is_boundary

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(words)
        symbols = self._byte_ids[data]
        keep_mask = np.ones(len(data) + 1, bool)
        is_boundary = _lookup_byte_pairs(self.forced_cuts, data)
        is_boundary[offsets] = True
        strings = words.cast(pa.string())
        mixed_word_idx = pc.indices_nonzero(
            pc.invert(pc.match_substring_regex(strings, f"^ ?[{LATIN_LETTERS}]+$"))
        )
        for start, word in zip(
            offsets[mixed_word_idx.to_numpy()].tolist(),
            strings.take(mixed_word_idx).to_pylist(),
        ):
            for length, added_id in self._pre_tokens(word):
                if added_id is not None:
                    symbols[start], keep_mask[start + 1 : start + length] = (
                        added_id,
                        False,
                    )
                start += length
                is_boundary[start] = True
        boundaries = np.flatnonzero(is_boundary[keep_mask])
        ids, fragment_offsets = self._merges.apply(symbols[keep_mask[:-1]], boundaries)
        return pack_binary(
            ids,
            fragment_offsets[
                np.searchsorted(boundaries, sizes_to_offsets(keep_mask)[offsets])
            ],
        )

    def _pre_tokens(self, word: str) -> Iterator[tuple[int, int | None]]:
        """Yield the byte length of each pre-token in a word, with its id if it is an added token, otherwise None."""
        for part in self._added_pattern.split(word):
            if part in self.added:
                yield len(part.encode()), self.added[part]
            else:
                yield from (
                    (len(pre_token), None)
                    for pre_token, _ in self._splitter.pre_tokenize_str(part)
                )


def encode(
    docs: DataFrame, tokenizer: ByteBpe, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add the token ids of each text as `array<int>`, without truncation.

    No special tokens are inserted, but those already in a text map to their own ids. Null or empty text has no ids.
    A very long text needs task memory for its bytes and ids, plus about 50 MB of working memory. Rows are processed
    independently: duplicates are preserved, and empty input gives empty output. An existing `output` column is
    overwritten; all other columns are preserved.
    """
    tokenizer_broadcast = broadcast_model(docs.sparkSession, tokenizer)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return lists(*tokenizer_broadcast.value.encode(texts))

    return docs.withColumn(
        output,
        apply_text_kernel(
            encode_texts, "array<int>", sanitize_text(text), ENCODING_SLICE_BYTES
        ),
    )


def round_trip(docs: DataFrame, tokenizer: ByteBpe, text: str = "text") -> DataFrame:
    """Add `token_ids` as in `encode`, along with their `decoded` text. One Python worker per task runs both steps."""
    tokenizer_broadcast = broadcast_model(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoded = tokenizer_broadcast.value.encode(texts)
        return pa.StructArray.from_arrays(
            [lists(*encoded), tokenizer_broadcast.value.decode(*encoded)],
            ["token_ids", "decoded"],
        )

    return_type = "token_ids array<int>, decoded string"
    return with_struct_fields(
        docs,
        apply_text_kernel(
            encode_and_decode, return_type, sanitize_text(text), ENCODING_SLICE_BYTES
        ),
    )


def decode(
    df: DataFrame, tokenizer: ByteBpe, ids: str = "token_ids", output: str = "decoded"
) -> DataFrame:
    """Add the decoded text of each token id array, including special tokens.

    A null or empty array decodes to an empty string, and null or unknown ids are skipped. An existing `output` column
    is overwritten; all other columns are preserved.
    """
    tokenizer_broadcast = broadcast_model(df.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded_chunks = [
            tokenizer_broadcast.value.decode(
                id_lists[chunk].flatten().fill_null(-1).to_numpy(),
                sizes_to_offsets(sizes[chunk]),
            )
            for chunk in slice_by_weight(sizes, _DECODE_BATCH_IDS)
        ]
        return pa.chunked_array(decoded_chunks, pa.string()).combine_chunks()

    return df.withColumn(output, decode_ids(F.col(ids).cast("array<int>")))
