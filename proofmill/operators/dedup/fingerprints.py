"""Compute shingles and MinHash signatures from document bodies."""

from functools import partial

from pyspark.sql import DataFrame

from proofmill.functions.arrow import kernel_column
from proofmill.functions.sql import EMPTY_STRING_ARRAY, exprs, quoted
from proofmill.kernels import shingles
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.distribution import (
    estimate_expensive_tasks,
    skew_safe_join,
    ensure_parallelism,
)

_SKETCH_SCHEMA = "token_count bigint, set_key binary, shingles array<bigint>, bands array<bigint>, signature array<int>"

# Keep slices small: tokens, hashes and their indices use tens of times as much memory as the text.
_text_column = partial(kernel_column, argument="body", slice_bytes=4 << 20)


def _deduplicate_bodies(documents: DataFrame) -> DataFrame:
    return ensure_parallelism(documents.select("doc_id", "body"), "doc_id").distinct()


def shingle_documents(documents: DataFrame, shingle_size: int = 5) -> DataFrame:
    """Return each document's normalized text and its sorted, distinct word shingles as strings.

    A text shorter than `shingle_size` becomes a single shingle; a text with no tokens has no shingles.
    """
    shingle_pattern = quoted(
        rf"\G(?=((?:[^ ]++ ){{{shingle_size - 1}}}[^ ]++))[^ ]++ ?"
    )
    shingle_set = f"""CASE WHEN size(tokens) = 0 THEN tokens
        WHEN size(tokens) < {shingle_size} THEN array(normalized_text)
        ELSE sort_array(array_distinct(regexp_extract_all(normalized_text, {shingle_pattern}, 1))) END"""
    return (
        _deduplicate_bodies(documents)
        .select(
            "doc_id",
            _text_column(shingles.normalize_texts, "string").alias("normalized_text"),
        )
        .selectExpr(
            "*",
            f"if(normalized_text = '', {EMPTY_STRING_ARRAY}, split(normalized_text, ' ')) AS tokens",
        )
        .selectExpr("*", f"{shingle_set} AS shingle_set")
        .selectExpr(
            "doc_id",
            "normalized_text",
            "bigint(size(tokens)) AS token_count",
            "bigint(size(array_distinct(tokens))) AS unique_tokens",
            "bigint(size(shingle_set)) AS shingle_count",
            "shingle_set",
        )
    )


def portable_fingerprints(
    documents: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Compute BLAKE2b MinHash signatures and band keys for comparison with externally stored fingerprints.

    Slot i is the minimum little-endian digest of '{seed + i}:{shingle}', reinterpreted as a signed integer.
    A document without shingles gets an all-zero signature and no band keys. Each distinct body is hashed once,
    and near duplicates are sorted together so that most of their shared shingles are also hashed only once.
    """
    fingerprint = _text_column(
        shingles.portable_fingerprints,
        "signature array<bigint>, lsh_bands array<string>",
        **settings.hashing,
    )
    keyed_documents = documents.fillna("", ["body"]).selectExpr(
        "doc_id", "body", "unhex(sha2(body, 256)) AS digest"
    )
    locality_key = _text_column(
        shingles.least_shingles,
        "bigint",
        deferrable=True,
        shingle_size=settings.shingle_size,
    )
    distinct_bodies = (
        keyed_documents.select(locality_key.alias("family"), "digest", "body")
        .distinct()
        .repartitionByRange(estimate_expensive_tasks(documents), "family", "digest")
        .sortWithinPartitions("family")
    )
    fingerprints = distinct_bodies.withColumn("fingerprint", fingerprint).select(
        "digest", "fingerprint.*"
    )
    return skew_safe_join(
        keyed_documents.select("doc_id", "digest").distinct(),
        fingerprints.hint("merge"),
        "digest",
        "inner",
    ).drop("digest")


def sketch_documents(documents: DataFrame, settings: DedupSettings) -> DataFrame:
    """Replace each row's `body` with the sketch columns needed for pairing, without shuffling the text.

    Adds `token_count`; `shingles`, the set as 64-bit hashes; `set_key`, its 128-bit digest, null
    for an empty set; one key per band in `bands`; the low 32 bits of each slot in `signature`; and
    `row_id`. Materialize the result before relying on `row_id`.
    """
    passthrough_columns = [column for column in documents.columns if column != "body"]
    sketch = _text_column(
        shingles.sketch_texts,
        _SKETCH_SCHEMA,
        portable=settings.portable_hashes,
        **settings.hashing,
    )
    sketches = ensure_parallelism(documents, "doc_id").withColumn("sketch", sketch)
    return sketches.selectExpr(
        *passthrough_columns, "sketch.*", "monotonically_increasing_id() AS row_id"
    )


def with_signatures(sketches: DataFrame, settings: DedupSettings) -> DataFrame:
    """Recompute a missing `signature` column from `shingles`. Fails for portable hashes, which need the text."""
    if "signature" in sketches.columns:
        return sketches
    if settings.portable_hashes:
        raise ValueError("portable signatures need the text, so they have to be kept")
    signature = kernel_column(
        shingles.sign_sets,
        "array<int>",
        "shingles",
        deferrable=True,
        slots=settings.slots,
        seed=settings.seed,
    )
    return sketches.withColumn("signature", signature)


def with_token_counts(documents: DataFrame) -> DataFrame:
    """Add the `token_count` of each `body`."""
    return documents.withColumn(
        "token_count", _text_column(shingles.count_tokens, "bigint")
    )


def deduplicate_sets(sketches: DataFrame, *set_level_columns: str) -> DataFrame:
    """Return one row per non-empty set, with its lowest `row_id` and its row count as `set_rows`."""
    return (
        sketches.filter("set_key IS NOT NULL")
        .groupBy("set_key", *set_level_columns)
        .agg(*exprs("min(row_id) AS row_id", "count(*) AS set_rows"))
    )
