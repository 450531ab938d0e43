"""Resolve each catalog row's payload and validate it against the curator's expected checksum."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import evaluate_once, first_match, is_in, quoted
from proofmill.functions.text import blank, matches, trim_whitespace
from proofmill.operators.assets import MODALITIES, STORE_BUCKET
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.quality import flag_key_conflicts, require_empty, union_by_name
from proofmill.sources.objects import select_bucket_objects, disable_broadcast

EXPECTED_SHA256 = f"nullif(lower({trim_whitespace('expected_sha256')}), '')"


def get_stored_locators(catalog_df: DataFrame, bucket: str = STORE_BUCKET) -> DataFrame:
    """Return the catalog rows that reference a stored file, adding its `bucket` and `object_key`."""
    return catalog_df.filter(f"NOT {blank('content_path')}").selectExpr(
        "*",
        f"{quoted(bucket)} AS bucket",
        f"{trim_whitespace('content_path')} AS object_key",
    )


def _with_status(df: DataFrame, objects_df: DataFrame, bucket: str) -> DataFrame:
    """Add each row's payload and validation status. Inline content bypasses the join to avoid shuffling it."""
    stored_df = skew_safe_join(
        get_stored_locators(df, bucket),
        disable_broadcast(select_bucket_objects(objects_df, bucket)),
        "object_key",
    )
    encoded = trim_whitespace("content_base64")
    decoded = f"if(length({encoded}) % 4 = 0 AND {matches(encoded, '[A-Za-z0-9+/]*+={0,2}')}, unbase64({encoded}), NULL)"
    inline_df = df.filter(blank("content_path")).selectExpr(
        "*",
        f"if({blank('content_base64')}, 'text', 'base64') AS origin",
        f"if(origin = 'text', binary(coalesce(text, '')), {decoded}) AS content",
        "sha2(content, 256) AS sha256",
        "bigint(length(content)) AS byte_size",
    )
    status = first_match(
        {
            "bad_id": f"contested OR {blank('record_id')}",
            "unsupported_modality": f"NOT {is_in('modality', MODALITIES)}",
            "missing_object": "origin = 'path' AND byte_size IS NULL",
            "bad_base64": "byte_size IS NULL",
            "hash_mismatch": f"{EXPECTED_SHA256} != sha256",
        },
        "ok",
    )
    resolved_df = union_by_name(
        stored_df.selectExpr("*", "'path' AS origin"), inline_df
    )
    return evaluate_once(resolved_df, status=status).selectExpr(
        *(column for column in df.columns if column != "contested"),
        "origin",
        "status",
        "sha256 AS content_sha256",
        "byte_size",
        "content AS payload",
    )


def resolve_payloads(
    catalog_df: DataFrame, objects_df: DataFrame, bucket: str = STORE_BUCKET
) -> DataFrame:
    """Return each distinct catalog row with its `payload`, `origin` and `status`.

    Source precedence is path, then base64, then inline text. A failed source never falls back to
    the next one, since that would silently release different content.
    """
    return _with_status(
        flag_key_conflicts(catalog_df, "record_id", every_row=True), objects_df, bucket
    )


def get_usable_assets(
    catalog_df: DataFrame, objects_df: DataFrame, bucket: str = STORE_BUCKET
) -> DataFrame:
    """Return the `resolve_payloads` rows with status 'ok', one per record id."""
    return _with_status(
        flag_key_conflicts(catalog_df, "record_id"), objects_df, bucket
    ).filter("status = 'ok'")


def require_resolved(payloads_df: DataFrame) -> None:
    """Raise an error unless every row has status 'ok'."""
    require_empty(
        payloads_df.filter("status != 'ok'").select("record_id", "status"),
        "some assets cannot be used",
    )
