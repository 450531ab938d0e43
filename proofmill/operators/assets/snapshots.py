"""Reconcile stored asset files against their expected checksums and determine which to download again."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofmill.functions.arrow import kernel_column
from proofmill.functions.json_values import is_json, starts_like_json_object, parsed
from proofmill.functions.sql import (
    evaluate_once,
    exprs,
    first_match,
    let,
    quoted,
    struct_of,
)
from proofmill.functions.text import escapes_root
from proofmill.kernels import remote_files
from proofmill.operators.assets import ORIGIN_BUCKET, STORE_BUCKET
from proofmill.operators.assets.payloads import EXPECTED_SHA256, get_stored_locators
from proofmill.operators.distribution import skew_safe_join, get_shuffle_partitions
from proofmill.operators.quality import require_empty, union_by_name
from proofmill.scratch import materialize
from proofmill.sources.objects import select_bucket_objects, disable_broadcast

MAX_ASSET_BYTES = 5 * 1024 * 1024
PROVENANCE = ("license_uri", "source_page_uri", "source_version")

Downloader = Callable[[DataFrame], DataFrame]
"""Adds a `content` column with the bytes at each row's `source_uri`, or null if unavailable."""


def verify_snapshot(
    catalog_df: DataFrame, objects_df: DataFrame, bucket: str = STORE_BUCKET
) -> DataFrame:
    """Check each catalog file against its expected checksum and size, and return its `status`.

    Stored files that are not in the catalog are reported as 'unlisted'.
    """
    expected_df = get_stored_locators(catalog_df.distinct(), bucket)
    stored_df = materialize(
        select_bucket_objects(objects_df, bucket).drop("content"), "stored-files"
    )
    status = first_match(
        {
            "unsafe_path": escapes_root("object_key"),
            "missing": "sha256 IS NULL",
            "hash_mismatch": f"NOT {EXPECTED_SHA256} <=> sha256",
            "size_mismatch": "expected_bytes != byte_size",
        },
        "verified",
    )
    checked_df = skew_safe_join(expected_df, stored_df, "object_key").selectExpr(
        "*", f"{status} AS status"
    )
    unlisted_df = stored_df.join(
        get_stored_locators(catalog_df, bucket).select("object_key").distinct(),
        "object_key",
        "left_anti",
    )
    return union_by_name(
        checked_df, unlisted_df.selectExpr("*", "'unlisted' AS status")
    ).selectExpr(
        "record_id",
        "object_key",
        "status",
        "if(status = 'unsafe_path', NULL, sha256) AS actual_sha256",
        "if(status = 'unsafe_path', NULL, byte_size) AS actual_bytes",
    )


def require_verified(verification_df: DataFrame) -> None:
    """Raise an error unless every catalog file is verified. Unlisted files are harmless and ignored."""
    require_empty(
        verification_df.filter("status NOT IN ('verified', 'unlisted')"),
        "the snapshot differs from its pins",
    )


def mirror_downloader(objects_df: DataFrame, bucket: str = ORIGIN_BUCKET) -> Downloader:
    """Return a downloader that reads from a mirror bucket whose object keys are the source URIs."""
    mirror_df = select_bucket_objects(objects_df, bucket).selectExpr(
        "object_key AS source_uri", "content"
    )
    return lambda requests_df: skew_safe_join(
        requests_df, disable_broadcast(mirror_df), "source_uri"
    )


def web_downloader(max_bytes: int = MAX_ASSET_BYTES) -> Downloader:
    """Return an HTTP(S) downloader that runs on all executors and aborts any download exceeding `max_bytes`."""

    def download(requests_df: DataFrame) -> DataFrame:
        content = kernel_column(
            remote_files.download,
            "binary",
            "coalesce(source_uri, '')",
            inflates=True,
            max_bytes=max_bytes,
        )
        return requests_df.repartition(
            get_shuffle_partitions(requests_df), *requests_df.columns
        ).withColumn("content", content)

    return download


def plan_refresh(
    catalog_df: DataFrame, local_df: DataFrame, snapshot_df: DataFrame
) -> DataFrame:
    """Return the distinct catalog rows that have a path, with their expected checksum (`pin`) and initial `action`.

    A file is 'kept' if the object at its path in `local_df` has the expected checksum, or if `snapshot_df`
    already contains that content. The action is null for files that must be downloaded.
    """
    plan_df = get_stored_locators(catalog_df.distinct()).selectExpr(
        *catalog_df.columns, "object_key", f"{EXPECTED_SHA256} AS pin"
    )
    plan_df = skew_safe_join(
        plan_df,
        local_df.selectExpr("object_key", "sha256 AS pin", "byte_size AS local_size"),
        ["object_key", "pin"],
    )
    plan_df = skew_safe_join(
        plan_df,
        snapshot_df.selectExpr("sha256 AS pin", "byte_size AS held_size").distinct(),
        "pin",
    )
    action = first_match(
        {
            "unsafe_path": escapes_root("object_key"),
            "kept": "coalesce(held_size, local_size) IS NOT NULL",
        }
    )
    return plan_df.selectExpr("*", f"{action} AS action")


def fetch_files(
    plan_df: DataFrame, downloader: Downloader, max_bytes: int = MAX_ASSET_BYTES
) -> DataFrame:
    """Download each pending (source_uri, pin) pair once and record the outcome in `action`.

    `sha256`, `byte_size` and `content` are null unless the action is 'fetched', so unverified content is never
    passed downstream.
    """
    action = first_match(
        {
            "source_missing": "content IS NULL",
            "too_large": f"length(content) > {max_bytes}",
            "hash_mismatch": "NOT pin <=> sha2(content, 256)",
        },
        "fetched",
    )
    downloads_df = downloader(
        plan_df.filter("action IS NULL").select("source_uri", "pin").distinct()
    )
    return evaluate_once(downloads_df, action=action).selectExpr(
        "source_uri",
        "pin",
        "action",
        "if(action = 'fetched', pin, NULL) AS sha256",
        "if(action = 'fetched', bigint(length(content)), NULL) AS byte_size",
        "if(action = 'fetched', content, NULL) AS content",
    )


def select_files_to_reuse(plan_df: DataFrame, local_df: DataFrame) -> DataFrame:
    """Return one local copy of each 'kept' file that is not yet in the snapshot."""
    reusable_keys_df = (
        plan_df.filter("action = 'kept' AND held_size IS NULL")
        .groupBy("pin")
        .agg(*exprs("min(object_key) AS object_key"))
    )
    return local_df.join(reusable_keys_df, "object_key", "left_semi").select(
        "sha256", "byte_size", "content"
    )


def get_refresh_outcomes(plan_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Return the plan rows with their final `action`, plus `sha256` and `byte_size` for verified files."""
    join_key = "struct(source_uri, pin) AS request"
    results_df = downloads_df.selectExpr(
        join_key, "action AS result", "byte_size AS fetched_size"
    )
    outcomes_df = skew_safe_join(
        plan_df.selectExpr("*", join_key), results_df, "request"
    ).selectExpr("* EXCEPT (action)", "coalesce(action, result) AS action")
    return outcomes_df.selectExpr(
        "* EXCEPT (request, result, pin, local_size, held_size, fetched_size)",
        "if(action IN ('kept', 'fetched'), pin, NULL) AS sha256",
        "if(action IN ('kept', 'fetched'), coalesce(held_size, local_size, fetched_size), NULL) AS byte_size",
    )


def with_provenance(catalog_df: DataFrame) -> DataFrame:
    """Merge non-null provenance columns into `metadata_json`, overwriting matching keys. Output keys are sorted."""
    existing_metadata = parsed(
        f"if({starts_like_json_object('metadata_json')} AND {is_json('metadata_json')}, metadata_json, '{{}}')",
        "map<string,variant>",
    )
    overrides = ", ".join(
        struct_of(key=quoted(name), value=f"CAST({name} AS VARIANT)")
        for name in PROVENANCE
    )
    entries = f"""concat(
        coalesce(map_entries({existing_metadata}), array()), filter(array({overrides}), entry -> entry.value IS NOT NULL))"""
    last_entry_per_key = """transform(
        sort_array(array_distinct(entries.key)), key -> element_at(filter(entries, entry -> entry.key = key), -1))"""
    merged = let("entries", entries, f"to_json(map_from_entries({last_entry_per_key}))")
    return catalog_df.withColumn("metadata_json", F.expr(merged))
