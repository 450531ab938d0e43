"""Build the claim file inventory and validate the associated manifests and labels."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofmill.functions.json_values import parse_string_array
from proofmill.functions.sql import exprs, first_match, is_in, quoted, map_lookup
from proofmill.functions.text import blank
from proofmill.operators.claims import TRUSTED_BUCKET
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.quality import (
    count_duplicate_keys,
    count_violations,
    count_rows_per_key,
    union_by_name,
    aggregate_checks,
)
from proofmill.sources.objects import select_bucket_objects

NAMED_AS_PHOTO = "endswith(object_key, '.jpg')"

_KINDS = {"image/jpeg": "photo", "image/png": "document"}
_LABEL_FLAGS = (
    "usable_for_review",
    "vehicle_visible",
    "target_vehicle_clear",
    "damage_visible",
    "needs_reshoot",
)


def _key_if_trusted(key: str, bucket: str) -> str:
    return f"if(bucket = {quoted(bucket)}, {key}, NULL)"


def get_listed_objects(materials: DataFrame, bucket: str = TRUSTED_BUCKET) -> DataFrame:
    """Return the `bucket` and `object_key` of each referenced file or annotation in the trusted bucket.

    `is_photo` is true if any material lists the object as a photo.
    """
    unpivot_expr = "stack(2, object_key, media_type <=> 'image/jpeg', annotation_key, false) AS (object_key, is_photo)"
    references = materials.filter(f"bucket = {quoted(bucket)}").selectExpr(
        "bucket", unpivot_expr
    )
    return references.groupBy("bucket", "object_key").agg(
        *exprs("bool_or(is_photo) AS is_photo")
    )


def load_claim_store(
    objects: DataFrame, bucket: str = TRUSTED_BUCKET, only: DataFrame | None = None
) -> DataFrame:
    """Load objects from the trusted bucket, adding `annotation` text for those that may contain a JSON object.

    Images are distinguished from annotations by their first byte.
    """
    is_json_candidate = r"string(substring(content, 1, 1)) IN ('{', ' ', '\t', '\r', '\n') AND is_valid_utf8(string(content))"
    bucket_objects = select_bucket_objects(
        objects, bucket, only, usual={"is_photo": NAMED_AS_PHOTO}
    )
    return bucket_objects.selectExpr(
        "*", f"if({is_json_candidate}, string(content), NULL) AS annotation"
    )


def measure_store(
    objects: DataFrame,
    materials: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    bucket: str = TRUSTED_BUCKET,
) -> DataFrame:
    """Load the objects referenced by `materials`, replacing `content` with the output of `compute_metrics`.

    Objects are read with `load_claim_store`. Metrics are computed only for those listed as photos,
    in the same pass that hashes them.
    """
    store = load_claim_store(
        objects, bucket, only=get_listed_objects(materials, bucket).drop("bucket")
    )
    return compute_metrics(
        store.withColumn("content", F.expr("if(is_photo, content, NULL)")).drop(
            "is_photo"
        )
    )


def file_inventory(
    materials: DataFrame, store: DataFrame, bucket: str = TRUSTED_BUCKET
) -> DataFrame:
    """Return one row per photo or document with a unique file ID, including its size, hash and any metrics.

    Files outside the trusted bucket are treated as missing. Missing files are kept with `file_exists` set to false.
    """
    metadata_columns = (
        "claim_id",
        "material_index",
        "media_type",
        "bucket",
        "object_key",
        "annotation_key",
    )
    files = (
        materials.filter(f"NOT {blank('file_id')}")
        .groupBy("file_id")
        .agg(
            *exprs(
                "count(*) AS uses",
                *(f"first({name}) AS {name}" for name in metadata_columns),
            )
        )
        .filter(f"uses = 1 AND {is_in('media_type', _KINDS)}")
        .selectExpr("*", f"{_key_if_trusted('object_key', bucket)} AS stored_key")
    )
    stored_objects = store.withColumnRenamed("object_key", "stored_key").selectExpr(
        "*", "true AS stored"
    )
    return skew_safe_join(files, stored_objects, "stored_key").selectExpr(
        "file_id",
        "claim_id",
        f"{map_lookup('media_type', _KINDS)} AS kind",
        "object_key",
        "stored IS TRUE AS file_exists",
        "byte_size AS file_size_bytes",
        "sha256",
        "material_index",
        "annotation_key",
        *store.drop(
            "object_key", "content", "sha256", "byte_size", "annotation"
        ).columns,
    )


def get_expected_files(
    materials: DataFrame, objects: DataFrame, bucket: str = TRUSTED_BUCKET
) -> DataFrame:
    """Return each `file_id` expected in the inventory and its `is_stored_photo` flag, without reading content."""
    duplicate_ids = count_rows_per_key(materials, ["file_id"]).filter("key_rows > 1")
    supported = materials.filter(
        f"{is_in('media_type', _KINDS)} AND NOT {blank('file_id')}"
    )
    usable = skew_safe_join(supported, duplicate_ids, "file_id", "left_anti")
    stored_keys = select_bucket_objects(objects, bucket).selectExpr(
        "object_key AS stored_key", "true AS stored"
    )
    joined = skew_safe_join(
        usable.selectExpr(
            "*", f"{_key_if_trusted('object_key', bucket)} AS stored_key"
        ),
        stored_keys,
        "stored_key",
    )
    return joined.selectExpr(
        "file_id", "stored AND media_type = 'image/jpeg' AS is_stored_photo"
    )


def filter_existing_photos(inventory: DataFrame) -> DataFrame:
    """Filter the inventory to photos that exist in storage."""
    return inventory.filter("kind = 'photo' AND file_exists").drop(
        "kind", "file_exists", "annotation_key"
    )


def find_unusable_materials(materials: DataFrame) -> DataFrame:
    """Return the materials excluded from the inventory, with the reason in `problem`."""
    rejection_reason = first_match(
        {
            "blank_file_id": blank("file_id"),
            "duplicate_file_id": "key_rows > 1",
            "unsupported_media": f"NOT {is_in('media_type', _KINDS)}",
        }
    )
    with_counts = skew_safe_join(
        materials,
        count_rows_per_key(materials, ["file_id"]).filter("key_rows > 1"),
        "file_id",
    )
    return with_counts.selectExpr(
        *materials.columns, f"{rejection_reason} AS problem"
    ).filter("problem IS NOT NULL")


def check_manifests(
    materials: DataFrame, objects: DataFrame, bucket: str = TRUSTED_BUCKET
) -> DataFrame:
    """Count file manifest violations per check, classified as errors or warnings. No file content is read."""
    stored_keys = select_bucket_objects(objects, bucket).select("object_key")
    joined = materials
    for name in ("object", "annotation"):
        joined = skew_safe_join(
            joined.selectExpr(
                "*", f"{_key_if_trusted(f'{name}_key', bucket)} AS stored_{name}"
            ),
            stored_keys.selectExpr(
                f"object_key AS stored_{name}", f"true AS has_{name}"
            ),
            f"stored_{name}",
        )
    error_checks = {
        "missing_field": blank("file_id", "role", "media_type", "bucket", "object_key"),
        "unsupported_media": f"NOT {is_in('media_type', _KINDS)}",
        "absolute_path": "startswith(object_key, '/')",
        "missing_file": f"NOT ({blank('object_key')} OR startswith(object_key, '/')) AND has_object IS NULL",
        "missing_annotation": f"media_type = 'image/png' AND ({blank('annotation_key')} OR has_annotation IS NULL)",
    }
    warning_checks = {
        f"no_{kind}s": f"int(count_if(media_type = '{media_type}') = 0)"
        for media_type, kind in _KINDS.items()
    }
    results = union_by_name(
        aggregate_checks(
            joined,
            {name: f"count_if({condition})" for name, condition in error_checks.items()}
            | warning_checks,
        ),
        count_duplicate_keys(
            materials.filter(f"NOT {blank('file_id')}"),
            ["file_id"],
            "duplicate_file_id",
        ),
    )
    severity = (
        f"if({is_in('check_name', warning_checks)}, 'warning', 'error') AS severity"
    )
    return results.selectExpr("check_name", severity, "violations")


def check_labels(labels: DataFrame, materials: DataFrame) -> DataFrame:
    """Count data quality violations in the human photo labels."""
    key_columns = ["claim_id", "file_id"]
    photos = (
        materials.filter("media_type = 'image/jpeg'")
        .select(*key_columns)
        .distinct()
        .selectExpr("*", "true AS is_photo")
    )
    checks = {
        "unknown_photo": "is_photo IS NULL",
        "null_boolean": " OR ".join(f"{flag} IS NULL" for flag in _LABEL_FLAGS),
        "bad_list": f"{parse_string_array('damaged_parts_json')} IS NULL OR {parse_string_array('damage_types_json')} IS NULL",
        "blank_audit_field": blank(
            "severity_label", "labeler_id", "labeled_at", "adjudication_status"
        ),
    }
    return union_by_name(
        count_violations(skew_safe_join(labels, photos, key_columns), checks),
        count_duplicate_keys(labels, key_columns, "duplicate_key"),
    )
