"""Parse claim materials and validate their object storage locators."""

from pyspark.sql import DataFrame

from proofmill.functions.json_values import (
    blank_string_values,
    is_json,
    parsed,
    quote_numeric_fields,
)
from proofmill.functions.sql import (
    evaluate_once,
    exprs,
    first_match,
    let,
    quoted,
    struct_of,
)
from proofmill.functions.text import blank, matches
from proofmill.operators.claims import TRUSTED_BUCKET
from proofmill.operators.distribution import skew_safe_join, ensure_parallelism
from proofmill.sources.objects import select_bucket_objects

_TEXT_FIELDS = ("role", "media_type", "bucket", "object_key", "annotation_key")


def _parse_file_order(value_expr: str, is_string: str) -> str:
    """Build SQL that casts a JSON number (rounded) or digit string to INT; other values and overflow yield null."""
    return f"""CASE WHEN {matches(value_expr, '[0-9]+')} THEN try_cast({value_expr} AS INT)
        WHEN NOT {is_string} THEN try_cast(round(try_cast({value_expr} AS DOUBLE)) AS INT) END"""


def _with_material_list(claims: DataFrame) -> DataFrame:
    """Add a typed `materials` array, parsing each element separately so a malformed one cannot affect the others."""
    schema = ", ".join(
        f"{name} string" for name in ("file_id", "file_order", *_TEXT_FIELDS)
    )
    elements, blanked_elements = (
        parsed(json_expr, "array<string>")
        for json_expr in (
            quote_numeric_fields("materials_json", ("file_id", *_TEXT_FIELDS)),
            blank_string_values("materials_json"),
        )
    )
    material_struct = struct_of(
        file_id="raw.file_id",
        file_order=_parse_file_order(
            "raw.file_order", f"{parsed('shape', 'file_order string')}.file_order = ''"
        ),
        **{name: f"raw.{name}" for name in _TEXT_FIELDS},
    )
    element_expr = let(
        "raw",
        parsed("if(startswith(shape, '{'), element, NULL)", schema),
        material_struct,
    )
    materials_expr = f"if({is_json('materials_json')}, zip_with({elements}, {blanked_elements}, (element, shape) -> {element_expr}), NULL)"
    return evaluate_once(
        ensure_parallelism(claims, "claim_id"), materials=materials_expr
    )


def _flag_duplicates(field: str) -> str:
    """Build SQL that flags each material with a duplicate non-null value of `field`.

    The expression sorts by value, compares adjacent entries, then restores the original order.
    """
    sorted_entries = f"sort_array(transform(materials.{field}, (value, at) -> {struct_of(value='value', position='at')}))"
    flag_struct = struct_of(
        position="entry.position",
        repeated="(entry.value IN (get(sorted, at - 1).value, get(sorted, at + 1).value)) IS TRUE",
    )
    return let(
        "sorted",
        sorted_entries,
        f"sort_array(transform(sorted, (entry, at) -> {flag_struct})).repeated",
    )


def _explode_materials(parsed_claims: DataFrame, *extra_exprs: str) -> DataFrame:
    exploded = parsed_claims.selectExpr(
        "*", "posexplode(materials) AS (material_index, material)"
    )
    return exploded.selectExpr(
        "claim_id", "material_index", "submitted_at", "material.*", *extra_exprs
    )


def parse_claim_materials(claims: DataFrame) -> DataFrame:
    """Return one typed row per element of each claim's `materials_json`; malformed elements yield null fields."""
    return _explode_materials(_with_material_list(claims))


def validate_locators(claims: DataFrame, bucket: str = TRUSTED_BUCKET) -> DataFrame:
    """Return one row per material, with its `kind` and a `locator_valid` flag.

    A locator is valid only if it matches the expected path for that claim and file, so tampered
    metadata cannot redirect a read. Duplicates are detected within the claim's row to avoid a shuffle.
    """
    flagged_claims = evaluate_once(
        _with_material_list(claims),
        repeated_ids=_flag_duplicates("file_id"),
        repeated_orders=_flag_duplicates("file_order"),
    )
    materials = _explode_materials(
        flagged_claims,
        "repeated_ids[material_index] AS duplicate_file_id",
        "repeated_orders[material_index] AS duplicate_file_order",
    )
    kind_expr = first_match(
        {
            "photo": "role = 'damage_photo' AND media_type = 'image/jpeg'",
            "document": "role = 'supporting_document' AND media_type = 'image/png'",
        },
        "unsupported",
    )
    expected_key_expr = """CASE kind WHEN 'photo' THEN concat('claims/', claim_id, '/photos/', file_id, '.jpg')
        WHEN 'document' THEN concat('claims/', claim_id, '/documents/', file_id, '.png') END"""
    return materials.selectExpr(
        "*",
        f"{kind_expr} AS kind",
        f"""(bucket = {quoted(bucket)} AND object_key = {expected_key_expr} AND file_order > 0
            AND NOT ({blank('file_id')} OR duplicate_file_id OR duplicate_file_order)) IS TRUE AS locator_valid""",
    )


def select_referenced_objects(
    objects: DataFrame, materials: DataFrame, bucket: str = TRUSTED_BUCKET
) -> DataFrame:
    """Select the objects referenced by valid locators, so no other object is hashed or decoded."""
    return select_bucket_objects(
        objects, bucket, only=materials.filter("locator_valid").select("object_key")
    )


def join_object_metadata(materials: DataFrame, objects: DataFrame) -> DataFrame:
    """Add `available`, `object_sha256` and any other metadata in `objects` to materials with valid locators.

    Metadata is computed during the object scan, so file contents are never shuffled.
    """
    metadata = objects.drop("content").withColumnsRenamed(
        {"object_key": "trusted_key", "sha256": "object_sha256"}
    )
    keyed_materials = materials.selectExpr(
        "*", "if(locator_valid, object_key, NULL) AS trusted_key"
    )
    joined = skew_safe_join(
        keyed_materials, metadata.selectExpr("*", "true AS available"), "trusted_key"
    )
    return joined.drop("trusted_key").fillna(False, ["available"])


def compute_intake_states(
    claims: DataFrame, objects: DataFrame, bucket: str = TRUSTED_BUCKET
) -> DataFrame:
    """Mark each claim's packet as complete or incomplete, based only on locator validity and object existence."""
    materials = join_object_metadata(
        validate_locators(claims, bucket), select_bucket_objects(objects, bucket)
    )
    counts = materials.groupBy("claim_id").agg(
        *exprs(
            "count(*) AS material_count",
            "count_if(NOT locator_valid) AS refused_count",
            "count_if(locator_valid AND NOT available) AS absent_count",
            "count_if(available AND kind = 'photo') AS photo_count",
            "count_if(available AND kind = 'document') AS document_count",
        )
    )
    is_complete = (
        "refused_count + absent_count = 0 AND photo_count > 0 AND document_count > 0"
    )
    claims_with_counts = (
        claims.select("claim_id").join(counts, "claim_id", "left").fillna(0)
    )
    return claims_with_counts.selectExpr(
        "*", f"if({is_complete}, 'complete', 'incomplete') AS intake_state"
    )
