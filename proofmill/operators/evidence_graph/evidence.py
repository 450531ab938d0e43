"""Extract evidence from the file inventory: duplicate photos, form fields and model findings."""

from pyspark.sql import DataFrame

from proofmill.errors import DataQualityError
from proofmill.functions.json_values import (
    as_integer,
    as_number,
    is_json,
    parsed,
    sanitize_for_variant,
)
from proofmill.functions.sql import evaluate_once, exprs, quoted, struct_of
from proofmill.functions.text import trim_whitespace
from proofmill.operators.distribution import repartition_expensive_rows, skew_safe_join
from proofmill.operators.inference import REPORT_TASK
from proofmill.operators.inference.damage_reports import parse_damage_reports
from proofmill.operators.inference.prompts import REPORT_PROMPT
from proofmill.operators.inference.responses import LATENCY_MS, get_latest_responses
from proofmill.operators.inference.services import ModelSettings
from proofmill.sources.objects import disable_broadcast

_CALL_COLUMNS = (
    *("input_image_sha256", "response_id", "requested_at", "finished_at", "latency_ms"),
    *("error_code", "error_message"),
)


def find_duplicate_photos(photos: DataFrame) -> DataFrame:
    """Return photos with the same perceptual hash as an earlier photo in the same claim.

    `first_file_id` identifies the first occurrence. `photos` is scanned twice.
    """
    dedup_keys = ["claim_id", "perceptual_hash"]
    agg_exprs = exprs(
        "min(struct(material_index, file_id)).file_id AS first_file_id",
        "count(*) AS copies",
    )
    duplicate_groups = (
        photos.filter("perceptual_hash IS NOT NULL")
        .groupBy(*dedup_keys)
        .agg(*agg_exprs)
        .filter("copies > 1")
    )
    duplicates = skew_safe_join(photos, duplicate_groups, dedup_keys, "inner").filter(
        "file_id != first_file_id"
    )
    return duplicates.select("file_id", "claim_id", "first_file_id", "perceptual_hash")


def load_annotated_documents(files: DataFrame, store: DataFrame) -> DataFrame:
    """Return existing documents with their annotation's `form` blocks, or a null `form` if it is unreadable."""
    form_expr = f"if({is_json('annotation')}, {parsed('annotation', 'form array<string>')}.form, NULL)"
    annotations = store.filter("annotation IS NOT NULL").selectExpr(
        "object_key AS annotation_key", "annotation"
    )
    documents = files.filter("kind = 'document' AND file_exists").select(
        "file_id", "claim_id", "annotation_key"
    )
    annotated = repartition_expensive_rows(
        skew_safe_join(documents, disable_broadcast(annotations), "annotation_key"),
        "file_id",
    )
    return evaluate_once(annotated, form=form_expr).select(*documents.columns, "form")


def unreadable_annotations(documents: DataFrame) -> DataFrame:
    """Return documents whose annotation is missing, is malformed or has no form."""
    return documents.filter("form IS NULL").drop("form")


def document_spans(documents: DataFrame) -> DataFrame:
    """Explode annotated documents into one row per form field.

    Fields with an empty value or an invalid bounding box are flagged for review.
    """
    block_schema = (
        "id variant, label string, text string, box variant, words array<string>"
    )
    word_text = (
        f"coalesce({trim_whitespace(parsed('word', 'text string') + '.text')}, '')"
    )
    joined_words = trim_whitespace(
        f"array_join(transform(block.words, word -> {word_text}), ' ')"
    )
    block_struct = struct_of(
        form_id=f"coalesce({as_integer('block.id')}, position)",
        position="position",
        field_type="coalesce(nullif(block.label, ''), 'unknown')",
        field_value=f"coalesce(nullif({trim_whitespace('block.text')}, ''), {joined_words}, '')",
        box=f"transform(try_cast(block.box AS ARRAY<VARIANT>), edge -> {as_number('edge')})",
    )
    parsed_blocks = f"transform(form, element -> {parsed(sanitize_for_variant('element'), block_schema)})"
    deduplicated_blocks = "filter(blocks, (block, at) -> NOT block.form_id <=> get(blocks, at - 1).form_id)"
    return (
        evaluate_once(
            documents,
            blocks=f"sort_array(transform({parsed_blocks}, (block, position) -> {block_struct}))",
        )
        .selectExpr("file_id", "claim_id", f"inline({deduplicated_blocks})")
        .selectExpr(
            "file_id",
            "form_id",
            "claim_id",
            "field_type",
            "concat(field_type, '_', form_id) AS field_name",
            "field_value",
            "box",
            "(size(box) = 4 AND get(box, 2) > get(box, 0) AND get(box, 3) > get(box, 1)) IS TRUE AS box_valid",
            "field_value = '' OR NOT box_valid AS needs_review",
            "concat('evidence:document_span:', file_id, ':', form_id) AS evidence_node_id",
        )
    )


def build_report_requests(photos: DataFrame) -> DataFrame:
    """Build one damage report request per decodable photo."""
    return photos.filter("decode_ok").selectExpr(
        "claim_id AS subject_id",
        "file_id",
        "sha256 AS input_sha256",
        "object_key",
        f"{quoted(REPORT_PROMPT)} AS prompt_text",
    )


def photo_model_runs(
    photos: DataFrame, response_log: DataFrame, model: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return one run per decodable photo, with its finding and model metadata.

    Each run uses the photo's latest response with a matching content hash. A photo without one is
    treated as a failed call. Every unsuccessful run has an error code and message.
    """
    version_suffix = quoted(f":{model.prompt_version}:{model.schema_version}")
    join_keys = ["claim_id", "file_id", "input_image_sha256"]
    expected_runs = photos.filter("decode_ok").selectExpr(
        f"concat('model_run:photo_damage:', file_id, {version_suffix}) AS run_id",
        "claim_id",
        "file_id",
        "sha256 AS input_image_sha256",
    )
    latest_responses = get_latest_responses(
        response_log, REPORT_TASK
    ).withColumnsRenamed({"subject_id": join_keys[0], "input_sha256": join_keys[2]})
    runs = expected_runs.join(latest_responses, join_keys, "left").selectExpr(
        *expected_runs.columns,
        "response_id",
        "requested_at",
        "finished_at",
        f"{LATENCY_MS} AS latency_ms",
        "coalesce(error_code, 'no_response') AS failure",
        "raw_response",
    )
    return parse_damage_reports(repartition_expensive_rows(runs, "file_id")).selectExpr(
        "* EXCEPT (failure, raw_response)",
        "if(status = 'failed', failure, nullif(status, 'success')) AS error_code",
        """CASE status WHEN 'failed' THEN concat('The model gave no reply about these bytes (', failure, ').')
            WHEN 'parse_error' THEN 'The reply is no JSON object whose fields fit the report.' END AS error_message""",
        *(f"{quoted(value)} AS {name}" for name, value in model.identity.items()),
    )


def build_run_tables(runs: DataFrame) -> dict[str, DataFrame]:
    """Split model runs into the published call log and findings tables, both with model and version columns."""
    call_log = runs.select(
        "run_id",
        "claim_id",
        "file_id",
        "status",
        *_CALL_COLUMNS,
        *ModelSettings().identity,
    )
    return {
        "photo_model_runs": call_log,
        "photo_damage_evidence": runs.drop(*_CALL_COLUMNS),
    }


def mark_changes(runs: DataFrame) -> DataFrame:
    """Add a `changed` flag marking photos on which a small set of models disagree.

    Runs are compared on status, damage visibility, damaged parts and the review flag.
    """
    finding = "struct(status, damage_visible, needs_review, sort_array(array_distinct(damaged_parts)))"
    min_finding, max_finding = (
        f"{agg_func}({finding}) OVER (PARTITION BY file_id)"
        for agg_func in ("min", "max")
    )
    return runs.selectExpr("*", f"{min_finding} != {max_finding} AS changed")


def require_error_budget(runs: DataFrame, max_errors: int = 0) -> None:
    """Raise `DataQualityError` if more than `max_errors` runs were unsuccessful."""
    error_count = runs.filter("status != 'success'").count()
    if error_count > max_errors:
        raise DataQualityError(
            f"{error_count} model runs were unsuccessful, above the budget of {max_errors}"
        )
