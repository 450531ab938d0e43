"""Build review tasks, claim packet summaries and the evidence node table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from proofmill.functions.json_values import to_json_object
from proofmill.functions.sql import exprs, first_match, is_in, quoted, map_lookup
from proofmill.operators.evidence_graph.evidence import find_duplicate_photos
from proofmill.operators.quality import union_by_name

_ACTIONS = {
    "photo_decode_review": "Ask for the photo to be uploaded again.",
    "photo_quality_review": "Look at the photo and ask for a better one if the damage cannot be seen.",
    "duplicate_photo_review": "Compare the two photos and keep one.",
    "model_output_review": "Repeat the model call, or describe the damage by hand.",
    "photo_damage_review": "Confirm or correct the model's finding.",
    "document_field_review": "Read the field from the scan and correct it.",
    "missing_material_review": "Ask the claimant for the missing kind of file.",
}
_PHOTO_TASKS = ("photo_decode_review", "photo_quality_review", "duplicate_photo_review")


@dataclass(frozen=True)
class ClaimEvidence:
    """Evidence tables for a set of claims. `runs` is None when no model is used."""

    claims: DataFrame
    files: DataFrame
    photos: DataFrame
    spans: DataFrame
    runs: DataFrame | None = None


def _build_tasks(
    df: DataFrame,
    kind: str,
    urgent: str,
    reason: str,
    subject: str = "file_id",
    file: str = "file_id",
) -> DataFrame:
    return df.selectExpr(
        "claim_id",
        f"{kind} AS task_type",
        f"{subject} AS subject",
        f"if({urgent}, 'high', 'medium') AS priority",
        f"string({file}) AS source_file_id",
        f"{reason} AS reason",
    )


def _count_files(
    evidence: ClaimEvidence, *extra_dfs: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Count files per claim in a single aggregation, including claims with no files."""
    combined = union_by_name(
        evidence.claims.select("claim_id"),
        evidence.files.select("claim_id", "kind"),
        *extra_dfs,
    )
    return combined.groupBy("claim_id").agg(
        *exprs(
            "count(kind) AS file_count",
            "count_if(kind = 'photo') AS photo_count",
            "count_if(kind = 'document') AS document_count",
            *also,
        )
    )


def review_tasks(evidence: ClaimEvidence) -> DataFrame:
    """Build prioritised review tasks for flagged photos, form fields, model outputs and incomplete claim packets.

    Task IDs are derived from the task type and subject, so they are stable across reruns.
    """
    task_dfs = [
        _build_tasks(
            evidence.photos.filter("needs_review"),
            kind="if(decode_ok, 'photo_quality_review', 'photo_decode_review')",
            urgent="quality_score < 0.4",
            reason="concat('The photo has issues: ', concat_ws(', ', issue_flags, decode_error), '.')",
        ),
        _build_tasks(
            find_duplicate_photos(evidence.photos),
            kind="'duplicate_photo_review'",
            urgent="false",
            reason="concat('The photo looks the same as ', first_file_id, '.')",
        ),
        _build_tasks(
            evidence.spans.filter("needs_review"),
            kind="'document_field_review'",
            urgent="false",
            reason="concat('The field ', field_name, if(field_value = '', ' is empty.', ' has no valid box.'))",
            subject="evidence_node_id",
        ),
        _build_tasks(
            _count_files(evidence).filter("photo_count = 0 OR document_count = 0"),
            kind="'missing_material_review'",
            urgent="true",
            reason="concat('The claim lists ', photo_count, ' photos and ', document_count, ' documents.')",
            subject="claim_id",
            file="NULL",
        ),
    ]
    if evidence.runs is not None:
        task_dfs.append(
            _build_tasks(
                evidence.runs.filter("needs_review"),
                kind="if(status = 'success', 'photo_damage_review', 'model_output_review')",
                urgent="NOT vehicle_visible OR confidence < 0.4",
                reason="concat_ws('; ', 'The finding has confidence ' || confidence, uncertainty_reasons) || '.'",
                subject="if(status = 'success', file_id, run_id)",
            )
        )
    return union_by_name(*task_dfs).selectExpr(
        "concat('task:', task_type, ':', subject) AS task_id",
        "claim_id",
        "task_type",
        "priority",
        "source_file_id",
        "'open' AS status",
        "reason",
        f"{map_lookup('task_type', _ACTIONS)} AS suggested_action",
    )


def claim_summary(evidence: ClaimEvidence, tasks: DataFrame) -> DataFrame:
    """Return the file counts, review task counts and `claim_packet_status` for each claim."""
    task_count_exprs = (
        "count(task_type) AS review_task_count",
        f"count_if({is_in('task_type', _PHOTO_TASKS)}) AS photo_review_count",
        "count_if(task_type = 'document_field_review') AS document_review_count",
    )
    status_expr = first_match(
        {
            "missing_required_materials": "photo_count = 0 OR document_count = 0",
            "needs_review": "review_task_count > 0",
        },
        "complete",
    )
    counts = _count_files(
        evidence, tasks.select("claim_id", "task_type"), also=task_count_exprs
    )
    return counts.selectExpr("*", f"{status_expr} AS claim_packet_status")


def _build_nodes(
    df: DataFrame,
    kind: str,
    subject: str,
    file: str,
    requires_confirmation: str,
    created_by: str,
) -> DataFrame:
    return df.selectExpr(
        f"concat('evidence:{kind}:', {subject}) AS node_id",
        "claim_id",
        f"'{kind}' AS node_type",
        f"string({file}) AS source_file_id",
        f"{requires_confirmation} AS requires_human_confirmation",
        f"{quoted(created_by)} AS created_by",
        f"{to_json_object(df.columns)} AS payload_json",
    )


def evidence_nodes(
    evidence: ClaimEvidence, tasks: DataFrame, model_name: str = "vision-model"
) -> DataFrame:
    """Union all evidence and review tasks into one node table, linked by claim and file ID.

    Model findings always require human confirmation.
    """
    node_dfs = [
        _build_nodes(
            evidence.claims.drop("materials_json"),
            "claim",
            "claim_id",
            "NULL",
            "false",
            "claim_manifest",
        ),
        _build_nodes(
            evidence.files,
            "file",
            "file_id",
            "file_id",
            "NOT file_exists",
            "file_manifest",
        ),
        _build_nodes(
            evidence.photos,
            "photo_quality",
            "file_id",
            "file_id",
            "needs_review",
            "photo_quality_rules",
        ),
        _build_nodes(
            evidence.spans,
            "document_span",
            "file_id, ':', form_id",
            "file_id",
            "needs_review",
            "form_annotation",
        ),
        _build_nodes(
            tasks,
            "review_task",
            "task_id",
            "source_file_id",
            "true",
            "review_routing_rules",
        ),
    ]
    if evidence.runs is not None:
        node_dfs.append(
            _build_nodes(
                evidence.runs,
                "photo_damage",
                "file_id",
                "file_id",
                "true",
                f"model:{model_name}",
            )
        )
    return union_by_name(*node_dfs)
