"""Detect conflict-of-interest signals in the scanned evidence of valid projects."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs, first_match, quoted, map_lookup
from proofmill.functions.text import trim_and_drop_blanks, trim_whitespace
from proofmill.operators.audit import DOCUMENT_TYPES, EVIDENCE_BUCKET
from proofmill.operators.distribution import skew_safe_join, ensure_parallelism
from proofmill.operators.inference import AUDIT_TASK
from proofmill.operators.inference.audit_facts import FACT_COLUMNS, validate_audit_facts
from proofmill.operators.inference.ocr import ocr_documents
from proofmill.operators.inference.prompts import build_audit_prompt
from proofmill.sources.objects import select_bucket_objects

MIN_OCR_CONFIDENCE = 0.60
ATTEMPTS = (1, 2)


def evidence_files(projects: DataFrame) -> DataFrame:
    """Return one row per evidence file, with its project's sorted supplier names and aliases."""
    labels_expr = trim_and_drop_blanks(
        "concat(suppliers.supplier_name, flatten(suppliers.aliases))"
    )
    return projects.selectExpr(
        "project_id",
        f"sort_array({labels_expr}) AS supplier_labels",
        "inline(evidence_files)",
    )


def validate_evidence(
    projects: DataFrame,
    objects: DataFrame,
    ocr_lines: DataFrame,
    min_ocr_confidence: float = MIN_OCR_CONFIDENCE,
    bucket: str = EVIDENCE_BUCKET,
) -> DataFrame:
    """Validate both evidence files of each valid project, setting `problem` to the rejection reason or null.

    Detecting a conflict requires facts from both files, so if either is unusable, neither is sent for inference.
    """
    hashes = select_bucket_objects(objects, bucket).selectExpr(
        "object_key", "sha256 AS image_sha256"
    )
    ocr_results = ocr_documents(
        ocr_lines.filter(f"bucket = {quoted(bucket)}")
    ).selectExpr("object_key", "status", "full_text AS ocr_text", "mean_confidence")
    file_problem_expr = first_match(
        {
            "missing_object": "image_sha256 IS NULL",
            "ocr_unreadable": "NOT status <=> 'success'",
            "ocr_confidence_too_low": f"mean_confidence < {min_ocr_confidence}D",
        }
    )
    other_file_problem_expr = "if(count(own_problem) OVER (PARTITION BY project_id) > 0, 'other_file_unusable', NULL)"
    return (
        skew_safe_join(
            evidence_files(projects),
            hashes.join(ocr_results, "object_key", "left"),
            "object_key",
        )
        .selectExpr("*", f"{file_problem_expr} AS own_problem")
        .selectExpr(
            "project_id",
            "file_id",
            "role",
            "object_key",
            "image_sha256",
            "ocr_text",
            "supplier_labels",
            f"coalesce(own_problem, {other_file_problem_expr}) AS problem",
        )
    )


def build_evidence_requests(files: DataFrame) -> DataFrame:
    """Build one fact-extraction request per file that passed validation."""
    prompt_expr = build_audit_prompt("role", "supplier_labels", "ocr_text")
    return files.filter("problem IS NULL").selectExpr(
        "* EXCEPT (problem)", f"{prompt_expr} AS prompt_text"
    )


def extract_conflict_facts(requests: DataFrame, response_log: DataFrame) -> DataFrame:
    """Extract facts from each request's earliest valid response, within two attempts, that matches the file's role.

    The role comes from the project record, so a response reporting the wrong document type is ignored.
    """
    join_keys = ["project_id", "file_id", "image_sha256", "document_type"]
    fact_cols = [name for name in FACT_COLUMNS if name != "document_type"]
    responses = response_log.filter(
        f"task = '{AUDIT_TASK}' AND attempt IN {ATTEMPTS}"
    ).selectExpr(
        "subject_id AS project_id",
        "file_id",
        "input_sha256 AS image_sha256",
        "attempt",
        "response_id",
        "raw_response",
    )
    earliest_responses = (
        validate_audit_facts(ensure_parallelism(responses, "response_id"))
        .filter("valid")
        .groupBy(*join_keys)
        .agg(
            *exprs(
                f"min(struct(attempt, response_id, {', '.join(fact_cols)})) AS reply"
            )
        )
    )
    typed_requests = requests.selectExpr(
        "*", f"{map_lookup('role', DOCUMENT_TYPES)} AS document_type"
    )
    return (
        typed_requests.join(earliest_responses, join_keys)
        .select("project_id", "file_id", "role", "reply.*")
        .drop("response_id")
    )


def find_files_without_facts(files: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the evidence files that have no extracted facts, with the reason in `problem`."""
    unmatched_files = files.join(facts, ["project_id", "file_id"], "left_anti")
    return unmatched_files.selectExpr(
        "project_id",
        "file_id",
        "role",
        "coalesce(problem, 'no_acceptable_response') AS problem",
    )


def detect_conflict_signals(facts: DataFrame, projects: DataFrame) -> DataFrame:
    """Find projects whose recommendation and minutes name the same expert, matching the supplier by name or alias."""
    fact_struct = "struct(file_id, expert_id, supplier_name, recommended, participated, recused, confidence)"
    paired_facts = facts.groupBy("project_id").agg(
        *exprs(
            f"min({fact_struct}) FILTER (WHERE role = 'expert_recommendation') AS letter",
            f"min({fact_struct}) FILTER (WHERE role = 'committee_minutes') AS minutes",
        )
    )
    supplier_names = trim_and_drop_blanks(
        "array_append(supplier.aliases, supplier.supplier_name)"
    )
    return (
        paired_facts.filter("letter.expert_id = minutes.expert_id")
        .join(projects.select("project_id", "suppliers"), "project_id")
        .selectExpr(
            "*",
            f"explode(filter(suppliers, supplier -> array_contains({supplier_names}, letter.supplier_name))) AS related",
        )
        .selectExpr(
            "project_id",
            "letter.expert_id AS flagged_expert_id",
            "related.supplier_id AS related_supplier_id",
            f"{trim_whitespace('related.supplier_name')} AS related_supplier_name",
            "letter.file_id AS recommendation_file_id",
            "minutes.file_id AS minutes_file_id",
            "letter.recommended",
            "minutes.participated",
            "minutes.recused",
            "letter.confidence AS recommendation_confidence",
            "minutes.confidence AS minutes_confidence",
        )
    )
