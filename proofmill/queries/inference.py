"""Queries over the OCR engine and vision model logs."""

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators.claims import TRUSTED_BUCKET
from proofmill.operators.inference import (
    ASSESSMENT_TASK,
    AUDIT_TASK,
    REPORT_TASK,
    audit_facts,
    ocr,
)
from proofmill.operators.inference.damage_assessments import (
    classify_assessments,
    validate_assessments,
)
from proofmill.operators.inference.damage_reports import parse_damage_reports
from proofmill.operators.inference.forms import FORM_LABELS, extract_form_fields
from proofmill.operators.inference.repairs import repair_damage_reports
from proofmill.operators.inference.responses import get_task_responses
from proofmill.sources.tables import MODEL_RESPONSES, OCR_LINES


def _load_responses(spark: SparkSession, folder: str, task: str) -> DataFrame:
    return get_task_responses(MODEL_RESPONSES.load(spark, folder), task)


def ocr_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one document per scan, with its text in reading order and a confidence score."""
    return ocr.ocr_documents(OCR_LINES.load(spark, folder)).drop("lines")


def document_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the claim number, claimant name and loss date from each claim form."""
    forms = ocr.ocr_documents(
        OCR_LINES.load(spark, folder).filter(f"bucket = '{TRUSTED_BUCKET}'")
    )
    return extract_form_fields(forms).select("object_key", *FORM_LABELS)


def damage_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse free-form damage responses into typed evidence, keeping failures as rows flagged for review."""
    return parse_damage_reports(_load_responses(spark, folder, REPORT_TASK)).drop(
        "raw_response"
    )


def repair_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Repair damage responses that use key aliases, words in place of typed values, or delimited lists."""
    return repair_damage_reports(_load_responses(spark, folder, REPORT_TASK)).drop(
        "raw_response", "evidence_description"
    )


def validate_damage_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly validate damage assessments and report the first violation in each."""
    return validate_assessments(_load_responses(spark, folder, ASSESSMENT_TASK)).drop(
        "raw_response"
    )


def classify_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each damage assessment as positive, negative or inconclusive."""
    return classify_assessments(validate_damage_responses(spark, folder)).select(
        "response_id",
        "meaningful_parts",
        "meaningful_types",
        "blocking_limitation_count",
        "positive_result",
        "negative_result",
    )


def validate_audit_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return normalised facts from audit responses that pass strict format validation."""
    return audit_facts.validate_audit_facts(
        _load_responses(spark, folder, AUDIT_TASK)
    ).drop("raw_response", "violation")
