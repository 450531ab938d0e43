"""Queries on claim materials and the facts used to decide dispositions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators.claims import (
    TRUSTED_BUCKET,
    backtest,
    decisions,
    materials,
    packets,
)
from proofmill.operators.inference.services import attach_images
from proofmill.scratch import materialize
from proofmill.sources.objects import select_bucket_objects
from proofmill.sources.tables import (
    CLAIMS,
    MODEL_RESPONSES,
    OCR_LINES,
    PHOTO_LABELS,
    STORED_OBJECTS,
)


def _load_checked_locators(spark: SparkSession, folder: str) -> DataFrame:
    return materials.validate_locators(CLAIMS.load(spark, folder))


def _load_material_facts(spark: SparkSession, folder: str) -> DataFrame:
    return packets.material_facts(
        *(table.load(spark, folder) for table in (CLAIMS, STORED_OBJECTS, OCR_LINES))
    )


def _load_damage_facts(spark: SparkSession, folder: str) -> DataFrame:
    facts_df = materialize(_load_material_facts(spark, folder), "packets")
    responses_df = decisions.bind_responses(
        packets.build_photo_requests(facts_df), MODEL_RESPONSES.load(spark, folder)
    )
    return decisions.add_damage_facts(facts_df, responses_df)


def claim_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each claim's uploaded materials into typed rows."""
    return materials.parse_claim_materials(CLAIMS.load(spark, folder))


def material_locators(spark: SparkSession, folder: str) -> DataFrame:
    """Validate material locators and report object availability and hash for the valid ones."""
    flag_columns = (
        "duplicate_file_id",
        "duplicate_file_order",
        "locator_valid",
        "available",
    )
    locators_df = materialize(_load_checked_locators(spark, folder), "locators")
    objects_df = materials.select_referenced_objects(
        STORED_OBJECTS.load(spark, folder), locators_df
    )
    enriched_df = materials.join_object_metadata(locators_df, objects_df)
    return enriched_df.select(
        "claim_id", "material_index", "file_id", "kind", *flag_columns, "object_sha256"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each claim form is legible, is complete and matches its claim."""
    objects_df = select_bucket_objects(
        STORED_OBJECTS.load(spark, folder), TRUSTED_BUCKET
    )
    documents_df = materials.join_object_metadata(
        _load_checked_locators(spark, folder), objects_df
    ).filter("kind = 'document' AND available")
    return packets.validate_documents(
        documents_df, OCR_LINES.load(spark, folder)
    ).select(
        "claim_id",
        "file_id",
        "ocr_confidence",
        "missing_fields",
        "claim_number_matches",
        "failure_reasons",
        "document_usable",
    )


def material_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate file checks per claim and flag whether its packet is usable as model input."""
    primary_file_columns = ("primary_photo_file_id", "primary_document_file_id")
    return _load_material_facts(spark, folder).select(
        "claim_id",
        *packets.PACKET_COUNTS,
        "best_photo_quality_score",
        *primary_file_columns,
        "model_input_usable"
    )


def photo_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build one model request per photo in each complete, usable packet. Fails if a photo's hash has changed."""
    requests_df = packets.build_photo_requests(_load_material_facts(spark, folder))
    return attach_images(
        requests_df, STORED_OBJECTS.load(spark, folder), TRUSTED_BUCKET, "photo_sha256"
    ).drop("image")


def bind_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Join photo requests to recorded model responses, showing which calls are stale or pending."""
    requests_df = packets.build_photo_requests(_load_material_facts(spark, folder))
    return decisions.bind_responses(requests_df, MODEL_RESPONSES.load(spark, folder))


def damage_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate photo findings per claim, including conflicting results and the highest severity."""
    count_columns = (
        "result_count",
        "successful_count",
        "positive_count",
        "negative_count",
    )
    finding_columns = (
        "severity_hint",
        "damage_confidence",
        "damaged_parts",
        "damage_types",
        "uncertainty_reasons",
    )
    return _load_damage_facts(spark, folder).select(
        "claim_id",
        "model_status",
        *count_columns,
        "conflicting_results",
        *finding_columns
    )


def decision_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rule signals used to determine each claim's recommendation."""
    return decisions.add_decision_signals(_load_damage_facts(spark, folder)).select(
        "claim_id", *decisions.SIGNALS, "risk_flag_count"
    )


def disposition_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare dispositions with human photo labels and report agreement per recommendation and reason."""
    dispositions_df = decisions.decide_dispositions(
        decisions.add_decision_signals(_load_damage_facts(spark, folder)),
        datetime.now(UTC),
    )
    human_verdicts_df = backtest.aggregate_human_verdicts(
        _load_checked_locators(spark, folder), PHOTO_LABELS.load(spark, folder)
    )
    return backtest.backtest_dispositions(dispositions_df, human_verdicts_df)
