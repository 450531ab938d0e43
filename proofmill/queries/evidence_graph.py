"""Queries for claim photos, form annotations and the resulting review tasks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators import photos
from proofmill.operators.claims.materials import parse_claim_materials
from proofmill.operators.evidence_graph import (
    classifier,
    evaluation,
    evidence,
    files,
    graph,
)
from proofmill.operators.inference.damage_reports import FLAGS
from proofmill.scratch import materialize
from proofmill.sources.tables import (
    CLAIMS,
    MODEL_RESPONSES,
    PHOTO_LABELS,
    STORED_OBJECTS,
)


def _load_materials(spark: SparkSession, folder: str) -> DataFrame:
    return parse_claim_materials(CLAIMS.load(spark, folder))


def _load_claim_store(spark: SparkSession, folder: str) -> DataFrame:
    return files.load_claim_store(STORED_OBJECTS.load(spark, folder))


def _load_stored_photos(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _load_claim_store(spark, folder)
        .filter(files.NAMED_AS_PHOTO)
        .select("object_key", "content")
    )


def _with_quality(images: DataFrame) -> DataFrame:
    return photos.photo_quality(photos.photo_metrics(images))


def _load_claim_photos(
    spark: SparkSession,
    folder: str,
    metrics_fn: Callable[[DataFrame], DataFrame] = _with_quality,
) -> DataFrame:
    materials = _load_materials(spark, folder)
    store = files.measure_store(
        STORED_OBJECTS.load(spark, folder), materials, metrics_fn
    )
    return files.filter_existing_photos(files.file_inventory(materials, store))


def _load_annotated_documents(spark: SparkSession, folder: str) -> DataFrame:
    store = _load_claim_store(spark, folder)
    return evidence.load_annotated_documents(
        files.file_inventory(_load_materials(spark, folder), store), store
    )


def _load_model_runs(spark: SparkSession, folder: str) -> DataFrame:
    return evidence.photo_model_runs(
        _load_claim_photos(spark, folder, photos.photo_hashes),
        MODEL_RESPONSES.load(spark, folder),
    )


def check_claim_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate claim file manifests against the object store and report violations."""
    return files.check_manifests(
        _load_materials(spark, folder), STORED_OBJECTS.load(spark, folder)
    )


def check_photo_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the human-annotated photo labels and report violations."""
    return files.check_labels(
        PHOTO_LABELS.load(spark, folder), _load_materials(spark, folder)
    )


def claim_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existence flag, size and hash of each claim file."""
    inventory = files.file_inventory(
        _load_materials(spark, folder), _load_claim_store(spark, folder)
    )
    return inventory.drop("material_index", "annotation_key")


def photo_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute size, brightness, contrast and blur for each stored claim photo."""
    metrics = photos.photo_metrics(_load_stored_photos(spark, folder))
    return metrics.drop("perceptual_hash", "decode_error")


def photo_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each photo's rule-based quality score, issue flags and manual review flag."""
    scores = photos.photo_quality(photo_metrics(spark, folder))
    return scores.select("object_key", "quality_score", "issue_flags", "needs_review")


def photo_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum quality scores and the number of photos that need review."""
    return photos.quality_summary(photo_quality(spark, folder))


def photo_usability(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each photo meets the damage model's input quality requirements."""
    return photos.photo_usability(_load_stored_photos(spark, folder))


def duplicate_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate photos within each claim, including re-encoded or slightly brightened copies."""
    return evidence.find_duplicate_photos(
        materialize(_load_claim_photos(spark, folder, photos.photo_hashes), "photos")
    )


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return one evidence row per annotated form field."""
    return evidence.document_spans(_load_annotated_documents(spark, folder)).drop("box")


def unreadable_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored forms that produce no evidence because their annotation is missing or malformed."""
    return evidence.unreadable_annotations(_load_annotated_documents(spark, folder))


def photo_model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one model run and damage finding per decodable photo, linked by content hash."""
    run_columns = (
        "run_id",
        "claim_id",
        "file_id",
        "input_image_sha256",
        "response_id",
        "latency_ms",
        "status",
    )
    return _load_model_runs(spark, folder).select(
        *run_columns,
        *FLAGS,
        "damaged_parts",
        "damage_types",
        "confidence",
        "needs_review"
    )


def review_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Build a prioritised manual review task for each issue in the claim evidence."""
    materials = _load_materials(spark, folder)
    store = materialize(
        files.measure_store(
            STORED_OBJECTS.load(spark, folder), materials, _with_quality
        ),
        "store",
    )
    inventory = materialize(files.file_inventory(materials, store), "files")
    scored_photos = files.filter_existing_photos(inventory)
    spans = evidence.document_spans(evidence.load_annotated_documents(inventory, store))
    model_runs = evidence.photo_model_runs(
        scored_photos, MODEL_RESPONSES.load(spark, folder)
    )
    return graph.review_tasks(
        graph.ClaimEvidence(
            CLAIMS.load(spark, folder), inventory, scored_photos, spans, model_runs
        )
    )


def photo_quality_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the rule-based review flag against human labels."""
    return evaluation.evaluate_photo_rules(
        _load_claim_photos(spark, folder), PHOTO_LABELS.load(spark, folder)
    )


def damage_model_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the model's predicted flags, damaged parts and damage types against human labels."""
    return evaluation.evaluate_damage_model(
        _load_model_runs(spark, folder), PHOTO_LABELS.load(spark, folder)
    )


def photo_review_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted review probability and rule-based score for photos of held-out claims."""
    return classifier.score_held_out(
        classifier.build_labelled_examples(
            _load_claim_photos(spark, folder), PHOTO_LABELS.load(spark, folder)
        )
    )
