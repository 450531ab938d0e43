"""Queries on the asset catalog."""

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators.assets import payloads, profiles, snapshots
from proofmill.sources.tables import MEDIA_ASSETS, STORED_OBJECTS


def _load_usable_assets(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.get_usable_assets(
        MEDIA_ASSETS.load(spark, folder), STORED_OBJECTS.load(spark, folder)
    )


def _profile_modality(
    spark: SparkSession, folder: str, modality: str, *feature_columns: str
) -> DataFrame:
    profiled_df = profiles.profile_modality(
        _load_usable_assets(spark, folder), modality
    )
    return profiled_df.select(
        "record_id", *feature_columns, "risk_flags", "quality_score"
    )


def asset_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each catalog row's payload, reporting its origin and whether it matches the pinned hash."""
    resolved_df = payloads.resolve_payloads(
        MEDIA_ASSETS.load(spark, folder), STORED_OBJECTS.load(spark, folder)
    )
    return resolved_df.select(
        "record_id", "origin", "status", "content_sha256", "byte_size"
    )


def profile_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return decoded documents with line counts, flagging empty content and invalid encodings."""
    return _profile_modality(spark, folder, "document", "content_text", "line_count")


def profile_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned short texts with token counts and language, flagging those too short for training."""
    return _profile_modality(
        spark, folder, "text", "content_text", "token_count", "language"
    )


def profile_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return vector image dimensions, flagging images that are invalid, too small or missing dimensions."""
    return _profile_modality(spark, folder, "image", "width", "height")


def profile_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Return audio sample rate and duration, flagging invalid and very short clips."""
    return _profile_modality(spark, folder, "audio", "sample_rate", "duration_seconds")


def asset_feature_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return features for all modalities in one typed table, with the licence check and release decision."""
    features_df = profiles.feature_records(_load_usable_assets(spark, folder))
    return features_df.drop(
        "source_uri", "split", "mime_type", "feature_json", "metadata_json"
    )


def modality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize volume, quality and acceptance per modality."""
    return profiles.modality_summary(
        profiles.feature_records(_load_usable_assets(spark, folder))
    )


def verify_asset_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Verify stored files against their pinned hashes and sizes to detect loss or tampering."""
    return snapshots.verify_snapshot(
        MEDIA_ASSETS.load(spark, folder), STORED_OBJECTS.load(spark, folder)
    )
