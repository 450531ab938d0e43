"""Query wrappers for streaming jobs. Each reads a table's files as a stream and returns the accumulated result."""

from pyspark.sql import DataFrame, SparkSession

from proofmill.scratch import scratch_path
from proofmill.sources.tables import (
    CLAIMS,
    EVIDENCE_LINKS,
    MODEL_RESPONSES,
    STORED_OBJECTS,
    Table,
)
from proofmill.streaming import monitors


def _read_input_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream a table through a glob matching its file or folder, since streaming sources reject single-file paths."""
    return monitors.read_parquet_stream(
        spark, f"{folder}/{{{table.name}}}.parquet", table
    )


def stream_claim_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each ingested claim's packet is complete."""
    claims = _read_input_stream(spark, folder, CLAIMS)
    return monitors.claim_intake(
        claims, STORED_OBJECTS.path(folder), scratch_path(spark, "intake")
    ).catch_up()


def stream_evidence_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting assertions in the ingested evidence links."""
    return monitors.evidence_conflicts(
        _read_input_stream(spark, folder, EVIDENCE_LINKS),
        scratch_path(spark, "conflicts"),
    ).catch_up()


def stream_response_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest model response per file and content hash."""
    return monitors.response_ledger(
        _read_input_stream(spark, folder, MODEL_RESPONSES),
        scratch_path(spark, "ledger"),
    ).catch_up()


def stream_model_error_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily failure, parse error and latency metrics for the damage model."""
    return monitors.model_error_budget(
        _read_input_stream(spark, folder, MODEL_RESPONSES),
        scratch_path(spark, "errors"),
    ).catch_up()
