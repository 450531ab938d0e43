"""Input table definitions with explicit schemas. Types are never inferred from data."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's name, column types, and SQL default expressions for optional columns."""

    name: str
    columns: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def without(self, *names: str) -> "Table":
        """Return a copy without the given columns, for when their data comes from a separate table."""
        return replace(
            self,
            columns={
                name: dtype for name, dtype in self.columns.items() if name not in names
            },
        )

    def path(self, folder: str) -> str:
        """Return this table's path within a directory of Parquet tables."""
        return f"{folder}/{self.name}.parquet"

    def load(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(folder))


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


WEB_DOCUMENTS = Table(
    "web_documents",
    {
        **_string_columns("doc_id source domain"),
        "crawled_at": "date",
        **_string_columns("title body"),
        "block_index": "bigint",
        **_string_columns("crawl_id target_url capture_url capture_timestamp"),
        **_string_columns("warc_record_id warc_date warc_filename"),
        "warc_offset": "bigint",
        "warc_length": "bigint",
        **_string_columns("warc_digest http_content_type"),
    },
    defaults={
        "block_index": "0",
        **dict.fromkeys(
            ("crawl_id", "target_url", "capture_url", "capture_timestamp"), "''"
        ),
        **dict.fromkeys(("warc_record_id", "warc_date", "warc_filename"), "''"),
        **dict.fromkeys(("warc_offset", "warc_length"), "NULL"),
        **dict.fromkeys(("warc_digest", "http_content_type"), "''"),
    },
)

LONG_DOCUMENTS = Table("documents", {"doc_id": "bigint", "text": "string"})

PAGES = Table("pages", {"page_id": "bigint", "html": "string"})

CRAWL_CAPTURES = Table(
    "crawl_captures",
    {
        "target_url": "string",
        "wanted_captures": "int",
        **_string_columns("crawl_id capture_timestamp url mime"),
        "status": "int",
        **_string_columns("digest warc_filename"),
        "warc_offset": "bigint",
        "warc_length": "bigint",
        **_string_columns("languages charset"),
    },
    defaults=dict.fromkeys(("wanted_captures", "languages", "charset"), "NULL"),
)

STORED_OBJECTS = Table(
    "stored_objects", {**_string_columns("object_key bucket"), "content": "binary"}
)

MEDIA_ASSETS = Table(
    "media_assets",
    {
        **_string_columns(
            "record_id modality source_uri license_id split mime_type text"
        ),
        **_string_columns("content_path expected_sha256"),
        "expected_bytes": "bigint",
        **_string_columns(
            "content_base64 metadata_json source_page_uri source_version license_uri"
        ),
    },
    defaults={
        **dict.fromkeys(("content_path", "expected_sha256", "expected_bytes"), "NULL"),
        **dict.fromkeys(("source_page_uri", "source_version", "license_uri"), "NULL"),
    },
)

BUSINESS_CASES = Table(
    "business_cases",
    {
        **_string_columns("case_id account_id business_question review_due_at"),
        "required_types": "array<string>",
    },
)

CASE_REQUIREMENTS = Table("case_requirements", _string_columns("case_id evidence_type"))

EVIDENCE_LINKS = Table(
    "evidence_links",
    _string_columns(
        "record_id case_id asset_id source_system observed_at evidence_title claim_key claim_value"
    ),
)

CLAIMS = Table(
    "claims",
    {
        **_string_columns("claim_id scenario description"),
        "submitted_at": "timestamp",
        "is_test_claim": "boolean",
        "materials_json": "string",
    },
)

CLAIM_FILES = Table(
    "claim_files",
    {
        **_string_columns("claim_id file_id"),
        "file_order": "int",
        **_string_columns("role media_type bucket object_key annotation_key"),
    },
    defaults={"annotation_key": "NULL"},
)

PHOTO_LABELS = Table(
    "photo_labels",
    {
        **_string_columns("file_id claim_id"),
        "usable_for_review": "boolean",
        "vehicle_visible": "boolean",
        "target_vehicle_clear": "boolean",
        "damage_visible": "boolean",
        **_string_columns("damaged_parts_json damage_types_json severity_label"),
        "needs_reshoot": "boolean",
        **_string_columns("labeler_id labeled_at adjudication_status"),
    },
)

OCR_LINES = Table(
    "ocr_lines",
    {
        **_string_columns("object_key bucket"),
        "line_no": "int",
        "text": "string",
        "confidence": "double",
        "corners": "array<double>",
    },
)

MODEL_RESPONSES = Table(
    "model_responses",
    {
        **_string_columns("response_id task subject_id file_id input_sha256"),
        "attempt": "int",
        "requested_at": "timestamp",
        "finished_at": "timestamp",
        **_string_columns("error_code raw_response"),
    },
)

AUDIT_PROJECTS = Table(
    "audit_projects",
    {
        **_string_columns("project_id title original_winner_supplier_id"),
        "score_bias_threshold": "double",
        "ai_min_confidence": "double",
        "suppliers": "array<struct<supplier_id:string,supplier_name:string,aliases:array<string>>>",
        "evidence_files": (
            "array<struct<file_id:string,role:string,bucket:string,object_key:string,media_type:string>>"
        ),
    },
)

TENDER_SUPPLIERS = Table(
    "tender_suppliers",
    {
        **_string_columns("project_id supplier_id supplier_name"),
        "aliases": "array<string>",
    },
)

TENDER_FILES = Table(
    "tender_files",
    _string_columns("project_id file_id role bucket object_key media_type"),
)

EXPERT_SCORES = Table(
    "expert_scores",
    {
        **_string_columns("project_id expert_id expert_name supplier_id"),
        "score": "double",
    },
)
