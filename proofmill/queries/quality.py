"""Data quality queries across the input tables."""

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators import references
from proofmill.operators.quality import profile_key, union_by_name
from proofmill.sources.tables import (
    AUDIT_PROJECTS,
    BUSINESS_CASES,
    CLAIMS,
    CRAWL_CAPTURES,
    EVIDENCE_LINKS,
    MEDIA_ASSETS,
    STORED_OBJECTS,
    WEB_DOCUMENTS,
)

KEY_COLUMNS = (
    (WEB_DOCUMENTS, "doc_id"),
    (MEDIA_ASSETS, "record_id"),
    (BUSINESS_CASES, "case_id"),
    (EVIDENCE_LINKS, "record_id"),
    (CLAIMS, "claim_id"),
)


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each input table's primary key is non-null and unique."""
    return union_by_name(
        *(
            profile_key(table.load(spark, folder), table.name, key)
            for table, key in KEY_COLUMNS
        )
    )


def referenced_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored objects referenced by a claim, asset, tender or capture, with their hashes and sizes."""
    source_dfs = (
        table.load(spark, folder)
        for table in (CLAIMS, MEDIA_ASSETS, AUDIT_PROJECTS, CRAWL_CAPTURES)
    )
    return references.referenced_objects(
        STORED_OBJECTS.load(spark, folder), references.count_references(*source_dfs)
    )
