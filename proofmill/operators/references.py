"""Identify which stored objects are referenced by other tables and which are orphaned."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs, quoted
from proofmill.operators.assets import ORIGIN_BUCKET
from proofmill.operators.assets.payloads import get_stored_locators
from proofmill.operators.claims.materials import parse_claim_materials
from proofmill.operators.crawl.records import ARCHIVE_BUCKET
from proofmill.operators.quality import union_by_name
from proofmill.operators.sieve import BloomFilter
from proofmill.scratch import materialize
from proofmill.sources.objects import HASH_AND_SIZE

_LOCATOR_COLUMNS = ["bucket", "object_key"]


def count_references(
    claims: DataFrame, assets: DataFrame, projects: DataFrame, captures: DataFrame
) -> DataFrame:
    """Compute `reference_count` per locator across claim materials, assets, tender files and captures."""
    locators = union_by_name(
        parse_claim_materials(claims).selectExpr(
            "bucket", "explode(array(object_key, annotation_key)) AS object_key"
        ),
        get_stored_locators(assets).select(*_LOCATOR_COLUMNS),
        assets.selectExpr(
            f"{quoted(ORIGIN_BUCKET)} AS bucket", "source_uri AS object_key"
        ),
        projects.selectExpr("inline(evidence_files)").select(*_LOCATOR_COLUMNS),
        captures.selectExpr(
            f"{quoted(ARCHIVE_BUCKET)} AS bucket", "warc_filename AS object_key"
        ),
    )
    return (
        locators.dropna()
        .groupBy(*_LOCATOR_COLUMNS)
        .agg(*exprs("count(*) AS reference_count"))
    )


def referenced_objects(objects: DataFrame, references: DataFrame) -> DataFrame:
    """Return the objects that a backup or migration must include, with their hash, size and `reference_count`.

    The references grow with the data, so they are applied to the scan as a Bloom filter. Candidates are hashed before
    the shuffle, and an exact join on the resulting narrow rows removes the false positives.
    """
    references = materialize(references, "references")
    candidates = BloomFilter(references.select(*_LOCATOR_COLUMNS)).passed(objects)
    return candidates.selectExpr(*_LOCATOR_COLUMNS, *HASH_AND_SIZE).join(
        references.hint("merge"), _LOCATOR_COLUMNS
    )
