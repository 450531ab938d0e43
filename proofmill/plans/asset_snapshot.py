"""Sync an asset snapshot with the catalog's pinned hashes, downloading only missing or stale files.

The snapshot directory holds verified, content-addressed data in `files`, plus one release per run
that maps catalog paths to that data. Files are append-only, so earlier releases remain usable.
"""

from pyspark.sql import DataFrame, SparkSession

from proofmill.functions.sql import exprs
from proofmill.operators.assets import MODALITIES, STORE_BUCKET, snapshots
from proofmill.operators.assets.payloads import get_stored_locators
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.quality import require_empty
from proofmill.scratch import materialize, scratch_scope
from proofmill.session import run_concurrently
from proofmill.sources.files import Source, read_table
from proofmill.sources.journal import append_to_journal, empty_dataframe, read_journal
from proofmill.sources.objects import select_bucket_objects, open_objects
from proofmill.sources.pins import digest_inputs
from proofmill.sources.releases import Release, current_release, new_release
from proofmill.sources.tables import MEDIA_ASSETS, STORED_OBJECTS


def _read_stored_files(spark: SparkSession, snapshot: str) -> DataFrame:
    files = read_journal(
        spark, f"{snapshot}/files", "sha256 string, byte_size bigint, content binary"
    )
    return files.filter("sha256 IS NOT NULL")


def _store_missing_files(
    catalog: DataFrame,
    local_files: DataFrame,
    stored_files: DataFrame,
    downloader: snapshots.Downloader,
    snapshot: str,
) -> DataFrame:
    """Copy or download the files missing from the snapshot, and return each catalog row's outcome."""
    plan = materialize(
        snapshots.plan_refresh(catalog, local_files, stored_files), "refresh-plan"
    )
    downloads, _ = run_concurrently(
        catalog.sparkSession,
        lambda: append_to_journal(
            snapshots.fetch_files(plan, downloader), f"{snapshot}/files"
        ),
        lambda: append_to_journal(
            snapshots.select_files_to_reuse(plan, local_files), f"{snapshot}/files"
        ),
    )
    return materialize(snapshots.get_refresh_outcomes(plan, downloads), "outcomes")


def _compute_totals(assets: DataFrame) -> dict:
    per_modality = ", ".join(
        f"'{modality}', count_if(modality = '{modality}')" for modality in MODALITIES
    )
    totals = (
        "count(*) AS asset_count",
        "coalesce(sum(byte_size), 0) AS total_bytes",
        f"map({per_modality}) AS modalities",
    )
    return assets.agg(*exprs(*totals)).first().asDict()


def run(
    spark: SparkSession,
    catalog: Source,
    snapshot: str,
    downloader: snapshots.Downloader,
    local_store: Source | None = None,
    refetch: bool = False,
    strict: bool = False,
) -> Release:
    """Refresh the snapshot. The `actions` table records the outcome for each catalog row that has a path.

    Valid copies in `local_store` are reused instead of downloaded, unless `refetch` is set. Verified
    downloads are persisted as each task completes, so rerunning an interrupted job resumes it.
    """
    assets = read_table(spark, catalog, MEDIA_ASSETS)
    with scratch_scope(spark):
        objects, stored_files = empty_dataframe(
            spark, STORED_OBJECTS.schema
        ), _read_stored_files(spark, snapshot)
        if refetch:
            stored_files = stored_files.limit(0)
        elif local_store is not None:
            objects = open_objects(spark, local_store, get_stored_locators(assets))
        outcomes = _store_missing_files(
            assets,
            select_bucket_objects(objects, STORE_BUCKET),
            stored_files,
            downloader,
            snapshot,
        )
        actions = outcomes.selectExpr(
            "record_id", "object_key AS content_path", "action", "sha256", "byte_size"
        )
        failed = actions.filter("sha256 IS NULL").drop("sha256", "byte_size")
        if strict:
            require_empty(failed, "some assets could not be verified")

        verified = outcomes.filter("sha256 IS NOT NULL")
        source_columns = {
            "content_path": "object_key",
            "expected_sha256": "sha256",
            "expected_bytes": "byte_size",
        }
        refreshed = verified.selectExpr(
            *(f"{source_columns.get(name, name)} AS {name}" for name in assets.columns)
        )
        release = new_release(spark, snapshot).write(
            parquet={"actions": actions},
            csv={
                "catalog": snapshots.with_provenance(refreshed),
                "failed_assets": failed,
            },
        )
        digests = digest_inputs(
            spark, {"source_list": catalog, "catalog": release.path("catalog")}
        )
        return release.publish("asset_snapshot", **digests, **_compute_totals(verified))


def snapshot_objects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the current snapshot as an object table that other jobs can use as their store."""
    release = current_release(spark, snapshot)
    if release is None:
        raise FileNotFoundError(f"{snapshot} holds no published snapshot")
    paths = (
        release.table("actions")
        .groupBy("content_path")
        .agg(*exprs("min(sha256) AS sha256"))
    )
    return skew_safe_join(
        paths,
        _read_stored_files(spark, snapshot).dropDuplicates(["sha256"]),
        "sha256",
        "inner",
    ).selectExpr("content_path AS object_key", f"'{STORE_BUCKET}' AS bucket", "content")
