"""Profile a catalog's text, document, image and audio assets, and publish those accepted for training."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from proofmill.operators.assets import payloads, profiles, snapshots
from proofmill.operators.assets.profiles import ReleasePolicy
from proofmill.scratch import materialize, scratch_scope
from proofmill.sources.files import Source, read_table
from proofmill.sources.objects import open_objects
from proofmill.sources.pins import Pin, digest_inputs, verify_pin
from proofmill.sources.releases import Release, new_release
from proofmill.sources.tables import MEDIA_ASSETS

_RESOLUTION_COLUMNS = ("status", "origin", "content_path", "expected_sha256")


def run(
    spark: SparkSession,
    catalog: Source,
    store: Source,
    output: str,
    policy: ReleasePolicy = ReleasePolicy(),
    pin: Pin | None = None,
    strict: bool = False,
) -> Release:
    """Route each distinct catalog row to exactly one of `training_release`, `rejected_records` and `quarantine`.

    If `pin` is provided, the catalog and every stored file it references are verified first.
    """
    catalog_df = read_table(spark, catalog, MEDIA_ASSETS)
    input_digests = digest_inputs(spark, {"catalog": catalog})
    with scratch_scope(spark):
        objects = open_objects(spark, store, payloads.get_stored_locators(catalog_df))
        if pin is not None:
            verify_pin(
                spark, catalog, MEDIA_ASSETS, pin, input_digests.get("catalog", {})
            )
            snapshots.require_verified(snapshots.verify_snapshot(catalog_df, objects))
        resolved_df = payloads.resolve_payloads(catalog_df, objects)
        profiled_df = materialize(
            profiles.feature_records(resolved_df, policy, carry=_RESOLUTION_COLUMNS),
            "screened-assets",
        )
        if strict:
            payloads.require_resolved(profiled_df)

        features_df = profiled_df.filter("status = 'ok'").drop(*_RESOLUTION_COLUMNS)
        release = new_release(spark, output).write(
            parquet={
                "training_release": features_df.filter("decision = 'accepted'"),
                "feature_records": features_df,
            },
            csv={
                "rejected_records": features_df.filter("decision = 'rejected'").drop(
                    "content_text"
                ),
                "modality_summary": profiles.modality_summary(features_df),
                "quarantine": profiled_df.filter("status != 'ok'").select(
                    "record_id",
                    "modality",
                    "source_uri",
                    *_RESOLUTION_COLUMNS,
                    "content_sha256"
                ),
            },
        )
        return release.publish(
            "training_release",
            inputs=input_digests,
            snapshot_verified=pin is not None,
            policy=asdict(policy),
        )
