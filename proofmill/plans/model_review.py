"""Run several models on the same claim photos and flag the photos where their findings differ."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from proofmill.operators.claims import TRUSTED_BUCKET
from proofmill.operators.claims.materials import parse_claim_materials
from proofmill.operators.evidence_graph import evidence, files
from proofmill.operators.evidence_graph.schemas import OUTPUT_SCHEMAS
from proofmill.operators.inference import REPORT_TASK
from proofmill.operators.photos import photo_hashes
from proofmill.operators.quality import (
    count_duplicate_keys,
    require_no_violations,
    require_schema,
    union_by_name,
)
from proofmill.plans.services import Services
from proofmill.scratch import materialize, scratch_scope
from proofmill.sources.files import Source, read_table
from proofmill.sources.objects import open_objects
from proofmill.sources.releases import Release, new_release
from proofmill.sources.tables import CLAIMS

_SHARED_RUN_ID = "concat_ws(':', run_id, provider, model_name, model_version)"


def run(
    spark: SparkSession,
    claims: Source,
    store: Source,
    output: str,
    models: Sequence[Services],
    max_model_errors: int | None = None,
    bucket: str = TRUSTED_BUCKET,
) -> Release:
    """Publish a combined table of all model runs, their findings, and a `review` table that flags changed findings.

    Photos are decoded once, and models run in the given order. Models may share a call journal. If a model has more
    than `max_model_errors` unsuccessful runs, the job fails before calling the next one. In this job, `run_id`
    includes the model identity, so it is the key of both the runs and findings tables.
    """
    if len({tuple(services.model.identity.values()) for services in models}) < max(
        len(models), 2
    ):
        raise ValueError(
            "a review needs at least two models, which differ in name or version"
        )
    with scratch_scope(spark):
        materials = materialize(
            parse_claim_materials(read_table(spark, claims, CLAIMS)), "materials"
        )
        objects = open_objects(
            spark, store, files.get_listed_objects(materials, bucket)
        )
        metadata = files.measure_store(
            objects, materials, partial(photo_hashes, decoder=models[0].decoder), bucket
        )
        photos = materialize(
            files.filter_existing_photos(
                files.file_inventory(materials, metadata, bucket)
            ),
            "photos",
        )

        runs = []
        for services in models:
            response_log = services.responses(
                REPORT_TASK, evidence.build_report_requests(photos), objects, bucket
            )
            model_runs = evidence.photo_model_runs(
                photos, response_log, services.model
            ).withColumn("run_id", F.expr(_SHARED_RUN_ID))
            runs.append(materialize(model_runs, "model-runs"))
            if max_model_errors is not None:
                evidence.require_error_budget(runs[-1], max_model_errors)

        require_no_violations(
            count_duplicate_keys(union_by_name(*runs), ["run_id"], "repeated_run_id"),
            "the ledger",
        )
        tables = evidence.build_run_tables(union_by_name(*runs))
        for name, df in tables.items():
            require_schema(df, OUTPUT_SCHEMAS[name], name)
        review = {"review": evidence.mark_changes(union_by_name(*runs))}
        release = new_release(spark, output).write(
            parquet=tables | review, jsonl=tables
        )
        release.declare_keys(**dict.fromkeys(tables | review, ["run_id"]))
        return release.publish(
            "model_review", models=[asdict(services.model) for services in models]
        )
