"""Build evidence, review tasks and a status for each packet from claim photos and form annotations."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from proofmill.operators.claims import TRUSTED_BUCKET
from proofmill.operators.claims.materials import parse_claim_materials
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.evidence_graph import (
    evaluation,
    evidence,
    files,
    graph,
    manifests,
)
from proofmill.operators.evidence_graph.analysis import SQL_NAMES
from proofmill.operators.evidence_graph.graph import ClaimEvidence
from proofmill.operators.evidence_graph.schemas import OUTPUT_SCHEMAS
from proofmill.operators.inference import REPORT_TASK
from proofmill.operators.photos import (
    QualityRules,
    photo_metrics,
    photo_quality,
    quality_function_sql,
    quality_summary,
)
from proofmill.operators.quality import (
    count_unmatched_keys,
    count_violations,
    require_no_violations,
    require_schema,
    union_by_name,
    collect_violation_counts,
)
from proofmill.plans.services import Services
from proofmill.scratch import materialize, scratch_scope
from proofmill.session import run_concurrently
from proofmill.sources.files import Source, read_labels, read_table, read_record_fields
from proofmill.sources.objects import open_objects
from proofmill.sources.releases import Release, new_release
from proofmill.sources.tables import CLAIM_FILES, CLAIMS

PROFILES = ("baseline", "semantic", "semantic_strict")


@dataclass(frozen=True)
class GraphOptions:
    """Options for the evidence graph job.

    The 'baseline' profile uses rules only, 'semantic' adds model inference, and 'semantic_strict' also
    fails the job when more than `max_model_errors` model runs are unsuccessful.

    `strict` fails the job on manifest or label errors; `fail_on_warnings` fails it on warnings too.
    """

    profile: str = "baseline"
    max_model_errors: int = 0
    strict: bool = False
    fail_on_warnings: bool = False
    rules: QualityRules = QualityRules()
    bucket: str = TRUSTED_BUCKET

    def __post_init__(self):
        if self.profile not in PROFILES:
            raise ValueError(f"the profile must be one of {', '.join(PROFILES)}")


def run(
    spark: SparkSession,
    claims: Source,
    store: Source,
    output: str,
    labels: Source | None = None,
    options: GraphOptions = GraphOptions(),
    services: Services = Services(),
    file_manifest: Source | None = None,
) -> Release:
    """Publish claim evidence as Parquet and JSON Lines. Labels are used only for evaluation.

    Materials are parsed from the claims unless a `file_manifest` with one row per file is given. The release can be
    queried in SQL, with this run's photo quality rules exposed as the `photo_quality` function; see `sources.catalog`.
    """
    labels = None if labels is None else read_labels(spark, labels)
    with scratch_scope(spark):
        records = read_record_fields(spark, claims, "claim_id")
        claims, materials, orphans = _read_manifests(spark, claims, file_manifest)
        objects = open_objects(
            spark, store, files.get_listed_objects(materials, options.bucket)
        )
        checks = _build_input_checks(
            records, materials, orphans, objects, labels, options
        )
        input_report, metadata = _check_and_read(
            checks, materials, objects, options, services
        )
        inventory = materialize(
            files.file_inventory(materials, metadata, options.bucket), "files"
        )
        photos = files.filter_existing_photos(inventory)
        documents = evidence.load_annotated_documents(inventory, metadata)
        spans, runs = run_concurrently(
            spark,
            lambda: materialize(evidence.document_spans(documents), "spans"),
            lambda: _get_model_runs(photos, objects, options, services),
        )
        claim_files = inventory.select(
            StructType.fromDDL(OUTPUT_SCHEMAS["claim_files"]).names
        )
        claim_evidence = ClaimEvidence(claims, claim_files, photos, spans, runs)
        tables = _build_output_tables(claim_evidence, labels, services.model.model)
        summary = quality_summary(photos)
        expected = files.get_expected_files(materials, objects, options.bucket)
        output_report, quality = run_concurrently(
            spark,
            lambda: _check_outputs(claim_evidence, tables, expected),
            summary.first,
        )

        quarantine = {
            "quarantined_materials": union_by_name(
                files.find_unusable_materials(materials), orphans
            ),
            "unreadable_annotations": evidence.unreadable_annotations(documents),
        }
        release = new_release(spark, output).write(parquet=tables, jsonl=quarantine)
        release.write(jsonl={name: release.table(name) for name in tables})
        (release.folder / "validation_report.json").write_json(
            {"inputs": input_report, "outputs": output_report}
        )
        release.declare_sql(
            SQL_NAMES, {"photo_quality": quality_function_sql(options.rules)}
        )
        model = None if runs is None else asdict(services.model)
        return release.publish(
            "evidence_graph",
            parameters=asdict(options),
            model=model,
            photo_quality=quality.asDict(),
        )


def _read_manifests(
    spark: SparkSession, claims: Source, file_manifest: Source | None
) -> tuple[DataFrame, ...]:
    """Return the claims, their materials, and the orphaned file manifest rows that match no claim."""
    if file_manifest is None:
        claims = read_table(spark, claims, CLAIMS)
        materials = parse_claim_materials(claims)
        orphans = materials.limit(0)
    else:
        claims = read_table(spark, claims, CLAIMS.without("materials_json"))
        files_df = read_table(spark, file_manifest, CLAIM_FILES).selectExpr(
            "*", "file_order AS material_index"
        )
        materials, orphans = (
            skew_safe_join(files_df, claims, "claim_id", how)
            for how in ("left_semi", "left_anti")
        )
    return (
        claims,
        materialize(materials, "materials"),
        orphans.selectExpr("*", "'unknown_claim' AS problem"),
    )


def _build_input_checks(
    records: DataFrame,
    materials: DataFrame,
    orphans: DataFrame,
    objects: DataFrame,
    labels: DataFrame | None,
    options: GraphOptions,
) -> DataFrame:
    checks = union_by_name(
        files.check_manifests(materials, objects, options.bucket),
        count_violations(orphans, {"unknown_claim": "true"}),
        manifests.count_claim_violations(
            manifests.find_claim_violations(
                records, CLAIMS.without("materials_json").columns
            )
        ),
    )
    return (
        checks
        if labels is None
        else union_by_name(checks, files.check_labels(labels, materials))
    )


def _check_and_read(
    checks: DataFrame,
    materials: DataFrame,
    objects: DataFrame,
    options: GraphOptions,
    services: Services,
) -> list:
    """Return the input violation counts and the file hashes, photo quality and annotations, read in a single pass.

    Checks that can fail the job run first, so an invalid manifest is rejected before any images are decoded.
    """

    def compute_quality(images: DataFrame) -> DataFrame:
        return photo_quality(photo_metrics(images, services.decoder), options.rules)

    def read_store() -> DataFrame:
        return materialize(
            files.measure_store(objects, materials, compute_quality, options.bucket),
            "store",
        )

    if options.strict or options.fail_on_warnings:
        return [
            require_no_violations(
                checks, "the manifests and labels", options.fail_on_warnings
            ),
            read_store(),
        ]
    return run_concurrently(
        checks.sparkSession, lambda: collect_violation_counts(checks), read_store
    )


def _get_model_runs(
    photos: DataFrame, objects: DataFrame, options: GraphOptions, services: Services
) -> DataFrame | None:
    if options.profile == "baseline":
        return None
    response_log = services.responses(
        REPORT_TASK, evidence.build_report_requests(photos), objects, options.bucket
    )
    runs = materialize(
        evidence.photo_model_runs(photos, response_log, services.model), "model-runs"
    )
    if options.profile == "semantic_strict":
        evidence.require_error_budget(runs, options.max_model_errors)
    return runs


def _build_output_tables(
    claim_evidence: ClaimEvidence, labels: DataFrame | None, model: str
) -> dict[str, DataFrame]:
    tasks = materialize(graph.review_tasks(claim_evidence), "tasks")
    tables = {
        "evidence_nodes": graph.evidence_nodes(claim_evidence, tasks, model),
        "claim_summary": graph.claim_summary(claim_evidence, tasks),
        "claim_files": claim_evidence.files,
        "photo_evidence": claim_evidence.photos,
        "document_spans": claim_evidence.spans,
        "review_tasks": tasks,
    }
    if claim_evidence.runs is not None:
        tables |= evidence.build_run_tables(claim_evidence.runs)
    if labels is not None:
        tables["photo_labels"] = labels
        tables["photo_quality_eval"] = evaluation.evaluate_photo_rules(
            claim_evidence.photos, labels
        )
        if claim_evidence.runs is not None:
            tables["damage_model_eval"] = evaluation.evaluate_damage_model(
                claim_evidence.runs, labels
            )
    return tables


def _check_outputs(
    claim_evidence: ClaimEvidence, tables: dict[str, DataFrame], expected: DataFrame
) -> dict:
    """Validate the schemas and key coverage of the output tables.

    `expected` lists the files derived directly from the inputs, independently of the steps being validated.
    """
    for name in OUTPUT_SCHEMAS.keys() & tables.keys():
        require_schema(tables[name], OUTPUT_SCHEMAS[name], name)
    coverage_checks = [
        count_unmatched_keys(
            tables["claim_summary"],
            claim_evidence.claims,
            "claim_id",
            "not_one_summary_per_claim",
        ),
        count_unmatched_keys(
            claim_evidence.files, expected, "file_id", "not_one_row_per_file"
        ),
        count_unmatched_keys(
            claim_evidence.photos,
            expected.filter("is_stored_photo"),
            "file_id",
            "not_one_row_per_photo",
        ),
    ]
    if claim_evidence.runs is not None:
        coverage_checks.append(
            count_unmatched_keys(
                claim_evidence.runs,
                claim_evidence.photos.filter("decode_ok"),
                "file_id",
                "not_one_run_per_photo",
            )
        )
    return require_no_violations(union_by_name(*coverage_checks), "the evidence tables")
