"""Audit each tender for expert conflicts of interest, biased scores and changed awards."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from proofmill.functions.sql import quoted
from proofmill.operators.audit import EVIDENCE_BUCKET, checks, conflicts, findings
from proofmill.operators.audit.scores import stage_scores
from proofmill.operators.inference import AUDIT_TASK, REQUEST_KEY
from proofmill.operators.inference.prompts import STRICT_RETRY_PROMPT
from proofmill.operators.quality import require_empty, require_no_violations
from proofmill.plans.services import Services
from proofmill.scratch import materialize, scratch_scope
from proofmill.sources.files import Source, read_table
from proofmill.sources.objects import open_objects
from proofmill.sources.releases import Release, new_release
from proofmill.sources.tables import (
    AUDIT_PROJECTS,
    EXPERT_SCORES,
    TENDER_FILES,
    TENDER_SUPPLIERS,
)


@dataclass(frozen=True)
class AuditOptions:
    """Options for the audit job. With `strict`, an invalid tender or a file that yields no facts fails the job."""

    bucket: str = EVIDENCE_BUCKET
    min_ocr_confidence: float = conflicts.MIN_OCR_CONFIDENCE
    strict: bool = False


def read_normalized_projects(
    spark: SparkSession, projects: Source, suppliers: Source, files: Source
) -> DataFrame:
    """Read the normalized project, supplier and evidence file tables into the nested schema that `run` expects."""
    nested = read_table(
        spark, projects, AUDIT_PROJECTS.without("suppliers", "evidence_files")
    )
    nested = checks.nest_child_rows(
        nested, read_table(spark, suppliers, TENDER_SUPPLIERS), "suppliers"
    )
    return checks.nest_child_rows(
        nested, read_table(spark, files, TENDER_FILES), "evidence_files"
    )


def gather_responses(
    requests: DataFrame,
    objects: DataFrame,
    services: Services,
    bucket: str = EVIDENCE_BUCKET,
) -> DataFrame:
    """Call the model for each file without valid facts, retry once with a stricter prompt, and return the response log.

    Attempts that already have a recorded response are skipped. `requests` is read several times.
    """
    response_log = services.recorded_responses(requests.sparkSession)
    if services.model_client is None:
        return response_log
    for attempt, prompt_suffix in zip(conflicts.ATTEMPTS, ("", STRICT_RETRY_PROMPT)):
        facts = conflicts.extract_conflict_facts(requests, response_log)
        pending = requests.join(
            facts, ["project_id", "file_id"], "left_anti"
        ).selectExpr(
            f"'{AUDIT_TASK}' AS task",
            "project_id AS subject_id",
            "file_id",
            "image_sha256 AS input_sha256",
            f"{attempt} AS attempt",
            "object_key",
            f"concat(prompt_text, {quoted(prompt_suffix)}) AS prompt_text",
        )
        join_keys = [*REQUEST_KEY, "attempt"]
        to_send = pending.join(
            response_log.filter("raw_response IS NOT NULL")
            .select(*join_keys)
            .distinct(),
            join_keys,
            "left_anti",
        )
        response_log = response_log.unionByName(services.ask(to_send, objects, bucket))
    return response_log


def _extract_facts(
    projects: DataFrame, store: Source, services: Services, options: AuditOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted facts extracted from valid projects' scans, and the scans that yielded no facts."""
    scans = conflicts.evidence_files(projects)
    objects = open_objects(projects.sparkSession, store, scans)
    ocr_lines = services.ocr_lines(objects, scans, tolerant=True)
    files = conflicts.validate_evidence(
        projects, objects, ocr_lines, options.min_ocr_confidence, options.bucket
    )
    files = materialize(files, "files")
    if options.strict:
        unreadable = files.filter("problem IS NOT NULL").select(
            "project_id", "file_id", "problem"
        )
        require_empty(unreadable, "some scans cannot be read")

    requests = conflicts.build_evidence_requests(files)
    response_log = gather_responses(requests, objects, services, options.bucket)
    facts = materialize(
        conflicts.extract_conflict_facts(requests, response_log), "facts"
    )
    files_without_facts = conflicts.find_files_without_facts(files, facts)
    if options.strict:
        require_empty(files_without_facts, "some scans gave no acceptable facts")
    return facts, files_without_facts


def run(
    spark: SparkSession,
    projects: Source,
    scores: Source,
    store: Source,
    output: str,
    services: Services,
    options: AuditOptions = AuditOptions(),
) -> Release:
    """Publish `audit_findings` and one `audit_summary` row per valid tender, as JSON Lines."""
    projects = read_table(spark, projects, AUDIT_PROJECTS)
    scores = read_table(spark, scores, EXPERT_SCORES)
    with scratch_scope(spark):
        checked = materialize(
            checks.check_projects(projects, scores, options.bucket), "projects"
        )
        if options.strict:
            checks.require_valid_projects(checked)
        valid = checked.filter("valid")
        facts, files_without_facts = _extract_facts(valid, store, services, options)

        signals = conflicts.detect_conflict_signals(facts, valid)
        metrics = materialize(
            findings.compute_conflict_metrics(
                signals, stage_scores(scores, valid), valid
            ),
            "metrics",
        )
        findings_df = findings.audit_findings(metrics)
        summaries = findings.build_audit_summaries(valid, metrics, findings_df)
        report = require_no_violations(
            findings.check_audit_outputs(findings_df, summaries, valid),
            "the audit's outputs",
        )
        release = new_release(spark, output).write(
            jsonl={
                "audit_summary": summaries,
                "audit_findings": findings_df,
                "score_metrics": metrics,
                "quarantined_projects": checked.filter("NOT valid").select(
                    "project_id", "title", "violations"
                ),
                "files_without_facts": files_without_facts,
            }
        )
        return release.publish(
            "procurement_audit", parameters=asdict(options), output_checks=report
        )
