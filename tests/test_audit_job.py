"""The procurement audit job. The tenders, services and their answers are made up for the tests."""

import json
from pathlib import Path

import pytest

from proofmill.cli import main
from proofmill.errors import DataQualityError
from proofmill.operators.audit.findings import check_audit_outputs
from proofmill.operators.audit.scores import compute_award_impact, stage_scores
from proofmill.operators.inference.prompts import STRICT_RETRY_PROMPT
from proofmill.operators.quality import collect_violation_counts
from proofmill.plans import procurement_audit
from proofmill.plans.services import Services
from proofmill.sources import tables
from proofmill.sources.releases import current_release
from tests.models import audit as model
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows

LETTER = build.audit_fact("expert_recommendation")
MINUTES = build.audit_fact("committee_minutes")

# Mock model responses per tender as (letter, minutes). Each list has the first attempt, then any strict retry.
REPLIES = {
    "PRJ-CONFLICT": ([LETTER], [MINUTES]),
    "PRJ-RETRIED": (["no idea", LETTER], [MINUTES]),
    "PRJ-RECUSED": ([LETTER], [MINUTES | dict(recused=True)]),
    "PRJ-UNSURE": ([LETTER | dict(confidence=0.6)], [MINUTES]),
    "PRJ-SWAPPED": ([MINUTES, MINUTES], [LETTER, LETTER]),
    "malformed id": ([LETTER], [MINUTES]),
}


def run_audit(spark, output, project_ids, strict=False):
    projects = []
    scores = []
    scans = {}
    responses = {}
    for project_id in project_ids:
        project, panel_scores = build.make_tender(project_id)
        projects.append(project)
        scores += panel_scores
        for file, attempts in zip(project["evidence_files"], REPLIES[project_id]):
            scans[file["object_key"]] = image = build.png([[len(scans)]])
            responses[image] = attempts
    services = Services(
        ocr_engine=lambda: lambda image: [("Panel member EXP-001", 0.9, None)],
        model_client=lambda: lambda prompt, image, settings: json.dumps(
            responses[image][prompt.endswith(STRICT_RETRY_PROMPT)]
        ),
        call_journal=f"{output}-calls",
    )
    inputs = zip(
        (tables.AUDIT_PROJECTS, tables.EXPERT_SCORES, tables.STORED_OBJECTS),
        (projects, scores, build.stored("audit-evidence", scans)),
    )
    input_dfs = (build.create_df(spark, table, rows) for table, rows in inputs)
    return procurement_audit.run(
        spark,
        *input_dfs,
        output,
        services,
        procurement_audit.AuditOptions(strict=strict),
    )


def test_conflict_of_interest_that_changes_award_produces_three_findings(spark, output):
    release = run_audit(spark, output, REPLIES)
    summary_df = release.table("audit_summary")
    findings_df = release.table("audit_findings")
    results = {
        name: (row["status"], row["finding_count"], row["high_severity_count"])
        for name, row in collect_by_key(summary_df, "project_id").items()
    }
    assert results == {
        "PRJ-CONFLICT": ("review_required", 3, 2),
        "PRJ-RETRIED": ("review_required", 3, 2),
        "PRJ-RECUSED": ("passed", 0, 0),
        "PRJ-UNSURE": ("insufficient_evidence", 0, 0),
        "PRJ-SWAPPED": ("insufficient_evidence", 0, 0),
    }
    assert (
        collect_by_key(findings_df, "finding_id", "metric_value")[
            "PRJ-CONFLICT:EXP-002-score-bias"
        ]
        == 18.0
    )
    assert (
        collect_by_key(summary_df, "project_id", "winner_without_flagged_expert")[
            "PRJ-CONFLICT"
        ]
        == "SUP-B"
    )
    assert (
        release.rows("quarantined_projects"),
        release.rows("files_without_facts"),
    ) == (1, 2)

    call_counts_df = (
        spark.read.parquet(f"{output}-calls", recursiveFileLookup=True)
        .groupBy("subject_id")
        .count()
    )
    assert collect_by_key(call_counts_df, "subject_id", "count") == {
        name: sum(map(len, REPLIES[name])) for name in results
    }

    invalid_df = findings_df.selectExpr(
        "* EXCEPT (evidence_file_ids, severity)",
        "array('FILE-X') AS evidence_file_ids",
        "'low' AS severity",
    )
    projects_df = build.create_df(
        spark, tables.AUDIT_PROJECTS, [build.make_tender(name)[0] for name in results]
    )
    violations = collect_violation_counts(
        check_audit_outputs(
            invalid_df, summary_df.replace("passed", "review_required"), projects_df
        )
    )
    assert {name for name, count in violations.items() if count} == {
        "unknown_evidence",
        "unknown_finding_value",
        "counts_disagree",
        "status_disagrees",
    }


@pytest.mark.parametrize(
    "project_id, problem",
    [("malformed id", "bad_id"), ("PRJ-SWAPPED", "no_acceptable_response")],
)
def test_strict_audit_fails_on_violations_and_validates_before_model_calls(
    spark, output, project_id, problem
):
    with pytest.raises(DataQualityError, match=problem):
        run_audit(spark, output, ["PRJ-CONFLICT", project_id], strict=True)
    assert not Path(output).exists()
    assert Path(f"{output}-calls").exists() == (problem != "bad_id")


def test_cli_runs_audit_from_recorded_logs(spark, sample, output):
    paths = [
        table.path(sample)
        for table in (
            tables.AUDIT_PROJECTS,
            tables.EXPERT_SCORES,
            tables.STORED_OBJECTS,
        )
    ]
    log_args = [
        "--ocr-log",
        tables.OCR_LINES.path(sample),
        "--response-log",
        tables.MODEL_RESPONSES.path(sample),
    ]
    assert main(["procurement-audit", *paths, output, *log_args]) == 0
    assert_same_rows(
        collect_rows(current_release(spark, output).table("audit_findings")),
        model.audit_findings(sample),
    )


def test_reads_suppliers_and_files_from_normalized_tables(spark):
    project, _ = build.make_tender("PRJ-1")
    project["evidence_files"].reverse()
    suppliers, files = (
        [row | dict(project_id="PRJ-1") for row in project[name]]
        for name in ("suppliers", "evidence_files")
    )
    nested_df = procurement_audit.read_normalized_projects(
        spark,
        build.create_df(
            spark,
            tables.AUDIT_PROJECTS.without("suppliers", "evidence_files"),
            [project],
        ),
        build.create_df(spark, tables.TENDER_SUPPLIERS, suppliers),
        build.create_df(spark, tables.TENDER_FILES, files),
    )
    assert collect_rows(nested_df) == [project]


def test_award_impact_scales_to_large_sparse_panel_without_cross_join(spark):
    project = dict(
        project_id="P", suppliers=[dict(supplier_id=f"S{n}") for n in range(20_000)]
    )
    scores_df = spark.range(20_000).selectExpr(
        "'P' AS project_id",
        "concat('E', id) AS expert_id",
        "'' AS expert_name",
        "concat('S', id) AS supplier_id",
        "id / 200 AS score",
    )
    impact_df = compute_award_impact(
        stage_scores(
            scores_df, build.create_df(spark, tables.AUDIT_PROJECTS, [project])
        )
    )
    assert collect_by_key(
        impact_df.filter("award_changed"), "expert_id", "winner_without_expert"
    ) == {"E19999": "S19998"}
