"""Test each named query against its brute-force reference model and SQL on sample, edge-case and empty tables."""

import inspect
import io
import pkgutil
import re
from contextlib import redirect_stdout
from functools import partial
from importlib import import_module

import pytest

import proofmill.queries
import tests.models
from proofmill.session import run_concurrently
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.database import run_duckdb_query


def _import_submodules(package):
    return [
        import_module(f"{package.__name__}.{module.name}")
        for module in pkgutil.iter_modules(package.__path__)
    ]


def _get_public_functions(modules):
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isroutine)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


_SQL_MODULES = [
    module
    for module in _import_submodules(proofmill.queries)
    if module.__name__.endswith("_sql")
]
SQL = {
    name.lower(): sql
    for module in _SQL_MODULES
    for name, sql in vars(module).items()
    if name[0].isupper() and isinstance(sql, str)
}
QUERIES = _get_public_functions(
    module
    for module in _import_submodules(proofmill.queries)
    if module not in _SQL_MODULES
)
MODELS = _get_public_functions(_import_submodules(tests.models))


def test_every_sql_statement_has_a_matching_query():
    assert SQL and SQL.keys() <= QUERIES.keys()


@pytest.mark.parametrize(
    "name, column, outcomes",
    [
        ("read_warc_ranges", "outcome", 9),
        ("scored_candidate_pairs", "reason", 4),
        ("asset_payloads", "status", 6),
        ("asset_feature_records", "risk_flags", 9),
        ("verify_asset_snapshot", "status", 6),
        ("asset_snapshot_refresh", "action", 6),
        ("case_evidence_governance", "review_state", 3),
        ("photo_quality", "issue_flags", 6),
        ("photo_usability", "quality_reasons", 7),
        ("review_tasks", "task_type", 7),
        ("validate_damage_responses", "error", 11),
        ("document_quality", "failure_reasons", 4),
        ("bind_responses", "binding", 4),
        ("claim_disposition_publish", "primary_reason_code", 14),
        ("check_score_matrix", "violations", 7),
        ("audit_findings", "rule_id", 3),
        ("procurement_audit", "status", 3),
    ],
)
def test_edge_case_tables_cover_every_outcome(awkward, name, column, outcomes):
    values = [row[column] for row in MODELS[name](awkward)]
    assert (
        len(
            {
                item
                for value in values
                for item in (value if isinstance(value, list) else [value])
            }
        )
        == outcomes
    )


@pytest.mark.parametrize("name", ["case_context_pages", "evidence_conflict_pages"])
def test_edge_case_tables_produce_multiple_pages(awkward, name):
    assert max(row["page"] for row in MODELS[name](awkward)) > 0


@pytest.mark.parametrize(
    "name, passes",
    [
        ("check_claim_manifests", 0),
        ("document_quality", 0),
        ("document_spans", 1),
        ("material_facts", 1),
        ("photo_quality_eval", 1),
    ],
)
def test_object_content_is_scanned_at_most_once_with_bucket_filter_pushdown(
    spark, sample, name, passes
):
    with redirect_stdout(io.StringIO()) as plan:
        QUERIES[name](spark, sample).explain("formatted")
    scans = re.findall(
        r"stored_objects.parquet]\nPushedFilters: (.*)\nReadSchema: (.*)",
        plan.getvalue(),
    )
    assert scans and all(
        "EqualTo(bucket,claim-files)" in filters for filters, _ in scans
    )
    assert sum("content" in columns for _, columns in scans) == passes


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_rows_with_scalable_plan(
    spark, sample, awkward, empty, name
):
    def run_query(data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return (
            collect_rows(result_df),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    data_dirs = (sample, awkward, empty)
    for data_dir, (rows, plan) in zip(
        data_dirs,
        run_concurrently(
            spark, *(partial(run_query, data_dir) for data_dir in data_dirs)
        ),
    ):
        assert rows or data_dir != awkward
        assert_same_rows(rows, MODELS[name](data_dir), f"model on {data_dir}")
        if name in SQL:
            assert_same_rows(
                rows, run_duckdb_query(SQL[name], data_dir), f"SQL on {data_dir}"
            )
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan
