"""Check each business case's evidence for completeness, consistency and freshness, and publish agent context."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators.assets import payloads, profiles
from proofmill.operators.governance import cases, checks, evidence
from proofmill.operators.quality import collect_violation_counts
from proofmill.plans import PAGE_SIZE
from proofmill.scratch import materialize, scratch_scope
from proofmill.session import run_concurrently
from proofmill.sources.files import Source, read_table
from proofmill.sources.objects import open_objects
from proofmill.sources.pins import Pin, digest_inputs, verify_pin
from proofmill.sources.releases import Release, new_release
from proofmill.sources.tables import (
    BUSINESS_CASES,
    CASE_REQUIREMENTS,
    EVIDENCE_LINKS,
    MEDIA_ASSETS,
)

_TABLES = {
    "cases": BUSINESS_CASES,
    "requirements": CASE_REQUIREMENTS,
    "links": EVIDENCE_LINKS,
    "catalog": MEDIA_ASSETS,
}


@dataclass(frozen=True)
class CaseSources:
    """The job's inputs. If `requirements` is omitted, `cases` must include a `required_types` column."""

    cases: Source
    links: Source
    catalog: Source
    store: Source
    requirements: Source | None = None


def _read_inputs(
    spark: SparkSession, sources: CaseSources, pins: Mapping[str, Pin]
) -> tuple[dict[str, DataFrame], dict]:
    """Return the verified input tables and their digests, keyed by source name."""
    inputs = {
        name: getattr(sources, name)
        for name in _TABLES
        if getattr(sources, name) is not None
    }
    table_specs = _TABLES | (
        {"cases": BUSINESS_CASES.without("required_types")}
        if "requirements" in inputs
        else {}
    )
    digests = digest_inputs(spark, inputs)
    for name, pin in pins.items():
        verify_pin(spark, inputs[name], table_specs[name], pin, digests.get(name, {}))
    tables = {
        name: read_table(spark, source, table_specs[name])
        for name, source in inputs.items()
    }
    if "requirements" in tables:
        tables["cases"] = checks.attach_requirements(
            tables["cases"], tables["requirements"]
        )
    return tables, digests


def _profile_linked_assets(
    catalog: DataFrame, links: DataFrame, store: Source
) -> DataFrame:
    """Compute the `status` and features of every linked catalog row in one pass over the asset content."""
    linked = evidence.filter_linked_assets(catalog, links)
    objects = open_objects(
        catalog.sparkSession, store, payloads.get_stored_locators(linked)
    )
    resolved = payloads.resolve_payloads(linked, objects)
    return materialize(
        profiles.feature_records(resolved, carry=("content_path", "status")), "assets"
    )


def run(
    spark: SparkSession,
    sources: CaseSources,
    output: str,
    fresh_days: int = cases.FRESH_DAYS,
    pins: Mapping[str, Pin] | None = None,
    strict: bool = False,
    page_size: int = PAGE_SIZE,
) -> Release:
    """Publish `agent_context` and its supporting tables. `pins` is keyed by source name.

    Each case has one context row, or one per `page` if it has more than `page_size` evidence items.
    """
    tables, digests = _read_inputs(spark, sources, pins or {})
    if strict:
        checks.require_valid_sources(**tables)

    links = tables["links"]
    with scratch_scope(spark):
        profiled, valid_cases, violations = run_concurrently(
            spark,
            lambda: _profile_linked_assets(tables["catalog"], links, sources.store),
            lambda: materialize(evidence.get_valid_cases(tables["cases"]), "cases"),
            lambda: collect_violation_counts(checks.check_sources(**tables)),
        )
        assets = evidence.to_evidence_assets(profiled.filter("status = 'ok'"))
        valid_evidence = materialize(
            evidence.evidence_features(links, valid_cases, assets), "evidence"
        )
        states, rollup, conflicts = run_concurrently(
            spark,
            lambda: materialize(
                cases.compute_case_states(valid_cases, valid_evidence, fresh_days),
                "states",
            ),
            lambda: cases.aggregate_evidence(
                valid_evidence, assets, fresh_days, page_size
            ),
            lambda: cases.evidence_conflicts(valid_evidence, page_size),
        )
        checked_links = evidence.validate_links(
            links, valid_cases, assets, every_row=True
        ).select(*links.columns, "problem")
        checked_cases = evidence.validate_cases(tables["cases"], every_row=True)
        release = new_release(spark, output).write(
            parquet={
                "agent_context": cases.agent_context(states, rollup),
                "asset_features": assets,
                "evidence_features": valid_evidence,
            },
            csv={
                "quarantined_links": checked_links.filter("problem IS NOT NULL"),
                "quarantined_cases": checked_cases.filter("problem IS NOT NULL"),
                "quarantined_assets": profiled.filter("status != 'ok'").select(
                    "record_id", "content_path", "status"
                ),
                "evidence_gaps": cases.evidence_gaps(valid_cases, valid_evidence),
                "evidence_conflicts": conflicts,
                "review_queue": cases.review_queue(states),
                "status_summary": cases.status_summary(states),
            },
        )
        release.declare_keys(
            agent_context=["case_id", "page"],
            evidence_conflicts=["case_id", "claim_key", "page"],
        )
        return release.publish(
            "case_governance",
            inputs=digests,
            source_checks=violations,
            fresh_days=fresh_days,
        )
