"""Compute evidence gaps, conflicts, review state and agent context for each case."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import (
    EMPTY_STRING_ARRAY,
    all_matches,
    exprs,
    first_match,
    is_in,
)
from proofmill.operators.assets import MODALITIES
from proofmill.operators.distribution import skew_safe_join, number_rows, paginate
from proofmill.scratch import materialize
from proofmill.sources.objects import disable_broadcast

FRESH_DAYS = 30

HAS_CLAIM = "claim_key != '' AND claim_value != ''"
_NEWEST_FIRST = ("-unix_date(observed_at)", "record_id")
_DISTINCT_LISTS = ("source_systems", "modalities", "license_ids")
_ORDERED_LISTS = ("evidence_ids", "asset_ids")


def _evidence_count_exprs(fresh_days: int) -> dict[str, str]:
    return {
        "evidence_count": "count(*)",
        "rejected_asset_count": "count_if(asset_decision = 'rejected')",
        "stale_evidence_count": f"count_if(age_days > {fresh_days})",
        "risk_count": "sum(risk_count)",
    }


def evidence_gaps(cases: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return the required evidence types missing from each case. Rejected or stale evidence counts as present."""
    required = cases.selectExpr(
        "case_id",
        "account_id",
        "explode(array_distinct(required_types)) AS evidence_type",
    )
    present = evidence.select("case_id", "evidence_type").distinct()
    return (
        required.filter(is_in("evidence_type", MODALITIES))
        .join(present, ["case_id", "evidence_type"], "left_anti")
        .selectExpr(
            "case_id",
            "evidence_type AS missing_evidence_type",
            "account_id",
            "'missing_required_evidence' AS reason",
        )
    )


def evidence_conflicts(evidence: DataFrame, page_size: int | None = None) -> DataFrame:
    """Return each (`case_id`, `claim_key`) pair that has conflicting values, with all of its evidence IDs.

    Conflicts are detected from distinct counts, so IDs are collected only for conflicting keys.
    If `page_size` is set, larger conflicts span multiple rows numbered by `page`. Each row lists
    at most `page_size` IDs in sorted order, along with their claim values.
    """
    fact_keys = ["case_id", "claim_key"]
    assertions = materialize(
        evidence.filter(HAS_CLAIM).select(*fact_keys, "claim_value", "record_id"),
        "assertions",
    )
    conflicting_keys = (
        assertions.groupBy(*fact_keys)
        .agg(*exprs("count(DISTINCT claim_value) AS distinct_values"))
        .filter("distinct_values > 1")
    )
    conflicting_records = skew_safe_join(
        assertions, conflicting_keys, fact_keys, "inner"
    ).selectExpr("*", "struct(case_id, claim_key) AS fact")
    pages = (
        paginate(conflicting_records, "fact", ["record_id"], page_size)
        .groupBy(*fact_keys, "page", "distinct_values")
        .agg(
            *exprs(
                "array_join(sort_array(collect_set(claim_value)), ', ') AS claim_values",
                "array_join(sort_array(collect_list(record_id)), ', ') AS evidence_ids",
            )
        )
    )
    return pages if page_size else pages.drop("page")


def aggregate_evidence(
    evidence: DataFrame,
    assets: DataFrame,
    fresh_days: int = FRESH_DAYS,
    page_size: int | None = None,
) -> DataFrame:
    """Aggregate each case's evidence into counts, ID lists and untruncated context text, newest first.

    If `page_size` is set, larger cases are split in that order into rows numbered by `page`. Each
    page is aggregated separately, so no row or task has to hold an entire case. The text from
    `assets` is joined last to avoid carrying it through screening, counting and pagination.
    """
    group_keys = ["case_id", "page"] if page_size else ["case_id"]
    if page_size:
        evidence = paginate(evidence, "case_id", _NEWEST_FIRST, page_size)
    line_expr = "concat('[', evidence_type, '/', source_system, '] ', evidence_title, ': ', content_text) AS line"
    asset_texts = disable_broadcast(assets.select("asset_id", "content_text"))
    aggregated = (
        skew_safe_join(evidence, asset_texts, "asset_id", "inner")
        .groupBy(*group_keys)
        .agg(
            *exprs(
                *(
                    f"{expr} AS {name}"
                    for name, expr in _evidence_count_exprs(fresh_days).items()
                ),
                "sort_array(collect_set(source_system)) AS source_systems",
                "sort_array(collect_set(evidence_type)) AS modalities",
                "sort_array(collect_set(license_id)) AS license_ids",
                f"sort_array(collect_list(struct({', '.join(_NEWEST_FIRST)}, asset_id, {line_expr}))) AS entries",
            )
        )
    )
    return aggregated.selectExpr(
        "* EXCEPT (entries)",
        "entries.record_id AS evidence_ids",
        "entries.asset_id AS asset_ids",
        r"array_join(entries.line, '\n') AS context_text",
    )


def review_state(blocker_count: str, stale_count: str) -> str:
    """Build the review state expression from the counts of blockers (gaps, conflicts, risks) and stale evidence."""
    return first_match(
        {"blocked": f"{blocker_count} > 0", "needs_review": f"{stale_count} > 0"},
        "ready",
    )


def compute_case_states(
    cases: DataFrame, evidence: DataFrame, fresh_days: int = FRESH_DAYS
) -> DataFrame:
    """Return each valid case with its counts and `review_state`, using only pre-aggregated counts.

    Any gap, conflict or risk blocks a case. Otherwise, it needs review if it has stale evidence.
    """
    count_exprs = _evidence_count_exprs(fresh_days)
    per_fact = evidence.groupBy(
        "case_id", *exprs(f"if({HAS_CLAIM}, claim_key, NULL) AS fact")
    ).agg(
        *exprs(
            *(f"{expr} AS {name}" for name, expr in count_exprs.items()),
            *(
                f"bool_or(evidence_type = '{modality}') AS has_{modality}"
                for modality in MODALITIES
            ),
            "min(claim_value) != max(claim_value) AS disputed",
        )
    )
    per_case = per_fact.groupBy("case_id").agg(
        *exprs(
            *(f"sum({name}) AS {name}" for name in count_exprs),
            *(f"bool_or(has_{modality}) AS has_{modality}" for modality in MODALITIES),
            "count_if(disputed AND fact IS NOT NULL) AS conflict_count",
        )
    )
    missing_types = all_matches(
        {
            modality: f"array_contains(required_types, '{modality}') AND has_{modality} IS NOT TRUE"
            for modality in MODALITIES
        }
    )
    state_expr = review_state(
        "missing_evidence_count + conflict_count + risk_count", "stale_evidence_count"
    )
    return (
        cases.join(per_case, "case_id", "left")
        .fillna(0, [*count_exprs, "conflict_count"])
        .selectExpr(
            "case_id",
            "concat('ctx-', case_id) AS context_id",
            "account_id",
            "business_question",
            "review_due_at",
            *count_exprs,
            "conflict_count",
            f"bigint(size({missing_types})) AS missing_evidence_count",
            f"{state_expr} AS review_state",
        )
    )


def agent_context(states: DataFrame, rollup: DataFrame) -> DataFrame:
    """Join case states to their aggregated evidence, returning one row per `rollup` row.

    Cases without evidence get a single row with an empty context.
    """
    page_exprs = ["coalesce(page, 0) AS page"] if "page" in rollup.columns else []
    context = rollup.drop(*_evidence_count_exprs(FRESH_DAYS))
    with_evidence = skew_safe_join(context, states, "case_id", "inner")
    return with_evidence.unionByName(
        states.filter("evidence_count = 0"), allowMissingColumns=True
    ).selectExpr(
        *states.columns,
        *page_exprs,
        *(
            f"coalesce({name}, {EMPTY_STRING_ARRAY}) AS {name}"
            for name in _DISTINCT_LISTS + _ORDERED_LISTS
        ),
        "coalesce(context_text, '') AS context_text",
    )


def merge_context_pages(pages: DataFrame) -> DataFrame:
    """Merge the `agent_context` pages into one row per case, for consumers that need the full context.

    Only multi-page cases are shuffled. Each merged case must fit in a single row.
    """
    merge_exprs = {
        **{
            name: f"sort_array(array_distinct(flatten(pages.{name})))"
            for name in _DISTINCT_LISTS
        },
        **{name: f"flatten(pages.{name})" for name in _ORDERED_LISTS},
        "context_text": r"array_join(pages.context_text, '\n')",
    }
    single_page_cases = pages.filter("size(evidence_ids) = evidence_count").drop("page")
    case_columns = [
        column for column in single_page_cases.columns if column not in merge_exprs
    ]
    merged_cases = (
        pages.filter("size(evidence_ids) < evidence_count")
        .groupBy(*case_columns)
        .agg(
            *exprs(
                f"sort_array(collect_list(struct(page, {', '.join(merge_exprs)}))) AS pages"
            )
        )
        .selectExpr(
            *case_columns, *(f"{expr} AS {name}" for name, expr in merge_exprs.items())
        )
    )
    return single_page_cases.unionByName(merged_cases)


def review_queue(states: DataFrame) -> DataFrame:
    """Assign a queue position to each case that is not ready, ordering blocked cases first, then by case ID."""
    detail_columns = [
        "account_id",
        "review_state",
        "missing_evidence_count",
        "conflict_count",
        "stale_evidence_count",
        "risk_count",
    ]
    pending_cases = materialize(
        states.filter("review_state != 'ready'").select("case_id", *detail_columns),
        "waiting-cases",
    )
    ranked_cases = number_rows(
        pending_cases, ["review_state != 'blocked'", "case_id"], "queue_position"
    )
    return ranked_cases.select("case_id", "queue_position", *detail_columns)


def status_summary(states: DataFrame) -> DataFrame:
    """Count cases and evidence records per review state."""
    return states.groupBy("review_state").agg(
        *exprs("count(*) AS cases", "sum(evidence_count) AS evidence_records")
    )
