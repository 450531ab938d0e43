"""Reference model of case evidence governance, using nested loops over cases and links."""

import re
from collections import Counter
from functools import cache

from tests.models.assets import MODALITIES, asset_feature_records, get_metadata_field
from tests.models.common import (
    blank,
    checks,
    day,
    distinct,
    group_rows_by,
    true_condition_names,
    pages,
    pick,
    repeated,
    table,
)


def check_keys(folder):
    key_columns = dict(
        web_documents="doc_id", media_assets="record_id", business_cases="case_id"
    )
    rows = []
    for name, column in (
        key_columns | dict(evidence_links="record_id", claims="claim_id")
    ).items():
        values = [row[column] for row in table(folder, name)]
        distinct_count = len(set(values) - {None})
        rows.append(
            dict(
                table_name=name,
                key_column=column,
                total_rows=len(values),
                null_keys=values.count(None),
            )
            | dict(
                distinct_keys=distinct_count,
                repeated_keys=repeated(values),
                passed=distinct_count == len(values),
            )
        )
    return rows


def check_evidence_sources(folder):
    cases, links, assets = (
        table(folder, name)
        for name in ("business_cases", "evidence_links", "media_assets")
    )
    requirements = [
        (case["case_id"], evidence_type)
        for case in cases
        for evidence_type in case["required_types"] or []
    ]
    cases_by_id = group_rows_by(
        (case for case in cases if case["case_id"] is not None), "case_id"
    )
    asset_ids = {asset["record_id"] for asset in assets} - {None}
    date_pairs = [
        (day(link["observed_at"]), day(case["review_due_at"]))
        for link in links
        for case in cases_by_id.get(link["case_id"], [])
    ]

    def count_rows_with_blanks(rows, columns):
        return sum(blank(*pick(row, columns).values()) for row in rows)

    return checks(
        empty_case_field=count_rows_with_blanks(
            cases, "case_id account_id business_question"
        ),
        invalid_review_date=sum(not day(case["review_due_at"]) for case in cases),
        case_without_requirement=sum(not case["required_types"] for case in cases),
        empty_requirement_field=sum(
            blank(*requirement) for requirement in requirements
        ),
        unsupported_requirement=sum(
            evidence_type not in (None, *MODALITIES)
            for _, evidence_type in requirements
        ),
        empty_evidence_field=count_rows_with_blanks(
            links, "record_id case_id asset_id source_system evidence_title"
        ),
        invalid_observation_date=sum(not day(link["observed_at"]) for link in links),
        incomplete_claim=sum(
            blank(link["claim_key"]) != blank(link["claim_value"]) for link in links
        ),
        unknown_case=sum(link["case_id"] not in cases_by_id for link in links),
        unknown_asset=sum(link["asset_id"] not in asset_ids for link in links),
        empty_asset_field=count_rows_with_blanks(
            assets, "record_id modality source_uri license_id mime_type expected_sha256"
        ),
        invalid_asset_sha256=sum(
            not re.fullmatch("[0-9a-fA-F]{64}", asset["expected_sha256"] or "")
            for asset in assets
        ),
        duplicate_case_id=repeated(case["case_id"] for case in cases),
        duplicate_link_id=repeated(link["record_id"] for link in links),
        duplicate_asset_id=repeated(asset["record_id"] for asset in assets),
        duplicate_requirement=repeated(requirements),
        observed_after_review=sum(
            bool(observed_date and due_date and observed_date > due_date)
            for observed_date, due_date in date_pairs
        ),
    )


def linked_asset_features(folder):
    linked_asset_ids = {link["asset_id"] for link in table(folder, "evidence_links")}
    return [
        asset
        | {
            name: get_metadata_field(asset, name, "")
            for name in ("source_page_uri", "source_version", "license_uri")
        }
        | dict(asset_id=asset["record_id"], asset_decision=asset["decision"])
        | dict.fromkeys(("risk_count", "blocking_risk_count"), len(asset["risk_flags"]))
        for asset in asset_feature_records(folder)
        if asset["record_id"] in linked_asset_ids
    ]


def _filter_unique_ids(rows, key_column):
    return [
        group[0]
        for key, group in group_rows_by(distinct(rows), key_column).items()
        if len(group) == 1 and not blank(key)
    ]


def _get_valid_cases(folder):
    cases = _filter_unique_ids(table(folder, "business_cases"), "case_id")
    return {
        case["case_id"]: case | dict(review_due_at=due_date)
        for case in cases
        if (due_date := day(case["review_due_at"]))
    }


@cache
def evidence_features(folder):
    cases_by_id = _get_valid_cases(folder)
    assets_by_id = {
        asset["record_id"]: asset for asset in asset_feature_records(folder)
    }
    rows = []
    for link in _filter_unique_ids(table(folder, "evidence_links"), "record_id"):
        case, asset, observed_date = (
            cases_by_id.get(link["case_id"]),
            assets_by_id.get(link["asset_id"]),
            day(link["observed_at"]),
        )
        is_complete = not blank(
            link["source_system"], link["evidence_title"]
        ) and blank(link["claim_key"]) == blank(link["claim_value"])
        if (
            is_complete
            and case
            and asset
            and observed_date
            and observed_date <= case["review_due_at"]
        ):
            flags = asset["risk_flags"] + true_condition_names(
                asserted_blocker=(link["claim_value"] or "").lower() == "blocked"
            )
            rows.append(
                link
                | pick(asset, "license_id content_text")
                | dict(
                    observed_at=observed_date,
                    evidence_type=asset["modality"],
                    asset_decision=asset["decision"],
                )
                | dict(
                    risk_flags=flags,
                    risk_count=len(flags),
                    stale=(case["review_due_at"] - observed_date).days > 30,
                )
            )
    return rows


def evidence_gaps(folder):
    evidence_by_case_and_type = group_rows_by(
        evidence_features(folder), "case_id", "evidence_type"
    )
    return [
        case
        | dict(missing_evidence_type=evidence_type, reason="missing_required_evidence")
        for case in _get_valid_cases(folder).values()
        for evidence_type in MODALITIES
        if evidence_type in (case["required_types"] or [])
        and (case["case_id"], evidence_type) not in evidence_by_case_and_type
    ]


def _find_conflicts(links):
    claim_groups = group_rows_by(
        (
            link
            for link in links
            if link["case_id"] and link["claim_key"] and link["claim_value"]
        ),
        "case_id",
        "claim_key",
    )
    return [
        dict(
            case_id=case_id,
            claim_key=key,
            distinct_values=len(values),
            claim_values=", ".join(values),
        )
        | dict(evidence_ids=", ".join(sorted(row["record_id"] or "" for row in rows)))
        for (case_id, key), rows in claim_groups.items()
        if len(values := sorted({row["claim_value"] for row in rows})) > 1
    ]


def evidence_conflicts(folder):
    return _find_conflicts(evidence_features(folder))


def evidence_conflict_pages(folder):
    claim_groups = group_rows_by(
        sorted(evidence_features(folder), key=lambda row: row["record_id"]),
        "case_id",
        "claim_key",
    )
    return [
        conflict
        | dict(
            page=page,
            claim_values=", ".join(sorted({row["claim_value"] for row in rows})),
        )
        | dict(evidence_ids=", ".join(row["record_id"] for row in rows))
        for conflict in evidence_conflicts(folder)
        for page, rows in pages(
            row
            for row in claim_groups[conflict["case_id"], conflict["claim_key"]]
            if row["claim_value"]
        )
    ]


def stream_evidence_conflicts(folder):
    return _find_conflicts(table(folder, "evidence_links"))


def _sort_newest_first(rows):
    return sorted(
        rows, key=lambda row: (-row["observed_at"].toordinal(), row["record_id"])
    )


def _aggregate_evidence(rows):
    rows = _sort_newest_first(rows)
    distinct_columns = dict(
        source_systems="source_system",
        modalities="evidence_type",
        license_ids="license_id",
    )
    lines = (
        "[{evidence_type}/{source_system}] {evidence_title}: {content_text}".format(
            **row
        )
        for row in rows
    )
    return (
        dict(
            evidence_count=len(rows),
            rejected_asset_count=sum(
                row["asset_decision"] == "rejected" for row in rows
            ),
        )
        | dict(
            stale_evidence_count=sum(row["stale"] for row in rows),
            risk_count=sum(row["risk_count"] for row in rows),
        )
        | {
            name: sorted({row[column] for row in rows})
            for name, column in distinct_columns.items()
        }
        | dict(
            evidence_ids=[row["record_id"] for row in rows],
            asset_ids=[row["asset_id"] for row in rows],
        )
        | dict(context_text="\n".join(lines))
    )


def evidence_rollup(folder):
    return [
        dict(case_id=case_id) | _aggregate_evidence(rows)
        for case_id, rows in group_rows_by(evidence_features(folder), "case_id").items()
    ]


def case_evidence_governance(folder):
    evidence_by_case = group_rows_by(evidence_features(folder), "case_id")
    gap_counts, conflict_counts = (
        Counter(row["case_id"] for row in rows)
        for rows in (evidence_gaps(folder), evidence_conflicts(folder))
    )
    rows = []
    for case_id, case in _get_valid_cases(folder).items():
        aggregates = _aggregate_evidence(evidence_by_case[case_id])
        blocked = (
            gap_counts[case_id] or conflict_counts[case_id] or aggregates["risk_count"]
        )
        state = true_condition_names(
            blocked=blocked, needs_review=aggregates["stale_evidence_count"], ready=True
        )[0]
        counts = dict(
            missing_evidence_count=gap_counts[case_id],
            conflict_count=conflict_counts[case_id],
        )
        rows.append(
            case
            | aggregates
            | counts
            | dict(context_id=f"ctx-{case_id}", review_state=state)
        )
    return rows


def case_context_pages(folder):
    evidence_by_case = group_rows_by(
        _sort_newest_first(evidence_features(folder)), "case_id"
    )
    return [
        case
        | pick(_aggregate_evidence(rows), "evidence_ids asset_ids context_text")
        | dict(page=page, page_count=len(case_pages))
        for case in case_evidence_governance(folder)
        for case_pages in [list(pages(evidence_by_case[case["case_id"]])) or [(0, [])]]
        for page, rows in case_pages
    ]


def case_review_queue(folder):
    pending_cases = [
        case
        for case in case_evidence_governance(folder)
        if case["review_state"] != "ready"
    ]
    pending_cases.sort(key=lambda case: (case["review_state"], case["case_id"]))
    return [
        case | dict(queue_position=position)
        for position, case in enumerate(pending_cases, 1)
    ]


def case_status_summary(folder):
    return [
        dict(
            review_state=state,
            cases=len(cases),
            evidence_records=sum(case["evidence_count"] for case in cases),
        )
        for state, cases in group_rows_by(
            case_evidence_governance(folder), "review_state"
        ).items()
    ]


def _evaluate_case(case, links):
    missing_types = set(case["required_types"] or []) & set(MODALITIES) - {
        link["evidence_type"] for link in links
    }
    conflicts = _find_conflicts(links)
    blocked = missing_types or conflicts or any(link["risk_count"] for link in links)
    state = true_condition_names(
        blocked=blocked, needs_review=any(link["stale"] for link in links), ready=True
    )[0]
    return len(missing_types), len(conflicts), state


def compute_withdrawal_impact(cases_by_id, evidence):
    evidence_by_case = group_rows_by(evidence, "case_id")
    rows = []
    for asset_id, asset_links in group_rows_by(evidence, "asset_id").items():
        counts = Counter(link_count=len(asset_links))
        for case_id in group_rows_by(asset_links, "case_id"):
            gaps_before, conflicts_before, state_before = _evaluate_case(
                cases_by_id[case_id], evidence_by_case[case_id]
            )
            remaining_links = [
                link
                for link in evidence_by_case[case_id]
                if link["asset_id"] != asset_id
            ]
            gaps_after, conflicts_after, state_after = _evaluate_case(
                cases_by_id[case_id], remaining_links
            )
            counts.update(
                case_count=1,
                new_gap_count=gaps_after - gaps_before,
                resolved_conflict_count=conflicts_before - conflicts_after,
                newly_blocked_count=int(state_before != "blocked" == state_after),
                unblocked_count=int(state_before == "blocked" != state_after),
                newly_ready_count=int(state_before != "ready" == state_after),
            )
        rows.append(dict(counts, asset_id=asset_id))
    return rows


def asset_withdrawal_impact(folder):
    return compute_withdrawal_impact(
        _get_valid_cases(folder), evidence_features(folder)
    )
