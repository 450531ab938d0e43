"""Reference implementation of the tender audit. Every mean is recomputed from scratch using exact fractions."""

import re
from functools import cache

from tests.models import inference
from tests.models.common import (
    blank,
    bucket,
    collapse_whitespace,
    to_fraction,
    group_rows_by,
    round_half_up,
    true_condition_names,
    pick,
    sha256,
    table,
    trim,
)

_DOCUMENT_TYPES = dict(
    expert_recommendation="recommendation_record", committee_minutes="committee_minutes"
)


def _mean_score(scores):
    return sum(to_fraction(row["score"]) for row in scores) / len(scores)


def _rank_suppliers(scores):
    return sorted(
        (-_mean_score(rows), supplier_id)
        for supplier_id, rows in group_rows_by(scores, "supplier_id").items()
    )


def _get_supplier_names(supplier):
    return [supplier["supplier_name"], *(supplier["aliases"] or [])]


def _is_trusted_file(file):
    key = file["object_key"] or ""
    is_safe_key = key.endswith(".png") and not {"", ".", ".."} & set(key.split("/"))
    return is_safe_key and (file["bucket"], file["media_type"]) == (
        "audit-evidence",
        "image/png",
    )


def _find_violations(project, scores):
    suppliers = [
        row or dict(supplier_id=None, supplier_name=None, aliases=None)
        for row in project["suppliers"] or []
    ]
    files = [
        row or dict(file_id=None, role=None, object_key=None)
        for row in project["evidence_files"] or []
    ]
    supplier_ids = [row["supplier_id"] for row in suppliers]
    file_ids = [row["file_id"] for row in files]
    normalized_names = [
        collapse_whitespace(name or "").replace(" ", "").casefold()
        for supplier in suppliers
        for name in _get_supplier_names(supplier)
    ]
    scores_by_expert = group_rows_by(scores, "expert_id")
    ids = [project["project_id"], *supplier_ids, *scores_by_expert, *file_ids]
    expert_name_sets = [
        {trim(row["expert_name"]) for row in rows} for rows in scores_by_expert.values()
    ]
    has_complete_scores = all(
        {row["supplier_id"] for row in rows} == set(supplier_ids)
        for rows in scores_by_expert.values()
    )
    has_unique_suppliers = len(set(supplier_ids)) == len(supplier_ids) and len(
        set(normalized_names) - {""}
    ) == len(normalized_names)
    has_required_files = len(files) == len(set(file_ids)) == 2 and {
        row["role"] for row in files
    } == set(_DOCUMENT_TYPES)
    return true_condition_names(
        bad_id=not all(
            re.fullmatch("[A-Z][A-Z0-9]*(-[A-Z0-9]+)+", trim(value).upper())
            for value in ids
        ),
        bad_threshold=not (
            0 <= project["score_bias_threshold"] <= 100
            and 0 <= project["ai_min_confidence"] <= 1
        ),
        bad_suppliers=not (
            suppliers
            and has_unique_suppliers
            and all(row["aliases"] for row in suppliers)
        ),
        bad_scores=not (
            scores
            and has_complete_scores
            and all(0 <= row["score"] <= 100 for row in scores)
        ),
        expert_names=any(len(names) > 1 or blank(*names) for names in expert_name_sets),
        wrong_winner=scores
        and _rank_suppliers(scores)[0][1] != project["original_winner_supplier_id"],
        bad_evidence=not (has_required_files and all(map(_is_trusted_file, files))),
    )


@cache
def check_score_matrix(folder):
    scores_by_project = group_rows_by(table(folder, "expert_scores"), "project_id")
    return [
        project
        | dict(
            violations=(
                violations := _find_violations(
                    project, scores_by_project[project["project_id"]]
                )
            ),
            valid=not violations,
        )
        for project in table(folder, "audit_projects")
    ]


def _get_valid_projects(folder):
    return [project for project in check_score_matrix(folder) if project["valid"]]


def stage_scores(folder):
    supplier_lookup = {}
    for project in table(folder, "audit_projects"):
        for supplier in filter(None, project["suppliers"] or []):
            supplier_lookup.setdefault(
                (project["project_id"], supplier["supplier_id"]), project | supplier
            )
    scores = [row for row in table(folder, "expert_scores") if 0 <= row["score"] <= 100]
    return [
        supplier_lookup[join_key] | row
        for row in scores
        if (join_key := (row["project_id"], row["supplier_id"])) in supplier_lookup
    ]


def score_deviation(folder):
    rows = []
    for scores in group_rows_by(
        stage_scores(folder), "project_id", "supplier_id"
    ).values():
        for row in scores if len(scores) > 1 else []:
            peer_average = _mean_score([peer for peer in scores if peer is not row])
            delta = round_half_up(to_fraction(row["score"]) - peer_average, 4)
            metrics = dict(
                expert_score=row["score"],
                peer_average=round_half_up(peer_average, 4),
                score_delta=delta,
            )
            rows.append(
                row
                | metrics
                | dict(reaches_threshold=delta >= row["score_bias_threshold"])
            )
    return rows


def award_impact(folder):
    rows = []
    for project_id, scores in group_rows_by(stage_scores(folder), "project_id").items():
        negated_mean, winner = _rank_suppliers(scores)[0]
        for expert_id in group_rows_by(scores, "expert_id"):
            for negated_mean_without_expert, winner_without_expert in _rank_suppliers(
                [row for row in scores if row["expert_id"] != expert_id]
            )[:1]:
                rows.append(
                    dict(
                        project_id=project_id,
                        expert_id=expert_id,
                        computed_winner=winner,
                        winner_average=round_half_up(-negated_mean, 4),
                    )
                    | dict(
                        winner_without_expert=winner_without_expert,
                        average_without_expert=round_half_up(
                            -negated_mean_without_expert, 4
                        ),
                    )
                    | dict(award_changed=winner_without_expert != winner)
                )
    return rows


def diff_expected_winners(folder):
    declared_winners = {
        row["project_id"]: row["original_winner_supplier_id"]
        for row in table(folder, "audit_projects")
    }
    scores_by_project = group_rows_by(
        (row for row in table(folder, "expert_scores") if 0 <= row["score"] <= 100),
        "project_id",
    )
    rows = []
    for project_id in {*declared_winners, *scores_by_project}:
        ranking, expected = _rank_suppliers(
            scores_by_project[project_id]
        ), declared_winners.get(project_id)
        winners = [
            supplier_id
            for negated_mean, supplier_id in ranking
            if negated_mean == ranking[0][0]
        ]
        differences = true_condition_names(
            unexpected=expected is None,
            missing=not winners,
            duplicate=len(winners) > 1,
            different=winners != [expected],
        )
        if differences:
            rows.append(
                dict(
                    project_id=project_id,
                    difference=differences[0],
                    expected_supplier_id=expected,
                    actual_supplier_ids=winners,
                )
            )
    return rows


def evidence_requests(folder):
    objects = bucket(folder, "audit-evidence")
    usable_ocr_by_key = {
        scan["object_key"]: dict(
            ocr_text=scan["full_text"], image_sha256=sha256(objects[scan["object_key"]])
        )
        for scan in inference.ocr_documents(folder)
        if scan["bucket"] == "audit-evidence"
        and scan["object_key"] in objects
        and scan["mean_confidence"] >= 0.6
    }
    return [
        project
        | file
        | usable_ocr_by_key[file["object_key"]]
        | dict(
            supplier_labels=sorted(
                trim(name)
                for row in project["suppliers"]
                for name in _get_supplier_names(row)
            ),
            prompt_text=...,
        )
        for project in _get_valid_projects(folder)
        if all(
            file["object_key"] in usable_ocr_by_key
            for file in project["evidence_files"]
        )
        for file in project["evidence_files"]
    ]


def conflict_facts(folder):
    responses_by_key = group_rows_by(
        inference.validate_audit_facts(folder),
        "subject_id",
        "file_id",
        "input_sha256",
        "document_type",
    )
    rows = []
    for request in evidence_requests(folder):
        matching_responses = responses_by_key[
            request["project_id"],
            request["file_id"],
            request["image_sha256"],
            _DOCUMENT_TYPES[request["role"]],
        ]
        if eligible_responses := [
            response for response in matching_responses if response["attempt"] in (1, 2)
        ]:
            rows.append(
                request
                | min(
                    eligible_responses,
                    key=lambda response: (response["attempt"], response["response_id"]),
                )
            )
    return rows


def audit_files_without_facts(folder):
    scans = {
        scan["object_key"]: scan
        for scan in inference.ocr_documents(folder)
        if scan["bucket"] == "audit-evidence"
    }
    requests_by_file, facts_by_file = (
        group_rows_by(query(folder), "project_id", "file_id")
        for query in (evidence_requests, conflict_facts)
    )
    rows = []
    for file in (
        project | file
        for project in _get_valid_projects(folder)
        for file in project["evidence_files"]
    ):
        key, scan = (file["project_id"], file["file_id"]), scans.get(
            file["object_key"], {}
        )
        problems = true_condition_names(
            missing_object=file["object_key"] not in bucket(folder, "audit-evidence"),
            ocr_unreadable=scan.get("status") != "success",
            ocr_confidence_too_low=scan.get("mean_confidence", 0) < 0.6,
            other_file_unusable=key not in requests_by_file,
            no_acceptable_response=key not in facts_by_file,
        )
        rows += [file | dict(problem=problem) for problem in problems[:1]]
    return rows


def conflict_signals(folder):
    rows = []
    for facts in group_rows_by(conflict_facts(folder), "project_id").values():
        if len(facts) == 2 and facts[0]["expert_id"] == facts[1]["expert_id"]:
            minutes, recommendation = sorted(facts, key=lambda fact: fact["role"])
            rows += [
                recommendation
                | pick(minutes, "participated recused")
                | dict(
                    flagged_expert_id=recommendation["expert_id"],
                    related_supplier_id=supplier["supplier_id"],
                )
                | dict(related_supplier_name=trim(supplier["supplier_name"]))
                | dict(
                    recommendation_file_id=recommendation["file_id"],
                    recommendation_confidence=recommendation["confidence"],
                )
                | dict(
                    minutes_file_id=minutes["file_id"],
                    minutes_confidence=minutes["confidence"],
                )
                for supplier in recommendation["suppliers"]
                if recommendation["supplier_name"]
                in map(trim, _get_supplier_names(supplier))
            ]
    return rows


def _compute_audit_metrics(folder):
    deviations = group_rows_by(
        score_deviation(folder), "project_id", "expert_id", "supplier_id"
    )
    impacts = group_rows_by(award_impact(folder), "project_id", "expert_id")
    return [
        signal
        | deviation
        | impact
        | dict(
            confidence=min(
                signal["recommendation_confidence"], signal["minutes_confidence"]
            )
        )
        for signal in conflict_signals(folder)
        for deviation in deviations[
            signal["project_id"], signal["expert_id"], signal["related_supplier_id"]
        ]
        for impact in impacts[signal["project_id"], signal["expert_id"]]
    ]


def audit_findings(folder):
    rule_columns = "rule_id severity subject_type metric_name metric_value threshold_value evidence_file_ids".split()
    findings = []
    for row in _compute_audit_metrics(folder):
        if (
            row["confidence"] >= row["ai_min_confidence"]
            and row["recommended"]
            and row["participated"]
            and not row["recused"]
        ):
            file_ids = [row["recommendation_file_id"], row["minutes_file_id"]]
            delta_and_threshold = (
                row["score_delta"],
                row["score_bias_threshold"],
            )
            rules = [
                (
                    "EXP-001-conflict-not-recused",
                    "high",
                    "expert",
                    "recused",
                    0.0,
                    1.0,
                    file_ids,
                )
            ]
            if row["reaches_threshold"]:
                rules.append(
                    (
                        "EXP-002-score-bias",
                        "medium",
                        "expert",
                        "score_delta_points",
                        *delta_and_threshold,
                        file_ids[:1],
                    )
                )
            if row["award_changed"]:
                rules.append(
                    (
                        "EXP-003-award-impact",
                        "high",
                        "project",
                        "winner_changed_without_expert",
                        1.0,
                        1.0,
                        file_ids,
                    )
                )
            findings += [
                row
                | dict(
                    zip(rule_columns, rule),
                    finding_id=f"{row['project_id']}:{rule[0]}",
                    subject_id=row[f"{rule[2]}_id"],
                )
                | dict(finding_summary=..., recommended_action=...)
                for rule in rules
            ]
    return findings


def procurement_audit(folder):
    metrics_by_project = {
        row["project_id"]: row for row in _compute_audit_metrics(folder)
    }
    findings_by_project = group_rows_by(audit_findings(folder), "project_id")
    rows = []
    for project in _get_valid_projects(folder):
        metrics, findings = (
            metrics_by_project.get(project["project_id"], {}),
            findings_by_project[project["project_id"]],
        )
        lacks_evidence = (
            not metrics or metrics["confidence"] < project["ai_min_confidence"]
        )
        rows.append(
            project
            | dict(
                status=true_condition_names(
                    insufficient_evidence=lacks_evidence,
                    review_required=findings,
                    passed=True,
                )[0]
            )
            | dict(
                finding_count=len(findings),
                high_severity_count=sum(row["severity"] == "high" for row in findings),
            )
            | dict(
                flagged_expert_id=metrics.get("expert_id"),
                winner_without_flagged_expert=metrics.get("winner_without_expert"),
            )
        )
    return rows


def expert_supplier_history(folder):
    valid_project_ids = {
        row["project_id"] for row in check_score_matrix(folder) if row["valid"]
    }
    awards = group_rows_by(
        award_impact(folder),
        "project_id",
        "expert_id",
        "computed_winner",
        "award_changed",
    )
    findings = group_rows_by(
        audit_findings(folder), "rule_id", "subject_id", "supplier_id"
    )
    deviations_by_pair = group_rows_by(
        (
            row
            for row in score_deviation(folder)
            if row["project_id"] in valid_project_ids
        ),
        "expert_id",
        "supplier_id",
    )
    return [
        rows[0]
        | dict(
            tender_count=len(rows),
            biased_tenders=sum(row["reaches_threshold"] for row in rows),
        )
        | dict(
            total_score_delta=round_half_up(
                sum(to_fraction(row["score_delta"]) for row in rows), 4
            )
        )
        | dict(max_score_delta=max(row["score_delta"] for row in rows))
        | dict(
            decided_awards=sum(
                len(awards[row["project_id"], *pair, True]) for row in rows
            )
        )
        | dict(conflict_findings=len(findings["EXP-001-conflict-not-recused", *pair]))
        for pair, rows in deviations_by_pair.items()
    ]
