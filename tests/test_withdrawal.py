"""Compare asset withdrawal impact on densely linked cases with a full recomputation of every case."""

import random

from proofmill.operators.assets import MODALITIES
from proofmill.operators.governance.withdrawal import withdrawal_impact
from tests.models.governance import compute_withdrawal_impact
from tests.support.compare import assert_same_rows, collect_rows


def test_incremental_withdrawal_impact_matches_full_recomputation(spark):
    rng = random.Random(6)
    unused_fields = dict.fromkeys(
        ("account_id", "business_question", "review_due_at"), ""
    )
    required_types = {f"C{n}": rng.choices(MODALITIES, k=n % 3) for n in range(200)}
    cases = {
        case_id: dict(unused_fields, case_id=case_id, required_types=types)
        for case_id, types in required_types.items()
    }
    links = [
        dict(
            record_id=f"L{n}",
            case_id=f"C{rng.randrange(190) * (n % 3 > 0)}",
            asset_decision="accepted",
        )
        | dict(
            asset_id=f"A{(asset_index := rng.randrange(9))}",
            evidence_type=MODALITIES[asset_index % 4],
        )
        | dict(
            claim_key=rng.choice(("", "k", "j")),
            claim_value=rng.choice("uuvw"),
            risk_count=int(n % 17 == 0),
        )
        | dict(age_days=30 + (is_stale := n % 5 == 0), stale=is_stale)
        for n in range(1200)
    ]
    schema = "case_id string, account_id string, business_question string, review_due_at string"
    valid_cases_df = spark.createDataFrame(
        cases.values(), f"{schema}, required_types array<string>"
    )
    expected = compute_withdrawal_impact(cases, links)
    assert all(any(row[column] for row in expected) for column in expected[0])
    assert_same_rows(
        collect_rows(withdrawal_impact(valid_cases_df, spark.createDataFrame(links))),
        expected,
    )
