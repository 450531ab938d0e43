"""Claim record validation that is cheap enough to run before photo decoding and model inference."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from proofmill.functions.sql import EMPTY_STRING_ARRAY, all_matches, exprs, quoted
from proofmill.operators.quality import require_empty, union_by_name, aggregate_checks

REQUIRED_KEYS = ("claim_id", "scenario", "description", "is_real_claim", "source_note")

_CLAIM_ID = "coalesce(claim_id, '') AS claim_id"


def _build_violation_rows(
    df: DataFrame,
    check_name: str,
    line_count: str = "lines",
    missing_keys: str = EMPTY_STRING_ARRAY,
) -> DataFrame:
    return df.selectExpr(
        f"'{check_name}' AS check_name",
        "claim_id",
        f"{line_count} AS line_count",
        f"{missing_keys} AS missing_keys",
    )


def _check_not_empty(df: DataFrame, check_name: str) -> DataFrame:
    return _build_violation_rows(
        df.agg(*exprs("count(*) AS lines", "'' AS claim_id")).filter("lines = 0"),
        check_name,
    )


def find_claim_violations(
    claims: DataFrame, required_keys: Iterable[str] = REQUIRED_KEYS
) -> DataFrame:
    """Return one row per `claim_id` and failed check.

    `claims` must have a `keys` column listing the keys present in each source record.
    """
    missing_key_conditions = {
        name: f"NOT array_contains(keys, {quoted(name)})"
        for name in sorted(required_keys)
    }
    per_claim = claims.groupBy(*exprs(_CLAIM_ID)).agg(
        *exprs(
            "count(*) AS lines",
            f"count_if({' OR '.join(missing_key_conditions.values())}) AS incomplete",
            f"{all_matches({name: f'bool_or({condition})' for name, condition in missing_key_conditions.items()})} AS absent",
        )
    )
    return union_by_name(
        _build_violation_rows(
            per_claim.filter("incomplete > 0"), "missing_fields", "incomplete", "absent"
        ),
        _build_violation_rows(
            per_claim.filter("lines > 1 AND claim_id != ''"), "duplicate_claim_id"
        ),
        _check_not_empty(claims, "no_claims"),
    )


def check_claim_records(
    claims: DataFrame, files: DataFrame, required_keys: Iterable[str] = REQUIRED_KEYS
) -> DataFrame:
    """Run `find_claim_violations` and also report a file manifest that is empty or references unknown claims."""
    referenced_claims = (
        files.filter("claim_id != ''")
        .groupBy("claim_id")
        .agg(*exprs("count(*) AS lines"))
    )
    unknown_claims = referenced_claims.join(
        claims.select("claim_id").distinct(), "claim_id", "left_anti"
    )
    return union_by_name(
        find_claim_violations(claims, required_keys),
        _build_violation_rows(unknown_claims, "unknown_claim"),
        _check_not_empty(files, "no_files"),
    )


def count_claim_violations(violations: DataFrame) -> DataFrame:
    """Aggregate the output of `find_claim_violations` into the number of failing claims per check."""
    check_names = ("no_claims", "missing_fields", "duplicate_claim_id")
    return aggregate_checks(
        violations, {name: f"count_if(check_name = '{name}')" for name in check_names}
    )


def require_valid_records(violations: DataFrame) -> None:
    """Raise an error if there are any violations."""
    require_empty(violations, "the claim and file manifests are unsound")
