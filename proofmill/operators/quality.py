"""Generic data quality checks, and assertions that fail a job.

A check returns a DataFrame of `check_name` and `violations`. Assertions collect only those counts,
or a few sample rows, to the driver.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from proofmill.errors import DataQualityError
from proofmill.functions.sql import exprs, first_match, quoted
from proofmill.operators.distribution import skew_safe_join

_MAX_EXAMPLES = 5


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_checks(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Compute the named aggregates in a single pass, one row each. Empty input produces zeros."""
    entries = ", ".join(
        f"{quoted(name)}, CAST(coalesce({expr}, 0) AS BIGINT)"
        for name, expr in aggregates.items()
    )
    totals = df.agg(*exprs(f"map({entries}) AS totals"))
    return totals.selectExpr("explode(totals) AS (check_name, violations)")


def count_violations(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Count the rows that match each named condition."""
    return aggregate_checks(
        df, {name: f"count_if({condition})" for name, condition in checks.items()}
    )


def count_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows per key as `key_rows`, excluding rows with a null in any key column."""
    non_null = df.filter(" AND ".join(f"{column} IS NOT NULL" for column in key))
    return non_null.groupBy(*key).agg(*exprs("count(*) AS key_rows"))


def count_duplicate_keys(
    df: DataFrame, key: Sequence[str], check_name: str
) -> DataFrame:
    """Count the keys that appear in more than one row, ignoring keys that contain a null."""
    return count_violations(count_rows_per_key(df, key), {check_name: "key_rows > 1"})


def count_unmatched_keys(
    actual: DataFrame, expected: DataFrame, key: str, check_name: str
) -> DataFrame:
    """Count the keys that do not occur exactly once in each DataFrame."""
    combined = union_by_name(
        actual.selectExpr(key, "true AS is_actual"),
        expected.selectExpr(key, "false AS is_actual"),
    )
    per_key = combined.groupBy(key).agg(
        *exprs("count_if(is_actual) AS found", "count_if(NOT is_actual) AS wanted")
    )
    return count_violations(per_key, {check_name: "found != 1 OR wanted != 1"})


def profile_key(df: DataFrame, table_name: str, key_column: str) -> DataFrame:
    """Return a one-row profile showing whether a key column is non-null and unique."""
    per_key = df.groupBy(key_column).agg(*exprs("count(*) AS key_rows"))
    totals = per_key.agg(
        *exprs(
            "coalesce(sum(key_rows), 0) AS total_rows",
            f"coalesce(sum(key_rows) FILTER (WHERE {key_column} IS NULL), 0) AS null_keys",
            f"count({key_column}) AS distinct_keys",
            f"count_if({key_column} IS NOT NULL AND key_rows > 1) AS repeated_keys",
        )
    )
    return totals.selectExpr(
        f"{quoted(table_name)} AS table_name",
        f"{quoted(key_column)} AS key_column",
        "*",
        "total_rows = distinct_keys AS passed",
    )


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add a hash to distinguish rows that share a key. Spark's hash skips nulls, so null flags are hashed too."""
    parts = (f"to_json({name})" if "<" in dtype else name for name, dtype in df.dtypes)
    return df.selectExpr(
        "*",
        f"xxhash64({', '.join(f'{part}, isnull({part})' for part in parts)}) AS _digest",
    )


def flag_key_conflicts(df: DataFrame, key: str, every_row: bool = False) -> DataFrame:
    """Count identical rows once, and add `contested`: whether differing rows share the key.

    A single pre-aggregated shuffle gives one row per key, whose other columns mean nothing if it is
    contested. With `every_row`, all the differing rows are kept, as a quarantine needs them.
    """
    first_values = (
        f"first({column}) AS {column}" for column in df.columns if column != key
    )
    per_key = (
        with_row_hash(df)
        .groupBy(key)
        .agg(*exprs(*first_values, "min(_digest) != max(_digest) AS contested"))
    )
    if not every_row:
        return per_key
    conflicting_keys = per_key.filter("contested").select(key, "contested")
    return skew_safe_join(df.distinct(), conflicting_keys, key).fillna(
        False, ["contested"]
    )


def require_consistent_keys(df: DataFrame, key: str) -> None:
    """Fail unless every key is non-null and all rows with the same key are identical."""
    invalid_keys = (
        flag_key_conflicts(df, key).filter(f"contested OR {key} IS NULL").select(key)
    )
    require_empty(invalid_keys, f"{key} is null or stands on differing rows")


def diff_values(
    actual: DataFrame, expected: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    """Find the keys where `actual` differs from `expected`. Keys must be unique in `expected`.

    Returns the key, `difference`, `expected_value` and the sorted `actual_values`.
    """
    combined = union_by_name(
        actual.selectExpr(*key, f"{value} AS value", "true AS is_actual"),
        expected.selectExpr(*key, f"{value} AS value", "false AS is_actual"),
    )
    per_key = combined.groupBy(*key).agg(
        *exprs(
            "count_if(NOT is_actual) AS expected_rows",
            "count_if(is_actual) AS actual_rows",
            "min(value) FILTER (WHERE NOT is_actual) AS expected_value",
            "sort_array(collect_list(value) FILTER (WHERE is_actual)) AS actual_values",
        )
    )
    difference = first_match(
        {
            "unexpected": "expected_rows = 0",
            "missing": "actual_rows = 0",
            "duplicate": "actual_rows > 1",
            "different": "NOT get(actual_values, 0) <=> expected_value",
        }
    )
    differences = per_key.selectExpr(
        *key, f"{difference} AS difference", "expected_value", "actual_values"
    )
    return differences.filter("difference IS NOT NULL")


def collect_violation_counts(checks: DataFrame) -> dict[str, int]:
    """Collect check results into a dict. There is one row per check, regardless of data size."""
    return {row.check_name: row.violations for row in checks.collect()}


def require_no_violations(
    checks: DataFrame, subject: str, fail_on_warnings: bool = False
) -> dict[str, int]:
    """Fail on any violation, otherwise return the counts. Severity 'warning' fails only with `fail_on_warnings`."""
    results = [row.asDict() for row in checks.collect()]
    failed = sorted(
        f"{result['check_name']} ({result['violations']})"
        for result in results
        if result["violations"]
        and (fail_on_warnings or result.get("severity") != "warning")
    )
    if failed:
        raise DataQualityError(f"{subject} failed these checks: {', '.join(failed)}")
    return {result["check_name"]: result["violations"] for result in results}


def require_empty(invalid_rows: DataFrame, message: str) -> None:
    """Fail if the DataFrame is not empty, including a few sample rows in the error."""
    examples = invalid_rows.take(_MAX_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def require_non_empty(**tables: DataFrame) -> None:
    """Fail if any table is empty, reporting it by its keyword argument name."""
    empty = [name for name, df in tables.items() if df.isEmpty()]
    if empty:
        raise DataQualityError(f"these tables are empty: {', '.join(empty)}")


def require_schema(df: DataFrame, schema: str, table_name: str) -> None:
    """Fail unless column names, order and types exactly match `schema`."""
    expected = StructType.fromDDL(schema).simpleString()
    actual = df.schema.simpleString()
    if actual != expected:
        raise DataQualityError(f"{table_name} has the schema {actual}, not {expected}")
