"""Helpers for comparing query results with expected rows, ignoring row order."""

import math
from collections import Counter
from datetime import datetime


def collect_rows(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df, key, value=None):
    """Collect a DataFrame into a dictionary mapping a unique key to its row, or to the `value` column if given."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row if value is None else row[value] for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def _normalize_for_comparison(value):
    """Normalize a value, rounding floats to about ten digits in binary to keep decimal ties off rounding boundaries."""
    if isinstance(value, float):
        mantissa, exponent = math.frexp(value)
        return (
            math.ldexp(round(mantissa * 2**34), exponent - 34)
            if math.isfinite(value)
            else repr(value)
        )
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_for_comparison(item))
            for name, item in sorted(value.items())
        )
    return (
        tuple(map(_normalize_for_comparison, value))
        if isinstance(value, list)
        else value
    )


def assert_same_rows(actual, expected, context=""):
    """Assert that rows match on all columns of `actual`. An expected `...` matches any non-blank value."""
    assert bool(actual) == bool(
        expected
    ), f"{context}: {len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    compared_columns = [name for name in actual[0] if expected[0][name] is not ...]
    for name in actual[0].keys() - compared_columns:
        assert all(
            row[name] is not None and str(row[name]).strip() for row in actual
        ), f"{context}: blank {name}"
    actual_counts, expected_counts = (
        Counter(
            _normalize_for_comparison({name: row[name] for name in compared_columns})
            for row in rows
        )
        for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not unexpected and not missing, (
        f"{context}: {len(unexpected)} unexpected rows, such as {unexpected[:2]}; {len(missing)} missing, "
        f"such as {missing[:2]}"
    )
