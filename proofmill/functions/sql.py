"""Builders for common Spark SQL expressions used in rules."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY_STRING_ARRAY = "CAST(array() AS ARRAY<STRING>)"
MAX_BIGINT = 2**63 - 1


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods such as `agg` that do not accept expression strings."""
    return [F.expr(expression) for expression in expressions]


def quoted(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def is_in(value: str, allowed: Iterable[str]) -> str:
    """Build a null-safe IN predicate that returns false for a null value."""
    return f"coalesce({value} IN ({', '.join(map(quoted, allowed))}), false)"


def first_match(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the name of the first matching rule."""
    branches = " ".join(
        f"WHEN {condition} THEN {quoted(name)}" for name, condition in rules.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"
    )


def all_matches(rules: Mapping[str, str]) -> str:
    """Build an array of the names of all matching rules, in rule order."""
    parts = (
        f"if({condition}, array({quoted(name)}), {EMPTY_STRING_ARRAY})"
        for name, condition in rules.items()
    )
    return f"concat({', '.join(parts)})" if rules else EMPTY_STRING_ARRAY


def map_lookup(value: str, mapping: Mapping[str, str]) -> str:
    """Look up a value in a static mapping, returning null if no key matches."""
    branches = " ".join(
        f"WHEN {quoted(key)} THEN {quoted(mapped_value)}"
        for key, mapped_value in mapping.items()
    )
    return f"CASE {value} {branches} END"


def struct_of(**fields: str) -> str:
    """Build a struct from named expressions."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(input_df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns without re-evaluating their expressions. Each may reference earlier ones.

    Spark inlines a projected expression into every downstream filter that references it. Generator
    output is never inlined, so each column is created by exploding a single-element array.
    """
    for name, expression in columns.items():
        input_df = input_df.selectExpr("*", f"explode(array({expression})) AS {name}")
    return input_df


def pair_count(n: str) -> str:
    """Compute n(n-1)/2, dividing first to avoid intermediate overflow."""
    return f"if({n} % 2 = 0, {n} div 2 * ({n} - 1), ({n} - 1) div 2 * {n})"
