"""Shared DuckDB SQL builders for string handling and validation."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def blank(*exprs: str) -> str:
    return (
        "("
        + " OR ".join(
            f"regexp_full_match(coalesce({expr}, ''), '{_WHITESPACE_PATTERN}*')"
            for expr in exprs
        )
        + ")"
    )


def iso_date(expr: str) -> str:
    format_check = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def count_violations_sql(**counts: str) -> str:
    """Build a query with one row per check, counting the rows of its FROM clause as violations."""
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS check_name, count(*) AS violations FROM {from_clause}"
        for name, from_clause in counts.items()
    )


def repeated(relation: str, *key_columns: str) -> str:
    """Build a subquery with one row per duplicate key, ignoring keys that contain nulls."""
    not_null_filter = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return f"(SELECT 1 FROM {relation} WHERE {not_null_filter} GROUP BY {', '.join(key_columns)} HAVING count(*) > 1)"
