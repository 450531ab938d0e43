"""Parse untrusted JSON in the JVM without type coercion.

Fields are parsed as variants, which preserve their JSON type. A missing field is SQL null; a JSON
null is a variant null. Each `as_*` accessor returns null unless the value has exactly that type.
"""

from collections.abc import Iterable, Sequence

from proofmill.functions.sql import let, quoted, struct_of

_STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def parsed(text: str, schema: str) -> str:
    """Build a `from_json` expression with Spark's non-standard JSON syntax disabled."""
    return f"from_json({text}, {quoted(schema)}, {_STANDARD_JSON})"


def is_json(text: str) -> str:
    """Check whether the text is exactly one JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, wrap the text in an array with its
    own digest as a sentinel, which the text cannot contain. Only valid input leaves the sentinel in second position.
    """
    wrapped = parsed(
        f"""concat('[', {text}, ',"', md5({text}), '"]')""", "array<string>"
    )
    return f"(slice({wrapped}, 2, 2) <=> array(md5({text})))"


def starts_like_json_object(text: str) -> str:
    """Check whether the text starts with an opening brace, ignoring leading JSON whitespace."""
    return rf"coalesce({text} RLIKE r'\A[ \t\r\n]*\{{', false)"


def blank_string_values(text: str) -> str:
    """Empty all JSON string values so they can be distinguished from other types when parsed as text."""
    key_or_value = quoted(rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")')
    return f"regexp_replace({text}, {key_or_value}, '$1$2$3')"


def sanitize_for_variant(text: str) -> str:
    """Replace each value of a JSON object that contains duplicate keys with a placeholder of the same type.

    Variants reject duplicate keys. Spark would treat the field as missing and could misread the rest of the
    value as additional fields. The placeholder keeps the field present, but no accessor accepts it.
    """
    raw_values, blanked_values = (
        parsed(source, "map<string, string>")
        for source in (text, blank_string_values(text))
    )
    value = """CASE WHEN shape = '' THEN to_json(CAST(entry.value AS VARIANT)) WHEN shape IS NULL THEN 'null'
        WHEN try_parse_json(entry.value) IS NOT NULL THEN entry.value
        WHEN startswith(shape, '[') THEN '[{}]' ELSE '{}' END"""
    member = f"concat(to_json(CAST(entry.key AS VARIANT)), ':', {value})"
    members = f"zip_with(map_entries({raw_values}), map_values({blanked_values}), (entry, shape) -> {member})"
    return f"if(try_parse_json({text}) IS NULL, concat('{{', array_join({members}, ','), '}}'), {text})"


def fields(text: str, field_names: Iterable[str]) -> str:
    """Extract the named top-level fields as a struct of variants. Duplicate keys use the last value."""
    return parsed(
        sanitize_for_variant(text),
        ", ".join(f"`{name}` variant" for name in field_names),
    )


def quote_numeric_fields(text: str, field_names: Iterable[str]) -> str:
    """Quote numbers in the named JSON fields to preserve their original formatting when parsed as text."""
    number_after_key = quoted(
        rf'("(?:{"|".join(field_names)})"\s*+:\s*+)(-?[0-9][0-9.eE+-]*+)'
    )
    return f"""regexp_replace({text}, {number_after_key}, '$1"$2"')"""


def as_boolean(value: str) -> str:
    return f"if(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS BOOLEAN), NULL)"


def as_string(value: str) -> str:
    return (
        f"if(schema_of_variant({value}) = 'STRING', try_cast({value} AS STRING), NULL)"
    )


def as_integer(value: str) -> str:
    return (
        f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS BIGINT), NULL)"
    )


def as_number(value: str) -> str:
    return f"if(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS DOUBLE))"


def as_strings(value: str) -> str:
    """Cast a variant to a string array, or return null unless it is an array containing only strings."""
    items = f"try_cast({value} AS ARRAY<STRING>)"
    is_string_array = f"schema_of_variant({value}) IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
    return f"if({is_string_array} AND forall({items}, item -> item IS NOT NULL), {items}, NULL)"


def parse_string_array(text: str) -> str:
    """Parse a JSON array of strings, returning null for any other input."""
    return let(
        "list", f"if({is_json(text)}, try_parse_json({text}), NULL)", as_strings("list")
    )


def extract_string_fields(text: str, field_names: Sequence[str], default: str) -> str:
    """Extract the named fields of a JSON object as a struct, using `default` for missing or non-string values."""
    values = {
        name: f"coalesce({as_string(f'found.{name}')}, {quoted(default)})"
        for name in field_names
    }
    return let(
        "found",
        f"if({is_json(text)}, {fields(text, field_names)}, NULL)",
        struct_of(**values),
    )


def to_json_object(columns: Iterable[str]) -> str:
    """Serialize the columns as a JSON object with sorted keys and explicit nulls."""
    return f"to_json(struct({', '.join(sorted(columns))}), map('ignoreNullFields', 'false'))"
