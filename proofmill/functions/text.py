"""Text expressions shared by all jobs. Whitespace follows the Unicode definition, including no-break spaces."""

from proofmill.functions.sql import quoted

# The code points with Unicode's White_Space property.
_WHITE_SPACE_POINTS = (
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "\t\n\v\f\r" + "".join(map(chr, _WHITE_SPACE_POINTS))


def trim_whitespace(text: str, also: str = "") -> str:
    """Trim whitespace and any characters in `also` from both ends of the text."""
    return f"btrim({text}, {quoted(WHITE_SPACE + also)})"


def blank(*texts: str) -> str:
    """Check whether any of the texts is null, empty or whitespace-only."""
    trimmed_texts = (
        f"trim(LEADING {quoted(WHITE_SPACE)} FROM {text})" for text in texts
    )
    return (
        "("
        + " OR ".join(f"coalesce({trimmed} = '', true)" for trimmed in trimmed_texts)
        + ")"
    )


def normalize_whitespace(text: str) -> str:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return rf"trim(regexp_replace({text}, r'(?U)\s+', ' '))"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regex, returning false for null."""
    anchored = quoted(rf"\A(?:{pattern})\z")
    return f"coalesce({text} RLIKE {anchored}, false)"


def trim_and_drop_blanks(items: str) -> str:
    """Trim each array element and drop the blank ones."""
    return f"filter(transform({items}, item -> {trim_whitespace('item')}), item -> item != '')"


def ascii_word_count(text: str) -> str:
    """Count words, defined as sequences of ASCII letters, digits and underscores."""
    return f"CAST(regexp_count({text}, '[A-Za-z0-9_]+') AS BIGINT)"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return f"if({matches(text, '(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}')}, try_cast({text} AS DATE), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a decimal number with optional sign and exponent as a double, returning null if invalid."""
    pattern = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    return f"if({matches(text, pattern)}, double({text}), NULL)"


def url_host(url: str) -> str:
    """Extract the unnormalized host of an HTTP(S) URL, without user info or port. Return '' if there is none."""
    pattern = r"(?i)\Ahttps?://(?:[^/?#]*@)?(\[[^\]/?#]+\]|[^/?#:]*)"
    return f"btrim(regexp_extract({url}, {quoted(pattern)}, 1), '[]')"


def escapes_root(path: str) -> str:
    """Check for path traversal: an absolute path or a '..' segment."""
    return f"(startswith({path}, '/') OR array_contains(split({path}, '/'), '..'))"
