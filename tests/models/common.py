"""Shared table readers and text helpers for the brute-force reference models."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from functools import cache
from itertools import batched
from math import floor

import pyarrow.parquet as pq

WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
INVALID = object()


@cache
def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@cache
def bucket(folder, name):
    return {
        row["object_key"]: row["content"]
        for row in table(folder, "stored_objects")
        if row["bucket"] == name
    }


def trim(text):
    return (text or "").strip(WHITESPACE_CHARS)


def blank(*texts):
    return not all(map(trim, texts))


def collapse_whitespace(text):
    return trim(re.sub(f"[{WHITESPACE_CHARS}]+", " ", text))


def sha256(content):
    return None if content is None else hashlib.sha256(content).hexdigest()


def size(content):
    return None if content is None else len(content)


def day(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def to_fraction(number):
    return Fraction(str(number))


def round_half_up(number, places):
    scaled = floor(abs(to_fraction(number)) * 10**places + Fraction(1, 2))
    return (-scaled if number < 0 else scaled) / 10**places


def parse_strict_json(text, **options):
    """Parse standard JSON (no NaN or Infinity), returning INVALID on failure."""
    try:
        return json.loads(text, parse_constant=int, **options)
    except (TypeError, ValueError):
        return INVALID


def is_number(value):
    return type(value) in (int, float)


def is_strings(value):
    return isinstance(value, list) and all(isinstance(item, str) for item in value)


def distinct(rows):
    return list({repr(row): row for row in rows}.values())


def group_rows_by(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[key_columns[0]]
                if len(key_columns) == 1
                else tuple(row[column] for column in key_columns)
            )
        ].append(row)
    return groups


def pages(items):
    """Paginate items into (page index, items) pairs with up to 50 items per page."""
    return enumerate(map(list, batched(items, 50)))


def pick(row, columns):
    return {column: row[column] for column in columns.split()}


def repeated(keys):
    return sum(
        count > 1
        for key, count in Counter(keys).items()
        if key is not None and None not in tuple(key)
    )


def true_condition_names(**conditions):
    """Return the names of the truthy conditions in argument order."""
    return [name for name, condition in conditions.items() if condition]


def checks(**counts):
    return [{"check_name": name, "violations": count} for name, count in counts.items()]
