"""Filter rows by key at scan time, even when the key set is too large to broadcast.

Implements a blocked Bloom filter in plain SQL: each key hashes to one block and to one bit in each of its eight
words. See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofmill.functions.sql import exprs
from proofmill.operators.distribution import skew_safe_join, estimate_scan_bytes
from proofmill.operators.quality import union_by_name
from proofmill.scratch import materialize, materialize_with_metric

BROADCAST_KEY_BYTES = 64 << 20

FILTER_BYTES = 64 << 20
"""Maximum filter size. The false positive rate is 1% at 50 million keys and rises gradually beyond that."""

SIFTED_BYTES = 16 << 20
"""Minimum table size to filter. Below this, shuffling the table is faster than building a filter."""

_BITS_PER_KEY = 16
_WORDS = range(8)
_BLOCK_BYTES = 8 * len(_WORDS)


class BloomFilter:
    """A Bloom filter over `keys`, stored as a bounded-size table and built with one pre-aggregated groupBy.

    There are no false negatives. `false_positive_share` is the false positive rate, computed from the set bits.
    `keys` is read twice, and the rows to be filtered must have its columns with the same types.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = FILTER_BYTES):
        target_bytes = min(math.ceil(keys.count() * _BITS_PER_KEY / 8), max_bytes)
        key = ", ".join(keys.columns)
        num_blocks = max(target_bytes // _BLOCK_BYTES, 1)
        block = f"pmod(xxhash64(0, {key}), {num_blocks})"
        masks = [
            f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {6 * word}) & 63))"
            for word in _WORDS
        ]

        words = exprs(*(f"bit_or({masks[word]}) AS _word{word}" for word in _WORDS))
        block_fpp = " * ".join(f"bit_count(_word{word}) / 64" for word in _WORDS)
        self._blocks, fpp_sum = materialize_with_metric(
            keys.groupBy(*exprs(f"{block} AS _block")).agg(*words),
            "bloom-filter",
            f"sum({block_fpp})",
        )
        self._hit = " AND ".join(
            [
                f"_block = {block}",
                *(f"(_word{word} & {masks[word]}) != 0" for word in _WORDS),
            ]
        )
        self.bytes = num_blocks * _BLOCK_BYTES
        self.false_positive_share = fpp_sum / num_blocks

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set, without a shuffle."""
        return rows.join(F.broadcast(self._blocks), F.expr(self._hit), "left_semi")

    def refused(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return rows.join(F.broadcast(self._blocks), F.expr(self._hit), "left_anti")


class _PassThroughFilter:
    """A no-op filter that accepts every row."""

    def passed(self, rows: DataFrame) -> DataFrame:
        return rows

    def refused(self, rows: DataFrame) -> DataFrame:
        return rows.limit(0)


KeyFilter = BloomFilter | _PassThroughFilter


def build_key_filter(rows: DataFrame, keys: DataFrame) -> KeyFilter:
    """Build a pre-filter to avoid shuffling most `rows` not in `keys`. Rows that pass still need an exact match."""
    return (
        BloomFilter(keys)
        if estimate_scan_bytes(rows) >= SIFTED_BYTES
        else _PassThroughFilter()
    )


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Materialize the values of `key`, including null, that appear in more than one row."""
    return materialize(
        rows.groupBy(key).count().filter("count > 1").select(key), "repeated-keys"
    )


def build_duplicate_key_filter(rows: DataFrame, key: str) -> KeyFilter:
    """Build a filter for `repeated_keys`, as `build_key_filter` would. Only the key column is shuffled."""
    return (
        BloomFilter(repeated_keys(rows, key))
        if estimate_scan_bytes(rows) >= SIFTED_BYTES
        else _PassThroughFilter()
    )


def _materialize_with_size(table: DataFrame) -> tuple[DataFrame, float]:
    sizes = (f"coalesce(octet_length(string({name})), 0)" for name in table.columns)
    return materialize_with_metric(table, "keys", f"sum(64L + {' + '.join(sizes)})")


def join_with_minimal_shuffle(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    usual: Mapping[str, str] | None = None,
    broadcast_bytes: int = BROADCAST_KEY_BYTES,
) -> DataFrame:
    """Inner or left join wide `rows` to a narrow lookup `table` with unique keys, shuffling as few rows as possible.

    The result is always exact; sizes only determine the join strategy.

    - A table smaller than `broadcast_bytes` is broadcast.
    - A larger table is turned into a Bloom filter. If its false positives, found by a key-only scan, are few enough
      to broadcast, an inner join still avoids shuffling `rows`. This requires `usual` to give a default expression,
      based on the key, for each non-key column; values that differ are broadcast with the false positives.
    - Otherwise, only the rows that pass the filter are shuffled.

    `rows` may be read twice.
    """
    table, size = _materialize_with_size(table)
    if size < broadcast_bytes:
        return rows.join(F.broadcast(table), key, how)
    bloom_filter, usual = BloomFilter(table.select(key)), usual or {}
    if how == "left":
        return union_by_name(
            skew_safe_join(bloom_filter.passed(rows), table.hint("merge"), key),
            bloom_filter.refused(rows),
        )

    candidates = bloom_filter.passed(rows.dropna(subset=key))
    if {key, *usual} == set(table.columns):
        lookup = table.selectExpr(
            key, f"struct({', '.join(['true', *usual])}) AS _truth"
        )
        mismatch = " OR ".join(
            [
                "_truth IS NULL",
                *(
                    f"NOT _truth.{name} <=> ({default})"
                    for name, default in usual.items()
                ),
            ]
        )
        corrections, size = _materialize_with_size(
            candidates.select(key).distinct().join(lookup, key, "left").filter(mismatch)
        )
        if size < broadcast_bytes:
            corrected = candidates.join(
                F.broadcast(corrections.selectExpr("*", "true AS _corrected")),
                key,
                "left",
            )
            return corrected.filter(
                "_corrected IS NULL OR _truth IS NOT NULL"
            ).selectExpr(
                *rows.columns,
                *(
                    f"if(_corrected, _truth.{name}, {default}) AS {name}"
                    for name, default in usual.items()
                ),
            )
    return skew_safe_join(candidates, table.hint("merge"), key, "inner")
