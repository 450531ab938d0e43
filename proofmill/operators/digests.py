"""Compare two large datasets by digest, joining only the parts that differ.

A store's contents are recorded as a Merkle tree. Each object has an address, the hash of its name, and each node
covers all addresses with a given prefix. Hashing keeps the tree balanced regardless of object names, and a change to
one object affects one node per level.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs, first_match
from proofmill.operators.quality import union_by_name, with_row_hash
from proofmill.operators.sieve import join_with_minimal_shuffle
from proofmill.scratch import materialize

DEFAULT_DEPTH = 3
MAX_LEAF_OBJECTS = 100_000
"""Approximate leaf size limit for `choose_tree_depth`. A leaf's entries, 128 bytes each, are collected in one task."""

_OBJECT_KEY_COLUMNS = ["bucket", "object_key"]
_ROW_BUCKETS = 1 << 16


def choose_tree_depth(object_count: int) -> int:
    """Return the default depth, increased if leaves would average more than `MAX_LEAF_OBJECTS` objects."""
    return max(
        DEFAULT_DEPTH, math.ceil(math.log(max(object_count, 1) / MAX_LEAF_OBJECTS, 16))
    )


def with_address(objects: DataFrame) -> DataFrame:
    """Add `address`, the SHA-256 hash of each object's bucket and key."""
    return objects.selectExpr(
        "*", "sha2(concat(bucket, '/', object_key), 256) AS address"
    )


def _build_parent_nodes(children: DataFrame, level: int) -> DataFrame:
    """Build one tree level by hashing each node's child digests in order. The root is built even with no children."""
    prefix = f"left(prefix, {level}) AS prefix"
    totals = exprs(
        "coalesce(sum(object_count), 0) AS object_count",
        "coalesce(sum(byte_size), 0) AS byte_size",
        "sha2(array_join(sort_array(collect_list(struct(prefix, digest))).digest, ''), 256) AS digest",
    )
    nodes = (
        children.groupBy(*exprs(prefix)).agg(*totals)
        if level
        else children.agg(*totals, *exprs("'' AS prefix"))
    )
    return nodes.selectExpr(
        "prefix", f"{level} AS level", "object_count", "byte_size", "digest"
    )


def build_merkle_tree(objects: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Return one row per tree node: the root, and each address prefix in use of up to `depth` hex digits.

    `objects` must have the `address` added by `with_address`. A leaf hashes its entries (address followed by content
    hash) in sorted order, so the result is independent of row order and file layout.
    """
    if not 1 <= depth <= 16:
        raise ValueError("the depth must be from 1 to 16")
    entries = objects.selectExpr(
        "address AS prefix",
        "1L AS object_count",
        "byte_size",
        "address || sha256 AS digest",
    )
    levels = [materialize(_build_parent_nodes(entries, depth), "leaves")]
    for level in reversed(range(depth)):
        levels.append(_build_parent_nodes(levels[-1], level))
    return union_by_name(*levels)


def _diff_by_key(
    expected: DataFrame, actual: DataFrame, key_columns: list[str], *value_columns: str
) -> DataFrame:
    """Return the keys whose first value column differs, with the `difference` type and the values from both sides."""
    sides = [
        df.selectExpr(
            *key_columns, *(f"{column} AS {side}_{column}" for column in value_columns)
        )
        for side, df in (("pinned", expected), ("found", actual))
    ]
    before = f"pinned_{value_columns[0]}"
    after = f"found_{value_columns[0]}"
    difference = first_match(
        {"missing": f"{after} IS NULL", "unexpected": f"{before} IS NULL"}, "changed"
    )
    mismatches = (
        sides[0].join(sides[1], key_columns, "full").filter(f"NOT {before} <=> {after}")
    )
    return mismatches.selectExpr(
        *key_columns,
        f"{difference} AS difference",
        f"* EXCEPT ({', '.join(key_columns)})",
    )


def differing_nodes(expected_tree: DataFrame, actual_tree: DataFrame) -> DataFrame:
    """Return the nodes that differ between two trees of the same depth."""
    return _diff_by_key(
        expected_tree,
        actual_tree,
        ["prefix", "level"],
        "digest",
        "object_count",
        "byte_size",
    )


def differing_objects(
    expected: DataFrame, actual: DataFrame, nodes: DataFrame, depth: int
) -> DataFrame:
    """Return the missing, unexpected and changed objects, joining only those under the differing `nodes`."""
    leaves = nodes.filter(f"level = {depth}").select("prefix")
    candidates = (
        join_with_minimal_shuffle(
            objects.selectExpr("*", f"left(address, {depth}) AS prefix"),
            leaves,
            "prefix",
        )
        for objects in (expected, actual)
    )
    return _diff_by_key(*candidates, _OBJECT_KEY_COLUMNS, "sha256", "byte_size")


def filter_differing_buckets(
    left: DataFrame,
    right: DataFrame,
    key_columns: Sequence[str],
    num_buckets: int = _ROW_BUCKETS,
) -> tuple[DataFrame, DataFrame]:
    """Filter two tables with the same columns and types to the rows in key buckets whose contents differ.

    All rows of any mismatched key are kept. A bucket's digest is the sum of its rows' 64-bit hashes, which is
    aggregated map-side, so rows in matching buckets are never shuffled. Both tables are read twice.
    """
    bucket = f"pmod(xxhash64({', '.join(key_columns)}), {num_buckets}) AS _bucket"
    signed_hashes = (
        with_row_hash(df.select(left.columns)).selectExpr(
            bucket, f"{sign}CAST(_digest AS DECIMAL(20)) AS weight"
        )
        for sign, df in zip("+-", (left, right))
    )
    digest_deltas = (
        union_by_name(*signed_hashes)
        .groupBy("_bucket")
        .agg(*exprs("sum(weight) AS balance"))
    )
    differing_buckets = materialize(
        digest_deltas.filter("balance != 0").select("_bucket"), "unequal-buckets"
    )
    filtered = (
        join_with_minimal_shuffle(
            df.selectExpr("*", bucket), differing_buckets, "_bucket"
        )
        for df in (left, right)
    )
    return tuple(df.drop("_bucket") for df in filtered)
