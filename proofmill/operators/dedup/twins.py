"""Collapse near duplicates into equivalence classes that score identically in every comparison.

A template filled in with a name or timestamp can produce many distinct sets that differ only in
shingles unique to each set. Sets with the same size, shared shingles and scopes are equivalent and
get the same `twin_key`: they have the same similarity to any other set, and all pairs among them
are equally similar. Only one representative per class needs to be scored.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs
from proofmill.operators.dedup.exhaustive import shared_shingles
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.quality import union_by_name
from proofmill.scratch import materialize


class PairCensus(NamedTuple):
    """Scored set pairs and their member documents, used to count document pairs.

    If `members` has a `twin_key`, the pairs reference it instead of `set_key`, and a self-pair
    represents the pairs within that equivalence class. `members` may omit any of the
    `documents` that are not part of a pair.
    """

    set_pairs: DataFrame
    members: DataFrame
    documents: DataFrame

    def at_least(self, threshold: float) -> "PairCensus":
        return self._replace(
            set_pairs=self.set_pairs.filter(f"shingle_jaccard >= {threshold}D")
        )


def find_equivalent_sets(sets: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the `sets` (row_id, scopes) that share a shingle, each with its representative's key as `twin_key`."""
    group_keys = ["size", "shared", "digest", "scopes"]
    profiles = (
        shared_shingles(sets, sketches)
        .join(sketches.select("row_id", "set_key"), "row_id")
        .selectExpr(
            "row_id",
            "set_key",
            "size",
            "size(ordered) AS shared",
            "md5(to_json(ordered)) AS digest",
            "scopes",
        )
    )
    profiles = materialize(profiles, "profiles")
    representatives = profiles.groupBy(*group_keys).agg(
        *exprs("min(set_key) AS twin_key")
    )
    equivalent_sets = skew_safe_join(
        profiles, representatives, group_keys, "inner"
    ).selectExpr(
        "row_id",
        "scopes",
        "set_key",
        "twin_key",
        "shared / (2 * size - shared) AS shingle_jaccard",
    )
    return materialize(equivalent_sets, "twins")


def select_representative_sets(equivalent_sets: DataFrame) -> DataFrame:
    """Return the `row_id` and `scopes` of the representatives, the only sets that still need to be compared."""
    return equivalent_sets.filter("set_key = twin_key").select("row_id", "scopes")


def expand_pair_census(
    representative_pairs: DataFrame,
    equivalent_sets: DataFrame,
    members: DataFrame,
    documents: DataFrame,
) -> PairCensus:
    """Build a `PairCensus` covering all pairs from the pairs between representative sets."""
    within_class_pairs = equivalent_sets.filter("set_key != twin_key").selectExpr(
        "twin_key AS left_set", "twin_key AS right_set", "shingle_jaccard"
    )
    keyed_members = skew_safe_join(
        members, equivalent_sets.select("set_key", "twin_key"), "set_key"
    )
    return PairCensus(
        union_by_name(representative_pairs, within_class_pairs.distinct()),
        keyed_members,
        documents,
    )
