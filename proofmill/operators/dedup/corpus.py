"""Deduplication steps for a single corpus, each computed at most once."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofmill.functions.sql import exprs
from proofmill.operators.dedup import clusters, exhaustive
from proofmill.operators.dedup.banding import find_colliding_sets, filter_shared_buckets
from proofmill.operators.dedup.fingerprints import deduplicate_sets, sketch_documents
from proofmill.operators.dedup.pairs import score_set_pairs
from proofmill.operators.dedup.reports import link_totals
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.dedup.twins import (
    PairCensus,
    find_equivalent_sets,
    select_representative_sets,
    expand_pair_census,
)
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.graph import connected_components
from proofmill.operators.quality import (
    require_consistent_keys,
    union_by_name,
    with_row_hash,
)
from proofmill.operators.sieve import (
    KeyFilter,
    repeated_keys,
    build_key_filter,
    build_duplicate_key_filter,
)
from proofmill.scratch import materialize, materialize_with_metric

_MAX_BROADCAST_DUPLICATES = 1_000_000
"""Maximum duplicate rows to drop with a broadcast anti join on each scan. Above this, the sketches are rewritten."""


class Corpus:
    """Documents (doc_id, body) fingerprinted in one pass. Rows that share an id must be exact duplicates.

    `carry` lists extra columns to pass through to later steps; clustering needs `crawled_at`. Signatures only
    explain scores, so they are compared only if `signatures` is set, and stored only if they are also portable.
    With `check_ids`, the same pass hashes each full row and fails on null ids or ids with conflicting rows.

    `sketches` and `members` have one row per document, and `repeats` identifies the dropped duplicate rows. Most
    documents have no exact duplicate or bucket collision, so each step filters them out at the scan and shuffles
    only the rest.
    """

    def __init__(
        self,
        documents: DataFrame,
        settings: DedupSettings = DedupSettings(),
        carry: Sequence[str] = ("crawled_at",),
        signatures: bool = False,
        check_ids: bool = False,
    ):
        columns = ["doc_id", "body", *carry]
        if check_ids:
            documents = with_row_hash(documents).withColumnRenamed(
                "_digest", "row_digest"
            )
            columns.append("row_digest")
        sketches = sketch_documents(documents.select(*columns), settings)
        sketches = (
            sketches
            if signatures and settings.portable_hashes
            else sketches.drop("signature")
        )
        sketches = materialize(sketches, "sketches", compression="zstd")
        possible_duplicates = build_duplicate_key_filter(sketches, "doc_id").passed(
            sketches
        )
        if check_ids:
            null_id_rows = sketches.filter("doc_id IS NULL")
            require_consistent_keys(
                union_by_name(possible_duplicates, null_id_rows).select(
                    "doc_id", "row_digest"
                ),
                "doc_id",
            )

        member_columns = ["doc_id", *carry, "token_count", "set_key"]
        first_rows = possible_duplicates.groupBy(*member_columns).agg(
            *exprs("min(row_id) AS row_id")
        )
        duplicate_rows = possible_duplicates.select("row_id", "doc_id").join(
            first_rows, "row_id", "left_anti"
        )
        self.repeats, duplicate_count = materialize_with_metric(
            duplicate_rows, "repeats", "count(*)"
        )
        if duplicate_count > _MAX_BROADCAST_DUPLICATES:
            sketches = materialize(
                sketches.join(self.repeats, "row_id", "left_anti"),
                "sketches",
                compression="zstd",
            )
        elif duplicate_count:
            sketches = sketches.join(
                F.broadcast(self.repeats.select("row_id")), "row_id", "left_anti"
            )
        self.settings = settings
        self.sketches = sketches.drop("row_digest")
        self._signed = signatures
        self.members = self.sketches.select(*member_columns)

    @cached_property
    def _copied(self) -> DataFrame:
        return repeated_keys(self.sketches, "set_key")

    def _copied_or(self, *set_keys: DataFrame) -> KeyFilter:
        """Build a filter for documents that have an exact duplicate or one of the given set keys."""
        return build_key_filter(self.sketches, union_by_name(self._copied, *set_keys))

    def _colliding_sets(self) -> DataFrame:
        duplicate_filter = self._copied_or()
        sketches = self.sketches.filter("set_key IS NOT NULL")
        unique_sets = duplicate_filter.refused(sketches).selectExpr(
            "set_key", "bands", "row_id", "1L AS set_rows"
        )
        return find_colliding_sets(
            union_by_name(
                deduplicate_sets(duplicate_filter.passed(sketches), "bands"),
                unique_sets,
            )
        )

    @cached_property
    def _collisions(self) -> tuple[DataFrame, float]:
        """The colliding sets and the average size of the buckets they fall in."""
        return materialize_with_metric(
            self._colliding_sets(), "collisions", "avg(bucket_sets)"
        )

    @cached_property
    def _colliding_sketches(self) -> DataFrame:
        return build_key_filter(
            self.sketches, self._collisions[0].select("row_id")
        ).passed(self.sketches)

    @cached_property
    def paired_members(self) -> DataFrame:
        """The `members` that have an exact duplicate or share a bucket. May include false positives."""
        return self._copied_or(self._colliding_sketches.select("set_key")).passed(
            self.members
        )

    def _scored(self, collisions: DataFrame, **options: bool) -> DataFrame:
        return score_set_pairs(
            collisions, self._colliding_sketches, self.settings, **options
        )

    @property
    def _is_crowded(self) -> bool:
        return self._collisions[1] > self.settings.max_partners

    @cached_property
    def candidates(self) -> DataFrame:
        """All pairs of distinct sets that share an LSH band, with their similarity scores."""
        return materialize(
            self._scored(self._collisions[0], signed=self._signed), "candidates"
        )

    @property
    def duplicates(self) -> DataFrame:
        """The candidate pairs that meet the similarity threshold."""
        return self.candidates.filter(f"shingle_jaccard >= {self.settings.threshold}D")

    def link_totals(self, candidates_needed: bool = False) -> DataFrame:
        """Compute `reports.link_totals` over all duplicate pairs.

        Unless `candidates_needed` is set, pairs are aggregated in the tasks that score them and never materialized.
        """
        if candidates_needed:
            set_counts = self.paired_members.groupBy("set_key").agg(
                *exprs("count(*) AS set_rows")
            )
            weighted_pairs = self.duplicates
            for side in ("left", "right"):
                weighted_pairs = skew_safe_join(
                    weighted_pairs,
                    set_counts.toDF(f"{side}_set", f"{side}_rows"),
                    f"{side}_set",
                    "inner",
                )
            return link_totals(
                weighted_pairs.selectExpr("*", "left_rows * right_rows AS pairs")
            )
        scored_pairs = self._scored(
            self._collisions[0], weighed=True, signed=self._signed
        )
        return link_totals(
            scored_pairs.filter(f"shingle_jaccard >= {self.settings.threshold}D")
        )

    def banded_links(self, candidates_needed: bool = False) -> DataFrame:
        """Return a subset of `duplicates` with the same connected components.

        Avoids enumerating all pairs in oversized buckets. If `candidates_needed` is set and the average bucket size
        is within `max_partners`, reuses `candidates` so that no pair is scored twice.
        """
        if candidates_needed and not self._is_crowded:
            return self.duplicates
        collisions, _ = self._collisions
        max_bucket_size = self.settings.max_partners
        pairwise_buckets = (
            collisions.filter(f"bucket_sets <= {max_bucket_size}")
            if self._is_crowded
            else collisions
        )
        edges = self._scored(pairwise_buckets).filter(
            f"shingle_jaccard >= {self.settings.threshold}D"
        )
        if not self._is_crowded:
            return edges
        oversized_buckets = collisions.filter(f"bucket_sets > {max_bucket_size}")
        return union_by_name(
            edges,
            exhaustive.find_bucket_edges(
                oversized_buckets, self._colliding_sketches, self.settings
            ),
        )

    def exhaustive_links(self) -> DataFrame:
        """Return edges connecting all sets that meet the threshold, whether or not they share a band."""
        return exhaustive.spanning_links(self._all_sets(), self.sketches, self.settings)

    def candidate_census(self) -> PairCensus:
        """Return all candidate pairs, for counting only. With oversized buckets, equivalent sets are scored once."""
        if not self._is_crowded:
            return PairCensus(self.candidates, self.paired_members, self.members)
        collisions, _ = self._collisions
        sets = collisions.groupBy("row_id").agg(
            *exprs("sort_array(collect_list(bucket)) AS scopes")
        )
        equivalent_sets = find_equivalent_sets(sets, self._colliding_sketches)
        representative_collisions = filter_shared_buckets(
            collisions.join(
                select_representative_sets(equivalent_sets), "row_id", "left_semi"
            )
        )
        return expand_pair_census(
            self._scored(representative_collisions, signed=self._signed),
            equivalent_sets,
            self.paired_members,
            self.members,
        )

    def exhaustive_census(self) -> PairCensus:
        """Return all pairs that meet the threshold, whether or not they share a band, for counting only."""
        threshold = self.settings.threshold
        if not self._is_crowded:
            set_pairs = exhaustive.find_similar_set_pairs(
                self._all_sets(), self.sketches, threshold
            )
            return PairCensus(set_pairs, self.members, self.members)
        equivalent_sets = find_equivalent_sets(self._all_sets(), self.sketches)
        representative_pairs = exhaustive.find_similar_set_pairs(
            select_representative_sets(equivalent_sets), self.sketches, threshold
        )
        return expand_pair_census(
            representative_pairs, equivalent_sets, self.members, self.members
        ).at_least(threshold)

    def _all_sets(self) -> DataFrame:
        return deduplicate_sets(self.sketches).selectExpr(
            "row_id", "array(0) AS scopes"
        )

    def labelled(self, edges: DataFrame) -> DataFrame:
        """Label each document with its connected `component` under the given edges."""
        return clusters.label_members(
            self.members, connected_components(edges.select("left_set", "right_set"))
        )

    def assignments(self, edges: DataFrame) -> DataFrame:
        """Return each document with the id, size and representative of its cluster."""
        components = materialize(
            connected_components(edges.select("left_set", "right_set")), "components"
        )
        connected_filter = self._copied_or(components.selectExpr("vertex AS set_key"))
        labelled = clusters.label_members(
            connected_filter.passed(self.members), components
        )
        assigned = clusters.assign_clusters(
            labelled, clusters.summarize_clusters(labelled)
        )
        return union_by_name(
            assigned,
            clusters.assign_singleton_clusters(connected_filter.refused(self.members)),
        )
