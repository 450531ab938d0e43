"""A persistent fingerprint index for incremental ingestion and duplicate lookup.

Each batch (`delivery`) appends one segment of three bucketed tables and leaves existing data unchanged. A lookup
resolves band keys to sets and reads only those sets' shingles. Exact duplicates share one set, so a text ingested a
million times is stored, fetched and compared once. Rows record their batch, so compaction does not affect results.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from proofmill.errors import DataQualityError
from proofmill.functions.sql import exprs
from proofmill.operators.dedup.fingerprints import deduplicate_sets, sketch_documents
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.quality import count_rows_per_key, require_empty, union_by_name
from proofmill.operators.sieve import join_with_minimal_shuffle
from proofmill.scratch import materialize, materialize_with_metric
from proofmill.session import run_concurrently
from proofmill.sources.filesystem import SharedPath
from proofmill.sources.releases import Release
from proofmill.sources.segments import SegmentedTable, count_segments_to_keep
from proofmill.sources.tables import Table

_DOCUMENT_SCHEMA = {
    "doc_id": "string",
    "crawled_at": "date",
    "token_count": "bigint",
    "set_key": "binary",
}

DOCUMENTS = Table("documents", _DOCUMENT_SCHEMA | {"delivery": "int"})
BANDS = Table("bands", {"bucket": "bigint", "set_key": "binary"})
SETS = Table(
    "sets",
    {
        "set_key": "binary",
        "delivery": "int",
        "copies": "bigint",
        "first_doc_id": "string",
    }
    | dict.fromkeys(("shingles", "bands"), "array<bigint>"),
)
"""One row per set and batch that contains it. Only the earliest batch's row stores the shingles and bands."""

FINGERPRINT_COLUMNS = (*_DOCUMENT_SCHEMA, "shingles", "bands")
"""The columns stored for a document so that later documents can be compared with it without its text."""

_SET_COLUMNS = ("set_key", "shingles", "bands")


def _deduplicate_sets(fingerprints: DataFrame) -> DataFrame:
    return (
        fingerprints.filter("set_key IS NOT NULL")
        .select(*_SET_COLUMNS)
        .dropDuplicates(["set_key"])
    )


def _select_set_contents(set_rows: DataFrame) -> DataFrame:
    return set_rows.filter("shingles IS NOT NULL").select(*_SET_COLUMNS)


def _copies(documents: DataFrame) -> DataFrame:
    grouped = documents.filter("set_key IS NOT NULL").groupBy("set_key", "delivery")
    return grouped.agg(*exprs("count(*) AS copies", "min(doc_id) AS first_doc_id"))


@dataclass(frozen=True)
class SimilarityIndex:
    """The parameters and segment paths of an index, as recorded in a manifest.

    `buckets` sets both the number of tasks per lookup and the granularity of file pruning for small batches. Only
    `compacted` changes it. `sizes` holds each segment's document count, and `deliveries` counts the batches that
    added documents.
    """

    settings: DedupSettings
    buckets: int
    segments: tuple[str, ...] = ()
    sizes: tuple[int, ...] = ()
    deliveries: int = 0

    @classmethod
    def of(cls, release: Release) -> "SimilarityIndex | None":
        """Load the index from a release's manifest, or return None if it has no index."""
        if not (metadata := release.manifest.get("index")):
            return None
        tuple_fields = {name: tuple(metadata[name]) for name in ("segments", "sizes")}
        return cls(
            **metadata
            | tuple_fields
            | {"settings": DedupSettings(**metadata["settings"])}
        )

    def require_settings(self, settings: DedupSettings) -> None:
        """Raise unless fingerprints computed with these settings are compatible with the stored ones."""
        if replace(self.settings, max_partners=settings.max_partners) != settings:
            raise DataQualityError(
                f"the stored fingerprints were made with other parameters: {self.settings}"
            )

    def stored(self, table: Table) -> SegmentedTable:
        """Return one of the three index tables, keyed by its first column."""
        return SegmentedTable(
            table, next(iter(table.columns)), self.buckets, self.segments
        )

    def reached_by(self, sets: DataFrame) -> DataFrame:
        """Fetch the SETS rows of every stored set that shares a band key with `sets`."""
        return self.stored(SETS).fetch(
            self.stored(BANDS).fetch(sets.selectExpr("explode(bands) AS bucket"))
        )

    def extended(
        self, documents: DataFrame, unseen_sets: DataFrame, segment_dir: SharedPath
    ) -> "SimilarityIndex":
        """Write a segment containing the new documents and any of their sets that are not yet indexed.

        The segment is not visible to readers until a manifest records the returned index.
        """
        documents = documents.selectExpr(
            *_DOCUMENT_SCHEMA, f"{self.deliveries + 1} AS delivery"
        )
        self._write_segment(
            segment_dir,
            documents,
            _copies(documents).join(unseen_sets, "set_key", "left"),
        )
        # Count from the written files, because a count taken before the shuffle would double-count rerun tasks.
        added_count = (
            replace(self, segments=(segment_dir.uri,))
            .stored(DOCUMENTS)
            .scan(documents.sparkSession)
            .count()
        )
        updated_fields = {
            "segments": (*self.segments, segment_dir.uri),
            "sizes": (*self.sizes, added_count),
        }
        return replace(self, **updated_fields, deliveries=self.deliveries + 1)

    def _write_segment(
        self, segment_dir: SharedPath, documents: DataFrame, sets: DataFrame
    ) -> None:
        def write_sets_and_bands() -> None:
            self.stored(SETS).write(sets, segment_dir.uri)
            written_sets = (
                replace(self, segments=(segment_dir.uri,))
                .stored(SETS)
                .scan(sets.sparkSession)
            )
            self.stored(BANDS).write(
                written_sets.selectExpr("explode(bands) AS bucket", "set_key"),
                segment_dir.uri,
            )

        write_documents = partial(
            self.stored(DOCUMENTS).write, documents, segment_dir.uri
        )
        run_concurrently(documents.sparkSession, write_documents, write_sets_and_bands)

    def compacted(
        self, spark: SparkSession, segment_dir: SharedPath, buckets: int | None = None
    ) -> "SimilarityIndex":
        """Merge all but the first `count_segments_to_keep` segments into a new one. No-op if there are none.

        If `buckets` is given, all segments are merged into one with that many buckets. Fingerprints are not
        recomputed, and the source segments are left in place for existing readers.
        """
        keep_count = 0 if buckets else count_segments_to_keep(self.sizes)
        source_index = replace(self, segments=self.segments[keep_count:])
        target_index = replace(self, buckets=buckets or self.buckets)
        if not source_index.segments:
            return target_index
        tables = (source_index.stored(table) for table in (DOCUMENTS, BANDS, SETS))
        run_concurrently(
            spark,
            *(
                partial(table.merge_into, spark, segment_dir.uri, target_index.buckets)
                for table in tables
            ),
        )
        sizes = (*self.sizes[:keep_count], sum(self.sizes[keep_count:]))
        return replace(
            target_index,
            segments=(*self.segments[:keep_count], segment_dir.uri),
            sizes=sizes,
        )

    def without(
        self, deleted_documents: DataFrame, segment_dir: SharedPath
    ) -> "SimilarityIndex":
        """Remove rows fetched from DOCUMENTS as if they had never been ingested. No-op if there are none.

        The oldest affected segment and all later ones are rewritten as one new segment. A set's shingles and bands
        move to the earliest batch that still contains it, and are dropped if no batch does.
        """
        spark, (deleted_count, oldest_segment) = (
            deleted_documents.sparkSession,
            deleted_documents.selectExpr("count(*)", "min(segment)").first(),
        )
        if not deleted_count:
            return self
        keep_count = oldest_segment - 1
        affected_index = replace(self, segments=self.segments[keep_count:])
        with affected_index.stored(DOCUMENTS).opened(
            spark
        ) as stored_documents, affected_index.stored(SETS).opened(spark) as set_rows:
            documents = stored_documents.join(
                deleted_documents.select("doc_id").repartition(self.buckets, "doc_id"),
                "doc_id",
                "left_anti",
            )
            # Match the bucketing of the stored sets and join only on the bucket key to avoid shuffling shingles.
            set_counts = _copies(documents).repartition(self.buckets, "set_key")
            sets = (
                set_counts.selectExpr(
                    "*",
                    "delivery = min(delivery) OVER (PARTITION BY set_key) AS is_first",
                )
                .join(_select_set_contents(set_rows).hint("merge"), "set_key", "left")
                .selectExpr(
                    *set_counts.columns,
                    *(
                        f"if(is_first, {name}, NULL) AS {name}"
                        for name in _SET_COLUMNS[1:]
                    ),
                )
            )
            self._write_segment(segment_dir, documents, sets)
        sizes = (*self.sizes[:keep_count], sum(self.sizes[keep_count:]) - deleted_count)
        return replace(
            self, segments=(*self.segments[:keep_count], segment_dir.uri), sizes=sizes
        )

    def growth(self, spark: SparkSession) -> DataFrame:
        """Count the documents, empty documents, distinct shingle sets and first-seen sets per `delivery`."""
        documents, sets = (
            self.stored(table).scan(spark) for table in (DOCUMENTS, SETS)
        )
        first_seen = sets.groupBy("set_key").agg(*exprs("min(delivery) AS delivery"))
        metric_inputs = {
            "document_count": documents,
            "empty_count": documents.filter("set_key IS NULL"),
            "set_count": sets,
            "new_set_count": first_seen,
        }
        metric_flags = union_by_name(
            *(
                df.selectExpr("delivery", f"true AS {name}")
                for name, df in metric_inputs.items()
            )
        )
        return metric_flags.groupBy("delivery").agg(
            *exprs(*(f"count({name}) AS {name}" for name in metric_inputs))
        )

    def founded(
        self, fingerprints: DataFrame, segment_dir: SharedPath
    ) -> "SimilarityIndex":
        """Write the first segment of an empty index from one row per document with the FINGERPRINT_COLUMNS."""
        return self.extended(fingerprints, _deduplicate_sets(fingerprints), segment_dir)


@dataclass
class IndexLookup:
    """Fingerprinted documents and the index rows that match them.

    - `members`: one row per document, with its batch number in `delivery`;
    - `sets`: their distinct shingle sets;
    - `holdings`: the rows of SETS for each stored set that shares a band with one of them.
    """

    index: SimilarityIndex
    members: DataFrame
    sets: DataFrame
    holdings: DataFrame

    @property
    def stored_sets(self) -> DataFrame:
        """The distinct sets in `holdings`."""
        return _select_set_contents(self.holdings)


def look_up_deleted(
    deleted_documents: DataFrame, old_index: SimilarityIndex, new_index: SimilarityIndex
) -> IndexLookup:
    """Match deleted documents against the remaining index using their stored fingerprints. No text is needed."""
    sets = _select_set_contents(old_index.stored(SETS).fetch(deleted_documents))
    members = deleted_documents.selectExpr(
        *_DOCUMENT_SCHEMA, f"{new_index.deliveries + 1} AS delivery"
    )
    return IndexLookup(new_index, members, sets, new_index.reached_by(sets))


class IngestBatch(IndexLookup):
    """Incoming documents, fingerprinted once. Each member has its first-seen `delivery` and an `is_new` flag.

    An indexed document may be ingested again, but the run fails if its text or date differs.
    """

    def __init__(self, index: SimilarityIndex, documents: DataFrame):
        self.index = index
        self.number = index.deliveries + 1
        sketches = sketch_documents(
            documents.select("doc_id", "body", "crawled_at"), index.settings
        )
        sketches = materialize(
            sketches.select(*FINGERPRINT_COLUMNS, "row_id"),
            "sketches",
            compression="zstd",
        )
        (self.members, self.new_count), self.sets, self.holdings = run_concurrently(
            documents.sparkSession,
            lambda: self._identify(sketches.select(*_DOCUMENT_SCHEMA)),
            lambda: join_with_minimal_shuffle(
                sketches, deduplicate_sets(sketches).select("row_id"), "row_id"
            ).select(*_SET_COLUMNS),
            lambda: index.reached_by(sketches),
        )

    def _identify(self, incoming_documents: DataFrame) -> tuple[DataFrame, float]:
        existing_documents = self.index.stored(DOCUMENTS).fetch(incoming_documents)
        if self.index.segments and not existing_documents.isEmpty():
            version_counts = count_rows_per_key(
                union_by_name(
                    incoming_documents, existing_documents.select(*_DOCUMENT_SCHEMA)
                ).distinct(),
                ["doc_id"],
            )
            require_empty(
                version_counts.filter("key_rows > 1"),
                "the index has other documents under these ids",
            )
        members = incoming_documents.distinct().join(
            existing_documents.selectExpr("doc_id", "delivery AS earlier"),
            "doc_id",
            "left",
        )
        batch_columns = (
            f"coalesce(earlier, {self.number}) AS delivery",
            "earlier IS NULL AS is_new",
        )
        return materialize_with_metric(
            members.selectExpr(*_DOCUMENT_SCHEMA, *batch_columns),
            "members",
            "count_if(is_new)",
        )

    @property
    def unseen_sets(self) -> DataFrame:
        """The `sets` not yet indexed. An identical stored set shares every band, so it is always in `holdings`."""
        return self.sets.join(self.holdings, "set_key", "left_anti")

    def write_segment(self, segment_dir: SharedPath) -> SimilarityIndex:
        """Write the new documents as a segment and return the updated index, or the same index if there are none."""
        if not self.new_count:
            return self.index
        return self.index.extended(
            self.members.filter("is_new"), self.unseen_sets, segment_dir
        )
