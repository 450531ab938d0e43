"""Jaccard similarity self-join over word shingles, with Bayesian candidate pruning.

Exact duplicates are collapsed first. Texts that share a MinHash band land in the same bucket; a large bucket is split
into tiles, and each pair of tiles forms a cell. Cells prune candidate pairs using only signatures, fetch the remaining
texts, and verify exact similarity. They emit link counts and a spanning forest, so pairs never become Spark rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofmill.llm.batches import (
    repartition_by_keys,
    map_slices,
    pack_binary,
    sanitize_text,
    rebatch_by_group,
)
from proofmill.llm.jaccard_cells import (
    LEFT,
    RIGHT,
    SAME,
    filter_candidate_members,
    compute_verified_links,
)
from proofmill.llm.minhash import BAND_BYTES, SimilaritySettings
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.graph import connected_components
from proofmill.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metric,
)

TEXTS_PER_TILE = 512
"""Average number of texts per tile. A long text counts once per _TEXT_SHINGLES shingles."""

_TEXT_SHINGLES = 1024

# Maximum number of keys to broadcast for filtering texts at the scan. Above this, the join shuffles all texts.
_BROADCAST_KEYS = 1_000_000


def row_key() -> Column:
    """Return a 64-bit hash key that identifies a row by its id and text."""
    return F.xxhash64("doc_id", "text")


def band_keys(settings: SimilaritySettings) -> Column:
    """Return the LSH bucket key for each band of the `signature` column."""
    bands = (
        F.substring("signature", band * BAND_BYTES + 1, BAND_BYTES)
        for band in range(settings.bands)
    )
    return F.array(
        *(F.xxhash64(F.lit(band_idx), band) for band_idx, band in enumerate(bands))
    )


def sketch(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, number of `shingles`, their 128-bit `digest`, and MinHash `signature`."""

    def sketch_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = settings.shingles(batch["text"])
        signatures = settings.signatures(shingles, offsets)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(doc_shingles)
                    for doc_shingles in np.split(shingles, offsets[1:-1])
                ],
                "signature": pack_binary(
                    signatures.ravel(), np.arange(len(offsets)) * settings.hashes
                ),
            }
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), sanitize_text("text").alias("text")
    )
    output_schema = f"doc_id {id_type}, row_key long, shingles long, digest binary, signature binary"
    return map_slices(texts, sketch_texts, output_schema)


def cluster_by_jaccard(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Cluster documents by Jaccard similarity, returning `doc_id`, `class_id`, `class_size` and `n_links` per row.

    `n_links` counts the other rows at or above the similarity threshold. A cluster is a connected component of these
    links, identified by its smallest id. Words are split on ASCII whitespace and lowercased; a text shorter than a
    shingle is one shingle. Null texts and texts without words have no links. Duplicate rows count as exact matches,
    and rows with null or duplicate ids are processed normally. Other columns are ignored; empty input returns no rows.

    Exact duplicates take linear time regardless of their number. Counting links among n distinct near-duplicates takes
    O(n^2) time, which the cells distribute across all tasks.
    """
    clusters = _build_clusters(docs, settings, tile_texts, _SimilarityJoin.all_links)
    return clusters.select("doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_jaccard` cluster, preserving all columns.

    Links are not counted here, so a large cluster of near-duplicates takes time linear in its size.
    """
    canonical_keys = (
        _build_clusters(docs, settings, tile_texts, _SimilarityJoin.spanning_links)
        .filter("keeper")
        .select("row_key")
        .distinct()
    )
    unique_rows = _deduplicate_by_key(
        docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    )
    return unique_rows.join(canonical_keys, "row_key", "left_semi").select("row.*")


def _build_clusters(
    docs: DataFrame, settings: SimilaritySettings, tile_texts: int, find_links: Callable
) -> DataFrame:
    def build() -> DataFrame:
        sketches = materialize(sketch(docs, settings), "sketches")
        texts = sketches.filter("shingles > 0").groupBy(
            "digest", "shingles", "signature"
        )
        texts = materialize(
            texts.agg(F.min("row_key").alias("text_key"), F.count("*").alias("copies")),
            "texts",
        )
        return _assign_clusters(
            sketches,
            texts,
            find_links(_SimilarityJoin(docs, texts, settings, tile_texts)),
        )

    return materialize_with_cleanup(docs.sparkSession, build, "classes")


@dataclass(frozen=True)
class _SimilarityJoin:
    """Self-join that finds similarity links among the distinct `texts` of `docs`."""

    docs: DataFrame
    texts: DataFrame
    settings: SimilaritySettings
    tile_texts: int

    def all_links(self) -> DataFrame:
        return self._links(self._met(), _assign_tile("tiles"), _all_tile_ids("tiles"))

    def spanning_links(self) -> DataFrame:
        """Return enough links to produce the same clusters as `all_links`.

        The first pass compares texts only within each tile. Tile assignment differs per band, so this already connects
        large clusters. The second pass compares all pairs in each multi-tile bucket except within its largest cluster.
        """
        bucket_members = materialize(self._met(), "buckets")
        intra_tile_links = self._links(
            bucket_members, _assign_tile("tiles"), F.array(_assign_tile("tiles"))
        )
        large_buckets = bucket_members.filter("tiles > 1")
        return (
            intra_tile_links
            if large_buckets.isEmpty()
            else intra_tile_links.union(
                self._links_of_strays(large_buckets, intra_tile_links)
            )
        )

    def _links_of_strays(
        self, large_buckets: DataFrame, intra_tile_links: DataFrame
    ) -> DataFrame:
        components = connected_components(
            intra_tile_links.select("text_key", "root")
        ).toDF("text_key", "component")
        large_buckets = materialize(
            large_buckets.join(components, "text_key", "left"), "crowded"
        )
        component_sizes = large_buckets.dropna().groupBy("bucket", "component").count()
        largest = component_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "component")).component.alias("largest")
        )
        members = skew_safe_join(large_buckets, largest, "bucket")
        is_outside_largest = F.expr("(component = largest) IS NOT TRUE")
        tile_counts = members.groupBy("bucket").agg(
            self._tiles(F.when(is_outside_largest, members.weight).otherwise(0)).alias(
                "strays"
            ),
            self._tiles(F.when(is_outside_largest, 0).otherwise(members.weight)).alias(
                "crowd"
            ),
        )
        unresolved_buckets = skew_safe_join(
            members, tile_counts.filter("strays > 0"), "bucket", "inner"
        )
        return self._links(
            unresolved_buckets.withColumn("tiles", F.expr("strays + crowd")),
            F.when(is_outside_largest, _assign_tile("strays")).otherwise(
                F.col("strays") + _assign_tile("crowd")
            ),
            F.when(is_outside_largest, _all_tile_ids("tiles")).otherwise(
                _all_tile_ids("strays")
            ),
        )

    def _tiles(self, weight: Column) -> Column:
        return F.ceil(F.sum(weight) / self.tile_texts)

    def _met(self) -> DataFrame:
        """Return one row per text and band with an LSH collision, including the number of `tiles` in its `bucket`."""
        weight = F.ceil(F.col("shingles") / _TEXT_SHINGLES).alias("weight")
        bands = self.texts.select(
            "text_key",
            weight,
            F.posexplode(band_keys(self.settings)).alias("band", "bucket"),
        )
        bucket_sizes = bands.groupBy("bucket").agg(
            F.count("*").alias("texts"), self._tiles(bands.weight).alias("tiles")
        )
        return skew_safe_join(
            bands, bucket_sizes.filter("texts > 1").drop("texts"), "bucket", "inner"
        )

    def _links(
        self, bucket_members: DataFrame, tile: Column, other_tiles: Column
    ) -> DataFrame:
        """Assign each text to its `tile` and compare it with the texts in `other_tiles` of the same bucket."""
        members = bucket_members.join(self.texts, "text_key").withColumn(
            "other", F.explode(other_tiles)
        )
        other_tile = F.col("other")
        cells = members.select(
            F.xxhash64(
                "bucket", F.least(tile, other_tile), F.greatest(tile, other_tile)
            ).alias("cell"),
            F.when(tile == other_tile, SAME)
            .when(tile < other_tile, LEFT)
            .otherwise(RIGHT)
            .alias("side"),
            *("band", "text_key", "copies", "shingles", "signature"),
        )
        return materialize(
            _verify_candidates(
                _prune_candidates(cells, self.settings), self.docs, self.settings
            ),
            "links",
        )


def _assign_tile(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("text_key", "bucket"), tile_count_col)


def _all_tile_ids(tile_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(tile_count_col) - 1)


def _partition_by_cell(members: DataFrame) -> DataFrame:
    return repartition_by_keys(members, "cell").sortWithinPartitions("cell", "side")


def _prune_candidates(members: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def prune_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            filter_candidate_members(cells, settings)
            for cells in rebatch_by_group(batches, "cell")
        )

    return _partition_by_cell(members).mapInArrow(prune_cells, members.schema)


def _verify_candidates(
    members: DataFrame, docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    def verify_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in rebatch_by_group(batches, "cell"):
            yield from compute_verified_links(cells, settings)

    members, num_members = materialize_with_metric(members, "members", "count(*)")
    texts = docs.select(row_key().alias("row_key"), sanitize_text("text").alias("text"))
    if num_members <= _BROADCAST_KEYS:
        texts = texts.join(
            F.broadcast(members.select(members.text_key.alias("row_key"))),
            "row_key",
            "left_semi",
        )
    members_with_text = members.join(
        _deduplicate_by_key(texts).toDF("text_key", "text").hint("merge"), "text_key"
    )
    return _partition_by_cell(members_with_text).mapInArrow(
        verify_cells, "text_key long, links long, root long"
    )


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per `row_key`. Spark also applies the limit before the shuffle, so hot keys do not cause skew."""
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def _assign_clusters(
    sketches: DataFrame, texts: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.select("text_key", "root")).toDF(
        "text_key", "component"
    )
    link_counts = (
        links.groupBy("text_key")
        .agg(F.sum("links").alias("links"))
        .join(components, "text_key")
    )
    text_clusters = texts.join(link_counts, "text_key", "left").select(
        "digest",
        F.coalesce("component", "text_key").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    rows = skew_safe_join(
        sketches.select("doc_id", "row_key", "digest"), text_clusters, "digest"
    )
    rows = materialize(rows.drop("digest"), "rows")
    canonical_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    )
    clusters = rows.groupBy("component").agg(
        canonical_row.alias("first"), F.count("*").alias("class_size")
    )
    return skew_safe_join(rows, clusters, "component").select(
        "doc_id",
        "row_key",
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.coalesce("first.row_key", "row_key") == F.col("row_key")).alias("keeper"),
    )
