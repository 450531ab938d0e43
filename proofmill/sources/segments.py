"""Append-only segmented tables that support key lookups without shuffling or scanning the whole table.

A segment is an immutable directory written as a Spark bucketed table. All segments share the same bucketing, so they
can be read as partitions of one bucketed table: a join on its key needs no exchange, and each key maps to the files
of a single bucket. Every segment adds a file to each bucket, so the newest segments are periodically compacted.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from proofmill.errors import DataQualityError
from proofmill.functions.sql import exprs, quoted
from proofmill.scratch import materialize
from proofmill.sources.filesystem import SharedPath
from proofmill.sources.journal import empty_dataframe
from proofmill.sources.tables import Table

HASHED_KEYS = 1_000_000
"""Maximum number of keys per bucket for a shuffle hash join. Above this, a sort-merge join is used."""

_FILE_BUCKET = (
    "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing requires a catalog entry.

    The table is dropped on exit. It is external, so its files are preserved.
    """
    table_name = f"spark_catalog.default.segments_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def count_segments_to_keep(sizes: Sequence[int]) -> int:
    """Count the oldest segments that compaction can skip because each is larger than all newer ones combined.

    The remaining size then at least halves with each segment, keeping segment count and write amplification low.
    """
    remaining_size = sum(sizes)
    for index, size in enumerate(sizes):
        remaining_size -= size
        if size <= remaining_size:
            return index
    return len(sizes)


@dataclass(frozen=True)
class SegmentedTable:
    """A `table` stored under its name in each of the `segments`, bucketed by `key` into `buckets` buckets."""

    table: Table
    key: str
    buckets: int
    segments: Sequence[str]

    def write(self, df: DataFrame, segment: str) -> None:
        """Write `df` to a new segment, one sorted file per bucket."""
        spark = df.sparkSession
        partitioned_df = df.select(*self.table.columns).repartition(
            self.buckets, self.key
        )
        with _temporary_external_table(spark) as table_name:
            path = (SharedPath(spark, segment) / self.table.name).uri
            writer = partitioned_df.write.bucketBy(self.buckets, self.key).sortBy(
                self.key
            )
            writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")

    def merge_into(self, spark: SparkSession, segment: str, num_buckets: int) -> None:
        """Compact all segments into one new segment.

        If the bucket count is unchanged, rows are deduplicated without a shuffle. Otherwise they are only rebucketed.
        """
        if num_buckets != self.buckets:
            return replace(self, buckets=num_buckets).write(self.scan(spark), segment)
        with self.opened(spark) as df:
            # Spark uses a bucketed scan only when an operator requires rows clustered by key.
            self.write(df.select(*self.table.columns).distinct(), segment)

    def _folders(self, spark: SparkSession) -> list[SharedPath]:
        paths = [
            SharedPath(spark, segment) / self.table.name for segment in self.segments
        ]
        if missing_paths := [str(path) for path in paths if not path.exists()]:
            raise DataQualityError(
                f"these segments no longer exist: {', '.join(missing_paths)}"
            )
        return paths

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all segments as plain Parquet, so that parallelism is not limited by the bucket count."""
        if not self.segments:
            return empty_dataframe(spark, self.table.schema)
        return spark.read.schema(self.table.schema).parquet(
            *(path.uri for path in self._folders(spark))
        )

    @contextmanager
    def opened(self, spark: SparkSession) -> Iterator[DataFrame]:
        """Yield all segments as one bucketed table with a 1-based `segment` column, valid only inside the block."""
        paths = self._folders(spark)
        partition_specs = [
            f"PARTITION (segment = {i}) LOCATION {quoted(path.uri)}"
            for i, path in enumerate(paths, 1)
        ]
        with _temporary_external_table(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({self.table.schema}, segment int) USING parquet PARTITIONED BY (segment)
                CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION {quoted(paths[0].uri)}"""
            )
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
            yield spark.table(table_name)

    def matching(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join a DataFrame from `opened` with `keys`, pruning the files of buckets that no key maps to."""
        keys = keys.select(self.key).repartition(self.buckets, self.key).distinct()
        keys_per_bucket = dict(
            keys.groupBy(*exprs(f"pmod(hash({self.key}), {self.buckets})"))
            .count()
            .collect()
        )
        pruned_df = df.filter(
            f"{_FILE_BUCKET} IN ({', '.join(map(str, keys_per_bucket)) or 'NULL'})"
        )
        join_strategy = (
            "shuffle_hash"
            if max(keys_per_bucket.values(), default=0) <= HASHED_KEYS
            else "merge"
        )
        return pruned_df.join(keys.hint(join_strategy), self.key, "left_semi")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Materialize and return the rows matching `keys`, with their `segment`. `keys` is evaluated twice."""
        if not self.segments:
            return empty_dataframe(
                keys.sparkSession, f"{self.table.schema}, segment int"
            )
        with self.opened(keys.sparkSession) as df:
            return materialize(self.matching(df, keys), self.table.name)
