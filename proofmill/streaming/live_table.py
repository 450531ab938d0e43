"""A Parquet streaming sink that appends or upserts each micro-batch exactly once."""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from proofmill.functions.sql import exprs
from proofmill.sources.filesystem import SharedPath
from proofmill.sources.journal import empty_dataframe

_METADATA_FILE = "table.json"
_BATCH_DIR_PATTERN = re.compile(
    r"batch-(?P<last>\d+)(?:(?P<whole>-whole)|-since-(?P<first>\d+))?"
)


class _BatchRange(NamedTuple):
    """A batch directory and the inclusive range of batch IDs it covers."""

    name: str
    first: int
    last: int


class LiveTable:
    """A Parquet table with idempotent micro-batch commits.

    Each batch is committed with a single directory rename, so replayed batches are detected and skipped.

    With a `key`, each batch stores only changed rows and reads return the latest row per key. Every
    `compact_every` batches a full snapshot is written instead, which caps the directories merged on read.
    Without a key, batches are appended, and every `compact_every` directories in a tier are compacted into one
    in the next tier. Read and write amplification then both grow logarithmically.
    """

    def __init__(
        self, path: str, schema: str, key: Sequence[str] = (), compact_every: int = 32
    ):
        self.folder = path
        self.schema = schema
        self.key = list(key)
        self.compact_every = compact_every

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LiveTable":
        """Open an existing table, loading its schema and key from the metadata file."""
        return cls(path, **(SharedPath(spark, path) / _METADATA_FILE).read_json())

    def _batches(self, spark: SparkSession) -> list[_BatchRange]:
        """List committed batch directories, oldest first, excluding those superseded by compaction."""
        active = []
        for match in filter(
            None,
            map(_BATCH_DIR_PATTERN.fullmatch, SharedPath(spark, self.folder).names()),
        ):
            first_id = 0 if match["whole"] else int(match["first"] or match["last"])
            active = [
                *(batch for batch in active if batch.last < first_id),
                _BatchRange(match[0], first_id, int(match["last"])),
            ]
        return active

    def _scan(self, spark: SparkSession, batches: Sequence[_BatchRange]) -> DataFrame:
        schema = f"{self.schema}, _batch bigint"
        if not batches:
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(
            *(f"{self.folder}/{batch.name}" for batch in batches)
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_row = exprs(
            f"max_by(struct({', '.join(versions.columns)}), _batch) AS row"
        )
        return versions.groupBy(*self.key).agg(*latest_row).select("row.*")

    def _tier_start(self, batch_id: int) -> int:
        """Return the first batch ID of the largest compaction tier that this batch completes."""
        tier_size = 1
        while (batch_id + 1) % (
            next_size := tier_size * max(self.compact_every, 2)
        ) == 0:
            tier_size = next_size
        return batch_id + 1 - tier_size

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        batches = self._batches(spark)
        versions = self._scan(spark, batches)
        return (
            self._latest(versions) if self.key and len(batches) > 1 else versions
        ).drop("_batch")

    def commit(self, changes: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch. Can be used as a `foreachBatch` callback."""
        spark = changes.sparkSession
        name = f"batch-{batch_id:012d}"
        committed = self._batches(spark)
        if committed and committed[-1].last > batch_id:
            raise RuntimeError(f"{self.folder} is ahead of the stream's checkpoint")
        if committed and committed[-1].last == batch_id:
            # A replayed batch must still be executed so the stream can restore its state.
            changes.write.format("noop").mode("append").save()
            return
        df = changes.selectExpr("*", f"{batch_id}L AS _batch")
        if self.key and len(committed) >= self.compact_every:
            df = self._latest(self._scan(spark, committed).unionByName(df))
            name = f"{name}-whole"
        elif not self.key and (
            to_compact := [
                batch
                for batch in committed
                if batch.first >= self._tier_start(batch_id)
            ]
        ):
            df = self._scan(spark, to_compact).unionByName(df)
            name = f"{name}-since-{to_compact[0].first}"
        root = SharedPath(spark, self.folder)
        if not (root / _METADATA_FILE).exists():
            (root / _METADATA_FILE).write_json({"schema": self.schema, "key": self.key})
        staging_dir = root / f"unfinished-{uuid.uuid4().hex}"
        df.write.parquet(str(staging_dir))
        staging_dir.rename_to(root / name)
