"""Spark data source for WARC files. Call `register(spark)`, then `spark.read.format("warc").load(folder)`.

Each file is read as consecutive gzip members with one record each, producing one row per member. If a member is not
a complete record, a single unreadable row covers the rest of the file, so the rows cover the file without gaps or
overlaps. Options:

- `manifest`: a Parquet table of `warc_filename`, `warc_offset` and `warc_length`. Only those byte ranges are read,
  and the path may then be an HTTP(S) URL. Nearby ranges are coalesced into one request. A range that cannot be read
  in full produces one unreadable row.
- `max_payload_bytes`: adds a `payload` column containing HTTP bodies up to that size.
- `partitions`: the target number of partitions for small inputs.
- `skip_files`: prunes files using filters on `warc_filename` before opening them. Disabled by default because Spark
  4.1 retains the last filter pushed down to a loaded Python source, so reusing the DataFrame would silently drop
  rows. When enabled, reload the source for each use.
- `guess_splits`: divides files into splits of that many bytes, with each task guessing the offset of its first
  record. The resulting rows are unverified; `read_split_records` sets this option and returns verified rows.
"""

import io
import math
import operator
import uuid
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from proofmill.kernels import remote_files
from proofmill.kernels.archives import RECORD_SCHEMA, find_record, scan_records
from proofmill.operators.crawl.captures import RANGE_KEY
from proofmill.operators.crawl.fetching import FetchSettings, PacedReader
from proofmill.operators.crawl.seams import reconcile_splits
from proofmill.operators.distribution import get_shuffle_partitions
from proofmill.scratch import scratch_path
from proofmill.sources.filesystem import SharedPath

FORMAT = "warc"

_TASK_BYTES = 128 << 20
_BUFFER_BYTES = 4 << 20
_TASK_RANGES = 10_000
_BATCH_ROWS, _BATCH_BYTES = 4096, 16 << 20

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.EqualNullSafe: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.In: lambda name, values: name in values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def _is_filename_filter(predicate: Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_filename_filter(predicate.child)
    return type(predicate) in _COMPARISONS and predicate.attribute == ("warc_filename",)


def _matches_filter(predicate: Filter, name: str) -> bool:
    if isinstance(predicate, datasource.Not):
        return not _matches_filter(predicate.child, name)
    return _COMPARISONS[type(predicate)](name, predicate.value)


def _list_visible_files(uri: str) -> Iterator[tuple[str, FileInfo]]:
    """Yield (relative name, file info) for a single file, or for each non-empty file under a directory.

    As in Spark, directory entries starting with `.` or `_` are treated as hidden.
    """
    filesystem, path = remote_files.resolve(uri)
    if (info := filesystem.get_file_info(path)).is_file:
        yield info.base_name, info
        return
    for info in sorted(
        filesystem.get_file_info(FileSelector(path, recursive=True)),
        key=lambda info: info.path,
    ):
        name = info.path[len(path) + 1 :]
        if (
            info.is_file
            and info.size
            and not any(part.startswith((".", "_")) for part in name.split("/"))
        ):
            yield name, info


def _group_nearby_ranges(
    ranges: list[tuple[str, int, int]], settings: FetchSettings
) -> Iterator[list[tuple[str, int, int]]]:
    """Group a task's byte ranges into requests. Mirrors `plan_requests`, since a data source cannot run a query."""
    for _, region in groupby(
        sorted(ranges), lambda r: (r[0], r[1] // settings.region_bytes)
    ):
        group, max_end = [], 0
        for name, offset, length in region:
            if group and offset - max_end > settings.max_gap:
                yield group
                group = []
            group.append((name, offset, length))
            max_end = max(max_end, offset + length)
        yield group


class _BaseWarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self._root = options["path"]
        self._columns = schema.names
        self._filters = []
        self._max_payload_bytes = int(options.get("max_payload_bytes", -1))
        self._min_partitions = int(options.get("partitions", 1))
        self._skips_files = options.get("skip_files", "").lower() == "true"

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Save filename filters for file pruning. Return all filters so Spark still applies its own null semantics."""
        self._filters = [
            predicate
            for predicate in filters
            if self._skips_files and _is_filename_filter(predicate)
        ]
        return filters

    def _is_wanted(self, name: str) -> bool:
        return all(_matches_filter(predicate, name) for predicate in self._filters)

    def _share(self, total: int, limit: int) -> int:
        return max(min(math.ceil(total / self._min_partitions), limit), 1)

    def _records(self, partition_value) -> Iterator[dict]:
        raise NotImplementedError

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in self._records(partition.value) if partition else ():
            rows.append(record)
            buffered_bytes += len(record.get("payload") or b"")
            if len(rows) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA).select(
                    self._columns
                )
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA).select(self._columns)


class _FileSplit(NamedTuple):
    """A split covering records that start in [`low`, `high`). Unless `guessing` is set, `low` is a record boundary."""

    name: str
    size: int
    low: int
    high: int
    guessing: bool


class _FolderReader(_BaseWarcReader):
    """Streams consecutive file splits in each task. Each split is a whole file unless `guess_splits` is set."""

    def __init__(self, options: dict[str, str], schema: StructType):
        super().__init__(options, schema)
        self._split_bytes = int(options.get("guess_splits", 0))

    def _splits(self, name: str, size: int) -> Iterator[_FileSplit]:
        step = self._split_bytes or max(size, 1)
        return (
            _FileSplit(name, size, start, min(start + step, size), start > 0)
            for start in range(0, size, step)
        )

    def partitions(self) -> list[InputPartition]:
        files = (
            (name, info.size)
            for name, info in _list_visible_files(self._root)
            if self._is_wanted(name)
        )
        splits = [split for file in files for split in self._splits(*file)]
        *offsets, total_bytes = accumulate(
            (split.high - split.low for split in splits), initial=0
        )
        partition_bytes = self._share(total_bytes, _TASK_BYTES)
        groups = groupby(zip(offsets, splits), lambda pair: pair[0] // partition_bytes)
        return [InputPartition([split for _, split in group]) for _, group in groups]

    def _records(self, splits: list[_FileSplit]) -> Iterator[dict]:
        filesystem, root = remote_files.resolve(self._root)
        is_file = filesystem.get_file_info(root).is_file
        for split in splits:
            with filesystem.open_input_file(
                root if is_file else f"{root}/{split.name}"
            ) as file:
                yield from self._scan(io.BufferedReader(file, _BUFFER_BYTES), split)
            if split.guessing and split.high == split.size:
                yield dict(zip(RANGE_KEY, (split.name, split.size, 0)))

    def _scan(self, stream: BinaryIO, split: _FileSplit) -> Iterator[dict]:
        start = (
            find_record(stream, split.low, split.high, split.size)
            if split.guessing
            else split.low
        )
        if start is None:
            return
        stream.seek(start)
        for record in scan_records(
            stream, split.name, start, split.size - start, self._max_payload_bytes
        ):
            yield record
            if record["warc_offset"] + record["warc_length"] >= split.high:
                return


class _ManifestReader(_BaseWarcReader):
    """Reads one slice of the manifest per task. Partition planning uses only the row counts in the Parquet footers."""

    def __init__(self, options: dict[str, str], schema: StructType):
        super().__init__(options, schema)
        self._manifest = options["manifest"]

    def partitions(self) -> list[InputPartition]:
        filesystem, _ = remote_files.resolve(self._manifest)
        row_groups = []
        for _, info in _list_visible_files(self._manifest):
            footer = pq.read_metadata(info.path, filesystem=filesystem)
            row_groups += [
                (info.path, i, footer.row_group(i).num_rows)
                for i in range(footer.num_row_groups)
            ]
        slice_size = self._share(
            sum(num_rows for *_, num_rows in row_groups), _TASK_RANGES
        )
        return [
            InputPartition((*group, start, slice_size))
            for *group, num_rows in row_groups
            for start in range(0, num_rows, slice_size)
        ]

    def _records(self, partition_value: tuple[str, int, int, int]) -> Iterator[dict]:
        path, row_group, start_row, num_rows = partition_value
        with pq.ParquetFile(
            path, filesystem=remote_files.resolve(self._manifest)[0]
        ) as manifest:
            manifest_slice = (
                manifest.read_row_group(row_group, list(RANGE_KEY))
                .slice(start_row, num_rows)
                .drop_null()
            )
        entries = zip(*(manifest_slice[column].to_pylist() for column in RANGE_KEY))
        ranges = [
            (name, offset, length)
            for name, offset, length in entries
            if self._is_wanted(name) and offset >= 0 and length > 0
        ]
        reader = PacedReader(
            remote_files.make_range_reader(self._root), settings := FetchSettings()
        )
        for group in _group_nearby_ranges(ranges, settings):
            name, start, _ = group[0]
            response = (
                reader.read(
                    name,
                    start,
                    max(offset + length for _, offset, length in group) - start,
                )
                or b""
            )
            for _, offset, length in group:
                content = response[offset - start : offset - start + length]
                stream = io.BytesIO(content if len(content) == length else b"")
                yield from scan_records(
                    stream, name, offset, length, self._max_payload_bytes
                )


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        schema = from_arrow_schema(RECORD_SCHEMA)
        return schema if "max_payload_bytes" in self.options else schema[:-1]

    def reader(self, schema: StructType) -> DataSourceReader:
        return (_ManifestReader if "manifest" in self.options else _FolderReader)(
            self.options, schema
        )


def register(spark: SparkSession) -> None:
    """Register the data source with the session for use with `spark.read` and `USING warc` in SQL."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcSource)


def _create_reader(
    spark: SparkSession, max_payload_bytes: int | None
) -> DataFrameReader:
    register(spark)
    reader = spark.read.format(FORMAT).option(
        "partitions", spark.sparkContext.defaultParallelism
    )
    return (
        reader
        if max_payload_bytes is None
        else reader.option("max_payload_bytes", max_payload_bytes)
    )


def read_records(
    spark: SparkSession,
    root: str,
    manifest: DataFrame | None = None,
    max_payload_bytes: int | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read all WARC records under a directory, or only those in a manifest's distinct, valid byte ranges.

    A filename predicate in `where` prunes non-matching files. The result is safe to filter further and reuse.
    """
    reader = _create_reader(spark, max_payload_bytes).option(
        "skip_files", where is not None
    )
    if manifest is not None:
        manifest_uri = SharedPath(spark, scratch_path(spark, "manifest")).uri
        ranges = manifest.selectExpr(
            *RANGE_KEY, f"warc_offset div {FetchSettings.region_bytes} AS region"
        )
        ranges.repartition("warc_filename", "region").distinct().sortWithinPartitions(
            *RANGE_KEY
        ).write.parquet(manifest_uri)
        reader.option("manifest", manifest_uri)
    records = reader.load(
        root
        if root.startswith(remote_files.HTTP_PREFIXES)
        else SharedPath(spark, root).uri
    )
    if where is None:
        return records
    # `observe` blocks pushdown of later filters, so every use of the DataFrame pushes down the same predicate.
    return records.where(where).observe(
        f"archives-{uuid.uuid4().hex}", F.count("*").alias("records")
    )


def read_split_records(
    spark: SparkSession,
    root: str,
    max_payload_bytes: int | None = None,
    split_bytes: int = _TASK_BYTES,
) -> DataFrame:
    """Read all WARC records under a directory like `read_records`, but split large files across tasks.

    Records are read eagerly and materialized in the scratch directory. `split_bytes` affects task size only, not
    the result.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    root = SharedPath(spark, root).uri
    unverified_df = _create_reader(spark, max_payload_bytes).load(
        root, guess_splits=split_bytes
    )
    payload_options = (
        {} if max_payload_bytes is None else {"max_payload_bytes": max_payload_bytes}
    )
    reader = _FolderReader({"path": root, **payload_options}, unverified_df.schema)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, size, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            end = (start // split_bytes + 1) * split_bytes
            yield from reader.read(
                InputPartition([_FileSplit(name, size, start, end, guessing=False)])
            )

    def read_from_offsets(offsets_df: DataFrame) -> DataFrame:
        return offsets_df.repartition(
            get_shuffle_partitions(offsets_df), "warc_filename"
        ).mapInArrow(read_splits, unverified_df.schema)

    return reconcile_splits(unverified_df, split_bytes, read_from_offsets)
