"""Read an object store as a table of `bucket`, `object_key` and `content`.

The store is either a table with those columns or a directory with one subdirectory per bucket.
"""

import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from proofmill.functions.arrow import kernel_column
from proofmill.functions.sql import quoted
from proofmill.functions.text import blank, escapes_root
from proofmill.kernels import remote_files
from proofmill.operators.distribution import get_shuffle_partitions
from proofmill.operators.quality import union_by_name
from proofmill.operators.sieve import BROADCAST_KEY_BYTES, join_with_minimal_shuffle
from proofmill.scratch import materialize, materialize_with_metric, scratch_path
from proofmill.sources.files import Source, infer_format, read_table
from proofmill.sources.filesystem import SharedPath
from proofmill.sources.tables import STORED_OBJECTS

HASH_AND_SIZE = ("sha2(content, 256) AS sha256", "bigint(length(content)) AS byte_size")


def is_object_table(store: Source) -> bool:
    return isinstance(store, DataFrame) or infer_format(store) == "parquet"


def open_objects(
    spark: SparkSession, store: Source, requested_keys: DataFrame
) -> DataFrame:
    """Return a store's objects, including at least those matching the (bucket, object_key) pairs in `requested_keys`.

    A directory is never listed or copied: the requested files are checked for existence eagerly, and each is read
    lazily by the task that uses its `content`. A path that escapes its bucket is treated as missing.
    """
    if is_object_table(store):
        return read_table(spark, store, STORED_OBJECTS)
    path_expr = "concat(bucket, '/', object_key)"
    root = SharedPath(spark, store).uri
    is_unsafe = f"{blank('bucket', 'object_key')} OR {escapes_root('object_key')} OR {escapes_root('bucket')}"

    def repartition_by_key(df: DataFrame) -> DataFrame:
        return df.repartition(
            get_shuffle_partitions(requested_keys), "bucket", "object_key"
        )

    safe_keys = repartition_by_key(
        requested_keys.select("object_key", "bucket").filter(
            f"NOT ({is_unsafe} OR contains({path_expr}, char(0)))"
        )
    )
    exists = kernel_column(remote_files.files_exist, "boolean", path_expr, root=root)
    content = kernel_column(
        remote_files.read_files,
        "binary",
        path_expr,
        inflates=True,
        deferrable=True,
        root=root,
    )
    return repartition_by_key(
        materialize(safe_keys.distinct().filter(exists), "locators")
    ).withColumn("content", content)


def list_folder(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively list relative file paths as `name`, including empty and hidden files.

    The traversal is breadth-first, with each level listed on the executors.
    """
    list_entries = partial(
        remote_files.list_folders, root=SharedPath(spark, root_dir).uri
    )
    pending_dirs = spark.sql("SELECT '' AS name")
    num_pending = 1
    files_by_level = []
    while num_pending:
        partitioned_dirs = pending_dirs.repartition(
            min(num_pending, get_shuffle_partitions(pending_dirs))
        )
        entries = partitioned_dirs.mapInArrow(
            list_entries, "name string, is_folder boolean"
        )
        entries, num_pending = materialize_with_metric(
            entries, "listing", "count_if(is_folder)"
        )
        pending_dirs = entries.filter("is_folder").select("name")
        files_by_level.append(entries.filter("NOT is_folder").select("name"))
    return union_by_name(*files_by_level)


def hash_store(spark: SparkSession, store: Source) -> DataFrame:
    """Return every object's `bucket`, `object_key`, `sha256` and `byte_size` without shuffling file contents."""
    if is_object_table(store):
        return read_table(spark, store, STORED_OBJECTS).selectExpr(
            "bucket", "object_key", *HASH_AND_SIZE
        )
    return hash_folder(spark, store)


def hash_folder(spark: SparkSession, store: str) -> DataFrame:
    """Stream and hash every file under a directory, returning the same columns as `hash_store`.

    Top-level files are assigned to the bucket ''.
    """
    files = list_folder(spark, store)
    uri_expr = f"concat({quoted(SharedPath(spark, store).uri)}, '/', name)"
    digest = kernel_column(
        remote_files.digest_files, "bytes bigint, sha256 string", uri_expr
    )
    return (
        files.repartition(get_shuffle_partitions(files), "name")
        .withColumn("file", digest)
        .selectExpr(
            "left(name, instr(name, '/') - 1) AS bucket",
            "substr(name, instr(name, '/') + 1) AS object_key",
            "file.sha256",
            "file.bytes AS byte_size",
        )
    )


class ExportedBucket:
    """A bucket's objects exported as files to the shared scratch directory, for readers that need random access.

    Object keys are not always valid file names, so each file is named by its key's hash.
    `names` maps object keys to file names.
    """

    def __init__(self, objects: DataFrame, bucket: str, only: DataFrame | None = None):
        export_dir = SharedPath(
            objects.sparkSession, scratch_path(objects.sparkSession, "files")
        )
        export_dir.filesystem.mkdirs(export_dir.hadoop_path)
        files = select_bucket_objects(objects, bucket, only).selectExpr(
            "object_key", "sha2(object_key, 256) AS name", "content"
        )
        file_names = files.mapInArrow(
            partial(remote_files.write_files, root=export_dir.uri),
            "object_key string, name string",
        )
        self.folder = export_dir.uri
        self.names = materialize(file_names, "file-names")

    def reader(self) -> remote_files.RangeReader:
        """Return a function that reads byte ranges by object key."""
        read_range = remote_files.make_range_reader(self.folder)
        return lambda key, *args: read_range(
            hashlib.sha256(key.encode()).hexdigest(), *args
        )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting file contents.

    Spark would decide based on the compressed size, which does not bound the size in memory.
    """
    return df.hint("merge")


def select_bucket_objects(
    objects: DataFrame,
    bucket: str,
    only: DataFrame | None = None,
    usual: Mapping[str, str] | None = None,
    broadcast_bytes: int = BROADCAST_KEY_BYTES,
) -> DataFrame:
    """Select one bucket's `object_key` and `content`, computing `sha256` and `byte_size` at scan time.

    A join that does not use `content` therefore avoids shuffling it. If `only` is given, just the objects matching
    its keys are hashed and returned, along with its other columns. Matching uses `join_with_minimal_shuffle`.
    """
    objects = objects.filter(f"bucket = {quoted(bucket)}").select(
        "object_key", "content"
    )
    if only is not None:
        objects = join_with_minimal_shuffle(
            objects,
            only.distinct(),
            "object_key",
            usual=usual,
            broadcast_bytes=broadcast_bytes,
        )
    return objects.selectExpr("*", *HASH_AND_SIZE)
