"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Results reused by multiple branches or loop iterations are written there as Parquet. This truncates
lineage, tolerates executor loss, enables column pruning in each branch and gives the planner
actual sizes instead of estimates.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from proofmill.functions.sql import exprs
from proofmill.sources.filesystem import SharedPath
from proofmill.workers import is_local

# Dictionary encoding is wasted on high-cardinality IDs and hashes, and nothing depends on _SUCCESS markers.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_SCOPE_PROPERTY = "proofmill.scratch.scope"
_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="proofmill-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch subfolder, which is deleted on exit."""
    with _lock:
        root = _get_checkpoint_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            folder = SharedPath(spark, root) / f"proofmill-{uuid.uuid4().hex}"
            folder.filesystem.mkdirs(folder.hadoop_path)
            folder.filesystem.deleteOnExit(folder.hadoop_path)
            _application_folders[key] = str(folder)
        return _application_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage without creating it."""
    parent = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or _get_application_folder(spark)
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write intermediate tables created inside the block to a new folder, and delete it on exit."""
    sc = spark.sparkContext
    previous_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_folder = SharedPath(spark, scratch_path(spark, "job"))
    scope_folder.filesystem.mkdirs(scope_folder.hadoop_path)
    sc.setLocalProperty(_SCOPE_PROPERTY, str(scope_folder))
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope)
        scope_folder.filesystem.delete(scope_folder.hadoop_path, True)


def _write_and_reload(
    df: DataFrame, path: str, rows_per_file: int = 0, compression: str | None = None
) -> DataFrame:
    df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, label: str, rows_per_file: int = 0, compression: str | None = None
) -> DataFrame:
    """Eagerly write `df` to Parquet and return a scan of the result. A `rows_per_file` of 0 means no limit."""
    return _write_and_reload(
        df, scratch_path(df.sparkSession, label), rows_per_file, compression
    )


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build_fn` and delete any intermediate tables it created."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_and_reload(build_fn(), path)


def materialize_with_metric(
    df: DataFrame, label: str, metric_expr: str
) -> tuple[DataFrame, float]:
    """Materialize `df` and also return an aggregate metric observed during the write (0 if null)."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *exprs(f"{metric_expr} AS value")), label
    )
    return materialized_df, observation.get["value"] or 0
