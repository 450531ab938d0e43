"""Publish multiple tables atomically.

Every run writes a new numbered directory under the output directory and commits it by writing `manifest.json`
last. The current release is the latest directory that has a manifest. A failed or interrupted run is therefore
invisible to readers, stale tables never carry over into a later release, and nothing is ever
overwritten or deleted.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from proofmill import __version__
from proofmill.errors import DataQualityError
from proofmill.functions.sql import exprs
from proofmill.session import run_concurrently
from proofmill.sources.files import infer_format, read_table, write_table
from proofmill.sources.filesystem import SharedPath
from proofmill.sources.tables import Table

MANIFEST = "manifest.json"
_RUN_FOLDER_PATTERN = re.compile(r"run-(\d{8})-[0-9a-f]+")


class Release:
    """One run's tables and manifest."""

    def __init__(
        self, spark: SparkSession, folder: SharedPath, manifest: dict[str, Any]
    ):
        self.spark = spark
        self.folder = folder
        self.manifest = manifest

    def path(self, name: str, file_format: str | None = None) -> str:
        """Return a table's path, defaulting to the first format it was written in."""
        return str(
            self.folder
            / f"{name}.{file_format or self.manifest['tables'][name]['formats'][0]}"
        )

    def rows(self, name: str) -> int:
        return self.manifest["tables"][name]["rows"]

    def table(self, name: str, file_format: str | None = None) -> DataFrame:
        """Read a table using the schema recorded in the manifest."""
        table_def = Table(name, self.manifest["tables"][name]["columns"])
        path = self.path(name, file_format)
        if infer_format(path) == "parquet":
            return self.spark.read.schema(table_def.schema).parquet(path)
        return read_table(self.spark, path, table_def)

    def write(self, **tables_by_format: Mapping[str, DataFrame]) -> "Release":
        """Write the `parquet=`, `csv=` and `jsonl=` tables concurrently, collecting row counts during the write."""

        def write_and_count(name: str, file_format: str, df: DataFrame) -> int:
            observation = Observation()
            write_table(
                df.observe(observation, *exprs("count(*) AS rows")),
                self.path(name, file_format),
            )
            return observation.get["rows"]

        writes = [
            (name, fmt, df)
            for fmt, tables in tables_by_format.items()
            for name, df in tables.items()
        ]
        row_counts = run_concurrently(
            self.spark, *(partial(write_and_count, *args) for args in writes)
        )
        for (name, file_format, df), row_count in zip(writes, row_counts):
            entry = self.manifest["tables"].setdefault(
                name, {"formats": [], "rows": row_count, "columns": dict(df.dtypes)}
            )
            entry["formats"].append(file_format)
        return self

    def declare_keys(self, **keys_by_table: Sequence[str]) -> "Release":
        """Record primary key columns in the manifest, for tables whose key is not obvious."""
        for name, key_columns in keys_by_table.items():
            self.manifest["tables"][name]["key"] = list(key_columns)
        return self

    def declare_sql(
        self, table_aliases: Mapping[str, str], functions: Mapping[str, str]
    ) -> "Release":
        """Record SQL table aliases and the function definitions for the release's rules in the manifest."""
        self.manifest["sql"] = {
            "names": dict(table_aliases),
            "functions": dict(functions),
        }
        return self

    def publish(self, job: str, **metadata: Any) -> "Release":
        """Write the manifest, which makes this the current release."""
        self.manifest.update(
            metadata,
            job=job,
            library_version=__version__,
            published_at=datetime.now(UTC).isoformat(),
        )
        (self.folder / MANIFEST).write_json(self.manifest)
        return self


def _list_run_folders(output_dir: SharedPath) -> list[re.Match]:
    return [
        run
        for name in output_dir.names()
        if (run := _RUN_FOLDER_PATTERN.fullmatch(name))
    ]


def new_release(spark: SparkSession, output_dir: str) -> Release:
    """Return an empty release with the next run number. Its directory is not created until a table is written."""
    root = SharedPath(spark, output_dir)
    run_number = 1 + max((int(run[1]) for run in _list_run_folders(root)), default=0)
    return Release(
        spark, root / f"run-{run_number:08d}-{uuid.uuid4().hex[:8]}", {"tables": {}}
    )


def current_release(spark: SparkSession, output_dir: str) -> Release | None:
    """Return the latest fully published release, or None if there is none."""
    root = SharedPath(spark, output_dir)
    for run in reversed(_list_run_folders(root)):
        if (root / run[0] / MANIFEST).exists():
            return Release(spark, root / run[0], (root / run[0] / MANIFEST).read_json())
    return None


def require_release(spark: SparkSession, output_dir: str) -> Release:
    """Return the current release, or raise `DataQualityError` if there is none."""
    if (release := current_release(spark, output_dir)) is None:
        raise DataQualityError(f"{output_dir} holds no release")
    return release
