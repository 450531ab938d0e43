"""An append-only journal that preserves expensive results when a run is interrupted."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from proofmill.kernels.remote_files import resolve, write_atomically
from proofmill.sources.filesystem import SharedPath


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def append_to_journal(df: DataFrame, journal_dir: str) -> DataFrame:
    """Write `df` as a new journal entry and return a DataFrame that reads it back.

    Each task's file is committed atomically when that task finishes, without waiting for the job commit.
    """
    entry_path = f"{journal_dir}/{uuid.uuid4().hex}"
    df.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(
        entry_path
    )
    return df.sparkSession.read.schema(df.schema).parquet(entry_path)


class JournalEntry:
    """A journal entry written directly by a running task, with the same layout as a committed Spark write."""

    def __init__(self, uri: str):
        self._filesystem, self._folder = resolve(uri)

    def exists(self) -> bool:
        return self._filesystem.get_file_info(f"{self._folder}/part.parquet").is_file

    def write(self, arrow_table: pa.Table) -> None:
        pq.write_table(arrow_table, buffer := pa.BufferOutputStream())
        write_atomically(
            self._filesystem, f"{self._folder}/part.parquet", buffer.getvalue()
        )
        write_atomically(self._filesystem, f"{self._folder}/_SUCCESS", b"")


def read_journal(spark: SparkSession, journal_dir: str, schema: str) -> DataFrame:
    """Read all journal entries written so far."""
    if not SharedPath(spark, journal_dir).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(journal_dir, recursiveFileLookup=True)
