"""Read and write small metadata files, such as manifests, on any file system that Spark supports."""

import json
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path)

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._path)

    @cached_property
    def filesystem(self):
        return self.hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every executor."""
        return self.filesystem.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.filesystem.listStatus(self.hadoop_path)
        )

    def rename_to(self, target: "SharedPath") -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists() or not self.filesystem.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(f"could not rename {self} to {target}")

    def read_json(self):
        stream = self.filesystem.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content) -> None:
        """Create the JSON file atomically, so that readers never see a partial write."""
        text = json.dumps(content, indent=2, ensure_ascii=False, default=str)
        temp_path = SharedPath(self._spark, f"{self._path}.{uuid.uuid4().hex}.tmp")
        stream = self.filesystem.create(temp_path.hadoop_path, False)
        try:
            stream.write(bytearray(f"{text}\n".encode()))
        finally:
            stream.close()
        temp_path.rename_to(self)
