"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Files:
    """File system access under a root directory. All names are relative to the root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = str(root).rstrip("/")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path("").getFileSystem(hadoop_conf)

    def location(self, name: str) -> str:
        """Return the full path of a file or directory."""
        return f"{self._root}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.tmp")
        target_path = self._path(name)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode("utf-8"))
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.location(name))

    def _path(self, name: str) -> JavaObject:
        return self._new_path(self.location(name))
