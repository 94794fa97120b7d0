"""File operations that the DataFrame API lacks, built on Spark's Hadoop FileSystem."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which tasks can open with PyArrow."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path is missing."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def draft(self) -> SharedPath:
        """Return a new hidden sibling path for staging output. Commit it with :meth:`adopt`."""
        parent_dir = posixpath.dirname(self._text)
        return SharedPath(
            self._spark, posixpath.join(parent_dir, f"_draft-{uuid.uuid4().hex}")
        )

    def adopt(self, staging_path: SharedPath) -> None:
        """Rename completed staging output to this path, so readers never see a partial write."""
        if self.exists() or not self._fs.rename(staging_path._path, self._path):
            raise FileExistsError(f"{self} was written by another job in the meantime")

    def write_json(self, content: Any) -> None:
        """Atomically write ``content`` as JSON. The file must not already exist."""
        staging_path = self.draft()
        stream = self._fs.create(staging_path._path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.adopt(staging_path)

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class ScratchFolder(SharedPath):
    """A directory with a unique random name. This is the only path type that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "scratch"):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
