"""Directory listing, renaming and small JSON file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A minimal ``pathlib``-style wrapper for a path on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this exact path."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def last_match(self) -> SharedPath | None:
        """Return the last path, in name order, matching this glob pattern, or None if none do."""
        matches = self._fs.globStatus(self._path)
        return (
            SharedPath(self._spark, matches[-1].getPath().toString())
            if matches
            else None
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if this path exists, to avoid overwriting earlier output."""
        if self.exists():
            raise FileExistsError(f"output already exists: {self}")

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def rename(self, target: SharedPath) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        target.require_absent()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        with closing(self._fs.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, content: Any) -> None:
        """Write a small JSON file, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(
                bytearray(json.dumps(content, indent=1, sort_keys=True), "utf-8")
            )
