"""A commit log of small JSON records, stored alongside the data on any file system Spark can write to."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def holds_file(self, name: str) -> bool:
        return self._files.isFile(self._path_type(self._path, name))

    def address(self) -> str:
        """Return the fully qualified path, which resolves to the same location in every application."""
        return self._files.makeQualified(self._path).toString()

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path_type(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        final_path = self._path_type(self._path, name)
        if self.holds(name) or not self._files.rename(temp_path, final_path):
            raise FileExistsError(f"another job wrote {final_path.toString()} first")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on a uniquely named folder that the caller has just created."""
        self._files.delete(self._path, True)


class CommitLog:
    """A log of sequentially versioned records, where the latest record is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = HadoopFolder(spark, path)

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest version and its record, or `(0, None)` if the log is empty."""
        # Versions are contiguous, so an exponential search finds the latest without listing a long history.
        upper_bound = 1
        while self._folder.holds(_file_name(upper_bound)):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._folder.holds(_file_name(n)),
        )
        return version, (
            json.loads(self._folder.read(_file_name(version))) if version else None
        )

    def append(self, base_version: int, record: dict[str, Any]) -> None:
        """Write `record` as version `base_version + 1`. Fails if another job has already written that version."""
        self._folder.publish(_file_name(base_version + 1), json.dumps(record).encode())


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
