"""Access to small control files on the cluster's file system through the session's Hadoop client."""

import json
import time
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first."""


class Files:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(str(root)).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root: str = self._fs.makeQualified(self._path(str(root))).toString()

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, sorted."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        )

    def last(self, pattern: str) -> str | None:
        """Return the last matching path in sorted order, or None."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under ``directory``."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def ages(self, directory: str) -> dict[str, float]:
        """Return the seconds since each file in ``directory`` was last modified, keyed by path."""
        return {
            status.getPath().toString(): time.time()
            - status.getModificationTime() / 1000
            for status in self._fs.listStatus(self._path(directory))
        }

    def read_text(self, path: str) -> str:
        """Return the entire contents of a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, path: str, n_bytes: int) -> bytes:
        """Return up to ``n_bytes`` bytes from the start of a file of any size."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small file, creating any missing parent directories."""
        stream = self._fs.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, which must not exist yet."""
        target = self._path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path(staging_path), target
        ):
            raise ConcurrentWriteError(f"{path} was written by someone else.")

    def remove_file(self, path: str) -> None:
        """Delete a single file written by this run, such as its lease."""
        self._fs.delete(self._path(path), False)


class CommitLog:
    """A log of numbered JSON commit records. The latest lists the files that make up a table or model."""

    def __init__(self, fs: Files, directory: str):
        self._files = fs
        self._folder = f"{directory}/_commits"

    def latest(self) -> dict[str, Any] | None:
        """Return the latest commit record, or None if the log is empty."""
        latest_path = self._files.last(f"{self._folder}/*.json")
        return json.loads(self._files.read_text(latest_path)) if latest_path else None

    def read(self, number: int) -> dict[str, Any]:
        """Return the commit record with the given number."""
        return json.loads(self._files.read_text(f"{self._folder}/{number:010d}.json"))

    def commit(self, record: dict[str, Any]) -> None:
        """Atomically write a commit record under its ``number``."""
        staging_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        self._files.write_text(staging_path, json.dumps(record))
        self._files.publish(
            staging_path, f"{self._folder}/{record['number']:010d}.json"
        )
