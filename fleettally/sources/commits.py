"""Atomic writes using a commit log.

Spark's overwrite mode deletes the old data before the new data is complete, and its appends become
visible one file at a time. Jobs instead write each result to a new directory and then publish a
small, numbered JSON commit file listing the current directories. A failure at any point leaves the
last committed state intact, and commits are never deleted or modified.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._to_hadoop = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._to_hadoop(self.path).getFileSystem(self._settings)

    def child(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether this directory, or the named entry in it, exists."""
        return self._files.exists(self._to_hadoop(self.child(name)))

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's non-hidden entries, sorted. Empty if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._to_hadoop(self.child(name)))
        entries = (status.getPath().getName() for status in statuses)
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._to_hadoop(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        tmp_path = self._to_hadoop(self.child(f".draft-{uuid.uuid4().hex}"))
        stream = self._files.create(tmp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            tmp_path, self._to_hadoop(self.child(name))
        ):
            raise FileExistsError(f"another writer has created {self.child(name)}")

    def mirror(self, name: str, target: str) -> None:
        """Copy a file in this directory to ``target``, replacing it with an atomic rename."""
        is_local = self._files.getUri().getScheme() == "file"
        # Use the raw local file system, since a checksum file would need a second rename.
        fs = self._files.getRawFileSystem() if is_local else self._files
        source_path = self._to_hadoop(self.child(name))
        tmp_path = self._to_hadoop(self.child(f".draft-{uuid.uuid4().hex}"))
        self._hadoop.FileUtil.copy(fs, source_path, fs, tmp_path, False, self._settings)
        if not is_local:
            context = self._hadoop.FileContext.getFileContext(
                fs.getUri(), self._settings
            )
            overwrite_options = getattr(self._hadoop, "Options$Rename").values()
            context.rename(tmp_path, self._to_hadoop(target), overwrite_options)
        elif not fs.rename(tmp_path, self._to_hadoop(target)):
            raise OSError(f"{target} can't be replaced")


class CommitLog:
    """A versioned log of one dataset's state. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._log = Folder(spark, self.root.child("_commits"))
        self._count: int | None = None

    def count(self) -> int:
        """Return the number of commits, which is also the next commit's version."""
        if self._count is None:
            self._count = len(self._log.names())
        while self._log.exists(_commit_file_name(self._count)):
            self._count += 1
        return self._count

    def state(self) -> dict[str, Any]:
        """Return the latest committed state, or an empty dict if there are no commits."""
        count = self.count()
        return (
            json.loads(self._log.read_text(_commit_file_name(count - 1)))
            if count
            else {}
        )

    def begin(self) -> tuple[int, str]:
        """Return the next commit's version and a unique directory, relative to the root."""
        version = self.count()
        # Without the "t" prefix, Spark spends minutes parsing an ID like 417e61355948 as a number.
        return version, f"commit_no={version}/commit_try=t{uuid.uuid4().hex[:12]}"

    def publish(self, version: int, state: dict[str, Any]) -> None:
        """Commit ``state``. Fails if another writer has already committed this version."""
        self._log.create_text(_commit_file_name(version), json.dumps(state))


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
