"""Small-file I/O on any file system that Spark supports. This module never deletes files."""

import bisect
import itertools
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the same table or journal first."""


class Folder:
    """A path accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        return self._files.isFile(self._at(""))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._at(pattern)) or []
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def signature(self) -> str:
        """Return a fingerprint that changes when a file is added, removed or rewritten."""
        summary = self._files.getContentSummary(self._at(""))
        status = self._files.getFileStatus(self._at(""))
        return f"{summary.getFileCount()}:{summary.getLength()}:{status.getModificationTime()}"

    def move_if_present(self, name: str, new_name: str) -> None:
        source = self._at(name)
        target = self._at(new_name)
        if self._files.exists(source):
            self._files.mkdirs(target.getParent())
            if self._files.exists(target) or not self._files.rename(source, target):
                raise ConcurrentWriteError(
                    f"{self.path}/{new_name} was written by another job"
                )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(f"{self.path}/{name} was written by another job")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class Journal:
    """An append-only log of sequentially numbered JSON files. The latest entry is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty.

        Entry numbers are contiguous, so a binary search avoids listing the directory.
        """

        def is_missing(number: int) -> bool:
            return not self._folder.exists(f"{number:010}.json")

        upper_bound = next(
            2**power for power in itertools.count() if is_missing(2**power)
        )
        return (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, number: int | None = None) -> dict[str, Any]:
        """Read an entry, defaulting to the latest. Entry 0 is empty."""
        number = self.last_number() if number is None else number
        return (
            json.loads(self._folder.read_text(f"{number:010}.json")) if number else {}
        )

    def add(self, entry: dict[str, Any], number: int | None = None) -> None:
        """Append an entry. Fails if another writer has already committed the given ``number``."""
        number = self.last_number() + 1 if number is None else number
        self._folder.publish_text(
            f"{number:010}.json", json.dumps(entry, indent=1, default=str)
        )
