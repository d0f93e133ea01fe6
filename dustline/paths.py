"""Path utilities for any file system that Spark can write to."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._java = partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it for input files."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of directory entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def files(self, pattern: str) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time (ms) of each file in this directory that matches a glob."""
        matches = (status for status in self._matches(pattern) if status.isFile())
        return [
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
            for status in matches
        ]

    def count(self, pattern: str) -> int:
        """Count the directory entries that match a glob pattern."""
        return len(self._matches(pattern))

    def require_replaceable(
        self, extension: str, partition_column: str | None = None
    ) -> None:
        """Raise if the path contains anything but previous output, since overwriting would delete it."""
        output_count = self.count(
            f"{partition_column}=*" if partition_column else f"part-*.{extension}"
        )
        if self.is_file() or self.count("[!_.]*") > output_count:
            raise ValueError(
                f"{self.qualified()} holds other data, so it is not overwritten"
            )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self.qualified()}")

    @contextmanager
    def temporary(self) -> Iterator["Location"]:
        """Yield this location, which must not exist yet, and delete it if the block succeeds."""
        if self.exists():
            raise FileExistsError(self.qualified())
        yield self
        self._files.delete(self._path, True)

    def _matches(self, pattern: str) -> Sequence:
        # Hadoop's built-in globbing fails if any name in the directory contains a colon.
        if not self._files.isDirectory(self._path):
            return []
        return self._files.listStatus(
            self._path, self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        )
