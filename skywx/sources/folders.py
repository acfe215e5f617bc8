"""Path utilities for any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """Wrapper around the Hadoop FileSystem API for file operations other than DataFrame reads and writes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_local(self) -> bool:
        return self._files.getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def as_stream_input(self) -> str:
        """Return the path for a streaming file source, which accepts a single file only as a glob pattern."""
        if not self.is_file():
            return self._text
        return f"{self._text[:-1]}[{self._text[-1]}]"

    def make_folder(self) -> SharedPath:
        self._files.mkdirs(self._path)
        return self

    def make_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    def move_to(self, target: SharedPath) -> None:
        """Move this path to ``target`` with a single rename; fail if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def set_time(self, epoch_ms: int) -> None:
        """Set the modification time; fail on a file system that would silently ignore it."""
        self._files.setTimes(self._path, epoch_ms, -1)
        if self._files.getFileStatus(self._path).getModificationTime() != epoch_ms:
            raise OSError(
                f"the file system of {self} does not keep modification times to the millisecond"
            )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file; fail if it already exists."""
        temp_file = SharedPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
