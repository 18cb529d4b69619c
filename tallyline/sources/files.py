"""Marker file I/O and directory listing on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._entry(name))

    def names(self, subdir: str | None = None) -> list[str]:
        """List the sorted entry names in this directory or in ``subdir``, non-recursively."""
        directory = self._entry(subdir) if subdir else self._root
        if not self._fs.exists(directory):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(directory)
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file in place. Not atomic: an interruption can leave it empty."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file in place. Like ``write_text``, this is not atomic."""
        stream = self._fs.create(self._entry(name), True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"_{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if ``new_name`` already exists."""
        if self.has(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def move(self, name: str, target: "Folder") -> None:
        """Move a file or subdirectory to the same relative path in ``target``, failing if it exists."""
        destination = target._entry(name)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._entry(name), destination
        ):
            raise OSError(f"cannot move {name} from {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a new staging directory, which is deleted on success and kept on failure."""
        name = f"staged-{uuid.uuid4().hex}"
        yield name
        self._fs.delete(self._entry(name), True)
