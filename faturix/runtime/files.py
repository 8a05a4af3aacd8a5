"""Path and file utilities for any file system Spark reads from: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join ``directory`` and ``parts`` into a slash-separated path."""
    return "/".join([str(directory).rstrip("/"), *parts])


def unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._path(str(path)).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(str(path))).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names directly in ``directory``, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        entries = self._fs.listStatus(self._path(directory))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def read(self, path: str, max_bytes: int = 2**31 - 1) -> bytes:
        """Read up to ``max_bytes`` of a file into memory. Only small files should be read in full."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def replace_file(self, source: str, target: str) -> None:
        """Replace the file ``target`` with ``source`` in a single overwriting rename."""
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        context = context_cls.getFileContext(self._fs.getUri(), self._settings)
        context.rename(self._path(source), self._path(target), options)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory in ``parent`` and delete it when the context exits."""
        directory = join(parent, unique_name(prefix))
        self.make_folder(directory)
        try:
            yield directory
        finally:
            self._fs.delete(self._path(directory), True)

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
        directory = join(parent, unique_name(prefix))
        self.make_folder(directory)
        self._fs.deleteOnExit(self._path(directory))
        return directory
