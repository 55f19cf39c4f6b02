"""Read and write small metadata files on any Hadoop file system configured for Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark_context: SparkContext, path: str):
        self._path_class = getattr(spark_context._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark_context._jsc.hadoopConfiguration())

    def location(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the names of files and subdirectories, without recursing."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def files(self) -> Iterator[tuple[list[str], str, int]]:
        """Recursively yield each file's relative path components, URI and size in bytes."""
        stack = [([], self._path)]
        while stack:
            parent_parts, folder = stack.pop()
            for status in self._files.listStatus(folder):
                path = status.getPath()
                if status.isDirectory():
                    stack.append(([*parent_parts, path.getName()], path))
                else:
                    yield [
                        *parent_parts,
                        path.getName(),
                    ], path.toUri().toString(), status.getLen()

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> bool:
        return self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._child(f"pending-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

        # A failed rename either returns false or raises, depending on the file system.
        try:
            if self.contains(name) or not self._files.rename(
                temp_path, self._child(name)
            ):
                raise OSError(f"could not create {name} in {self._path}")
        except (OSError, Py4JJavaError):
            if self.contains(name):
                return False
            raise
        return True

    def signature(self) -> str:
        """Return a fingerprint of the directory's path, modification time, file count and total size."""
        status = self._files.getFileStatus(self._path)
        summary = self._files.getContentSummary(self._path)
        return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._files.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def child_for_block(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the `with` block exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._files.delete(child, True)

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def _new_child(self, prefix: str):
        child = self._child(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(child)
        return child
