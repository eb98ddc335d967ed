"""Helpers for folders and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()
        self._own: set[str] = set()

    def locate(self, name: str) -> str:
        """Return an entry's full URI. A name that is already a URI is returned unchanged."""
        return name if ":/" in name else f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._files.exists(self._path(name))

    def entries(self, name: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(name))
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def make_folder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._path(name))

    def new_name(self, parent: str) -> str:
        """Generate a unique path under ``parent`` that ``remove_if_own`` is allowed to delete."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete a folder only if it or its parent came from this instance's ``new_name``."""
        if name in self._own or name.rpartition("/")[0] in self._own:
            self._files.delete(self._path(name), True)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(temp_path, self._path(name))

    def _path(self, name: str):
        return self._new_path(self.locate(name))
