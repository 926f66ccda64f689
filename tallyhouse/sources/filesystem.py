"""Basic file operations on any storage that Spark supports."""

from __future__ import annotations

import posixpath
import re
from contextlib import closing
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

# As in Spark, a leading underscore or dot marks a temporary or metadata file.
VISIBLE_FILES_GLOB = "[^_.]*"


class FileSystem:
    """Wraps the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def arrow_uri(self, path: str) -> str:
        """Return ``path`` as a PyArrow-compatible URI, for tasks that open files directly."""
        uri = re.sub(r"^s3[an]:", "s3:", self.qualified(path))
        return quote(uri, safe="/:@")

    def names(self, folder: str, pattern: str = VISIBLE_FILES_GLOB) -> list[str]:
        """Return the sorted entry names that match a glob, or ``[]`` if the folder is missing."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder), self._glob(pattern))
        return sorted(entry.getPath().getName() for entry in entries)

    def count_files(self, path: str) -> int:
        """Count the visible entries in a folder, or return 1 if ``path`` is a file."""
        if self._fs.getFileStatus(self._path(path)).isFile():
            return 1
        return len(
            self._fs.listStatus(self._path(path), self._glob(VISIBLE_FILES_GLOB))
        )

    def total_bytes(self, path: str) -> int:
        """Return the size of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{posixpath.dirname(path)}/_draft-{uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Return a unique path under ``parent`` for this run to write to."""
        folder = f"{parent}/{prefix}-{uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a folder, raising unless it came from this instance's :meth:`new_folder`."""
        if folder not in self._own_folders:
            raise PermissionError(f"{folder} was not made by this run")
        self._fs.delete(self._path(folder), True)
        self._own_folders.remove(folder)

    def modified_millis(self, pattern: str) -> list[int]:
        """Return the modification times of the files that match a glob, ordered by path."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [status.getModificationTime() for status in statuses]

    def set_modified_millis(self, path: str, millis: int) -> None:
        """Set a file's modification time. Object stores ignore this."""
        self._fs.setTimes(self._path(path), millis, -1)
