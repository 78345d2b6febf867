"""File operations for table storage, on any file system that Spark supports."""

from __future__ import annotations

import os
import re
from contextlib import suppress
from functools import partial
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_RENAME_LOCK = Lock()


class FolderSize(NamedTuple):
    """The number of files under a path and their total size in bytes."""

    files: int
    bytes: int


class FileSystem:
    """A wrapper around the Hadoop file system for a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._java = partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(path))

    def values(self, directory: str, column: str) -> list[str]:
        """Return the partition values from a directory's `column=value` subdirectories."""
        # Fetch the listing as a single string, because each JVM round trip costs more than the listing itself.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._hadoop.listStatus(self._path(directory))
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return re.findall(
            rf"/{re.escape(directory.rpartition('/')[2])}/{column}=([^/,]+)[,}}]",
            listing,
        )

    def folders_with(self, directory: str, file_name: str) -> list[str]:
        """Return the names of the subdirectories that contain `file_name`."""
        statuses = (
            self._hadoop.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        names = sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return [
            name for name in names if self.exists(f"{directory}/{name}/{file_name}")
        ]

    def size(self, path: str) -> FolderSize:
        """Return the file count and total size of a file or directory tree."""
        summary = self._hadoop.getContentSummary(self._path(path))
        return FolderSize(summary.getFileCount(), summary.getLength())

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically create a small file if it does not exist, and return whether it was created.

        Only one concurrent writer per path succeeds. This holds across applications on HDFS and mounted disks.
        On an object store without atomic rename, it only holds across the threads of one application.
        """
        temp_path = self._path(f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}")
        target_path = self._path(path)
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._hadoop.getUri().getScheme() == "file":
                # Try a hard link first: unlike a local rename, it cannot overwrite a concurrent writer's file.
                with suppress(OSError):
                    os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
                    return True
            with _RENAME_LOCK:
                return not self._hadoop.exists(target_path) and self._hadoop.rename(
                    temp_path, target_path
                )
        finally:
            self._hadoop.delete(temp_path, False)

    def delete_folder(self, path: str) -> None:
        """Recursively delete a directory. Callers only delete directories they created in the same run."""
        self._hadoop.delete(self._path(path), True)
