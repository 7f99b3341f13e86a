"""Utilities for directories and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Directories created by this process, which are the only ones it may delete.
_MADE_HERE: set[str] = set()


class Folder:
    """A directory accessed through the session's Hadoop file system. Paths are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path_class(path).getFileSystem(self._settings)
        self._root = self._system.makeQualified(self._path_class(path))
        self.uri: str = self._root.toString()

    def create(self, relative_path: str = ".") -> Folder:
        """Create the directory, or a subdirectory, if it does not exist."""
        self._system.mkdirs(self._path(relative_path))
        return self

    def read_text(self, relative_path: str) -> str | None:
        """Return a file's text, or None if the file does not exist."""
        path = self._path(relative_path)
        if not self._system.exists(path):
            return None
        stream = self._system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write to a temporary file and rename it, so readers see either the old or the new contents."""
        temp_path = self._path(f"{relative_path}.draft")
        target_path = self._path(relative_path)
        stream = self._system.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        can_rename_directly = self.uri.startswith("file:") or not self._system.exists(
            target_path
        )
        if not (can_rename_directly and self._system.rename(temp_path, target_path)):
            self._rename_over(temp_path, target_path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        if self._system.exists(self._path(target)) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Cannot move {source} to {target}")

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths matching ``pattern``. Wildcard characters in the root path are escaped."""
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        matches = (
            self._system.globStatus(self._path_class(f"{escaped_root}/{pattern}")) or []
        )
        return sorted(
            match.getPath().toString().removeprefix(f"{self.uri}/") for match in matches
        )

    def size(self, relative_path: str = ".") -> int:
        """Return the total size in bytes of all files in the directory, or in a subdirectory."""
        return self._system.getContentSummary(self._path(relative_path)).getLength()

    def make_own(self, relative_path: str = ".") -> OwnedFolder:
        """Create the directory, or a subdirectory, and return a handle that can delete it. Fail if it exists."""
        path = self._path(relative_path)
        if self._system.exists(path):
            raise FileExistsError(path.toString())
        self._system.mkdirs(path)
        _MADE_HERE.add(path.toString())
        return OwnedFolder(self._system, path)

    def find_own(self, relative_path: str) -> OwnedFolder | None:
        """Return a handle to the subdirectory if this process created it with ``make_own``, otherwise None."""
        path = self._path(relative_path)
        return (
            OwnedFolder(self._system, path) if path.toString() in _MADE_HERE else None
        )

    def _rename_over(self, source: JavaObject, target: JavaObject) -> None:
        """Rename with overwrite, for file systems such as HDFS where a plain rename fails if the target exists."""
        rename_enum = self._hadoop.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.FileContext.getFileContext(
            self._root.toUri(), self._settings
        ).rename(source, target, options)

    def _path(self, relative_path: str) -> JavaObject:
        return self._path_class(self._root, relative_path)


class OwnedFolder:
    """A directory that this process created and may delete."""

    def __init__(self, fs: JavaObject, path: JavaObject) -> None:
        self._system = fs
        self._path = path

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the directory, or only its ``child`` subdirectory if given."""
        self._system.delete(
            self._path.suffix(f"/{child}") if child else self._path, True
        )

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
