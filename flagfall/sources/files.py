"""File operations built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool


class FileSystemClient:
    """Client for the file systems configured in a Spark session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    @staticmethod
    def literal(path: str) -> str:
        """Escape glob characters in ``path`` so that readers match it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def modified(self, path: str) -> datetime:
        """Return the modification time in UTC. A directory uses its first file's, as object stores record none for it."""
        fs, hadoop_path = self._resolve(path)
        status = next(
            (status for status in fs.listStatus(hadoop_path) if status.isFile()), None
        )
        return datetime(1970, 1, 1) + timedelta(
            milliseconds=status.getModificationTime() if status else 0
        )

    def children(self, directory: str) -> list[FileEntry]:
        """List directory entries sorted by name, excluding those Spark treats as hidden (``_SUCCESS``, ``.crc``)."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"there is no folder {directory}")
        entries = (
            FileEntry(
                status.getPath().getName(),
                status.getPath().toString(),
                status.isDirectory(),
            )
            for status in fs.listStatus(hadoop_path)
        )
        return sorted(
            (entry for entry in entries if not entry.name.startswith(("_", "."))),
            key=lambda e: e.name,
        )

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match ``pattern``."""
        fs, hadoop_path = self._resolve(f"{self.literal(directory)}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def touch(self, path: str) -> None:
        """Create an empty file and its parent directories, unless the file already exists."""
        fs, hadoop_path = self._resolve(path)
        fs.createNewFile(hadoop_path)

    def remove_own(self, directory: str) -> None:
        """Recursively delete a working directory. Only the run that named and created it may call this."""
        fs, hadoop_path = self._resolve(directory)
        fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"cannot move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small file to a temporary path and rename it, so that ``path`` never holds a partial write."""
        temp_path = f"{path}.partial"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
