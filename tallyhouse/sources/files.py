"""File operations that Spark's readers and writers do not provide, for any Hadoop file system.

Only paths created by this process can be deleted, never ones that come from a caller, a config or a manifest.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

_own_folders: set[str] = set()


class HadoopFileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's non-hidden entry names in sorted order, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a new file atomically. An existing file is never overwritten."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def modified_at(self, path: str) -> float:
        """Return the latest modification time of a path or any file under it, in epoch seconds."""
        fs, hadoop_path = self._locate(path)
        latest_ms = fs.getFileStatus(hadoop_path).getModificationTime()
        files = fs.listFiles(hadoop_path, True)
        while files.hasNext():
            latest_ms = max(latest_ms, files.next().getModificationTime())
        return latest_ms / 1000

    def new_folder(self, parent: str) -> str:
        """Return a unique path under ``parent`` and register it as owned, so this process can ``remove`` it."""
        directory = f"{parent}/{uuid.uuid4().hex}"
        _own_folders.add(directory)
        return directory

    def is_own(self, path: str) -> bool:
        """Return whether a path is a directory from ``new_folder`` or a direct child of one."""
        return path in _own_folders or posixpath.dirname(path) in _own_folders

    def move(self, source: str, target: str) -> None:
        """Rename a directory to a path that does not exist. This process owns the target only if it owned the source."""
        fs, source_path = self._locate(source)
        fs.mkdirs(self._path(target).getParent())
        if fs.exists(self._path(target)) or not fs.rename(
            source_path, self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")
        (_own_folders.add if source in _own_folders else _own_folders.discard)(target)
        _own_folders.discard(source)

    def remove(self, directory: str) -> None:
        if not self.is_own(directory):
            raise PermissionError(f"{directory} was not made by this run")
        fs, hadoop_path = self._locate(directory)
        fs.delete(hadoop_path, True)
        _own_folders.discard(directory)

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
        directory = f"{parent}/temporary-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return directory

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
