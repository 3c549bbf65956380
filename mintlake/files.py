"""File helpers built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# On a mounted disk, rename overwrites the target, so check-then-rename must not race across threads.
_RENAME_LOCK = threading.Lock()


def generate_unique_name() -> str:
    """Generate a random name to avoid collisions between runs."""
    return uuid.uuid4().hex[:16]


class Folder:
    """A directory on HDFS, an object store or a mounted disk. ``path`` is its full URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(path)
        self._system = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root_path).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._system.getContentSummary(self._hadoop_path(self.path)).getLength()

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._child(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last file matching a glob pattern in sort order, or None."""
        matches = self._system.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        parent, slash, _ = name.rpartition("/")
        temp_name = f"{parent}{slash}_draft-{generate_unique_name()}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        target = self._child(new_name)
        with _RENAME_LOCK:
            if not self._system.exists(target) and self._system.rename(
                self._child(name), target
            ):
                return
        if self._system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        self._system.delete(self._child(name), True)

    def remove_at_exit(self, name: str) -> None:
        self._system.deleteOnExit(self._child(name))
