"""File system operations on any storage that Spark supports: local disk, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._filesystem.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file. The path must exist."""
        return self._filesystem.getFileStatus(self._path).isFile()

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this folder."""
        return self._filesystem.exists(self._path.suffix(f"/{relative_path}"))

    def children(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        entries = self._filesystem.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def children_holding(self, name: str) -> set[str]:
        """Return the names of the subfolders that contain ``name``, using a single glob call."""
        entries = self._filesystem.globStatus(self._path.suffix(f"/*/{name}")) or []
        return {entry.getPath().getParent().getName() for entry in entries}

    def move(self, name: str, target: Folder) -> None:
        """Rename a file into ``target`` on the same file system, so it appears atomically."""
        if not self._filesystem.rename(
            *(folder._path.suffix(f"/{name}") for folder in (self, target))
        ):
            raise OSError(f"{name} could not be moved to {target._path.toString()}")

    def create(self) -> None:
        """Create the folder, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._filesystem.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        self.create()
        self._filesystem.deleteOnExit(self._path)

    def delete(self) -> None:
        """Delete the folder recursively. Use only for temporary data created by the running job."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)
