"""Directory operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def release_on_exit(self) -> None:
        """Mark a temporary directory just created by this application for deletion on exit."""
        self._files.deleteOnExit(self._root)

    def release(self) -> None:
        """Delete the directory now, but only if it was marked by `release_on_exit`."""
        if self._files.cancelDeleteOnExit(self._root):
            self._files.delete(self._root, True)

    def create_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._hadoop_path(self._root, name), False).close()

    def move(self, source: str, target: str) -> None:
        """Rename an entry; both paths are relative to this directory."""
        source_path, target_path = (
            self._hadoop_path(self._root, name) for name in (source, target)
        )
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(source_path, target_path):
            raise OSError(f"Could not move {source_path} to {target_path}")
