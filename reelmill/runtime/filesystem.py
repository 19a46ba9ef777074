"""Access to any file system the session can read: HDFS, object stores or local disk."""

from pyspark.sql import SparkSession


class HadoopPath:
    """Wrapper around a Hadoop ``Path`` and its ``FileSystem``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def mounted_path(self) -> str | None:
        """Return the OS path, or None if the path is not on a local or mounted disk."""
        uri = self._filesystem.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def create_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        ]

    def move_to(self, target: "HadoopPath") -> None:
        if not self._filesystem.rename(self._path, target._path):
            raise OSError(f"Could not rename {self._path} to {target._path}.")

    def delete(self) -> None:
        """Delete the directory recursively. Use only on scratch directories created by this run."""
        self._filesystem.delete(self._path, True)
