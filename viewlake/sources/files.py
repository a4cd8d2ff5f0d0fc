"""File and directory operations on any Hadoop-compatible file system. None of them delete data."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system of `root`, using the Spark session's configuration."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        return sorted(self._entries(directory)) if self.exists(directory) else []

    def sizes(self, directory: str) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file under a directory, recursively."""
        sizes = {}
        for name, status in self._entries(directory).items():
            path = f"{directory}/{name}"
            sizes |= (
                self.sizes(path) if status.isDirectory() else {path: status.getLen()}
            )
        return sizes

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to `target`, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, directory: str, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{directory}/_{name}"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, f"{directory}/{name}")

    def _entries(self, directory: str) -> dict[str, JavaObject]:
        statuses = self._system.listStatus(self._path(directory))
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }

    def _path(self, path: str) -> JavaObject:
        return self._path_class(path)
