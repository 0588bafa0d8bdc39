"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system the session can access: local, HDFS or an object store.

    All names are relative to the directory. Deletion is intentionally unsupported.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self._uri = uri
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path("").getFileSystem(hadoop_conf)

    def _path(self, name: str):
        return self._path_class(f"{self._uri}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory itself, or ``name`` inside it, exists."""
        return self._files.exists(self._path(name))

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path("")).toUri().toString()

    def create(self) -> str:
        """Create the directory if it does not exist and return its :meth:`uri`."""
        self._files.mkdirs(self._path(""))
        return self.uri()

    def names(self) -> list[str]:
        """Return the sorted child names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid a Py4J call per child.
        statuses = self._files.listStatus(self._path(""))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        joined_paths = path_seq.mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def size(self, name: str) -> int:
        """Return the total size of ``name`` in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Raises if it already exists."""
        with closing(self._files.create(self._path(name), False)) as stream:
            stream.write(text.encode())

    def mark(self, name: str) -> None:
        """Create an empty marker file, which appears atomically on every storage backend."""
        self._files.create(self._path(name), False).close()

    def move(self, name: str, new_name: str) -> None:
        """Move a file. Idempotent: repeating a completed move is a no-op."""
        source = self._path(name)
        target = self._path(new_name)
        if not self._files.exists(source) and self._files.exists(target):
            return
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            raise OSError(f"Could not move {name} to {new_name} in {self._uri}")
