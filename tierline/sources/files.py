"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(location)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
        statuses = self._files.globStatus(self._path(self._root, pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def names(self, pattern: str) -> list[str]:
        """Return the names matching a glob pattern, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(self._root, pattern)) or ()
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._path(self._root, name))) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by writing a temporary file and renaming it. Return False if it already exists."""
        temp_path = self._path(self._root, f"_pending-{uuid4().hex}")
        target_path = self._path(self._root, name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )


class TemporaryFolder(Folder):
    """A uniquely named temporary directory. This is the only kind of directory that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tierline-{uuid4().hex}")
        self.location = self._root.toString()
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory now rather than when Spark exits."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
