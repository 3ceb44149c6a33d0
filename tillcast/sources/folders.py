"""Directory listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory identified by a Hadoop path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._claimed: set[str] = set()
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of the directory."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a child entry exists."""
        return self._fs.exists(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory, or in ``subdir`` if given."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(subdir))
        )

    def claim(self) -> str:
        """Reserve and return a unique subdirectory name for the caller to write to."""
        name = uuid.uuid4().hex
        self._claimed.add(name)
        return name

    def discard(self, name: str) -> None:
        """Recursively delete an entry within a subdirectory reserved by this instance. No-op for any other path."""
        if name.partition("/")[0] in self._claimed:
            self._fs.delete(self._entry(name), True)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(self.child(name))

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))
