"""Small-file I/O and directory listings on any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        return (
            self._files.makeQualified(self._hadoop_path(self.location))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def make(self, name: str = "") -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._resolve(name))
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the destination exists."""
        if self.exists(new_name) or not self._files.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def delete(self, name: str) -> None:
        """Delete a subfolder recursively."""
        self._files.delete(self._resolve(name), True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self._files.mkdirs(self._resolve(name).getParent())
        self.rename(temp_name, name)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
