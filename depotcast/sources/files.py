"""Small-file access through the Hadoop FileSystem API, supporting any path that Spark accepts."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            child.getPath().getName() for child in self._files.listStatus(self._path)
        ]

    @contextmanager
    def temporary_folder(self) -> Iterator[None]:
        """Create this folder, which must not already exist, and delete it on exit."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(
                f"{self._path.toString()} cannot be created as a new folder"
            )
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def require_replaceable(self) -> None:
        """Raise if overwriting this path would delete anything other than Spark output."""
        if not self.exists():
            return
        spark_files = self._files.globStatus(self._path.suffix("/{part-*,_*,.*}")) or []
        if len(spark_files) != len(self._files.listStatus(self._path)):
            raise FileExistsError(
                f"{self._path.toString()} holds files that are not job output"
            )

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return self._spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path.toString()} was written by another job")
