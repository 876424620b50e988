"""Basic folder operations for any file system that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system's scheme and authority."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def arrow_uri(self) -> str:
        """Return the ``uri`` for Arrow, mapping the ``s3a`` and ``s3n`` schemes to ``s3``."""
        return re.sub("^s3[an]:", "s3:", self.uri())

    def exists(self) -> bool:
        """Check whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def subfolders_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the immediate subfolders that contain ``file_name``."""
        statuses = self._file_system.globStatus((self / "*" / file_name)._hadoop_path)
        return sorted(
            status.getPath().getParent().getName() for status in statuses or []
        )

    def size(self) -> int:
        """Return the size in bytes of the file at this path."""
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def row_groups(self) -> int:
        """Return the number of row groups in the Parquet file at this path."""
        reader_class = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_class.open(self._file_system.getConf(), self._hadoop_path)
        ) as reader:
            return reader.getRowGroups().size()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"could not create {self.path}")

    def create_for_this_application(self) -> None:
        """Create a folder that is deleted on application exit. The path must not exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    @contextmanager
    def created_for_a_while(self) -> Iterator[None]:
        """Create a temporary folder that is deleted on context exit. The path must not exist."""
        self.create_for_this_application()
        try:
            yield
        finally:
            self._file_system.delete(self._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def move_to(self, target: Folder) -> None:
        """Move the folder to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
