"""Helpers for the small metadata files that track job progress, on any file system Spark can write to."""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._store.exists(self._native)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        statuses = self._store.listStatus(self._native) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def load(self, default: Any = None) -> Any:
        """Parse this file as JSON, or return ``default`` if it does not exist."""
        if not self.exists():
            return default
        stream = self._store.open(self._native)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def save(self, value: Any) -> None:
        """Write ``value`` as JSON to a temp file and rename it into place, so a crash never leaves a partial write."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        stream = self._store.create(temp_file._native)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        rename_options = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._store.getUri(), self._store.getConf()
        )
        file_context.rename(temp_file._native, self._native, rename_options)

    def move_to(self, target: "Location") -> None:
        """Rename this directory to ``target``, which must not exist."""
        if target.exists() or not self._store.rename(self._native, target._native):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def new_scratch(self) -> "Scratch":
        """Return a unique scratch location in this directory."""
        return Scratch(self.spark, f"{self.path}/{uuid.uuid4().hex}")

    @property
    def _native(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @property
    def _store(self) -> Any:
        return self._native.getFileSystem(self.spark._jsc.hadoopConfiguration())


class Scratch(Location):
    """A temporary directory owned by the current run, and therefore the only kind of location it may delete."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._store.delete(self._native, True)
