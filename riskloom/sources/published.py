"""Tables with a known place that each run replaces.

A published table is a folder of versions, ``<root>/<name>/<run>``, one for each run that wrote it. A version
counts from the moment its write has finished, and readers take the latest one. So a rerun replaces every table,
a stopped run leaves the last complete tables as they were, and a reader is never disturbed by a later run. This
needs no renaming, so it holds in object stores too. Older versions stay until the owner removes them.
"""

from __future__ import annotations

import os
import time
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.sources.tables import TableStore, shared_folder


class Files:
    """The few things that the readers of Spark do not tell about files."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def _at(self, path: str):
        target = self._path(path)
        return target.getFileSystem(self._conf), target

    def exists(self, path: str) -> bool:
        system, target = self._at(path)
        return system.exists(target)

    def names(self, folder: str) -> list[str]:
        """Sorted names of what a folder holds; none if there is no such folder."""
        system, target = self._at(folder)
        return sorted(s.getPath().getName() for s in system.listStatus(target)) if system.exists(target) else []

    def mark(self, path: str) -> None:
        """Create an empty file."""
        system, target = self._at(path)
        system.create(target, True).close()

    def state(self, path: str) -> str:
        """Size, number and time of what lies at a path, to tell whether it has changed."""
        system, target = self._at(path)
        content, status = system.getContentSummary(target), system.getFileStatus(target)
        return f"{content.getLength()} {content.getFileCount()} {status.getModificationTime()}"


class PublishedTables(TableStore):
    """The tables below one root folder, as one run writes them and all runs read them."""

    def __init__(self, spark: SparkSession, root: str, run: str | None = None):
        super().__init__(spark, root)
        self.files = Files(spark)
        self.run = run or f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> "PublishedTables":
        """The tables made from a data folder: always at the same place in the shared folder."""
        folder = data_dir.rstrip("/")
        return cls(spark, f"{shared_folder(spark)}/published/{os.path.basename(folder)}-{zlib.crc32(folder.encode()):08x}")

    def resumed(self, inputs: list[str], *parameters: object) -> "PublishedTables":
        """The last run over the same inputs and parameters if it was stopped, else a new run.

        A resumed run keeps the tables that it has finished and writes the others. Call :meth:`finish` at its end.
        """
        same = zlib.crc32(repr([parameters, *[self.files.state(path) for path in inputs]]).encode())
        started = self.files.names(f"{self.root}/runs/started")
        last = started[-1] if started else None
        if last and last.endswith(f"-{same:08x}") and not self.files.exists(f"{self.root}/runs/finished/{last}"):
            return PublishedTables(self.spark, self.root, last)
        new = PublishedTables(self.spark, self.root, f"{time.time_ns():020d}-{same:08x}")
        self.files.mark(f"{self.root}/runs/started/{new.run}")
        return new

    def finish(self) -> None:
        """Note that this run wrote everything; the next one starts anew."""
        self.files.mark(f"{self.root}/runs/finished/{self.run}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/{self.run}"

    def _complete(self, path: str) -> bool:
        return self.files.exists(f"{path}/_SUCCESS")

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write this run's version, unless the run has done so before it was stopped."""
        if self._complete(self.path(name)):
            return self.read(name, df.schema)
        return super().write(df, name, partition_by)

    def latest(self, name: str) -> str | None:
        """Path of this run's version if it is complete, else of the latest complete one."""
        versions = [self.path(name), *[f"{self.root}/{name}/{v}" for v in reversed(self.files.names(f"{self.root}/{name}"))]]
        return next((path for path in versions if self._complete(path)), None)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"no complete version of {name} in {self.root}")
        return (self.spark.read.schema(schema) if schema is not None else self.spark.read).parquet(path)

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None
