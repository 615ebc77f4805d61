"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _staging_name() -> str:
    return f"_draft-{uuid.uuid4().hex}"


class Location:
    """A Hadoop path with the file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def required(self, description: str) -> "Location":
        """Return this location, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self.path}")
        return self

    def size_and_file_count(self) -> tuple[int, int]:
        """Return the total size in bytes and the file count, including subdirectories."""
        summary = self._system.getContentSummary(self._path)
        return summary.getLength(), summary.getFileCount()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries matching a glob pattern under this directory."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        return [status.getPath().getName() for status in statuses]

    def numbered(self, name: str) -> list[int]:
        """Return the integer values of the ``name=N`` partitions in ascending order."""
        jvm = self.spark._jvm
        statuses = self._system.globStatus((self / f"{name}=*")._path)
        # Fetch all paths as one string: a JVM call per entry is far slower than the listing itself.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(map(int, re.findall(rf"/{name}=(-?\d+)(?:,|}}$)", listing)))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def _without_checksums(self):
        """Bypass local checksum files, which cannot be updated atomically with the data file."""
        is_local = self._system.getScheme() == "file"
        return self._system.getRawFileSystem() if is_local else self._system

    def read_text(self) -> str:
        stream = self._without_checksums().open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create or replace a small text file."""
        fs = self._without_checksums()
        staging = (
            Location(self.spark, self._path.getParent().toString() or ".")
            / _staging_name()
        )
        stream = fs.create(staging._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(staging._path, self._path):
            self._replace_with(staging)

    def _replace_with(self, staging: "Location") -> None:
        """Overwrite via ``FileContext``, which HDFS requires to rename onto an existing file."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(staging._path, self._path, options)

    def set_modified(self, epoch_millis: int) -> None:
        self._system.setTimes(self._path, epoch_millis, -1)

    def rename_to(self, target: "Location") -> None:
        """Rename this location to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} exists already")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    @contextmanager
    def new_entry(self, name: str) -> Iterator["Location"]:
        """Yield a hidden staging directory and rename it to ``name`` on success.

        Spark's readers skip names that start with an underscore, so they never see in-progress
        or failed writes.
        """
        staging = self / _staging_name()
        yield staging
        staging.rename_to(self / name)
