"""Storage layouts for append-only, snapshot and upsert outputs.

Each write is a plain Parquet directory that is renamed into place when complete. Writes are atomic
and idempotent, and nothing is ever deleted. Each output directory supports only one writer at a
time.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import islice
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskloom.operators.groups import last_per_key, null_safe_join, union_all
from riskloom.sources.folders import Location
from riskloom.sources.tables import as_schema, small_table
from riskloom.workspace import run_concurrently

BATCH_NO = "batch_no"
GROUP_BATCHES = 1_000
_GROUP = "batch_group"
_TAG_PREFIX = "_tag-"


class BatchTable:
    """An append-only table with one ``batch_group=G/batch_no=N`` partition per write.

    Finding the latest batches only requires listing one group. Closed groups can be compacted into
    a few large files that are read instead. This keeps listing and reading fast as the table grows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = as_schema(schema)
        self._compacted = self.folder / "_compacted/groups"

    def location(self, batch_no: int) -> Location:
        return Location(self.spark, self._path(batch_no))

    def newest_first(self) -> Iterator[int]:
        """Yield committed batch numbers in descending order, listing older groups lazily."""
        for group in reversed(self.folder.numbered(_GROUP)):
            yield from reversed(self._group(group).numbered(BATCH_NO))

    def batches(self) -> list[int]:
        """Return all committed batch numbers in ascending order."""
        return sorted(self.newest_first())

    def last_batch(self) -> list[int]:
        """Return the latest batch number in a list, or an empty list if there are no batches."""
        return list(islice(self.newest_first(), 1))

    def next_batch_no(self) -> int:
        return max([-1, *self.last_batch()]) + 1

    def has_batch(self, batch_no: int) -> bool:
        return self.location(batch_no).exists()

    def tags(self, batch_no: int | None = None) -> set[str]:
        """Return the tags of the given batch, or of all batches by default."""
        if batch_no is None:
            files = self.folder.names(f"{_GROUP}=*/{BATCH_NO}=*/{_TAG_PREFIX}*")
        else:
            files = self.location(batch_no).names(f"{_TAG_PREFIX}*")
        return {unquote(name.removeprefix(_TAG_PREFIX)) for name in files}

    @contextmanager
    def new_batch(self, batch_no: int, tags: Sequence[str] = ()) -> Iterator[Location]:
        """Yield a staging directory, then atomically commit it as a batch with its tags."""
        with self._group(batch_no // GROUP_BATCHES).new_entry(
            f"{BATCH_NO}={batch_no}"
        ) as staging:
            yield staging
            for tag in tags:
                (staging / _tag_file(tag)).write_text("")

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema."""
        casts = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        return df.selectExpr(*casts)

    def write_once(
        self, batch_no: int, df: DataFrame, tags: Sequence[str] = ()
    ) -> None:
        """Write a batch and its tags, unless the batch already exists."""
        if not self.has_batch(batch_no):
            with self.new_batch(batch_no, tags) as staging:
                self.conformed(df).write.parquet(staging.path)

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append a batch idempotently and compact earlier groups. Usable with ``foreachBatch``."""
        self.write_once(batch_no, df)
        self.compact(before=batch_no)

    def compact(self, before: int) -> None:
        """Compact groups that end before batch ``before``. They must receive no further writes."""
        for group in range(self._compacted_groups(), before // GROUP_BATCHES):
            df = self.read_numbered(self._group(group).numbered(BATCH_NO))
            with self._compacted.new_entry(f"{_GROUP}={group}") as staging:
                df.hint("rebalance").sortWithinPartitions(BATCH_NO).write.parquet(
                    staging.path
                )

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(batches).drop(BATCH_NO)

    def read_numbered(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``batch_no`` column."""
        if batches is not None:
            return self._scan(self.folder, list(map(self._path, batches)))
        groups = self.folder.numbered(_GROUP) or [0]
        return self.read_range(
            groups[0] * GROUP_BATCHES, (groups[-1] + 1) * GROUP_BATCHES
        )

    def read_range(self, first: int, end: int) -> DataFrame:
        """Read the batches in ``[first, end)`` by group, including the ``batch_no`` column."""
        groups = range(first // GROUP_BATCHES, (end - 1) // GROUP_BATCHES + 1)
        compacted = range(self._compacted_groups())
        uncompacted = [
            g
            for g in self.folder.numbered(_GROUP)
            if g in groups and g not in compacted
        ]
        df = self._scan(self.folder, [self._group(g).path for g in uncompacted])
        if max(groups.start, 0) < min(groups.stop, compacted.stop):
            compacted_df = self._scan(self._compacted, [self._compacted.path])
            # The writer may have compacted another group since the listing above.
            df = df.union(
                compacted_df.where(F.col(BATCH_NO) < compacted.stop * GROUP_BATCHES)
            )
        return df.where(F.col(BATCH_NO).between(first, end - 1))

    def stream(self, **reader_options: int | str) -> DataFrame:
        """Read all existing and future batches as a stream."""
        self.folder.make_folder()
        reader = self.spark.readStream.schema(self.schema)
        return reader.options(recursiveFileLookup=True, **reader_options).parquet(
            self.folder.path
        )

    def read_previous(self, batch_no: int) -> DataFrame:
        """Read the latest batch before ``batch_no``, which holds a micro-batch's initial state."""
        if self.has_batch(batch_no - 1):
            return self.read([batch_no - 1])
        return self.read(
            list(islice((n for n in self.newest_first() if n < batch_no), 1))
        )

    def _path(self, batch_no: int) -> str:
        return f"{self.folder.path}/{_GROUP}={batch_no // GROUP_BATCHES}/{BATCH_NO}={batch_no}"

    def _group(self, group: int) -> Location:
        return self.folder / f"{_GROUP}={group}"

    def _compacted_groups(self) -> int:
        return max(self._compacted.numbered(_GROUP), default=-1) + 1

    def _scan(self, base: Location, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH_NO, LongType())])
        if not paths:
            return small_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", base.path)
        return reader.parquet(*paths).drop(_GROUP)


def _tag_file(tag: str) -> str:
    return _TAG_PREFIX + quote(tag, safe="")


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Upserts write only the changed rows, and reads keep the latest row per key. Every
    ``merge_every`` upserts, a full snapshot is written instead, and later reads start from it.
    """

    _MERGED = "merged"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        merge_every: int = 32,
    ):
        self.changes = BatchTable(spark, path, schema)
        self.key = list(key)
        self.merge_every = merge_every

    def upsert(
        self, df: DataFrame, batch_no: int | None = None, tag: str | None = None
    ) -> None:
        """Upsert the rows of ``df``, which must be unique by key. Usable with ``foreachBatch``."""
        batch_no = self.changes.next_batch_no() if batch_no is None else batch_no
        tags = [tag] if tag else []
        if batch_no and batch_no % self.merge_every == 0:
            updates = df.withColumn(BATCH_NO, F.lit(batch_no))
            versions = union_all(
                self.changes.read_numbered(self._live_batches()), updates
            )
            df = last_per_key(versions, self.key, F.col(BATCH_NO))
            tags.append(self._MERGED)
        self.changes.write_once(batch_no, df, tags)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally restricted to the keys in ``keys``."""
        batches = self._live_batches()
        df = self.changes.read_numbered(batches)
        if keys is not None:
            df = null_safe_join(df, keys, self.key, "left_semi")
        if len(batches) > 1:
            df = last_per_key(df, self.key, F.col(BATCH_NO))
        return df.select(self.changes.schema.names)

    def _live_batches(self) -> list[int]:
        batches = []
        for batch_no in self.changes.newest_first():
            batches.append(batch_no)
            if batch_no % self.merge_every == 0 and self._MERGED in self.changes.tags(
                batch_no
            ):
                break
        return batches


class Snapshot:
    """A set of named outputs replaced atomically. The highest ``version=N`` is current."""

    _NOTE = "_recent-version"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def version(self) -> int:
        """Return the current version, or 0 if none. A hint file avoids listing all versions."""
        hint_file = self.folder / self._NOTE
        if not hint_file.exists():
            return max(self.folder.numbered("version"), default=0)
        version = int(hint_file.read_text())
        while (self.folder / f"version={version + 1}").exists():
            version += 1
        return version

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a staging path and commit it as the current version if the block succeeds."""
        version = self.version() + 1
        with self.folder.new_entry(f"version={version}") as staging:
            yield staging.path
        (self.folder / self._NOTE).write_text(str(version))

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write ``tables`` as Parquet and publish them as the next snapshot version."""
        with self.next_version() as staging_dir:
            writes = [
                partial(df.write.parquet, f"{staging_dir}/{name}")
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, writes)

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the current version."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"nothing is published at {self.folder.path}")
        return f"{self.folder.path}/version={version}/{name}"

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table from the current version. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))
