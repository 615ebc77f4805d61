"""Read the system's Parquet tables and create small DataFrames from in-memory data."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.times import to_utc_ntz
from riskloom.schemas import (
    ALERT_SCHEMA,
    FEATURES,
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    TRANSACTION_SCHEMA,
    require_columns,
)
from riskloom.sources.folders import Location

# Parsing or scoring this many Parquet bytes justifies the overhead of an extra task.
_MIN_BYTES_PER_TASK = 512 * 1024
# Typical size of a Parquet row group, the smallest unit a scan can be split into.
_ROW_GROUP_BYTES = 32 * 1024 * 1024


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def small_table(
    spark: SparkSession,
    schema: StructType | str,
    rows: Iterable[Mapping[str, object]] = (),
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, that needs no Python worker to read."""
    schema = as_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def read_table(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read Parquet with UTC timestamp_ntz times. Raise on a missing table or required column."""
    df = spark.read.parquet(Location(spark, path).required("table").path)
    require_columns(df, required, path)
    return _cast_timestamps_to_ntz(df)


def _cast_timestamps_to_ntz(df: DataFrame) -> DataFrame:
    casts = {
        name: to_utc_ntz(name) for name, dtype in df.dtypes if dtype == "timestamp"
    }
    return df.withColumns(casts) if casts else df


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in a directory, each a file or subdirectory named ``<name>.parquet``.

    Use ``spread=True`` for jobs that parse or score every row. It repartitions tables with too
    few row groups to use the cluster's parallelism, and leaves larger tables unchanged.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def csv_lines(self, spread: bool = False) -> DataFrame:
        """Read the raw CSV input, one row per line."""
        key = ("file_id", "line_no")
        return self._read("card_csv_lines", (*key, "line_text"), key if spread else ())

    def history(self, spread: bool = False) -> DataFrame:
        """Read the labelled payments with their 30 features."""
        return self._read(
            "card_history", ("row_id", *FEATURES), ("row_id",) if spread else ()
        )

    def messages(self, spread: bool = False) -> DataFrame:
        """Read the stored topic messages as a static DataFrame."""
        return self._read(
            "txn_messages", MESSAGE_SCHEMA.names, MESSAGE_ID if spread else ()
        )

    def message_stream(self) -> DataFrame:
        """Read the stored topic messages as a file stream, repartitioned as needed for parsing."""
        path = Location(self.spark, self.path("txn_messages")).required("table").path
        reader = self.spark.readStream.schema(self.spark.read.parquet(path).schema)
        # The file stream source only accepts a single file when it is given as a glob pattern.
        stream = _cast_timestamps_to_ntz(reader.parquet(self.path("{txn_messages}")))
        return self._spread(stream, path, MESSAGE_ID)

    def transactions(self, *required: str) -> DataFrame:
        """Read all stored decisions, requiring the given columns (default: all schema columns)."""
        return self._read("stored_transactions", required or TRANSACTION_SCHEMA.names)

    def alerts(self, *required: str) -> DataFrame:
        """Read the stored alerts, requiring the given columns (default: all schema columns)."""
        return self._read("fraud_alerts", required or ALERT_SCHEMA.names)

    def results(self, *required: str) -> dict[str, DataFrame]:
        """Return the transaction and alert tables, keyed by table name."""
        return {
            "stored_transactions": self.transactions(*required),
            "fraud_alerts": self.alerts(*required),
        }

    def _read(
        self, name: str, required: Iterable[str], key: tuple[str, ...] = ()
    ) -> DataFrame:
        df = read_table(self.spark, self.path(name), required)
        return self._spread(df, self.path(name), key) if key else df

    def _spread(self, df: DataFrame, path: str, key: tuple[str, ...]) -> DataFrame:
        size, num_files = Location(self.spark, path).size_and_file_count()
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK
        )
        num_splits = max(num_files, size // _ROW_GROUP_BYTES)
        return df.repartition(num_tasks, *key) if num_tasks > 2 * num_splits else df
