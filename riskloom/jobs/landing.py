"""Land incoming CSV files in the raw zone and load them into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.records import Delivery
from riskloom.operators.topic_health import find_invalid_messages
from riskloom.sources.folders import Location
from riskloom.sources.outputs import Snapshot
from riskloom.sources.tables import small_table

_HEADER, _BODY = "0-header", "1-body"
_LANDED_SCHEMA = "value string, file_id bigint, section string"


def land_files(lines: DataFrame, raw_dir: str) -> None:
    """Write incoming files to the raw zone as text, replacing the previous delivery.

    A file may be too large for one task, so it is written as part files under ``file_id=N``.
    Concatenating the parts in path order reproduces the source file. The header line has its own
    partition, so header validation does not scan the body.
    """
    section = F.when(F.col("line_no") == 1, _HEADER).otherwise(_BODY)
    sorted_lines = (
        lines.where("line_no >= 1")
        .withColumn("section", section)
        .repartitionByRange("file_id", "line_no")
        .sortWithinPartitions("file_id", "section", "line_no")
        .select("file_id", "section", "line_text")
    )
    with Snapshot(lines.sparkSession, raw_dir).next_version() as version_dir:
        sorted_lines.write.partitionBy("file_id", "section").text(
            f"{version_dir}/files", lineSep="\n"
        )


def load_landed(spark: SparkSession, raw_dir: str, loaded_dir: str) -> DataFrame:
    """Load landed files into the ``records`` and ``quarantine`` tables and return ``records``."""
    files = Location(spark, Snapshot(spark, raw_dir).path("files"))
    if files.names("file_id=*"):
        raw_lines = spark.read.schema(_LANDED_SCHEMA).text(files.path, lineSep="\n")
    else:
        raw_lines = small_table(spark, _LANDED_SCHEMA)
    headers, bodies = (
        raw_lines.where(F.col("section") == section).selectExpr(
            "file_id", "value AS line_text"
        )
        for section in (_HEADER, _BODY)
    )
    delivery = Delivery(headers, bodies)
    records = delivery.records()
    snapshot = Snapshot(spark, loaded_dir)
    snapshot.publish({"records": records, "quarantine": delivery.refused_lines()})
    return snapshot.read("records", records.schema)


def land_and_load(lines: DataFrame, output_dir: str) -> DataFrame:
    """Land the files under ``output_dir/raw`` and load them into ``output_dir/loaded``."""
    land_files(lines, f"{output_dir}/raw")
    return load_landed(lines.sparkSession, f"{output_dir}/raw", f"{output_dir}/loaded")


def quarantine_messages(messages: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine messages the detector drops, keeping raw payloads so producers can fix them."""
    invalid_messages = find_invalid_messages(messages)
    quarantine = Snapshot(messages.sparkSession, output_dir)
    quarantine.publish({"messages": invalid_messages})
    return quarantine.read("messages", invalid_messages.schema)
