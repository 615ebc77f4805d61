"""Reader for labelled CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.ordering import number_rows
from riskloom.sources.folders import Location
from riskloom.workspace import checkpointed, scratch_table


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into ``file_id``, ``line_no`` and ``line_text`` columns.

    Files are numbered from 1 by name and lines from 1 by position. Large files are read in
    parallel blocks, so each block's line numbers are offset by the line count of preceding blocks.
    """
    Location(spark, path).required("CSV input")
    lines = checkpointed(
        spark.read.text(path, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    block_aggs = F.min("position").alias("first"), F.count("*").alias("n")
    blocks = checkpointed(lines.groupBy("file", "block").agg(*block_aggs))
    files, _ = number_rows(blocks.select("file").distinct(), ["file"], "file_id")
    lines_before = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col(
        "n"
    )
    offsets = blocks.withColumn("shift", lines_before - F.col("first") + 1).join(
        files, "file"
    )
    return lines.join(scratch_table(offsets, "blocks"), ["file", "block"]).select(
        "file_id", (F.col("position") + F.col("shift")).alias("line_no"), "line_text"
    )
