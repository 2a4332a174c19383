"""Text files and their numbered lines: writing clean CSVs and reading exports from storage.

Clean CSVs have one folder per source file, with the lines in order.

Lines are range-partitioned on (file, line number), so each task writes a
contiguous run of one file's lines and no file, however large, has to pass
through a single task. Concatenating a folder's part files in name order gives
the file's lines in order, header first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavefold.session import bounded_broadcast


def write_csv_files(lines: DataFrame, folder: str) -> str:
    """Write (file_path, line_no, line) as text under ``folder/file=<path>/``; returns ``folder``.

    The whole path names the folder, so files of one name in several batches stay apart.
    """
    named = lines.select(F.col("file_path").alias("file"), "line_no", "line")
    ordered = named.repartitionByRange("file", "line_no").sortWithinPartitions("file", "line_no")
    ordered.select("file", "line").write.mode("error").partitionBy("file").text(folder)
    return folder


def numbered_lines(text: DataFrame, file: Column) -> DataFrame:
    """(file_path, line_no, line) of a text source; line numbers run from 1 over all parts of a ``file``.

    Spark reads a large file in blocks. Counting the lines of each block first
    gives every block its starting number, so no file passes through one task.
    """
    block = ["file_path", "part", "start"]
    lines = text.select(
        file.alias("file_path"),
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy(*block).agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_path").orderBy(F.length("part"), "part", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0))).drop("lines")
    return lines.join(bounded_broadcast(offsets), block).select("file_path", (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The (file_path, line_no, line) that ``write_csv_files`` wrote to ``folder``."""
    return numbered_lines(spark.read.schema("value string, file string").option("lineSep", "\n").text(folder), F.col("file"))


def read_export_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All files below ``folder`` as the ingest job takes them: their listing and their physical lines.

    Spark leaves empty files out, so they are not listed.
    """
    below = spark.read.option("recursiveFileLookup", "true")
    listing = below.format("binaryFile").load(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("length"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return listing, numbered_lines(text, F.col("_metadata.file_path"))
