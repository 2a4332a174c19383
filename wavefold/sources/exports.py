"""Raw wave export files: listing and line-by-line parsing.

Exports arrive as a file listing ``(file_path, length, modified_at)`` and their
physical lines ``(file_path, line_no, line)``. Each line is parsed on its own
(see :mod:`wavefold.functions.csvline`), so parsing
is a narrow per-row step that splits across any number of tasks, however large
a single file is. The listing is small (one row per file) and is broadcast
after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.functions.csvline import csv_fields, drop_byte_order_mark
from wavefold.session import bounded_broadcast

# A wave export's file name: src_<provider>_wave_<digits>.csv (case-sensitive).
WAVE_FILE_PATTERN = r"^src_[^/]+_wave_([0-9]+)\.csv$"
MIB = 1048576


def file_name(path) -> F.Column:
    """The part of a path after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def wave_manifest(files: DataFrame) -> DataFrame:
    """Wave export files with wave number, file name and size in MiB (1 decimal, half up).

    Files whose name is not a wave export (notes, other formats) are left out;
    empty files are listed with 0.0. Rows are in byte order of ``file_path``.
    """
    name = file_name(F.col("file_path"))
    return (
        files.where(name.rlike(WAVE_FILE_PATTERN))
        .select(
            F.regexp_extract(name, WAVE_FILE_PATTERN, 1).cast("long").alias("wave"),
            name.alias("filename"),
            "file_path",
            F.round(F.col("length") / F.lit(MIB), 1).cast("double").alias("size_mb"),
        )
        .orderBy("file_path")
    )


def wave_file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of wave export files only, with the file's wave and name."""
    manifest = files.select("file_path").where(file_name(F.col("file_path")).rlike(WAVE_FILE_PATTERN))
    name = file_name(F.col("file_path"))
    return lines.join(bounded_broadcast(manifest), "file_path", "left_semi").select(
        "file_path",
        F.regexp_extract(name, WAVE_FILE_PATTERN, 1).cast("long").alias("wave"),
        name.alias("filename"),
        "line_no",
        "line",
    )


def parse_export_records(files: DataFrame, lines: DataFrame, keep_wave: bool = False) -> DataFrame:
    """Every line of every wave file as (file_path, line_no, is_header, fields).

    Line 1 is the header; a leading byte-order mark is removed from it. Fields
    are never type-converted, and a blank line gives an empty list.
    """
    wl = wave_file_lines(files, lines)
    is_header = F.col("line_no") == 1
    line = F.when(is_header, drop_byte_order_mark(F.col("line"))).otherwise(F.col("line"))
    extra = ["wave", "filename"] if keep_wave else []
    return wl.select("file_path", *extra, "line_no", is_header.alias("is_header"), csv_fields(line, is_header).alias("fields"))
