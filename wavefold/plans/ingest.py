"""The wave ingest job: raw export lines to one all-text table per wave file.

Stages, per run:

1. Parse every line of every wave file (narrow, any number of tasks).
2. Normalise and redact each file's header (one row per file).
3. Decide each record's outcome: reject over-long fields, repair width, clean
   cells. The outcomes are written once to the run folder; this cuts the
   lineage, so later steps and a lost executor never re-parse the exports.
4. For each file, project its kept, redacted columns from the written outcomes
   (partition-pruned by wave) and write the wave table as a new version, then
   switch the catalog to it. A failing file is reported and the others go on.
5. Aggregate the outcomes per file (on the executors) into the results, and
   write the per-record audit and the run summary next to the outputs.

A ledger of finished files (path, length, modified time) lets a restarted run
skip files already loaded, so an interrupted run finishes in the same state as
an uninterrupted one without loading any file twice.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavefold.operators import ingest as ops
from wavefold.session import bounded_broadcast
from wavefold.sources import exports, sinks
from wavefold.sources.multiline import parse_spanning_records

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("wave", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("jagged_rows_fixed", T.LongType()),
        T.StructField("text_columns_removed", T.ArrayType(T.StringType())),
        T.StructField("output_size_mb", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)

# Columns kept from each record's outcome. ``values`` holds only the redacted,
# cleaned values, so sensitive text never reaches storage.
OUTCOME_COLUMNS = ("file_path", "wave", "filename", "line_no", "n_fields", "longest_field", "reject_reason", "is_jagged", "cells_changed", "values", "attempt")


#: The error of a file without any line.
NO_HEADER = "empty file: no header line"


class StopIngest(RuntimeError):
    """Raised to interrupt a run after a given number of files (used to test restarts)."""


@dataclass
class IngestRun:
    """Where one ingest writes: ``root`` for data folders, ``database`` for wave tables."""

    spark: SparkSession
    root: str
    database: str
    sensitive: tuple[str, ...]
    max_field: int = ops.DEFAULT_MAX_FIELD

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/_ledger"

    @property
    def outcomes_path(self) -> str:
        return f"{self.root}/_outcomes"


def parse(files: DataFrame, lines: DataFrame) -> DataFrame:
    return exports.parse_export_records(files, lines, keep_wave=True)


def headers_of(records: DataFrame, sensitive) -> DataFrame:
    return ops.file_headers(ops.normalize_headers(records), sensitive)


def outcomes_of(files: DataFrame, lines: DataFrame, sensitive, max_field: int = ops.DEFAULT_MAX_FIELD) -> DataFrame:
    records = parse(files, lines)
    return ops.record_outcomes(records, headers_of(records, sensitive), max_field)


def file_summaries(outcomes: DataFrame) -> DataFrame:
    """Per file, computed on the executors: kept rows, jagged kept rows, rejects."""
    kept = F.col("reject_reason").isNull()
    return outcomes.groupBy("file_path").agg(
        F.count_if(kept).cast("long").alias("rows_processed"),
        F.count_if(kept & F.col("is_jagged")).cast("long").alias("jagged_rows_fixed"),
        F.count_if(~kept).cast("long").alias("rejected"),
        F.count(F.lit(1)).cast("long").alias("data_lines"),
    )


def wave_table_name(filename: str) -> str:
    return filename[: -len(".csv")] if filename.endswith(".csv") else filename


def finished_files(spark: SparkSession, root: str) -> DataFrame | None:
    """The ledger row of the latest successful load of every file, or None before the first one."""
    try:
        ledger = spark.read.parquet(f"{root.rstrip('/')}/_ledger")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    latest = F.max_by(F.struct(*ledger.columns), "attempt")
    return ledger.groupBy("file_path").agg(latest.alias("latest")).select("latest.*")


def _done_files(run: IngestRun) -> dict[str, Row]:
    """Files a previous attempt finished, by path."""
    ledger = finished_files(run.spark, run.root)
    return {r["file_path"]: r for r in ledger.collect()} if ledger is not None else {}


def _record_done(run: IngestRun, file_row, result: dict, attempt: str) -> None:
    """Append one finished file to the ledger (a new part file, never rewritten)."""
    row = dict(result)
    row["attempt"] = attempt
    row["length"] = file_row["length"]
    row["modified_at"] = file_row["modified_at"]
    schema = T.StructType(RESULT_SCHEMA.fields + [T.StructField("length", T.LongType()), T.StructField("modified_at", T.TimestampType()), T.StructField("attempt", T.StringType()), T.StructField("rows_loaded", T.LongType())])
    run.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(run.ledger_path)


def ingest_wave_exports(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    sensitive,
    root: str,
    database: str,
    max_field: int = ops.DEFAULT_MAX_FIELD,
    stop_after: int | None = None,
    spanning: bool = False,
) -> DataFrame:
    """Run the whole ingest; returns one result row per wave file.

    Re-running over the same ``root`` skips files the ledger lists with the
    same length and modified time. ``stop_after`` interrupts the run after that
    many newly loaded files (to exercise restarts). With ``spanning``, a quoted
    answer may hold line breaks; otherwise every line is a record.
    """
    run = IngestRun(spark, root.rstrip("/"), database, tuple(sensitive), max_field)
    started = datetime.datetime.now(datetime.timezone.utc)
    manifest_rows = wave_manifest_rows(files)
    records = parse_spanning_records(files, lines, max_field) if spanning else parse(files, lines)
    headers = headers_of(records, run.sensitive)
    outcomes = ops.record_outcomes(records, headers, max_field)

    done = _done_files(run)
    todo = [m for m in manifest_rows if not _unchanged(done.get(m["file_path"]), m)]

    results: dict[str, dict] = {p: _result_from_ledger(r) for p, r in done.items() if p in {m["file_path"] for m in manifest_rows}}
    results = {p: r for p, r in results.items() if p not in {m["file_path"] for m in todo}}
    if todo:
        attempt = "a" + started.strftime("%Y%m%d%H%M%S%f")
        todo_paths = [m["file_path"] for m in todo]
        kept_only = outcomes.where(F.col("file_path").isin(todo_paths)).withColumn(
            "values", F.when(F.col("reject_reason").isNull(), ops.kept_values(outcomes))
        )
        kept_only.withColumn("attempt", F.lit(attempt)).select(*OUTCOME_COLUMNS, *(["last_line_no"] if spanning else [])).write.partitionBy("attempt", "wave").parquet(run.outcomes_path, mode="append")
        written = spark.read.parquet(run.outcomes_path).where(F.col("attempt") == attempt)
        summaries = {r["file_path"]: r for r in file_summaries(written).collect()}
        head_rows = {r["file_path"]: r for r in headers.select("file_path", "removed", "kept_columns").collect()}
        attempts = {path: row["attempt"] for path, row in done.items() if path in results} | dict.fromkeys(todo_paths, attempt)
        loaded = 0
        for table in sorted({wave_table_name(m["filename"]) for m in todo}):
            members = [m for m in manifest_rows if wave_table_name(m["filename"]) == table]
            loads = _load_wave(run, table, members, attempts, summaries, head_rows)
            for m in members:
                if m["file_path"] in loads and m in todo:
                    result = results[m["file_path"]] = loads[m["file_path"]]
                    if result["status"] == "success":
                        _record_done(run, m, result, attempt)
                    loaded += 1
            if stop_after is not None and loaded >= stop_after and loaded < len(todo):
                raise StopIngest(f"stopped after {loaded} files")
    ordered = [results[m["file_path"]] for m in manifest_rows]
    out = spark.createDataFrame(ordered, RESULT_SCHEMA)
    write_ingest_summary(out, run.root, started)
    return out


def _unchanged(ledger_row, manifest_row) -> bool:
    return ledger_row is not None and ledger_row["length"] == manifest_row["length"] and ledger_row["modified_at"] == manifest_row["modified_at"]


def _result_from_ledger(row) -> dict:
    return {f.name: row[f.name] for f in RESULT_SCHEMA.fields}


def wave_manifest_rows(files: DataFrame) -> list:
    """The wave files as driver-side rows (one per file) in path order."""
    name = exports.file_name(F.col("file_path"))
    return (
        files.where(name.rlike(exports.WAVE_FILE_PATTERN))
        .select(
            "file_path",
            F.regexp_extract(name, exports.WAVE_FILE_PATTERN, 1).cast("long").alias("wave"),
            name.alias("filename"),
            "length",
            "modified_at",
        )
        .orderBy("file_path")
        .collect()
    )


def unique_columns(names: list[str]) -> list[str]:
    """Names made distinct, upper and lower case alike, by counting up a suffix."""
    taken: set[str] = set()
    out = []
    for name in names:
        free, count = name, 0
        while free.lower() in taken:
            count += 1
            free = f"{name}_{count}"
        taken.add(free.lower())
        out.append(free)
    return out


def _parsed_by(paths: list[str], attempts: dict[str, str]) -> Column:
    """Whether an outcome is of one of the files ``paths``, from the attempt that parsed it.

    A join would gather all records of a file in one task. The condition leaves them where
    they are read, and other attempts are not read at all.
    """
    by_attempt: dict[str, list[str]] = {}
    for path in paths:
        by_attempt.setdefault(attempts[path], []).append(path)
    return reduce(or_, ((F.col("attempt") == attempt) & F.col("file_path").isin(files) for attempt, files in by_attempt.items()))


def _load_wave(run: IngestRun, table_name: str, members: list, attempts: dict[str, str], summaries: dict, heads: dict) -> dict[str, dict]:
    """Write one wave table from the kept records of all of its files; returns a result per file.

    Files are read from the attempts that parsed them. Files with equal headers
    are read together, and a column that only some files have is NULL for the
    others. A failure becomes an ``error`` result of every file.
    """
    failed = dict.fromkeys(("rows_processed", "jagged_rows_fixed", "text_columns_removed", "output_size_mb"))
    base = {m["file_path"]: {"wave": m["wave"], "file_path": m["file_path"], "filename": m["filename"]} for m in members}
    empty = {p: {**b, **failed, "status": "error", "error": NO_HEADER} for p, b in base.items() if p not in heads}
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in base:
        if path in heads:
            by_header.setdefault(tuple(heads[path]["kept_columns"]), []).append(path)
    if not by_header:
        return empty
    try:
        outcomes = run.spark.read.parquet(run.outcomes_path).where(F.col("reject_reason").isNull())
        parts, written = [], []
        for columns, paths in by_header.items():
            rows = outcomes.where((F.col("wave") == members[0]["wave"]) & _parsed_by(paths, attempts))
            written.append((paths, Observation()))
            rows = rows.observe(written[-1][1], *(F.count_if(F.col("file_path") == p).alias(f"file_{i}") for i, p in enumerate(paths)))
            parts.append(rows.select(*(F.element_at("values", i + 1).alias(c) for i, c in enumerate(unique_columns(list(columns))))))
        table = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        path = sinks.replace_table(run.spark, table, f"{run.root}/tables", run.database, table_name)
        size = sinks.written_size_mb(run.spark, path)
        loaded = {p: counts.get[f"file_{i}"] for paths, counts in written for i, p in enumerate(paths)}
    except Exception as exc:
        return empty | {p: {**b, **failed, "status": "error", "error": str(exc)} for p, b in base.items() if p not in empty}
    loads = {}
    for file_path, b in base.items():
        if file_path not in empty:
            counts = summaries.get(file_path)
            loads[file_path] = {
                **b,
                "status": "success",
                "rows_processed": counts["rows_processed"] if counts else 0,
                "jagged_rows_fixed": counts["jagged_rows_fixed"] if counts else 0,
                "text_columns_removed": list(heads[file_path]["removed"]),
                "output_size_mb": size,
                "error": None,
                "rows_loaded": loaded[file_path],
            }
    return empty | loads


def summary_frame(results: DataFrame, processed_at: datetime.datetime) -> DataFrame:
    """Results with the run time and the removed names as one comma-joined string."""
    return results.select(
        "wave",
        "file_path",
        "filename",
        "status",
        "rows_processed",
        "jagged_rows_fixed",
        F.when(F.col("text_columns_removed").isNotNull(), F.array_join("text_columns_removed", ",")).alias("text_columns_removed"),
        "output_size_mb",
        "error",
        F.lit(processed_at).cast("timestamp").alias("processed_at"),
    )


def summary_path(root: str, processed_at: datetime.datetime) -> str:
    return f"{root.rstrip('/')}/_summary/run-{processed_at.strftime('%Y%m%d%H%M%S%f')}"


def write_ingest_summary(results: DataFrame, root: str, processed_at: datetime.datetime) -> str:
    """Persist the run summary next to the outputs (one JSON file per run); returns its folder."""
    path = summary_path(root, processed_at)
    summary_frame(results, processed_at).coalesce(1).write.mode("error").json(path)
    return path


SUMMARY_SCHEMA = (
    "wave BIGINT, file_path STRING, filename STRING, status STRING, rows_processed BIGINT, jagged_rows_fixed BIGINT, "
    "text_columns_removed STRING, output_size_mb DOUBLE, error STRING, processed_at TIMESTAMP"
)


def read_latest_summary(spark: SparkSession, root: str) -> DataFrame:
    """The most recent run summary written under an ingest folder."""
    folder = f"{root.rstrip('/')}/_summary"
    runs = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    latest = runs.select(F.regexp_extract("path", r"/(run-[0-9]+)/", 1).alias("run")).agg(F.max("run")).collect()[0][0]
    return spark.read.schema(SUMMARY_SCHEMA).json(f"{folder}/{latest}")


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """The per-record audit of the finished files of an ingest folder.

    Each record's outcome is read from the attempt the ledger says finished its
    file, so a restarted run neither loses nor repeats a record.
    """
    ledger = finished_files(spark, root)
    outcomes = spark.read.parquet(f"{root.rstrip('/')}/_outcomes")
    if ledger is None:
        return ops.ingest_audit(outcomes.limit(0))
    finished = bounded_broadcast(ledger.select("file_path", "attempt"))
    return ops.ingest_audit(outcomes.join(finished, ["file_path", "attempt"], "left_semi"))


def read_wave_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The current version of a loaded wave table."""
    return spark.table(f"`{database}`.`{table}`")
