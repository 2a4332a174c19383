"""Load each respondent of a wave once, however often the wave was exported.

Records are parsed and written once, with their cells under the normalised header
names, so that files of one wave with different columns can be compared and stacked.
The repeats are then found on a few narrow columns of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold.operators import ingest as ops
from wavefold.operators.repeats import resolve_repeats
from wavefold.plans.ingest import headers_of, unique_columns, wave_manifest_rows
from wavefold.session import bounded_broadcast
from wavefold.sources import sinks
from wavefold.sources.multiline import parse_spanning_records
from wavefold.spec import SurveySpec


def identified_records(files: DataFrame, parsed: DataFrame, headers: DataFrame, spec: SurveySpec, max_field: int) -> DataFrame:
    """Loadable records with their respondent id, their filled cells by name, and a digest of these cells.

    The id is the first filled cell of the survey's id columns, or NULL. An empty cell
    and a missing column are the same here.
    """
    outcomes = ops.record_outcomes(parsed, headers, max_field).where(F.col("reject_reason").isNull())
    entries = F.zip_with("kept_normalized", ops.kept_values(outcomes), lambda name, cell: F.struct(name.alias("name"), cell.alias("cell")))
    times = bounded_broadcast(files.select("file_path", "modified_at"))
    records = outcomes.withColumn("cells", F.map_from_entries(F.filter(entries, lambda e: e["cell"] != ""))).join(times, "file_path")
    return records.select(
        F.col("wave").cast("long").alias("wave"),
        F.coalesce(*(F.try_element_at("cells", F.lit(c)) for c in spec.staging.response_ids)).alias("src_response_id"),
        "file_path",
        "line_no",
        "modified_at",
        F.sha2(F.to_json(F.sort_array(F.map_entries("cells"))), 256).alias("digest"),
        "cells",
    )


def load_respondents_once(
    spark: SparkSession, files: DataFrame, lines: DataFrame, spec: SurveySpec, root: str, database: str, max_field: int = ops.DEFAULT_MAX_FIELD
) -> DataFrame:
    """Write one table per wave with each respondent once; returns every record of the repeated respondents.

    Of a respondent's records, the one of the file modified last is kept; ties go to
    the last file path, then to the last line. Records without an id are all loaded.
    """
    parsed = parse_spanning_records(files, lines, max_field)
    headers = headers_of(parsed, spec.sensitive)
    records = identified_records(files, parsed, headers, spec, max_field)
    records.write.partitionBy("wave").parquet(f"{root}/records")
    written = spark.read.schema(records.schema).parquet(f"{root}/records")

    repeats = resolve_repeats(written.drop("cells"), ["wave", "src_response_id"], ["modified_at", "file_path", "line_no"], "digest")
    repeats.select("wave", "src_response_id", "file_path", "line_no", "kept", "same_cells").write.parquet(f"{root}/repeats")
    found = spark.read.parquet(f"{root}/repeats")

    once = written.join(found.where("not kept"), ["wave", "file_path", "line_no"], "left_anti")
    waves = {m["file_path"]: m["wave"] for m in wave_manifest_rows(files)}
    columns: dict[int, dict[str, str]] = {}
    for head in headers.select("file_path", "kept_normalized", "kept_columns").orderBy("file_path").collect():
        names = columns.setdefault(waves[head["file_path"]], {})
        for name, column in zip(head["kept_normalized"], head["kept_columns"]):
            names.setdefault(name, column)
    for wave, names in columns.items():
        if names:
            # One lookup runs over all names: with an expression per column, Spark's generated code gets too long to be compiled.
            filled = F.transform(F.array(*map(F.lit, names)), lambda name: F.coalesce(F.try_element_at("cells", name), F.lit("")))
            rows = once.where(F.col("wave") == wave).select(filled.alias("values"))
            columns_of_wave = [F.element_at("values", i).alias(c) for i, c in enumerate(unique_columns(list(names.values())), 1)]
            sinks.replace_table(spark, rows.select(*columns_of_wave), f"{root}/tables", database, f"wave_{wave}")
    return found
