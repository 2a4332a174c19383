"""Reports over an ingest run: totals, redaction counts, jagged rates, row reconciliation.

File-level results are one row per file; record-level reports aggregate the
per-record audit on the executors (partial aggregation per wave first), so a
wave with a third of all records costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavefold.session import bounded_broadcast


def ingest_stats(results: DataFrame) -> DataFrame:
    """Files succeeded and failed; total rows, jagged rows and mean size over successes."""
    ok = F.col("status") == "success"
    return results.agg(
        F.count_if(ok).cast("long").alias("files_succeeded"),
        F.count_if(~ok).cast("long").alias("files_failed"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_processed"))), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(ok, F.col("jagged_rows_fixed"))), F.lit(0)).cast("long").alias("total_jagged"),
        F.avg(F.when(ok, F.col("output_size_mb"))).cast("double").alias("mean_size_mb"),
    )


def redaction_counts(results: DataFrame) -> DataFrame:
    """Per removed column, the number of distinct waves whose files removed it, most first."""
    removed = results.where(F.col("status") == "success").select("wave", F.explode("text_columns_removed").alias("column"))
    return (
        removed.groupBy("column")
        .agg(F.count_distinct("wave").cast("long").alias("waves"))
        .orderBy(F.col("waves").desc(), F.col("column"))
    )


def jagged_by_wave(audit: DataFrame) -> DataFrame:
    """Kept records and jagged kept records per wave."""
    kept = audit.where(F.col("reject_reason").isNull())
    return kept.groupBy("wave").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_if("is_jagged").cast("long").alias("jagged")
    )


def jagged_rate(audit: DataFrame) -> DataFrame:
    """Per wave with kept records: jagged share (percent), the mean share, worst and cleanest wave.

    Ties for worst (most jagged) and cleanest (fewest) go to the lower wave
    number. The per-wave table has one row per wave, so the global figures
    are window aggregates over it.
    """
    per = jagged_by_wave(audit).withColumn("jagged_pct", (F.lit(100.0) * F.col("jagged") / F.col("rows")).cast("double"))
    every = Window.partitionBy()
    return per.select(
        "wave",
        "rows",
        "jagged",
        "jagged_pct",
        F.avg("jagged_pct").over(every).alias("mean_jagged_pct"),
        F.min_by("wave", F.struct((-F.col("jagged")).alias("j"), F.col("wave").alias("w"))).over(every).cast("long").alias("worst_wave"),
        F.min_by("wave", F.struct(F.col("jagged").alias("j"), F.col("wave").alias("w"))).over(every).cast("long").alias("cleanest_wave"),
    )


def top_jagged_waves(audit: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` waves with the most jagged kept records, ties to the lower wave number."""
    per = jagged_by_wave(audit)
    ranked = per.select(
        F.row_number().over(Window.orderBy(F.col("jagged").desc(), F.col("wave"))).cast("long").alias("rank"), "wave", "jagged"
    )
    return ranked.where(F.col("rank") <= k)


def reconcile_row_counts(data_lines: DataFrame, results: DataFrame, loaded: DataFrame) -> DataFrame:
    """Row counts through read, repaired, redacted and loaded, per wave file with a header.

    ``data_lines`` holds (file_path, wave, read, repaired) from the audit,
    ``results`` the ingest results (rows after redaction), ``loaded`` the rows
    counted in each written wave table (file_path, loaded).
    """
    base = data_lines.join(results.select("file_path", F.col("rows_processed").alias("redacted")), "file_path", "left").join(
        loaded, "file_path", "left"
    )
    stages = F.array(
        F.struct(F.lit(1).alias("o"), F.lit("read").alias("stage"), F.col("read").alias("rows_in"), F.col("read").alias("rows_out")),
        F.struct(F.lit(2).alias("o"), F.lit("repaired").alias("stage"), F.col("read").alias("rows_in"), F.col("repaired").alias("rows_out")),
        F.struct(F.lit(3).alias("o"), F.lit("redacted").alias("stage"), F.col("repaired").alias("rows_in"), F.col("redacted").alias("rows_out")),
        F.struct(F.lit(4).alias("o"), F.lit("loaded").alias("stage"), F.col("redacted").alias("rows_in"), F.col("loaded").alias("rows_out")),
    )
    return base.select("file_path", "wave", F.inline(stages)).select(
        "file_path",
        "wave",
        "stage",
        F.col("rows_in").cast("long"),
        F.col("rows_out").cast("long"),
        (F.col("rows_in") - F.col("rows_out")).cast("long").alias("dropped"),
    )


def check_clean_csv(records: DataFrame) -> DataFrame:
    """Data records whose width differs from the header's, or with a cell holding CR or LF.

    ``records`` is parsed CSV (file_path, line_no, is_header, fields). One row
    per problem: issue ``'width'`` or ``'newline'``.
    """
    widths = records.where("is_header").select("file_path", F.size("fields").alias("_width"))
    data = records.where(~F.col("is_header")).join(bounded_broadcast(widths), "file_path")
    problems = F.array(
        F.when(F.size("fields") != F.col("_width"), F.lit("width")),
        F.when(F.exists("fields", lambda f: f.rlike("[\r\n]")), F.lit("newline")),
    )
    return data.select("file_path", "line_no", F.explode(F.array_compact(problems)).alias("issue"))
