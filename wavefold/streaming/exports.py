"""Ingest export files as they arrive, keeping each wave's table current.

Every batch of newly listed files goes through the ingest job. Its ledger says
which files are loaded, so a batch that is repeated after a restart loads no file
twice. A wave's table is rebuilt from all of its files whenever one arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold.plans import ingest

LISTING = ("file_path", "length", "modified_at")


def newest_listing(files: DataFrame) -> DataFrame:
    """One row per file: the latest one listed."""
    latest = F.max_by(F.struct(*LISTING), F.struct("modified_at", "length"))
    return files.groupBy("file_path").agg(latest.alias("f")).select("f.*")


def stream_exports(spark: SparkSession, arriving: DataFrame, lines_path: str, sensitive: Sequence[str], root: str, database: str) -> DataFrame:
    """Ingest all files of the stream ``arriving`` that no earlier run has handled; returns the totals per wave.

    ``arriving`` lists export files; their lines are in the table at
    ``lines_path`` by the time a file is listed. ``root`` holds the ledger, the
    outcomes and the checkpoint. A file without lines counts as failed. If a wave
    table can't be written, the stream stops, and the next start tries again.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        listed = batch.select(*LISTING)
        loaded = ingest.finished_files(session, root)
        known = listed if loaded is None else listed.unionByName(loaded.select(*LISTING))
        results = ingest.ingest_wave_exports(session, newest_listing(known), session.read.parquet(lines_path), sensitive, root, database)
        failed = results.filter(F.col("error").isNotNull() & (F.col("error") != ingest.NO_HEADER)).select("file_path", "error").collect()
        if failed:
            raise RuntimeError("wave tables not written: " + "; ".join(f"{r.file_path}: {r.error}" for r in failed))

    sink = arriving.writeStream.foreachBatch(load).option("checkpointLocation", f"{root}/_checkpoint")
    sink.trigger(availableNow=True).start().awaitTermination()
    return wave_totals(spark, root)


def wave_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per wave: loaded files, their kept and repaired records, and the time of the latest file."""
    loaded = ingest.finished_files(spark, root)
    if loaded is None:
        return spark.createDataFrame([], "wave long, files long, rows long, jagged long, last_modified_at timestamp")
    return loaded.groupBy("wave").agg(
        F.count("*").alias("files"),
        F.sum("rows_processed").alias("rows"),
        F.sum("jagged_rows_fixed").alias("jagged"),
        F.max("modified_at").alias("last_modified_at"),
    )
