"""Streams that stop and start again end with the result of one batch job."""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import functions as F

from wavefold.plans import jobs
from wavefold.streaming.exports import stream_exports


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_exports_that_arrive_apart_add_up_in_their_wave(spark, tmp_path):
    """Three made-up files, one of them without lines; the newest arrives first."""
    days = [datetime.datetime(2024, 1, day) for day in (1, 2, 3)]
    paths = [f"exports/batch_{i}/src_acme_wave_{wave}.csv" for i, wave in enumerate((81, 81, 82))]
    lines = [(paths[0], 1, "id,q"), (paths[0], 2, "a,1"), (paths[0], 3, "b"), (paths[1], 1, "id,q"), (paths[1], 2, "c,2")]
    listing, export = str(tmp_path / "listing"), str(tmp_path / "lines")
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(export)
    for i in (1, 2, 0):
        row = [(paths[i], 10, days[i])]
        spark.createDataFrame(row, "file_path string, length long, modified_at timestamp").write.mode("append").parquet(listing)
        totals = stream_exports(spark, jobs.arriving_rows(spark, listing), export, (), str(tmp_path / "run"), "export_stream_test")
    assert counted(totals) == Counter({(81, 2, 3, 1, days[1]): 1})
    assert counted(spark.table("export_stream_test.src_acme_wave_81")) == Counter([("a", "1"), ("b", ""), ("c", "2")])


def test_export_stream_agrees_with_the_ingest_job(spark, small):
    loaded = jobs.ingest_wave_exports(spark, small).where("status = 'success'")
    expected = loaded.groupBy("wave").agg(F.count("*"), F.sum("rows_processed"), F.sum("jagged_rows_fixed"))
    assert counted(jobs.stream_export_ingest(spark, small).drop("last_modified_at")) == counted(expected)
