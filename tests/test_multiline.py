"""Export records that span lines, against Python's csv reader, and counts and headers per file. All rows are made up."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from wavefold.plans import jobs

FILES = "file_path string, length long, modified_at timestamp"


def expected_records(lines):
    reader = csv.reader(io.StringIO("\n".join(lines), newline=""))
    out, first = [], 2
    for fields in reader:
        out.append((first, reader.line_num + 1, fields))
        first = reader.line_num + 2
    return out


@pytest.fixture(scope="module")
def exports_of_one_wave(spark, tmp_path_factory):
    """Two exports of one wave with 2 and 1 records; the sensitive answer of the first has a line break."""
    root = str(tmp_path_factory.mktemp("run"))
    paths = ["one/src_a_wave_7.csv", "two/src_a_wave_7.csv"]
    lines = [(paths[0], 1, " id ,qs7, id "), (paths[0], 2, '1,"call me'), (paths[0], 3, 'on 555",x'), (paths[0], 4, "2,,y"), (paths[1], 1, "id,qs7"), (paths[1], 2, "3,no")]
    tables = {
        "poll_export_lines": (lines, "file_path string, line_no long, line string"),
        "poll_export_files": ([(p, 9, None) for p in paths], FILES),
        "poll_spec_lists": ([("sensitive", 1, "qs7"), ("all_source", 1, "id")], "list_name string, position long, item string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_no_tail_of_a_sensitive_answer_is_loaded(spark, exports_of_one_wave):
    found = jobs.ingest_multiline_exports(spark, exports_of_one_wave).orderBy("file_path", "line_no")
    assert [tuple(r)[2:] for r in found.collect()] == [(2, 3, False, ["1", "x"]), (4, 4, False, ["2", "y"]), (2, 2, False, ["3"])]
    table = spark.table("wavefold_multiline_waves.src_a_wave_7")
    assert sorted(r["id"] for r in table.collect()) == ["1", "2", "3"]
    assert not table.where(F.concat_ws(",", *table.columns).contains("555")).count()


def test_loaded_rows_are_counted_per_file(spark, exports_of_one_wave):
    counts = jobs.reconcile_row_counts(spark, exports_of_one_wave).where("stage = 'loaded'").orderBy("file_path")
    assert [(r["rows_in"], r["rows_out"], r["dropped"]) for r in counts.collect()] == [(3, 3, 0), (1, 1, 0)]


def test_header_profile_keeps_white_space(spark, exports_of_one_wave):
    profile = jobs.profile_wave_files(spark, exports_of_one_wave).orderBy("file_path").collect()
    assert [(r["header_cols"], r["text_columns"], r["duplicates"]) for r in profile] == [(3, ["qs7"], [" id "]), (2, ["qs7"], [])]
