"""Column expressions: CSV line splitting, cell cleaning, trimming, keys and header names."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from wavefold.functions import clean_cell, csv_fields, surrogate_key, unicode_trim
from wavefold.functions.csvline import strip_line
from wavefold.functions.text import PY_SPACE_CLASS, any_needs_cleaning, blank_to_null, needs_cleaning, trimmed_code
from wavefold.operators.ingest import normalize_headers, sanitize

# Lines made up for the tests, with the fields that the parsing rules give.
LINES = {
    "ant;bee,cow": ["ant;bee", "cow"],
    ",,": ["", "", ""],
    " \t ": [],
    'x,"north, south"': ["x", "north, south"],
    '"say ""hi"""': ['say "hi"'],
    '"open, still open': ["open, still open"],
    '6" pipe,7': ['6" pipe', "7"],
    '"in"out,z': ["inout", "z"],
    "0012,NULL\r": ["0012", "NULL"],
}


def test_csv_fields_follow_the_line_rules(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string").select("line", csv_fields(F.col("line")).alias("f"))
    assert {row.line: list(row.f) for row in df.collect()} == LINES


def test_header_lines_keep_their_blanks(spark):
    df = spark.createDataFrame([(" RespID ,q 1 \r",)], "line string")
    assert list(df.select(csv_fields(F.col("line"), F.lit(True)).alias("f")).first().f) == [" RespID ", "q 1 "]


def test_csv_fields_handles_very_long_fields(spark):
    line = "1," + '"' + "x" * 150_000 + '",3'
    row = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f")).first()
    assert [len(v) for v in row.f] == [1, 150_000, 1]


def test_clean_cell(spark):
    cells = {"3,5 km": "35 km", "\tup\r\n\ndown": "up down", " , ": "", "caf\u00e9\u3000noir": "caf\u00e9 noir", "as is": "as is"}
    df = spark.createDataFrame([(c,) for c in cells], "v string").select("v", clean_cell(F.col("v")).alias("c"))
    assert {row.v: row.c for row in df.collect()} == cells


def test_unicode_trim_strips_tabs_and_no_break_spaces(spark):
    rows = spark.createDataFrame([("\t 2 ",), (" 8 ",), (" ",)], "v string").select(unicode_trim(F.col("v")).alias("t")).collect()
    assert [r.t for r in rows] == ["2", "8", ""]


def test_surrogate_key_joins_its_parts_and_passes_null_on(spark):
    df = spark.createDataFrame([("wave 90", "r-7"), ("wave 90", None)], "w string, r string")
    rows = df.select(surrogate_key("w", F.lit("-"), "r").alias("k")).collect()
    assert [r.k for r in rows] == [hashlib.md5(b"wave 90-r-7").hexdigest(), None]


def header_names(spark, raw):
    records = spark.createDataFrame([("f.csv", 1, True, raw)], "file_path string, line_no long, is_header boolean, fields array<string>")
    return [r.normalized_name for r in normalize_headers(records).orderBy("position").collect()]


def test_normalize_headers_suffixes_until_unique(spark):
    assert header_names(spark, [" RespID ", "Q1", "q1", "Q1", "??", "2nd choice"]) == ["respid", "q1", "q1_1", "q1_2", "column_5", "2nd choice"]
    assert header_names(spark, ["a", "a", "a_1"]) == ["a", "a_1", "a_1_1"]
    assert header_names(spark, ["a", "a_1", "a"]) == ["a", "a_1", "a_2"]
    assert header_names(spark, ["", "x", ""]) == ["column_1", "x", "column_3"]


def test_sanitize_identifiers(spark):
    df = spark.createDataFrame([("2nd contact", 1), ("completed at", 2), ("é", 3), ("", 4)], "n string, p long")
    rows = df.select(sanitize(F.col("n"), F.col("p")).alias("s")).collect()
    assert [r.s for r in rows] == ["_2nd_contact", "completed_at", "_", "column_4"]


def test_shortcuts_agree_with_the_full_trim_and_cleaning(spark):
    parts = ["", "a", " ", ",", "\t", "\x1c", "\xa0", "\u2003", "\u200b", "\x7f", "\u00e9"]
    texts = spark.createDataFrame([(a + b + c,) for a in parts for b in parts for c in parts] + [(None,)], "v string")
    assert texts.where(~trimmed_code("v").eqNullSafe(blank_to_null("v"))).isEmpty()
    assert texts.where(~needs_cleaning("v").eqNullSafe(clean_cell("v") != F.col("v"))).isEmpty()


def test_one_search_finds_every_record_that_needs_cleaning(spark):
    parts = ["", "a", " ", ",", "|", "\t", "\x1c", "\xa0", "b  c"]
    records = spark.createDataFrame([([a, b + c],) for a in parts for b in parts for c in parts] + [([],)], "cells array<string>")
    assert records.where(F.exists("cells", needs_cleaning) & ~any_needs_cleaning("cells")).isEmpty()
    assert not records.where(~any_needs_cleaning("cells")).isEmpty()


def test_lines_lose_the_white_space_at_their_ends(spark):
    parts = ["", "a", " ", "\t", "\n", "\r", "\x1f", "\x85", "\u2028", "\u200b"]
    lines = spark.createDataFrame([(a + b + "x" + c + d,) for a in parts for b in parts for c in parts for d in parts] + [(" \r",), (None,)], "line string")
    assert lines.where(~strip_line(F.col("line")).eqNullSafe(F.regexp_replace("line", f"^{PY_SPACE_CLASS}+|{PY_SPACE_CLASS}+$", ""))).isEmpty()
