"""Respondents exported more than once: which record stays, and what is loaded. All rows are made up."""

from __future__ import annotations

import datetime

import pytest

from wavefold.plans.respondents import load_respondents_once
from wavefold.spec import SurveySpec

EARLY, LATE = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 2, 1)
FILES = [("a/src_x_wave_1.csv", 1, LATE), ("b/src_x_wave_1.csv", 1, EARLY), ("c/src_y_wave_1.csv", 1, LATE), ("a/src_x_wave_2.csv", 1, LATE), ("a/src_x_wave_3.csv", 0, LATE)]
TEXTS = {
    "a/src_x_wave_1.csv": ["RespID,q1,secret", "7,yes,s1", "7,no,s2", "8,yes,", ",no,", ",no,"],
    "b/src_x_wave_1.csv": ["q1,respid,q2", "no,7,", "yes,8,extra", "yes,9,"],
    "c/src_y_wave_1.csv": ["responseid,respid,q1", ",8,yes", "9,7,maybe", " 10 ,8,"],
    "a/src_x_wave_2.csv": ["respid,q1", "7,yes"],
}
WAVE_1 = [
    ("7", "a/src_x_wave_1.csv", 2, False, False),
    ("7", "a/src_x_wave_1.csv", 3, True, True),
    ("7", "b/src_x_wave_1.csv", 2, False, True),
    ("8", "a/src_x_wave_1.csv", 4, False, True),
    ("8", "b/src_x_wave_1.csv", 3, False, False),
    ("8", "c/src_y_wave_1.csv", 2, True, True),
    ("9", "b/src_x_wave_1.csv", 4, False, False),
    ("9", "c/src_y_wave_1.csv", 3, True, True),
]


@pytest.mark.parametrize("parts", [1, 9])
def test_newest_record_of_each_respondent_is_loaded(spark, tmp_path, parts):
    spec = SurveySpec.from_table(spark.createDataFrame([("sensitive", 1, "secret")], "list_name string, position long, item string"))
    rows = [(path, number, line) for path, lines in TEXTS.items() for number, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows[:: 1 if parts == 1 else -1], "file_path string, line_no long, line string").repartition(parts)
    files = spark.createDataFrame(FILES, "file_path string, length long, modified_at timestamp")
    found = load_respondents_once(spark, files, lines, spec, str(tmp_path), "respondents_test")
    assert sorted(tuple(r)[1:] for r in found.collect()) == WAVE_1
    loaded = spark.table("respondents_test.wave_1")
    assert sorted(loaded.columns) == ["q1", "q2", "respid", "responseid"]
    assert sorted((r["responseid"], r["respid"], r["q1"]) for r in loaded.collect()) == [
        ("", "", "no"), ("", "", "no"), ("", "7", "no"), ("", "8", "yes"), ("10", "8", ""), ("9", "7", "maybe"),
    ]
    assert spark.table("respondents_test.wave_2").count() == 1
