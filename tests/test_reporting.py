"""The published reporting table keeps its rows in the order that dashboards ask for."""

from __future__ import annotations

from itertools import groupby

from wavefold.operators import reports
from wavefold.plans import jobs


def test_each_file_is_sorted_by_wave_and_question(spark, small):
    table = jobs.build_reporting_table(spark, small)
    rows = table.select("_metadata.file_path", "_metadata.row_index", "wave_name", "src_question_id").collect()
    assert rows
    for _, file in groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r["file_path"]):
        keys = [(r["wave_name"], r["src_question_id"]) for r in file]
        assert keys == sorted(keys)


def test_labels_are_gathered_across_many_numbers(spark):
    """Made-up codebook: 300 labels of one question need five numbers, and one option of the other question has no label."""
    options = [("q1", f"label {i:03}") for i in range(300)] + [("q2", "yes"), ("q2", None)]
    codebook = spark.createDataFrame([(q, label, "multi") for q, label in options], "question_id string, selection_text string, question_type string")
    ticks = [("r1", "q1", "label 299"), ("r1", "q1", "label 007"), ("r1", "q1", "label 299"), ("r1", "q2", None), (None, "q2", "yes"), ("r2", "q1", "label 063")]
    decoded = spark.createDataFrame(ticks, "survey_response_id string, question_id string, selection_text string")
    found = {(r.survey_response_id, r.question_id): (r.selections, r.n_selections) for r in reports.respondent_question_answers(decoded, codebook).collect()}
    assert found == {
        ("r1", "q1"): (["label 007", "label 299"], 2),
        ("r1", "q2"): ([], 0),
        (None, "q2"): (["yes"], 1),
        ("r2", "q1"): (["label 063"], 1),
    }
