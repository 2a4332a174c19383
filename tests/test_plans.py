"""Physical plans: no Python UDFs, broadcast codebooks, no shuffle from scan to selections."""

from __future__ import annotations

import re

from wavefold.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_selections_plan_has_no_shuffle_and_broadcasts_the_codebook(spark, small):
    plan = plan_text(jobs.question_response_selections(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_survey_responses_labels_without_shuffling_respondents(spark, small):
    plan = plan_text(jobs.survey_responses(spark, small))
    assert "SortMergeJoin" not in plan


def test_records_scan_pushes_the_wave_filter(spark, small):
    plan = plan_text(jobs.question_response_selections(spark, small))
    assert "In(table_name, [" in plan.split("PushedFilters: ")[1].split("ReadSchema")[0]


def test_wave_trends_read_the_records_once_per_count(spark, small):
    plan = plan_text(jobs.wave_over_wave_change(spark, small))
    assert plan.count("FileScan parquet [table_name") == 2


def test_null_check_collapses_only_answers_without_a_key(spark, small):
    plan = plan_text(jobs.check_not_null(spark, small))
    assert re.search(r"isnull\(survey_response_id#\d+\) OR isnull\(question_id#\d+\)", plan)
