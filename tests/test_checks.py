"""Each check passes on clean input and reports a planted fault."""

from __future__ import annotations

from pyspark.sql import functions as F

from wavefold.operators import harmonize
from wavefold.operators.answers import dedupe_by_key
from wavefold.plans import jobs
from wavefold.spec import SurveySpec


def test_schema_drift_both_directions(spark):
    spec = SurveySpec.from_lists({"all_source": ["a", "b", "q_gone"], "reserved": [], "wave_tables": ["t"]})
    catalog = spark.createDataFrame([("t", "c", "a"), ("t", "c", "b"), ("t", "c", "q_new"), ("t", "c", "wave_name")], "table_name string, table_catalog string, column_name string")
    got = [tuple(r) for r in harmonize.check_schema_drift(spark, catalog, spec).collect()]
    assert got == [("q_gone", "MISSING_IN_TABLE"), ("q_new", "UNEXPECTED_IN_TABLE")]


def test_codebook_fanout_reports_shared_pair(spark, small):
    rows = jobs.check_codebook_fanout(spark, small).collect()
    assert [(r.src_column_name, r.selection_value, list(r.questions)) for r in rows] == [("qs10_1", "1", ["qs10", "qs10b"])]


def test_approx_distinct_within_tolerance(spark, small):
    from wavefold.functions.text import blank_to_null
    from wavefold.sources.tables import SurveyTables

    t = SurveyTables(spark, small)
    cols = [c for c in t.spec.answer_columns if c in t.records.columns]
    listed = t.records.where(F.col("table_name").isin(list(t.spec.wave_tables)))
    exact = (
        listed.select("table_name", *[blank_to_null(c).alias(c) for c in cols])
        .unpivot(["table_name"], cols, "column_name", "v")
        .where("v IS NOT NULL")
        .groupBy("table_name", "column_name")
        .agg(F.count_distinct("v").alias("exact"))
    )
    est = jobs.approx_distinct_answers(spark, small)
    joined = exact.join(est, ["table_name", "column_name"], "full").collect()
    for r in joined:
        assert r.exact is not None and r.approx_distinct is not None
        assert abs(r.approx_distinct - r.exact) <= max(1, 0.1 * r.exact)


def test_distinct_keys_of_few_values_are_packed(spark):
    """150 questions need three numbers; respondent 0 has no key, and every answer is given twice."""
    questions = spark.range(150).selectExpr("CAST(id AS STRING) AS q")
    answers = spark.range(600).selectExpr("nullif(id % 4, 0) AS r", "CAST(id * 7 % 150 AS STRING) AS q")
    packed = dedupe_by_key(answers.union(answers), ["r", "q"], questions)
    assert sorted(packed.collect(), key=str) == sorted(answers.distinct().collect(), key=str)
