"""Held-out accuracy of the learned corpus models on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from wavefold.llm import jobs


def test_language_accuracy(spark):
    root = data_dir("sf0.01")
    langs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    held = jobs.language_report(spark, root).filter("held_out").join(langs, "doc_id")
    assert held.filter("lang = lang_pred").count() >= 0.97 * held.count()


def test_toxic_texts_score_higher(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    scored = jobs.toxicity_report(spark, root).filter("held_out").join(labels, "doc_id")
    mean = {r["toxic"]: r["share"] for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert mean[1] > 0.6 and mean[0] < 0.02


def test_quality_models_agree_with_the_labels(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    for job, least in ((jobs.quality_rule_report, 0.95), (jobs.quality_report, 0.7)):
        kept = {r["quality"]: r["share"] for r in job(spark, root).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
        assert kept[1] > 0.95 and kept[0] < 1 - least
