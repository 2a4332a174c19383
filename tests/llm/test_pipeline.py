"""The whole corpus pipeline on odd rows and clashing column names, and targets that cannot be met."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wavefold.llm.mixing import mix_documents

CLASHING = ("rate", "copies", "copy", "kept_bytes", "removed_spans")


def test_stages_keep_columns_and_drop_copies(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in CLASHING})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{odd}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "rate_", "copy_"]
    rows = out.collect()
    assert rows and all(r["doc_id"] is None or r[name] == f"{name}{r['doc_id']}" for r in rows for name in CLASHING)
    assert len({(r["doc_id"], r["copy_"]) for r in rows if r["doc_id"] is not None}) == sum(r["doc_id"] is not None for r in rows)
    assert len({r["doc_id"] for r in rows}) < docs.select("doc_id").distinct().count()


def test_targets_that_no_document_meets_are_reported(spark):
    """A target for a language without documents, alone or beside others."""
    docs = spark.createDataFrame([(n, "the cat sat on the mat", "en") for n in range(4)], "doc_id long, text string, lang string")
    for targets in ({"fr": 1.0}, {"en": 1.0, "fr": 9.0}):
        with pytest.raises(ValueError, match="fr"):
            mix_documents(docs, docs, targets)
