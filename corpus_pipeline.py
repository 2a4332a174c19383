"""Prepare a folder of documents for training: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, folder) and returns the documents that it keeps.
``run`` writes every stage's result to the shared folder and reads it back, so a
lost executor never sets the work back by more than one stage.

Columns other than ``doc_id``, ``text`` and ``lang`` are carried along, whatever their
names. Documents without text are judged like empty ones. Of rows that share a
``doc_id`` one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold.llm.decontaminate import remove_benchmark_text
from wavefold.llm.minhash import drop_near_duplicates
from wavefold.llm.mixing import mix_documents
from wavefold.llm.quality_model import score_quality
from wavefold.llm.suffix_dedup import remove_repeats
from wavefold.llm.text import written


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with texts that were cut."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else docs


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    return score_quality(docs, score="__quality").filter(F.col("__quality") >= 0.5).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier one has; documents with nothing else go."""
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in ("kept_bytes", "removed_spans")}
    left = remove_repeats(docs.withColumnsRenamed(own)).filter("kept_bytes is null or octet_length(kept_bytes) > 0")
    return _recounted(left.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns)))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of benchmark items; documents that are mostly such text go."""
    return _recounted(remove_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its languages' target shares ask for, with its ``rate`` and the number of the ``copy``.

    Where the documents have columns of these names, the new ones end in an underscore.
    """
    mixed = mix_documents(docs, docs).select("doc_id", F.col("rate").alias("__rate"), F.col("copies").alias("__copies")).dropDuplicates(["doc_id"])
    rated = docs.join(mixed, "doc_id", "left").filter("__copies is null or __copies > 0")
    copy = F.explode(F.sequence(F.lit(1), F.coalesce("__copies", F.lit(1))))
    return rated.select(*docs.columns, F.col("__rate").alias(_free_name(docs, "rate")), copy.alias(_free_name(docs, "copy")))


STAGES = [
    ("quality classifier", filter_quality),
    ("near-duplicate removal", drop_near_copies),
    ("repeated-passage removal", cut_repeats),
    ("benchmark decontamination", cut_benchmarks),
    ("language mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
