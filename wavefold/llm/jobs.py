"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold.llm.decontaminate import find_benchmark_text
from wavefold.llm.exact_dedup import exact_duplicates
from wavefold.llm.language_id import identify_languages
from wavefold.llm.license_scan import scan_licenses
from wavefold.llm.minhash import near_duplicates
from wavefold.llm.mixing import mix_documents
from wavefold.llm.quality_model import score_quality
from wavefold.llm.quality_rules import features, learn_rules, passes_rules, text_statistics
from wavefold.llm.source_divergence import source_divergence
from wavefold.llm.suffix_dedup import remove_repeats
from wavefold.llm.text import id_remainder, written
from wavefold.llm.toxicity import toxicity_scores
from wavefold.llm.url_filter import filter_urls
from wavefold.session import bounded_broadcast


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def labelled_documents(spark: SparkSession, root: str, label: str) -> DataFrame:
    """Documents that carry ``label``; an id labelled twice keeps the larger value.

    The labels are two numbers a row, so the row limit of the broadcast bounds its bytes.
    """
    labels = _table(spark, root, "labels").filter(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    return _table(spark, root, "documents").select("doc_id", "text").join(bounded_broadcast(labels), "doc_id")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words belong to benchmark items, and which items those are."""
    found = find_benchmark_text(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    known = labelled_documents(spark, root, "toxic").filter(id_remainder(F.col("doc_id"), 3) != 1)
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    scores = toxicity_scores(_table(spark, root, "documents"), known.filter(~aside), known.filter(aside))
    return scores.select("doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those with a known one."""
    docs = _table(spark, root, "documents")
    known = docs.filter(id_remainder(F.col("doc_id"), 4) != 2)
    return identify_languages(docs, known).select("doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return filter_urls(_table(spark, root, "pages"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(_table(spark, root, "documents"))


def quality_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the fixed and the learned rules."""
    counts = written(text_statistics(_table(spark, root, "documents")), "text-statistics")
    labels = _table(spark, root, "labels").filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = counts.join(labels, "doc_id").select(
        (F.col("quality") == 0).alias("bad"),
        F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("fold"),
        *(value.alias(name) for name, value in features().items()),
    )
    rules = learn_rules(labelled)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes_rules(rules)).alias("kept"),
    )


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """How often to use every document so that languages reach their target share of the tokens."""
    docs = _table(spark, root, "documents")
    return mix_documents(docs, docs)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from heuristics that vote on it."""
    scored = score_quality(_table(spark, root, "documents"))
    return scored.select("doc_id", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).alias("kept"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to; the smallest id of a group is kept."""
    grouped = near_duplicates(_table(spark, root, "documents"), similarity=85)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text of at least 100 bytes, and a digest of what is left."""
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sized = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    left = remove_repeats(sized)
    kept = F.coalesce("kept_bytes", F.col("text").cast("binary"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length(kept)).cast("long").alias("n_removed"),
        F.coalesce(F.size("removed_spans") / 2, F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the document of it that stays."""
    grouped = exact_duplicates(_table(spark, root, "documents"))
    return grouped.select(F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def source_divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each one apart."""
    return source_divergence(_table(spark, root, "documents"))
