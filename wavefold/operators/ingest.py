"""Repair, clean and redact parsed export records.

Records come from :func:`wavefold.sources.exports.parse_export_records`. Header
handling works on one row per file (small); record handling is a narrow
per-record step joined to its file's header facts through a size-checked
broadcast, so no respondent record is ever shuffled. The per-record outcome
(the audit) never holds record text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavefold.functions.csvline import csv_line
from wavefold.functions.text import PY_SPACE_CLASS, any_needs_cleaning, clean_cell, needs_cleaning
from wavefold.session import bounded_broadcast

# Python's csv module refuses fields longer than this many characters.
DEFAULT_MAX_FIELD = 131072
FIELD_TOO_LONG = "field_too_long"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, f"^{PY_SPACE_CLASS}+|{PY_SPACE_CLASS}+$", "")


def header_fields(records: DataFrame) -> DataFrame:
    """One row per header field: (file_path, position from 1, raw_name)."""
    return records.where("is_header").select("file_path", F.posexplode("fields").alias("_pos", "raw_name")).select(
        "file_path", (F.col("_pos") + 1).cast("long").alias("position"), "raw_name"
    )


def _normalized_names(bases: Column) -> Column:
    """Suffix repeated names left to right until every name is unique.

    A name already taken gets ``_k`` where ``k`` starts at the number of earlier
    fields with the same base name and rises until the result is new.
    """

    def step(acc, base):
        rep = F.size(F.filter(acc["bases"], lambda b: b == base))
        upper = rep + F.size(acc["out"]) + 1
        candidates = F.transform(
            F.sequence(rep, upper),
            lambda k: F.when(k == 0, base).otherwise(F.concat(base, F.lit("_"), k.cast("string"))),
        )
        chosen = F.element_at(F.filter(candidates, lambda c: ~F.array_contains(acc["out"], c)), 1)
        return F.struct(
            F.concat(acc["out"], F.array(chosen)).alias("out"),
            F.concat(acc["bases"], F.array(base)).alias("bases"),
        )

    init = F.struct(F.array().cast("array<string>").alias("out"), F.array().cast("array<string>").alias("bases"))
    return F.aggregate(bases, init, step, lambda acc: acc["out"])


def normalize_headers(records: DataFrame) -> DataFrame:
    """Normalised header names per file: (file_path, position, raw_name, normalized_name, base_name).

    Normalising strips surrounding white space and lower-cases; a name with no
    letter or digit becomes ``column_<position>``; repeats get ``_1``, ``_2`` …
    until unique (``Q1, q1, Q1`` give ``q1, q1_1, q1_2``). ``base_name`` is the
    name before suffixing, used to find every copy of a redacted column.
    """
    headers = records.where("is_header").select("file_path", "fields")
    base = F.transform(
        "fields",
        lambda f, i: F.when(
            F.lower(_strip(f)).rlike(r"(?U)[\p{L}\p{N}]"), F.lower(_strip(f))
        ).otherwise(F.concat(F.lit("column_"), (i + 1).cast("string"))),
    )
    named = headers.select("file_path", "fields", base.alias("bases")).select(
        "file_path", "fields", "bases", _normalized_names(F.col("bases")).alias("names")
    )
    zipped = F.transform(
        "fields",
        lambda f, i: F.struct(
            f.alias("raw_name"),
            F.element_at("names", i + 1).alias("normalized_name"),
            F.element_at("bases", i + 1).alias("base_name"),
        ),
    )
    return named.select("file_path", F.posexplode(zipped).alias("_pos", "h")).select(
        "file_path",
        (F.col("_pos") + 1).cast("long").alias("position"),
        "h.raw_name",
        "h.normalized_name",
        "h.base_name",
    )


def sanitize(name: Column, position: Column) -> Column:
    """A safe column identifier: ASCII letters, digits and ``_`` only, not starting with a digit."""
    safe = F.regexp_replace(name, r"[^A-Za-z0-9_]", "_")
    safe = F.when(safe.rlike(r"^[0-9]"), F.concat(F.lit("_"), safe)).otherwise(safe)
    return F.when(safe == "", F.concat(F.lit("column_"), position.cast("string"))).otherwise(safe)


def mark_sensitive(headers: DataFrame, sensitive: Sequence[str]) -> DataFrame:
    """Flag header fields to redact: a name equal to a lower-cased sensitive name and its suffixed copies."""
    lowered = [s.lower() for s in sensitive]
    return headers.withColumn("sensitive", F.col("base_name").isin(lowered) if lowered else F.lit(False))


def sanitize_identifiers(headers: DataFrame, sensitive: Sequence[str]) -> DataFrame:
    """Kept header fields with their column identifiers: (file_path, position, normalized_name, column_name).

    Redacted fields are dropped first; ``position`` counts kept fields from 1.
    The renumbering runs per file over header fields only (one row per column).
    """
    from pyspark.sql import Window

    kept = mark_sensitive(headers, sensitive).where(~F.col("sensitive"))
    pos = F.row_number().over(Window.partitionBy("file_path").orderBy("position")).cast("long")
    return kept.select("file_path", pos.alias("kept_position"), "normalized_name").select(
        "file_path",
        F.col("kept_position").alias("position"),
        "normalized_name",
        sanitize(F.col("normalized_name"), F.col("kept_position")).alias("column_name"),
    )


def file_headers(headers: DataFrame, sensitive: Sequence[str]) -> DataFrame:
    """One row per file with a header: width, kept positions and names, removed names.

    ``kept_positions`` are 1-based field positions that survive redaction,
    ``is_kept`` says for every position whether it does, and ``kept_runs`` are the
    same positions as runs of neighbours (first, size);
    ``kept_normalized`` and ``kept_columns`` are their normalised names and
    identifiers; ``removed`` lists redacted normalised names in header order.
    """
    marked = mark_sensitive(headers, sensitive)
    per_file = marked.groupBy("file_path").agg(
        F.max("position").alias("width"),
        F.array_sort(F.collect_list(F.struct("position", "normalized_name", "sensitive"))).alias("h"),
    )
    kept = F.filter("h", lambda x: ~x["sensitive"])
    kept_cols = F.transform(kept, lambda x, i: sanitize(x["normalized_name"], i + 1))
    positions = F.transform(kept, lambda x: x["position"].cast("int"))
    firsts = F.filter(positions, lambda p: ~F.array_contains(positions, p - 1))
    lasts = F.filter(positions, lambda p: ~F.array_contains(positions, p + 1))
    return per_file.select(
        "file_path",
        F.col("width").cast("long").alias("width"),
        positions.alias("kept_positions"),
        F.transform(F.sequence(F.lit(1), F.col("width").cast("int")), lambda p: F.array_contains(positions, p)).alias("is_kept"),
        F.zip_with(firsts, lasts, lambda first, last: F.struct(first.alias("first"), (last - first + 1).alias("size"))).alias("kept_runs"),
        F.transform(kept, lambda x: x["normalized_name"]).alias("kept_normalized"),
        kept_cols.alias("kept_columns"),
        F.transform(F.filter("h", lambda x: x["sensitive"]), lambda x: x["normalized_name"]).alias("removed"),
    )


def longest_field(fields: Column) -> Column:
    """Length in characters of the longest field (0 for no fields)."""
    return F.coalesce(F.array_max(F.transform(fields, lambda f: F.length(f))), F.lit(0))


def record_outcomes(records: DataFrame, headers: DataFrame, max_field: int = DEFAULT_MAX_FIELD) -> DataFrame:
    """Per data record: reject reason, field count, jagged flag, cleaning count and repaired fields.

    ``headers`` is :func:`file_headers` (one row per file). Records of files
    without a header are dropped. Columns: file_path, line_no, n_fields,
    longest_field, reject_reason, is_jagged, cells_changed, fields (as parsed,
    padded or cut to the header width) and cleaned (the same, cleaned). Rejected
    records have is_jagged false, cells_changed 0 and NULL field arrays.
    """
    extra = [c for c in ("wave", "filename", "last_line_no") if c in records.columns]
    data = records.where(~F.col("is_header")).join(bounded_broadcast(headers), "file_path")
    data = data.withColumns({"_unclean": any_needs_cleaning("fields"), "_longest": longest_field(F.col("fields"))})
    n = F.size("fields")
    longest = F.col("_longest")
    rejected = longest > F.lit(max_field)
    width = F.col("width").cast("int")
    padded = F.when(n == width, F.col("fields")).otherwise(F.slice(F.concat("fields", F.array_repeat(F.lit(""), width)), 1, width))
    changed = F.when(F.col("_unclean"), F.size(F.filter("fields", needs_cleaning))).otherwise(0)
    cleaned = F.when(F.col("_unclean"), F.transform(padded, clean_cell)).otherwise(padded)
    return data.select(
        "file_path",
        *extra,
        "line_no",
        n.cast("long").alias("n_fields"),
        longest.cast("long").alias("longest_field"),
        F.when(rejected, F.lit(FIELD_TOO_LONG)).alias("reject_reason"),
        F.when(rejected, F.lit(False)).otherwise(n != width).alias("is_jagged"),
        F.when(rejected, F.lit(0)).otherwise(changed).cast("long").alias("cells_changed"),
        F.when(~rejected, padded).alias("fields"),
        F.when(~rejected, cleaned).alias("cleaned"),
        "kept_positions",
        "kept_runs",
        "kept_normalized",
        "kept_columns",
    )


def quarantine_malformed(outcomes: DataFrame) -> DataFrame:
    """Rejected records: (file_path, line_no, reject_reason, longest_field); no record text."""
    return outcomes.where(F.col("reject_reason").isNotNull()).select("file_path", "line_no", "reject_reason", "longest_field")


def repair_jagged_rows(outcomes: DataFrame) -> DataFrame:
    """Kept records padded or cut to the header width: (file_path, line_no, n_fields, is_jagged, fields)."""
    return outcomes.where(F.col("reject_reason").isNull()).select("file_path", "line_no", "n_fields", "is_jagged", "fields")


def ingest_audit(outcomes: DataFrame) -> DataFrame:
    """One row per data record with its repair, cleaning and reject outcome, without text."""
    return outcomes.select("wave", "file_path", "filename", "line_no", "is_jagged", "cells_changed", "reject_reason")


def kept_values(outcomes: DataFrame) -> Column:
    """The cleaned values of a kept record at the positions that survive redaction.

    Redaction leaves a few runs of neighbouring cells, which are copied whole. The outer
    lambda binds the cells: Spark may work out an array again each time that a lambda names it.
    """
    kept = F.transform(F.array("cleaned"), lambda cells: F.flatten(F.transform("kept_runs", lambda run: F.slice(cells, run["first"], run["size"]))))
    return kept[0]


def dense_line_numbers(df: DataFrame, key: str, order: str, first: int = 1, bucket: int = 1 << 20) -> Column:
    """Consecutive numbers ``first, first+1, …`` per ``key`` in ``order``, without a per-key window.

    Rows are grouped in buckets of at most ``bucket`` consecutive ``order``
    values; bucket sizes are counted and prefix-summed (a small table), and
    only a bucket is ever numbered in one task, so a single huge file does not
    land in one task. Returns a DataFrame with a ``_dense`` column.
    """
    from pyspark.sql import Window

    b = F.floor(F.col(order) / F.lit(bucket))
    with_b = df.withColumn("_bucket", b)
    sizes = with_b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        key,
        "_bucket",
        (F.sum("_n").over(Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    inner = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(order))
    numbered = with_b.join(offsets, [key, "_bucket"]).withColumn(
        "_dense", (F.coalesce("_off", F.lit(0)) + inner - 1 + F.lit(first)).cast("long")
    )
    return numbered.drop("_bucket", "_off")


def clean_csv_lines(headers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Lines of the clean CSV of every wave file with a header: (file_path, line_no, line).

    Line 1 joins the kept normalised names; each later line is one kept record's
    cleaned, header-width, redacted values with minimal quoting, in record order.
    """
    head = headers.select("file_path", F.lit(1).cast("long").alias("line_no"), csv_line(F.col("kept_normalized")).alias("line"))
    kept = outcomes.where(F.col("reject_reason").isNull()).select("file_path", "line_no", csv_line(kept_values(outcomes)).alias("line"))
    body = dense_line_numbers(kept, "file_path", "line_no", first=2).select("file_path", F.col("_dense").alias("line_no"), "line")
    return head.unionByName(body)


def profile_wave_files(records_raw: DataFrame, sensitive_raw: Sequence[str]) -> DataFrame:
    """Raw header profile per wave file: width, sensitive names present, repeated names.

    ``records_raw`` holds header rows parsed with the byte-order mark kept.
    Names match exactly, case and white space kept.
    """
    heads = records_raw.where("is_header").select("file_path", "fields")
    sens = F.array(*[F.lit(s) for s in sensitive_raw]) if sensitive_raw else F.array().cast("array<string>")
    dup_names = F.filter(F.array_distinct("fields"), lambda x: F.size(F.filter("fields", lambda y: y == x)) > 1)
    return heads.select(
        "file_path",
        F.regexp_extract("file_path", r"([^/]*)$", 1).alias("filename"),
        F.size("fields").cast("long").alias("header_cols"),
        F.filter(sens, lambda s: F.array_contains("fields", s)).alias("text_columns"),
        F.array_sort(dup_names).alias("duplicates"),
    )
