"""Profiles of wave tables: inferred questions, NULL classes, distinct answers, cleaned text.

Profiles aggregate each wave table in one pass, grouped by ``table_name`` with
one aggregate per column, so a table's hundreds of columns are profiled
together and partial aggregation keeps a dominant wave from skewing the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.functions.text import blank_to_null, clean_cell, quote_name
from wavefold.operators.harmonize import WAVE_NAME, wave_name_of, wave_number


def infer_wave_questions(catalog: DataFrame, choices: DataFrame) -> DataFrame:
    """Per catalogued wave table: its columns and the codebook questions they belong to.

    Columns and questions are distinct and ascending; rows are ordered newest
    wave first (by number). The catalog and the codebook are both metadata, so
    the join and grouping are small.
    """
    cols = catalog.select("table_name", "column_name").distinct()
    by_col = choices.select(F.col("src_column_name").alias("column_name"), "src_question_id").distinct()
    joined = cols.join(by_col, "column_name", "left")
    n = wave_number(F.col("table_name"))
    return (
        joined.groupBy("table_name")
        .agg(
            F.array_sort(F.collect_set("column_name")).alias("columns"),
            F.array_sort(F.collect_set("src_question_id")).alias("questions"),
        )
        .select(wave_name_of(n).alias(WAVE_NAME), n.alias("wave_number"), "columns", "questions")
        .orderBy(F.col("wave_number").desc())
    )


def null_profile(records: DataFrame, columns: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Count each listed table's columns that are always, partly and never NULL.

    ``columns`` is the raw column catalog; a table's columns are the ones it
    lists (lower-cased), with values from that table's rows. A table without
    rows counts all its columns as always NULL. Ordered by wave number.
    """
    cat = (
        columns.where(F.col("table_name").isin(list(tables)))
        .select("table_name", F.lower("column_name").alias("column_name"))
        .distinct()
    )
    present = [c for c in records.columns if c != "table_name"]
    stats = records.where(F.col("table_name").isin(list(tables))).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(c.lower()) for c in present]
    )
    long = stats.unpivot(["table_name", "_rows"], [c.lower() for c in present], "column_name", "_filled")
    joined = cat.join(long, ["table_name", "column_name"], "left")
    filled = F.coalesce("_filled", F.lit(0))
    rows = F.coalesce("_rows", F.lit(0))
    status = F.when(filled == 0, "always").when(filled == rows, "never").otherwise("mixed")
    counted = joined.groupBy("table_name").agg(
        F.count_if(status == "always").cast("long").alias("columns_with_always_null_response"),
        F.count_if(status == "mixed").cast("long").alias("columns_with_null_and_non_null"),
        F.count_if(status == "never").cast("long").alias("columns_with_no_nulls"),
    )
    return counted.orderBy(wave_number(F.col("table_name")), "table_name")


def approx_distinct_answers(records: DataFrame, tables: Sequence[str], answer_columns: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL answer values per listed table and answer column.

    Values are trimmed with blanks made NULL first. Cells are unpivoted in the
    scan's own stage, then one HyperLogLog++ sketch (relative error ``rsd``)
    is kept per table and column; sketches merge across partitions, so a
    dominant wave adds no skew and no exact distinct set is ever built.
    """
    present = [c for c in answer_columns if c in set(records.columns)]
    listed = records.where(F.col("table_name").isin(list(tables)))
    cells = listed.select("table_name", *[blank_to_null(F.col(f"`{c}`")).alias(c) for c in present]).unpivot(
        ["table_name"], present, "column_name", "value"
    )
    return (
        cells.where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name")
        .agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))
    )


def clean_cells(records: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Every non-NULL free-text cell with its cleaned text and whether cleaning changed it."""
    present = [c for c in text_columns if c in set(records.columns)]
    long = records.select("table_name", *[F.col(f"`{c}`") for c in present]).unpivot(
        ["table_name"], present, "column_name", "original"
    )
    long = long.where(F.col("original").isNotNull())
    cleaned = clean_cell(F.col("original"))
    return long.select("table_name", "column_name", "original", cleaned.alias("cleaned"), (cleaned != F.col("original")).alias("changed"))


# An e-mail address or a phone number anywhere in a cell. Of the part before an @, one character is enough to tell.
PERSONAL_DATA = {
    "email": r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}",
    "phone": r"(?<![0-9])[0+](?:[ -]?[0-9]){9}",
}


def find_personal_data(records: DataFrame, sensitive: Sequence[str]) -> DataFrame:
    """Per wave table, column and kind ('email' or 'phone'): the number of cells that hold one.

    ``listed`` tells whether the column is already on the list of sensitive ones.
    Rows emit only their finds, never any text, and these are summed before the
    shuffle.
    """
    cells = {c: F.col(quote_name(c)).cast("string") for c in records.columns if c != "table_name"}
    # No find reaches over a line feed, so one search of the joined cells rules out most rows.
    row = records.withColumn("_row", F.concat_ws("\n", *cells.values()))
    found = [
        F.when(F.col("_row").rlike(pattern), F.array(*(F.when(cell.rlike(pattern), F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"))) for c, cell in cells.items())))
        for kind, pattern in PERSONAL_DATA.items()
    ]
    finds = row.select("table_name", F.explode(F.array_compact(F.array(*found))).alias("_found")).select("table_name", F.inline(F.array_compact("_found")))
    listed = F.lower("column_name").isin([name.lower() for name in sensitive])
    return finds.groupBy("table_name", "column_name", "kind").agg(F.count(F.lit(1)).alias("cells")).withColumn("listed", listed)
