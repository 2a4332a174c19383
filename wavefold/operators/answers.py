"""Unpivot answer columns and decode them against the codebook.

A wide staged row becomes one long row per answered cell. The codebook maps a
(column, value) pair to a question and label; it is small (bounded by the
questionnaire, not by respondents) and is broadcast after a size check, so
decoding is a map-side hash join with no shuffle of respondent data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavefold.functions.text import quote_name, surrogate_key, trimmed_code
from wavefold.session import bounded_broadcast

DECODED_TYPES = ("single", "multi")


def unpivot_cells(staged: DataFrame, answer_columns: Sequence[str], ids: Sequence[str] = ("survey_response_id",)) -> DataFrame:
    """One row per non-NULL answer cell: ``ids``, ``src_column_name``, ``selection_value``.

    Answer columns missing from ``staged`` are skipped. ``DataFrame.unpivot``
    keeps NULL cells, so they are filtered out right after the expand, in the
    same code-generated stage.
    """
    present = [c for c in answer_columns if c in set(staged.columns)]
    if not present:
        return staged.select(*ids, F.lit(None).cast("string").alias("src_column_name"), F.lit(None).cast("string").alias("selection_value")).limit(0)
    long = staged.selectExpr(*[quote_name(c) for c in (*ids, *present)]).unpivot(
        list(ids), present, "src_column_name", "selection_value"
    )
    return long.where(F.col("selection_value").isNotNull())


def unpivot_untrimmed(staged: DataFrame, answer_columns: Sequence[str], ids: Sequence[str] = ("survey_response_id",)) -> DataFrame:
    """:func:`unpivot_cells` for rows staged without trimming: one expression trims the long column, not one per answer column."""
    cells = unpivot_cells(staged, answer_columns, ids)
    return cells.withColumn("selection_value", trimmed_code("selection_value")).where(F.col("selection_value").isNotNull())


def unpivot_answers(staged: DataFrame, answer_columns: Sequence[str]) -> DataFrame:
    """Each staged row's answer columns as (survey_response_id, src_column_name, selection_value)."""
    return unpivot_cells(staged, answer_columns)


def build_codebook(choices: DataFrame, questions: DataFrame) -> DataFrame:
    """Every codebook choice with its question key and type.

    ``question_type`` comes from the question with the same ``src_question_id``
    and is NULL when there is none. Text is kept as stored.
    """
    types = questions.select("src_question_id", "question_type")
    return choices.join(bounded_broadcast(types), "src_question_id", "left").select(
        surrogate_key("src_question_id").alias("question_id"),
        "src_question_id",
        "src_column_name",
        F.col("choice_value").alias("selection_value"),
        F.col("choice_text").alias("selection_text"),
        "question_type",
    )


def decoding_lookup(codebook: DataFrame) -> DataFrame:
    """The codebook rows that decode cells: types ``single`` and ``multi`` only."""
    return codebook.where(F.col("question_type").isin(*DECODED_TYPES))


def decode_cells(cells: DataFrame, codebook: DataFrame) -> DataFrame:
    """Match cells to codebook rows on (column, value), compared exactly as text.

    Unmatched cells vanish; a cell listed under two questions gives two rows.
    Extra columns of ``cells`` are carried through.
    """
    lookup = decoding_lookup(codebook).select(
        F.col("src_column_name").alias("_col"),
        F.col("selection_value").alias("_val"),
        "question_id",
        "src_question_id",
        "question_type",
        "selection_text",
    )
    joined = cells.join(
        bounded_broadcast(lookup),
        (cells["src_column_name"] == F.col("_col")) & (cells["selection_value"] == F.col("_val")),
        "inner",
    )
    return joined.drop("_col", "_val").withColumnRenamed("src_column_name", "src_question_response_column_name")


def decode_answers(cells: DataFrame, codebook: DataFrame) -> DataFrame:
    """Decoded answers in the published column order."""
    return decode_cells(cells, codebook).select(
        "survey_response_id",
        "src_question_response_column_name",
        "question_id",
        "question_type",
        "selection_value",
        "selection_text",
    )


def unmatched_answer_cells(cells: DataFrame, codebook: DataFrame, excluded_columns: Sequence[str]) -> DataFrame:
    """Count cells no decoding codebook row matches, per (wave, column, value).

    ``cells`` must carry ``wave_name``. Columns in ``excluded_columns``
    (free text) are left out so their contents are never reported.
    """
    lookup = decoding_lookup(codebook).select("src_column_name", "selection_value").distinct()
    kept = cells.where(~F.lower(F.col("src_column_name")).isin(list(excluded_columns)))
    unmatched = kept.join(bounded_broadcast(lookup), ["src_column_name", "selection_value"], "left_anti")
    return unmatched.groupBy("wave_name", "src_column_name", "selection_value").agg(F.count(F.lit(1)).alias("cells"))


def dedupe_by_key(df: DataFrame, keys: Sequence[str], last_values: DataFrame | None = None) -> DataFrame:
    """One row per distinct key value, with only the key columns.

    Keeping only the keys makes the result independent of which duplicate
    survives; the distinct aggregates partially on each partition before the
    shuffle, so a hot key (even a NULL one) collapses map-side.

    ``last_values`` may hold all values of the last key column, if they are few and
    none is NULL. Each gets one bit of a number, so that one row per value of the
    other keys and 64 such values is shuffled, instead of one per distinct key.
    """
    if last_values is None:
        return df.select(*keys).distinct()
    *others, last = keys
    place = F.row_number().over(Window.orderBy(last)) - 1
    numbered = last_values.select(last).distinct().select(last, place.alias("_place"))
    bits = bounded_broadcast(numbered.selectExpr(quote_name(last), "_place div 64 AS _word", "shiftleft(1L, _place % 64) AS _bit"))
    words = df.select(*keys).join(bits, last).groupBy(*others, "_word").agg(F.bit_or("_bit").alias("_bits"))
    return words.join(bits, "_word").where(F.col("_bits").bitwiseAND(F.col("_bit")) != 0).select(*keys)
