"""Tabulations of decoded answers: counts, shares, cross-tabs and trends per wave.

All reports start from decoded cells that carry the staged row's id
(``staged_row_id``), wave and, where needed, weight and demographic labels, so
a report never joins two respondent-sized tables. A decoded option appears at
most once per staged row (the codebook is unique on question, column and
value), so counting decoded rows counts staged rows; "answered the question"
needs distinct row ids, which the aggregation computes partially before its
shuffle. Per-wave results are small and are combined with ordinary joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavefold.functions.text import surrogate_key
from wavefold.operators.answers import decoding_lookup, dedupe_by_key
from wavefold.session import bounded_broadcast

OPTION = ["src_question_id", "src_question_response_column_name", "selection_value"]
ROW_ID = "staged_row_id"


def _option_out(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("src_question_response_column_name", "src_column_name")


def answered_counts(decoded: DataFrame, codebook: DataFrame) -> DataFrame:
    """:func:`answered_rows` without weights, for answers decoded with ``codebook``: few rows per staged row are shuffled."""
    pairs = dedupe_by_key(decoded, ["wave_name", ROW_ID, "src_question_id"], decoding_lookup(codebook))
    return pairs.groupBy("wave_name", "src_question_id").agg(F.count(F.lit(1)).alias("answered_rows"))


def answered_rows(decoded: DataFrame, weight: str | None = None) -> DataFrame:
    """Per (wave, question): staged rows with at least one selection (and their weight)."""
    rows = decoded.select("wave_name", "src_question_id", ROW_ID, *([weight] if weight else [])).distinct()
    aggs = [F.count(F.lit(1)).alias("answered_rows")]
    if weight:
        aggs.append(F.sum(weight).alias("answered_weight"))
    return rows.groupBy("wave_name", "src_question_id").agg(*aggs)


def choice_counts_by_wave(decoded: DataFrame) -> DataFrame:
    """Per wave and chosen option: its label and the number of staged rows choosing it."""
    counts = decoded.groupBy("wave_name", *OPTION, "selection_text").agg(F.count(F.lit(1)).alias("rows"))
    return _option_out(counts).select(
        "wave_name", "src_question_id", "src_column_name", "selection_value", "selection_text", "rows"
    )


def weighted_choice_share(decoded: DataFrame) -> DataFrame:
    """Weighted share of each chosen option among rows that answered the question, per wave.

    Rows with a NULL weight are left out of both sums.
    """
    d = decoded.where(F.col("weight").isNotNull())
    num = d.groupBy("wave_name", *OPTION, "selection_text").agg(
        F.sum("weight").alias("_w"),
        F.count(F.lit(1)).alias("unweighted_rows"),
    )
    den = answered_rows(d, weight="weight")
    out = num.join(den, ["wave_name", "src_question_id"])
    return _option_out(out).select(
        "wave_name",
        "src_question_id",
        "src_column_name",
        "selection_value",
        "selection_text",
        F.try_divide(F.col("_w"), F.col("answered_weight")).alias("weighted_share"),
        "unweighted_rows",
    )


DIMENSIONS = ("age_group", "gender", "qualification", "ethnicity", "government_office_region", "is_english_main_language")


def demographic_crosstab(decoded: DataFrame) -> DataFrame:
    """Chosen options counted by each demographic label, per wave (NULL is its own label).

    ``decoded`` carries the six label columns of its staged row; each decoded
    row is counted once per dimension.
    """
    long = decoded.select(
        "wave_name",
        *OPTION,
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label")) for d in DIMENSIONS])),
    )
    counts = long.groupBy("wave_name", "dimension", "label", *OPTION).agg(F.count(F.lit(1)).alias("rows"))
    return _option_out(counts).select(
        "wave_name", "dimension", "label", "src_question_id", "src_column_name", "selection_value", "rows"
    )


def question_coverage_by_wave(decoded: DataFrame, staged: DataFrame) -> DataFrame:
    """Per wave and question: rows with a decodable answer, all rows, and their ratio."""
    wave_rows = staged.groupBy("wave_name").agg(F.count(F.lit(1)).alias("wave_rows"))
    return (
        answered_rows(decoded)
        .join(wave_rows, "wave_name")
        .select(
            "wave_name",
            "src_question_id",
            "answered_rows",
            "wave_rows",
            (F.col("answered_rows") / F.col("wave_rows")).alias("coverage"),
        )
    )


def wave_over_wave_change(decoded: DataFrame, codebook: DataFrame) -> DataFrame:
    """Each option's share against the previous wave that asked its question.

    share = rows choosing the option / rows answering the question, in a wave.
    The previous wave is the highest lower wave number with selections for the
    question; an option it did not see has a previous share of 0. Wave numbers
    compare as numbers. ``codebook`` is the one that decoded the answers.

    Earlier waves are looked up with windows over the few shares, so the answers are
    read twice in all: for the options and for the questions.
    """
    wave_no = F.regexp_extract(F.col("wave_name"), r"([0-9]+)$", 1).cast("long")
    answered = answered_counts(decoded, codebook).withColumn("_n", wave_no)
    counts = decoded.groupBy("wave_name", *OPTION).agg(F.count(F.lit(1)).alias("_rows"))
    shares = counts.join(answered, ["wave_name", "src_question_id"]).select(
        "wave_name", *OPTION, "_n", (F.col("_rows") / F.col("answered_rows")).alias("share")
    )
    asked_before = Window.partitionBy("src_question_id").orderBy("_n").rangeBetween(Window.unboundedPreceding, -1)
    chosen_before = Window.partitionBy(*OPTION).orderBy("_n")
    seen = shares.withColumn("previous_wave_name", F.max_by("wave_name", "_n").over(asked_before))
    seen = seen.withColumn("_last_wave", F.lag("wave_name").over(chosen_before)).withColumn("_last_share", F.lag("share").over(chosen_before))
    # An option that the previous wave did not see was last chosen in a wave before that.
    previous = F.when(F.col("_last_wave") == F.col("previous_wave_name"), F.col("_last_share"))
    out = seen.where(F.col("previous_wave_name").isNotNull()).withColumn("previous_share", previous)
    return _option_out(out).select(
        "wave_name",
        "previous_wave_name",
        "src_question_id",
        "src_column_name",
        "selection_value",
        "share",
        F.coalesce("previous_share", F.lit(0.0)).alias("previous_share"),
        (F.col("share") - F.coalesce("previous_share", F.lit(0.0))).alias("change"),
    )


#: Labels whose ticks travel in one row per respondent.
LABELS_PER_ROW = 256


def respondent_question_answers(decoded: DataFrame, codebook: DataFrame) -> DataFrame:
    """Each question response with its distinct chosen labels, sorted, and their number.

    The distinct (respondent key, question key) pairs of the answers decoded with
    ``codebook`` are exactly the question responses. Every label of the codebook has its
    own bit, so a respondent's ticks are shuffled as a few numbers instead of one row
    with texts per question. The labels of a question never fall into two rows.
    """
    labels = decoding_lookup(codebook).select("question_id", "selection_text").distinct()
    placed = labels.withColumn("_place", F.row_number().over(Window.orderBy("question_id", "selection_text")) - 1)
    placed = placed.withColumn("_row", F.expr(f"min(_place) OVER (PARTITION BY question_id) div {LABELS_PER_ROW}"))
    bits = placed.withColumn("_place", F.col("_place") - F.col("_row") * LABELS_PER_ROW).selectExpr(
        "question_id AS _question", "selection_text AS _label", "_row", "CAST(_place div 64 AS INT) AS _word", "shiftleft(1L, CAST(_place % 64 AS INT)) AS _bit"
    )
    words = range((bits.agg(F.max("_word")).first()[0] or 0) + 1)

    def gathered(prefix: str) -> list[Column]:
        return [F.bit_or(F.when(F.col("_word") == w, F.col("_bit")).otherwise(F.lit(0).cast("long"))).alias(f"{prefix}{w}") for w in words]

    ticks = decoded.join(bounded_broadcast(bits), (F.col("question_id") == F.col("_question")) & F.col("selection_text").eqNullSafe(F.col("_label")))
    rows = ticks.groupBy("survey_response_id", "_row").agg(*gathered("_ticked"))
    offered = bits.groupBy(F.col("_question").alias("question_id"), "_row").agg(
        F.array_sort(F.collect_list(F.struct("_label", "_word", "_bit"))).alias("_offered"), *gathered("_own")
    )
    answered = reduce(Column.__or__, (F.col(f"_ticked{w}").bitwiseAND(F.col(f"_own{w}")) != 0 for w in words))
    ticked = F.array(*(F.col(f"_ticked{w}") for w in words))
    chosen = F.filter("_offered", lambda o: o["_label"].isNotNull() & (ticked[o["_word"]].bitwiseAND(o["_bit"]) != 0))
    responses = rows.join(bounded_broadcast(offered), "_row").where(answered)
    return responses.select("survey_response_id", "question_id", F.transform(chosen, lambda o: o["_label"]).alias("selections")).select(
        surrogate_key("survey_response_id", F.lit("-"), "question_id").alias("question_response_id"),
        "survey_response_id",
        "question_id",
        "selections",
        F.size("selections").cast("long").alias("n_selections"),
    )


REPORTING_COLUMNS = (
    "wave_name",
    "provider",
    "start_date",
    "end_date",
    "survey_response_id",
    "weight",
    "imd_quartile_country",
    "gender",
    "age_group",
    "qualification",
    "ethnicity",
    "government_office_region",
    "is_english_main_language",
    "src_question_id",
    "question_group_text",
    "question_text",
    "question_type",
    "src_column_name",
    "selection_text",
)


def reporting_rows(decoded: DataFrame, waves: DataFrame, questions: DataFrame) -> DataFrame:
    """One flat row per chosen option, with its wave, its question and the respondent's weight and labels.

    ``decoded`` carries the respondent's columns from its own staged row, so rows that
    share a respondent key keep their own answers. Details of an unregistered wave are NULL.
    """
    register = waves.select("wave_name", "provider", "start_date", "end_date").dropDuplicates(["wave_name"])
    texts = questions.select("src_question_id", "question_group_text", "question_text").dropDuplicates(["src_question_id"])
    described = decoded.join(bounded_broadcast(register), "wave_name", "left").join(bounded_broadcast(texts), "src_question_id")
    return _option_out(described).select(*REPORTING_COLUMNS)
