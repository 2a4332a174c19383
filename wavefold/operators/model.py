"""Builders of the seven published tables of the survey model.

Keys are lower-case hex MD5 strings of concatenated text (NULL when any part is
NULL):

- ``survey_waves.survey_wave_id`` = md5(wave_name)
- ``survey_responses.survey_response_id`` = md5(wave_name || '-' || src_response_id)
- ``questions.question_id`` = md5(src_question_id)
- ``question_response_choices.question_response_choice_id`` = md5(question_id || '-' || choice_text)
- ``survey_wave_questions.survey_wave_question_id`` = md5(survey_wave_id || '-' || question_id)
- ``question_responses.question_response_id`` = md5(survey_response_id || '-' || question_id)
- ``question_response_selections.question_response_selection_id`` =
  md5(question_response_id || '-' || question_id || src_question_response_column_name)

Registers and code lists are small and broadcast after a size check; respondent
data is only shuffled where the result needs it (the distinct question
responses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.functions.text import surrogate_key
from wavefold.operators.answers import decoding_lookup, dedupe_by_key
from wavefold.operators.staging import CODE_DIMENSIONS
from wavefold.session import MAX_BROADCAST_ROWS, bounded_broadcast



# Published schemas: table -> [(column, type, description)] in output order.
PUBLISHED_SCHEMAS: dict[str, list[tuple[str, str, str]]] = {
    "survey_waves": [
        ("survey_wave_id", "STRING", "Key of the wave: md5 of its name"),
        ("name", "STRING", "Wave name from the register, e.g. 'wave 4'; NULL when unregistered"),
        ("provider", "STRING", "Fieldwork provider from the register"),
        ("start_date", "DATE", "First fieldwork day"),
        ("end_date", "DATE", "Last fieldwork day"),
    ],
    "survey_responses": [
        ("survey_response_id", "STRING", "Key of the respondent row: md5 of wave name, dash and source id"),
        ("survey_wave_id", "STRING", "Key of the wave"),
        ("src_response_id", "STRING", "Respondent id as exported"),
        ("weight", "DOUBLE", "Survey weight"),
        ("imd_quartile_country", "BIGINT", "Deprivation quartile within the country"),
        ("gender", "STRING", "Gender label"),
        ("age_group", "STRING", "Age group label"),
        ("qualification", "STRING", "Highest qualification label"),
        ("ethnicity", "STRING", "Ethnic group label"),
        ("government_office_region", "STRING", "Region label"),
        ("is_english_main_language", "STRING", "Whether English is the main language"),
    ],
    "questions": [
        ("question_id", "STRING", "Key of the question: md5 of its source id"),
        ("src_question_id", "STRING", "Question id in the questionnaire"),
        ("question_group_text", "STRING", "Text shared by the questions of a grid; NULL for a lone question"),
        ("question_text", "STRING", "Question wording"),
        ("question_type", "STRING", "'single' or 'multi'"),
    ],
    "question_response_choices": [
        ("question_response_choice_id", "STRING", "Key of the option: md5 of question key, dash and label"),
        ("question_id", "STRING", "Key of the question"),
        ("choice_text", "STRING", "Option label"),
        ("choice_value", "STRING", "Code of the option in the export"),
    ],
    "survey_wave_questions": [
        ("survey_wave_question_id", "STRING", "Key of the pair: md5 of wave key, dash and question key"),
        ("survey_wave_id", "STRING", "Key of the wave"),
        ("question_id", "STRING", "Key of the question"),
    ],
    "question_responses": [
        ("question_response_id", "STRING", "Key: md5 of respondent key, dash and question key"),
        ("survey_response_id", "STRING", "Key of the respondent row"),
        ("question_id", "STRING", "Key of the question"),
    ],
    "question_response_selections": [
        ("question_response_selection_id", "STRING", "Key: md5 of question response key, dash, question key and column"),
        ("question_response_id", "STRING", "Key of the question response"),
        ("src_question_response_column_name", "STRING", "Export column holding the answer"),
        ("selection_text", "STRING", "Label of the chosen option"),
    ],
}

MODEL_TABLES = tuple(PUBLISHED_SCHEMAS)


def _register(waves: DataFrame) -> DataFrame:
    return bounded_broadcast(waves.select("wave_name", "provider", "start_date", "end_date").dropDuplicates(["wave_name"]))


def survey_waves(staged: DataFrame, waves: DataFrame) -> DataFrame:
    """One row per distinct wave of the staged rows, with its register details.

    All register columns are NULL for an unregistered wave; registered waves
    without staged rows are absent.
    """
    present = staged.select("survey_wave_id", "wave_name").distinct()
    reg = _register(waves).withColumnRenamed("wave_name", "_reg_name")
    return present.join(reg, present["wave_name"] == reg["_reg_name"], "left").select(
        "survey_wave_id",
        F.col("_reg_name").alias("name"),
        "provider",
        "start_date",
        "end_date",
    )


LABEL_COLUMNS = ("age_group", "gender", "qualification", "ethnicity", "government_office_region", "is_english_main_language")


def with_demographic_labels(staged: DataFrame, waves: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Staged rows plus ``provider`` and the six demographic labels.

    ``provider`` comes from the register row of the wave (NULL when
    unregistered). An unknown code, a NULL code or a NULL provider gives a NULL
    label and keeps the row. The code lists are checked for size once and each
    lookup is a broadcast hash join, so the six joins run in one stage without
    shuffling respondent rows.
    """
    reg = _register(waves).select(F.col("wave_name").alias("_w"), F.col("provider"))
    out = staged.join(reg, staged["wave_name"] == reg["_w"], "left").drop("_w")
    labels = code_labels.select("dimension", "provider", "code", "label").dropDuplicates(["dimension", "provider", "code"])
    small = labels.count() <= MAX_BROADCAST_ROWS
    for code_col, dimension in CODE_DIMENSIONS.items():
        lk = labels.where(F.col("dimension") == dimension).select(
            F.col("provider").alias(f"_p_{dimension}"),
            F.col("code").alias(f"_c_{dimension}"),
            F.col("label").alias(dimension),
        )
        lk = F.broadcast(lk) if small else lk
        out = out.join(
            lk,
            (out["provider"] == lk[f"_p_{dimension}"]) & (out[code_col] == lk[f"_c_{dimension}"]),
            "left",
        ).drop(f"_p_{dimension}", f"_c_{dimension}")
    return out


def decode_demographics(staged: DataFrame, waves: DataFrame, code_labels: DataFrame, keep=("survey_response_id",)) -> DataFrame:
    """Each staged row's provider and six demographic labels, repeats kept."""
    return with_demographic_labels(staged, waves, code_labels).select(*keep, "provider", *LABEL_COLUMNS)


def survey_responses(staged: DataFrame, waves: DataFrame, code_labels: DataFrame) -> DataFrame:
    """One row per staged row, repeats kept, with weight, quartile and six labels."""
    keep = ("survey_response_id", "survey_wave_id", "src_response_id", "weight", "imd_quartile_country")
    return decode_demographics(staged, waves, code_labels, keep=keep).select(
        *keep,
        "gender",
        "age_group",
        "qualification",
        "ethnicity",
        "government_office_region",
        "is_english_main_language",
    )


def questions(poll_questions: DataFrame) -> DataFrame:
    """The question codebook with a key per question; an empty group text is NULL."""
    return poll_questions.select(
        surrogate_key("src_question_id").alias("question_id"),
        "src_question_id",
        F.nullif(F.col("question_group_text"), F.lit("")).alias("question_group_text"),
        "question_text",
        "question_type",
    )


def question_response_choices(choices: DataFrame, questions_table: DataFrame) -> DataFrame:
    """Every offered option, keyed by its question and label.

    ``question_id`` is NULL when the option's question is not in the question
    table, and then so is the option key.
    """
    q = bounded_broadcast(questions_table.select("src_question_id", "question_id").dropDuplicates(["src_question_id"]))
    return choices.join(q, "src_question_id", "left").select(
        surrogate_key("question_id", F.lit("-"), "choice_text").alias("question_response_choice_id"),
        "question_id",
        "choice_text",
        "choice_value",
    )


def survey_wave_questions(wave_questions: DataFrame, waves_table: DataFrame, questions_table: DataFrame) -> DataFrame:
    """One row per declared (wave, question) pair, keyed by wave and question key.

    The wave key is NULL when no published wave has that name (unknown waves
    and registered waves without data); the question key is NULL for unknown
    questions. The checks report such rows.
    """
    w = bounded_broadcast(waves_table.where(F.col("name").isNotNull()).select(F.col("name").alias("wave_name"), "survey_wave_id").dropDuplicates(["wave_name"]))
    q = bounded_broadcast(questions_table.select("src_question_id", "question_id").dropDuplicates(["src_question_id"]))
    joined = wave_questions.join(w, "wave_name", "left").join(q, "src_question_id", "left")
    return joined.select(
        surrogate_key("survey_wave_id", F.lit("-"), "question_id").alias("survey_wave_question_id"),
        "survey_wave_id",
        "question_id",
    )


def question_responses(decoded: DataFrame, codebook: DataFrame) -> DataFrame:
    """One row per distinct (respondent key, question key) of the answers decoded with ``codebook``."""
    return question_responses_of(dedupe_by_key(decoded, ["survey_response_id", "question_id"], decoding_lookup(codebook)))


def question_responses_of(pairs: DataFrame) -> DataFrame:
    """Distinct (respondent key, question key) pairs as question responses."""
    return pairs.select(
        surrogate_key("survey_response_id", F.lit("-"), "question_id").alias("question_response_id"),
        "survey_response_id",
        "question_id",
    )


def question_response_selections(decoded: DataFrame) -> DataFrame:
    """One row per decoded answer, repeats kept, linked to its question response.

    The parent key is recomputed from the same parts rather than fetched with a
    join, so selections are produced without any shuffle.
    """
    parent = surrogate_key("survey_response_id", F.lit("-"), "question_id")
    return decoded.select(
        surrogate_key(parent, F.lit("-"), "question_id", "src_question_response_column_name").alias("question_response_selection_id"),
        parent.alias("question_response_id"),
        "src_question_response_column_name",
        "selection_text",
    )


def observed_wave_questions(decoded: DataFrame, waves_table: DataFrame, questions_table: DataFrame) -> DataFrame:
    """Distinct (wave name, src_question_id) pairs with at least one decoded answer.

    Equivalent to joining question responses to survey responses, waves and
    questions: a respondent key already fixes its wave, so the decoded rows
    carry ``survey_wave_id`` and the pairs are made distinct before two small
    broadcast joins. Rows without a respondent key are left out, and an
    unregistered wave's NULL name forms its own pair.
    """
    pairs = decoded.where(F.col("survey_response_id").isNotNull() & F.col("question_id").isNotNull()).select("survey_wave_id", "question_id").distinct()
    w = bounded_broadcast(waves_table.select("survey_wave_id", F.col("name").alias("wave_name")))
    q = bounded_broadcast(questions_table.select("question_id", "src_question_id"))
    return pairs.join(w, "survey_wave_id").join(q, "question_id").select("wave_name", "src_question_id").distinct()


def declared_wave_questions(wave_questions_table: DataFrame, waves_table: DataFrame, questions_table: DataFrame) -> DataFrame:
    """Distinct declared (wave name, src_question_id) pairs that resolve to published rows."""
    w = bounded_broadcast(waves_table.select("survey_wave_id", F.col("name").alias("wave_name")))
    q = bounded_broadcast(questions_table.select("question_id", "src_question_id"))
    return (
        wave_questions_table.join(w, "survey_wave_id")
        .join(q, "question_id")
        .select("wave_name", "src_question_id")
        .distinct()
    )
