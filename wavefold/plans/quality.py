"""The data-quality checks of a survey build, run one by one or all together."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold.operators import answers, checks, harmonize, model
from wavefold.plans.build import SurveyBuild
from wavefold.session import bounded_broadcast
from wavefold.sources.tables import SurveyTables

log = logging.getLogger(__name__)


def _check_relations(b: SurveyBuild) -> dict[str, DataFrame]:
    return {
        "stage_respondents": b.staged,
        "build_codebook": b.codebook,
        "decode_answers": b.decoded,
        **b.model_tables(),
    }


# Declared unique keys of the staged, decoded and published relations.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "stage_respondents": ("survey_response_id",),
    "build_codebook": ("question_id", "src_column_name", "selection_value"),
    "decode_answers": ("survey_response_id", "question_id", "src_question_response_column_name", "selection_value"),
    **{name: (cols[0][0],) for name, cols in model.PUBLISHED_SCHEMAS.items()},
}

# Columns each relation requires to be filled.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "stage_respondents": ("survey_response_id", "survey_wave_id"),
    "decode_answers": ("survey_response_id", "question_id", "src_question_response_column_name", "selection_value"),
    "survey_waves": ("survey_wave_id", "name"),
    "survey_responses": ("survey_response_id", "survey_wave_id", "src_response_id", "weight", "gender", "government_office_region"),
    **{
        name: tuple(c for c, _, _ in model.PUBLISHED_SCHEMAS[name])
        for name in ("questions", "question_response_choices", "survey_wave_questions", "question_responses", "question_response_selections")
    },
}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _possible_repeats(b: SurveyBuild) -> dict[str, DataFrame]:
    """The relations of decoded answers without those rows whose key cannot occur twice.

    A staged row answers a column once, so an answer's keys repeat only if staged rows
    share the respondent key (or have none), or if the codebook lists an option twice.
    """
    decoded = b.decoded
    if checks.check_unique(answers.decoding_lookup(b.codebook), UNIQUE_KEYS["build_codebook"], "build_codebook").isEmpty():
        respondents = b.staged.groupBy("survey_response_id").agg(F.count(F.lit(1)).alias("rows"))
        shared = respondents.where("rows > 1 OR survey_response_id IS NULL").select(F.col("survey_response_id").alias("shared_id"))
        decoded = decoded.join(bounded_broadcast(shared), F.col("survey_response_id").eqNullSafe(F.col("shared_id")), "left_semi")
    return {
        "decode_answers": decoded,
        "question_responses": model.question_responses(decoded, b.codebook),
        "question_response_selections": model.question_response_selections(decoded),
    }


def check_unique_report(b: SurveyBuild) -> DataFrame:
    rel = _check_relations(b) | _possible_repeats(b)
    return _union_all([checks.check_unique(rel[name], keys, name) for name, keys in UNIQUE_KEYS.items()])


def check_not_null_report(b: SurveyBuild) -> DataFrame:
    # A question response lacks a value only where one of its two keys is NULL, so the others need no collapsing.
    unkeyed = b.decoded.where("survey_response_id IS NULL OR question_id IS NULL")
    rel = _check_relations(b) | {"question_responses": model.question_responses(unkeyed, b.codebook)}
    return _union_all([checks.check_not_null(rel[name], cols, name) for name, cols in REQUIRED_COLUMNS.items()])


def codebook_tables(t: SurveyTables) -> dict[str, DataFrame]:
    return {
        "poll_waves": t.waves,
        "poll_questions": t.questions,
        "poll_choices": t.choices,
        "poll_wave_questions": t.wave_questions,
        "poll_code_labels": t.code_labels,
    }



def quality_checks(build: SurveyBuild, expected: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The checks of one build, by name; each returns its violating rows."""

    def observed() -> DataFrame:
        return model.observed_wave_questions(build.decoded_cells(), build.survey_waves, build.questions)

    def declared() -> DataFrame:
        return model.declared_wave_questions(build.survey_wave_questions, build.survey_waves, build.questions)

    def undeclared() -> DataFrame:
        return checks.set_difference(observed(), declared())

    def unanswered() -> DataFrame:
        return checks.set_difference(declared(), observed())

    def codebook_rules() -> DataFrame:
        return checks.validate_codebook(codebook_tables(build.tables))

    def drift() -> DataFrame:
        return harmonize.check_schema_drift(build.spark, build.catalog, build.spec)

    def row_conditions() -> DataFrame:
        return checks.check_row_conditions(build.staged)

    def fanout() -> DataFrame:
        return checks.check_codebook_fanout(build.codebook)

    out = {
        "validate_codebook": codebook_rules,
        "check_schema_drift": drift,
        "check_undeclared_questions": undeclared,
        "check_unanswered_questions": unanswered,
        "check_unique": lambda: check_unique_report(build),
        "check_not_null": lambda: check_not_null_report(build),
        "check_row_conditions": row_conditions,
        "check_codebook_fanout": fanout,
    }
    if expected is not None:
        out["check_wave_counts"] = lambda: checks.check_wave_counts(build.union, expected)
    return out


def run_quality_checks(spark: SparkSession, build: SurveyBuild, folder: str, expected: DataFrame | None = None) -> DataFrame:
    """Run every check, write each one's violating rows, return one verdict row per check.

    Staged rows and decoded answers are written once under ``folder`` first,
    so the checks share them. A failing check (or one that errors) never stops
    the others; an erroring check is reported with ``violations`` NULL and
    ``passed`` false.
    """
    from wavefold.plans.model import MaterializedBuild

    mb = MaterializedBuild(build, f"{folder}/_work")
    rows = []
    for name, check in quality_checks(mb, expected).items():
        try:
            path = f"{folder}/{name}"
            check().write.mode("error").parquet(path)
            n = spark.read.parquet(path).count()
            rows.append((name, n, n == 0))
        except Exception:
            log.exception("check %s could not run", name)
            rows.append((name, None, False))
    return spark.createDataFrame(rows, "check_name string, violations long, passed boolean")
