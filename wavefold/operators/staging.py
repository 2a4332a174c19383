"""Stage harmonised respondent rows: typed figures, trimmed codes and answers, and keys.

What a staged row holds follows from ``DEMOGRAPHICS`` and the survey's spec: one
code per demographic, one column per answer column of the master list. Staging
is a narrow transformation; it keeps every row and shuffles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wavefold.functions.text import blank_to_null_sql, quote_name, unicode_trim_sql
from wavefold.operators.harmonize import WAVE_NAME
from wavefold.spec import SurveySpec


@dataclass(frozen=True)
class Demographic:
    """One coded demographic: its label list, its field in the spec, and whether a blank code is no code."""

    dimension: str
    field: str
    blank_is_null: bool = False

    @property
    def column(self) -> str:
        return "age_code" if self.dimension == "age_group" else f"{self.dimension}_code"


DEMOGRAPHICS = (
    Demographic("age_group", "age", blank_is_null=True),
    Demographic("gender", "gender", blank_is_null=True),
    Demographic("is_english_main_language", "language", blank_is_null=True),
    Demographic("ethnicity", "ethnicity"),
    Demographic("government_office_region", "region"),
    Demographic("qualification", "qualification"),
)

# Staged code column -> the dimension of its label list.
CODE_DIMENSIONS = {d.column: d.dimension for d in DEMOGRAPHICS}
CODE_COLUMNS = tuple(CODE_DIMENSIONS)


def stage_respondents(union: DataFrame, spec: SurveySpec, strict_casts: bool = True, keep: tuple[str, ...] = (), trim_answers: bool = True) -> DataFrame:
    """One staged row per harmonised row.

    The respondent id is the first of the spec's id columns that is not NULL,
    even if it is empty. A weight or quartile that is no number fails the job,
    or becomes NULL without ``strict_casts``. Columns the union lacks are NULL.
    Columns named in ``keep`` pass through unchanged (e.g. a row id). Without
    ``trim_answers``, answers stay as written, for callers that trim them later.
    """
    present = {name: quote_name(name) for name in union.columns}

    def source(name: str) -> str:
        return present.get(name, "CAST(NULL AS STRING)")

    number = "CAST" if strict_casts else "try_cast"
    staged = {
        WAVE_NAME: WAVE_NAME,
        "src_response_id": unicode_trim_sql(f"coalesce({', '.join(map(source, spec.staging.response_ids))})"),
        "weight": f"{number}({source(spec.staging.weight)} AS DOUBLE)",
        "imd_quartile_country": f"{number}({source(spec.staging.quartile)} AS BIGINT)",
    }
    for demographic in DEMOGRAPHICS:
        trim = blank_to_null_sql if demographic.blank_is_null else unicode_trim_sql
        staged[demographic.column] = trim(source(getattr(spec.staging, demographic.field)))
    answer = blank_to_null_sql if trim_answers else str
    staged |= {quote_name(name): answer(source(name)) for name in spec.answer_columns}
    staged |= {quote_name(name): quote_name(name) for name in keep}
    rows = union.selectExpr(*(f"{value} AS {name}" for name, value in staged.items()))
    return rows.selectExpr(f"md5(concat({WAVE_NAME}, '-', src_response_id)) AS survey_response_id", f"md5({WAVE_NAME}) AS survey_wave_id", "*")
