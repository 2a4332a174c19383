"""The survey build: the lazy DataFrames every model, check and report starts from.

``SurveyBuild`` wires the operators together once per input folder. Nothing runs
until an action; each published table, check or report then reads only the
columns it needs, because Catalyst prunes the shared lineage per query. The
wide harmonised frame is deliberately never cached.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold.operators import answers, harmonize, model, staging
from wavefold.sources.tables import SurveyTables
from wavefold.spec import SurveySpec

ROW_ID = "staged_row_id"


class SurveyBuild:
    """Lazy stages of one survey build over a folder of input tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables: SurveyTables,
        spec: SurveySpec | None = None,
        records: DataFrame | None = None,
        strict_casts: bool = True,
        only: Column | None = None,
    ):
        """``only`` limits the build to the staged rows that meet this condition on their keys or codes."""
        self.spark = spark
        self.tables = tables
        self._spec = spec
        self._records = records
        self.strict_casts = strict_casts
        self.only = F.lit(True) if only is None else only

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> SurveyBuild:
        return cls(spark, SurveyTables(spark, root))

    @cached_property
    def spec(self) -> SurveySpec:
        return self._spec or self.tables.spec

    @property
    def records(self) -> DataFrame:
        return self._records if self._records is not None else self.tables.records

    # -- harmonise and stage -------------------------------------------------

    @cached_property
    def catalog(self) -> DataFrame:
        return harmonize.column_catalog(self.tables.columns, self.spec)

    @cached_property
    def union(self) -> DataFrame:
        return harmonize.union_waves(self.records, self.spec)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_respondents(self.union, self.spec, strict_casts=self.strict_casts).where(self.only)

    @cached_property
    def staged_rows(self) -> DataFrame:
        """Staged rows with a unique ``staged_row_id``, so exact repeats count separately."""
        return self._numbered_rows(trim_answers=True)

    def _numbered_rows(self, trim_answers: bool) -> DataFrame:
        union = harmonize.union_waves(self.records, self.spec, row_id=ROW_ID)
        return staging.stage_respondents(union, self.spec, strict_casts=self.strict_casts, keep=(ROW_ID,), trim_answers=trim_answers).where(self.only)

    def _cells_of(self, ids) -> DataFrame:
        """Answer cells with staged columns (``ids``), trimmed once they are rows."""
        if ROW_ID in ids:
            rows = self._numbered_rows(trim_answers=False)
        else:
            rows = staging.stage_respondents(self.union, self.spec, strict_casts=self.strict_casts, trim_answers=False).where(self.only)
        return answers.unpivot_untrimmed(rows, self.spec.answer_columns, ids)

    # -- codebook and answers -------------------------------------------------

    @cached_property
    def codebook(self) -> DataFrame:
        return answers.build_codebook(self.tables.choices, self.tables.questions)

    @cached_property
    def cells(self) -> DataFrame:
        return self._cells_of(("survey_response_id",))

    @cached_property
    def decoded(self) -> DataFrame:
        """Decoded answers with the published columns of ``decode_answers``."""
        return answers.decode_answers(self.cells, self.codebook)

    def decoded_cells(self, ids=("survey_response_id", "survey_wave_id", "wave_name")) -> DataFrame:
        """Decoded answers carrying extra staged columns (``ids``) and ``src_question_id``."""
        return answers.decode_cells(self._cells_of(ids), self.codebook)

    # -- published model --------------------------------------------------------

    @cached_property
    def survey_waves(self) -> DataFrame:
        return model.survey_waves(self.staged, self.tables.waves)

    @cached_property
    def survey_responses(self) -> DataFrame:
        return model.survey_responses(self.staged, self.tables.waves, self.tables.code_labels)

    @cached_property
    def questions(self) -> DataFrame:
        return model.questions(self.tables.questions)

    @cached_property
    def question_response_choices(self) -> DataFrame:
        return model.question_response_choices(self.tables.choices, self.questions)

    @cached_property
    def survey_wave_questions(self) -> DataFrame:
        return model.survey_wave_questions(self.tables.wave_questions, self.survey_waves, self.questions)

    @cached_property
    def question_responses(self) -> DataFrame:
        return model.question_responses(self.decoded, self.codebook)

    @cached_property
    def question_response_selections(self) -> DataFrame:
        return model.question_response_selections(self.decoded)

    def model_tables(self) -> dict[str, DataFrame]:
        """The seven published tables, by name."""
        return {name: getattr(self, name) for name in model.MODEL_TABLES}
