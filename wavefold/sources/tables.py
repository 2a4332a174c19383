"""Reading the survey's input tables from a folder of Parquet files.

Each table is one Parquet file or folder named ``<table>.parquet`` under a root
folder. Reads are lazy, so Catalyst prunes columns and pushes filters down to
the scan of whatever a job actually uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wavefold.spec import SurveySpec

# Input tables of a survey build.
RECORDS = "poll_records"
COLUMNS = "poll_columns"
SPEC_LISTS = "poll_spec_lists"
WAVES = "poll_waves"
QUESTIONS = "poll_questions"
CHOICES = "poll_choices"
WAVE_QUESTIONS = "poll_wave_questions"
CODE_LABELS = "poll_code_labels"
EXPORT_FILES = "poll_export_files"
EXPORT_LINES = "poll_export_lines"

# The published versions of a model in storage, and the catalog tables over them.
MODEL_FILES = "poll_model_files"
MODEL_TABLES = "poll_model_tables"


class SurveyTables:
    """Lazy access to the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def records(self) -> DataFrame:
        return self.read(RECORDS)

    @property
    def columns(self) -> DataFrame:
        return self.read(COLUMNS)

    @property
    def waves(self) -> DataFrame:
        return self.read(WAVES)

    @property
    def questions(self) -> DataFrame:
        return self.read(QUESTIONS)

    @property
    def choices(self) -> DataFrame:
        return self.read(CHOICES)

    @property
    def wave_questions(self) -> DataFrame:
        return self.read(WAVE_QUESTIONS)

    @property
    def code_labels(self) -> DataFrame:
        return self.read(CODE_LABELS)

    @property
    def export_files(self) -> DataFrame:
        return self.read(EXPORT_FILES)

    @property
    def export_lines(self) -> DataFrame:
        return self.read(EXPORT_LINES)

    @cached_property
    def spec(self) -> SurveySpec:
        return SurveySpec.from_table(self.read(SPEC_LISTS))
