"""Ready-to-run survey jobs: each takes a Spark session and the input folder.

Every function reads the survey's input tables under ``root`` (see
:mod:`wavefold.sources.tables`) and returns a DataFrame with a fixed schema.
These are the entry points a scheduler or notebook calls; the operators they
compose live in :mod:`wavefold.operators`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold.functions.csvline import csv_fields
from wavefold.operators import answers, checks, harmonize, ingest_reports, model, profile, reports, versions
from wavefold.operators import ingest as ingest_ops
from wavefold.plans import ingest as ingest_plan
from wavefold.plans import limits as limit_plan
from wavefold.plans import merge as merge_plan
from wavefold.plans import model as model_plan
from wavefold.plans import quality, respondents, review
from wavefold.plans.build import SurveyBuild
from wavefold.plans.quality import check_not_null_report, check_unique_report, codebook_tables
from wavefold.session import new_run_dir
from wavefold.sources import exports, sinks
from wavefold.sources.csvfiles import read_csv_files, write_csv_files
from wavefold.sources.tables import MODEL_FILES, MODEL_TABLES, SurveyTables
from wavefold.streaming.answers import stream_answers
from wavefold.streaming.exports import stream_exports


def _build(spark: SparkSession, root: str) -> SurveyBuild:
    return SurveyBuild.from_root(spark, root)


# -- harmonisation ---------------------------------------------------------------


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased columns of the listed wave tables, without reserved names."""
    return _build(spark, root).catalog


def master_column_list(spark: SparkSession, root: str) -> DataFrame:
    """Every column any listed wave table has, ranked in byte order."""
    return harmonize.master_column_list(_build(spark, root).catalog)


def select_answer_columns(spark: SparkSession, root: str) -> DataFrame:
    """The spec's answer columns."""
    return harmonize.select_answer_columns(spark, SurveyTables(spark, root).spec)


def tag_wave(spark: SparkSession, root: str) -> DataFrame:
    """Wave number and name of every loaded wave table."""
    return harmonize.tag_wave(SurveyTables(spark, root).records)


def check_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Master columns no listed table has, and listed-table columns outside the master list."""
    b = _build(spark, root)
    return harmonize.check_schema_drift(spark, b.catalog, b.spec)


# -- answers and model -------------------------------------------------------------


def unpivot_answers(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-NULL staged answer cell."""
    return _build(spark, root).cells


def build_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Codebook choices with question key and type."""
    return _build(spark, root).codebook.drop("src_question_id")


def decode_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answer cells decoded against the codebook."""
    return _build(spark, root).decoded


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Decoded answers collapsed to one row per (respondent key, question key)."""
    b = _build(spark, root)
    return answers.dedupe_by_key(b.decoded, ["survey_response_id", "question_id"], answers.decoding_lookup(b.codebook))


def decode_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Demographic labels of every staged row."""
    b = _build(spark, root)
    return model.decode_demographics(b.staged, b.tables.waves, b.tables.code_labels)


def survey_waves(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).survey_waves


def survey_responses(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).survey_responses


def questions(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).questions


def question_response_choices(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).question_response_choices


def survey_wave_questions(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).survey_wave_questions


def question_responses(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).question_responses


def question_response_selections(spark: SparkSession, root: str) -> DataFrame:
    """Which options each respondent chose, linked to the question response."""
    return _build(spark, root).question_response_selections


def observed_wave_questions(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return model.observed_wave_questions(b.decoded_cells(), b.survey_waves, b.questions)


def declared_wave_questions(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return model.declared_wave_questions(b.survey_wave_questions, b.survey_waves, b.questions)


def unmatched_answer_cells(spark: SparkSession, root: str) -> DataFrame:
    """Answer cells the codebook cannot decode, counted by wave, column and value."""
    b = _build(spark, root)
    cells = answers.unpivot_cells(b.staged, b.spec.answer_columns, ("wave_name",))
    return answers.unmatched_answer_cells(cells, b.codebook, b.spec.sensitive)


# -- checks ----------------------------------------------------------------------------




def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring more than once in staged, decoded and published relations."""
    return check_unique_report(_build(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in required columns of staged, decoded and published relations."""
    return check_not_null_report(_build(spark, root))


def check_row_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Staged demographic codes outside their allowed lists."""
    return checks.check_row_conditions(_build(spark, root).staged)


def check_codebook_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Codebook (column, value) pairs listed under more than one question."""
    return checks.check_codebook_fanout(_build(spark, root).codebook)


def check_undeclared_questions(spark: SparkSession, root: str) -> DataFrame:
    """Answered (wave, question) pairs the wave does not declare."""
    return checks.set_difference(observed_wave_questions(spark, root), declared_wave_questions(spark, root))


def check_unanswered_questions(spark: SparkSession, root: str) -> DataFrame:
    """Declared (wave, question) pairs nobody in the wave answered."""
    return checks.set_difference(declared_wave_questions(spark, root), observed_wave_questions(spark, root))


def validate_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the codebook and register rules."""
    return checks.validate_codebook(codebook_tables(SurveyTables(spark, root)))


# -- profiles ----------------------------------------------------------------------------


def infer_wave_questions(spark: SparkSession, root: str) -> DataFrame:
    """Per listed wave: its columns and the codebook questions they belong to."""
    b = _build(spark, root)
    return profile.infer_wave_questions(b.catalog, b.tables.choices)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per listed wave table: counts of always-, partly- and never-NULL columns."""
    t = SurveyTables(spark, root)
    return profile.null_profile(t.records, t.columns, t.spec.wave_tables)


def approx_distinct_answers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct answer values per listed table and answer column."""
    t = SurveyTables(spark, root)
    return profile.approx_distinct_answers(t.records, t.spec.wave_tables, t.spec.answer_columns)


def clean_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every free-text cell with its cleaned text, as the loader would clean it."""
    t = SurveyTables(spark, root)
    return profile.clean_cells(t.records, t.spec.sensitive)


# -- reports -----------------------------------------------------------------------------

REPORT_IDS = ("survey_response_id", "wave_name", "staged_row_id")


def choice_counts_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows choosing each option, per wave."""
    return reports.choice_counts_by_wave(_build(spark, root).decoded_cells(REPORT_IDS))


def weighted_choice_share(spark: SparkSession, root: str) -> DataFrame:
    """Weighted share of each option among rows answering its question, per wave."""
    return reports.weighted_choice_share(_build(spark, root).decoded_cells(REPORT_IDS + ("weight",)))


def demographic_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Chosen options by each demographic label, per wave."""
    b = _build(spark, root)
    labelled = model.with_demographic_labels(b.staged_rows, b.tables.waves, b.tables.code_labels)
    ids = REPORT_IDS + model.LABEL_COLUMNS
    cells = answers.unpivot_cells(labelled, b.spec.answer_columns, ids)
    return reports.demographic_crosstab(answers.decode_cells(cells, b.codebook))


def build_reporting_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish the flat table that dashboards read: every chosen option with its wave, question and respondent.

    Rows are sorted by wave and question within each file, so a dashboard that asks for
    a few of them skips most of the data.
    """
    b = _build(spark, root)
    labelled = model.with_demographic_labels(b.staged, b.tables.waves, b.tables.code_labels)
    ids = ("survey_response_id", "wave_name", "weight", "imd_quartile_country", *model.LABEL_COLUMNS)
    decoded = answers.decode_cells(answers.unpivot_cells(labelled, b.spec.answer_columns, ids), b.codebook)
    rows = reports.reporting_rows(decoded, b.tables.waves, b.tables.questions).sortWithinPartitions("wave_name", "src_question_id")
    return spark.read.parquet(sinks.replace_table(spark, rows, f"{model_plan.default_model_root(spark)}/tables", model_plan.MODEL_DATABASE, "reporting"))


def question_coverage_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a decodable answer per wave and question, and their share of the wave."""
    b = _build(spark, root)
    return reports.question_coverage_by_wave(b.decoded_cells(REPORT_IDS), b.staged)


def wave_over_wave_change(spark: SparkSession, root: str) -> DataFrame:
    """Each option's share against the previous wave that asked its question."""
    b = _build(spark, root)
    return reports.wave_over_wave_change(b.decoded_cells(REPORT_IDS), b.codebook)


def respondent_question_answers(spark: SparkSession, root: str) -> DataFrame:
    """Each question response with its chosen labels gathered together."""
    b = _build(spark, root)
    return reports.respondent_question_answers(b.decoded, b.codebook)


# -- ingest ---------------------------------------------------------------------------


INGEST_DATABASE = "wavefold_waves"


def _records(t: SurveyTables) -> DataFrame:
    return exports.parse_export_records(t.export_files, t.export_lines)


def _outcomes(t: SurveyTables) -> DataFrame:
    return ingest_plan.outcomes_of(t.export_files, t.export_lines, t.spec.sensitive)


def wave_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Wave export files with wave number and size."""
    return exports.wave_manifest(SurveyTables(spark, root).export_files)


def parse_export_records(spark: SparkSession, root: str) -> DataFrame:
    """Header and data records of every wave export file, as text fields."""
    return _records(SurveyTables(spark, root))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Normalised header names of every wave export file."""
    return ingest_ops.normalize_headers(_records(SurveyTables(spark, root))).drop("base_name")


def sanitize_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Column identifiers of the kept (not redacted) header fields."""
    t = SurveyTables(spark, root)
    return ingest_ops.sanitize_identifiers(ingest_ops.normalize_headers(_records(t)), t.spec.sensitive)


def repair_jagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Kept export records padded or cut to their header's width."""
    return ingest_ops.repair_jagged_rows(_outcomes(SurveyTables(spark, root)))


def quarantine_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Export records set aside for an over-long field, without their text."""
    return ingest_ops.quarantine_malformed(_outcomes(SurveyTables(spark, root)))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per-record repair, cleaning and reject outcome of every export data record."""
    return ingest_ops.ingest_audit(_outcomes(SurveyTables(spark, root)))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the loaded records and of newly ingested exports that still hold e-mail addresses or phone numbers."""
    t = SurveyTables(spark, root)
    loaded = merge_plan.loaded_tables(spark, _run_ingest(spark, root)[0], INGEST_DATABASE)
    found = [("records", t.records), *(("exports", rows.withColumn("table_name", F.lit(name))) for name, rows in loaded.items())]
    finds = [profile.find_personal_data(rows, t.spec.sensitive).select(F.lit(source).alias("source"), "*") for source, rows in found]
    return reduce(DataFrame.unionByName, finds)


def profile_wave_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw header profile of every wave export file."""
    t = SurveyTables(spark, root)
    lines = exports.wave_file_lines(t.export_files, t.export_lines).where(F.col("line_no") == 1)
    raw = lines.select("file_path", F.lit(True).alias("is_header"), csv_fields(F.col("line"), F.lit(True)).alias("fields"))
    return ingest_ops.profile_wave_files(raw, t.spec.sensitive_raw)


def jagged_rate(spark: SparkSession, root: str) -> DataFrame:
    """Jagged share of kept export rows per wave, with mean, worst and cleanest wave."""
    return ingest_reports.jagged_rate(ingest_ops.ingest_audit(_outcomes(SurveyTables(spark, root))))


def top_jagged_waves(spark: SparkSession, root: str) -> DataFrame:
    """The three waves whose exports needed the most row repairs."""
    return ingest_reports.top_jagged_waves(ingest_ops.ingest_audit(_outcomes(SurveyTables(spark, root))), 3)


def check_clean_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean CSVs, read them back, and report width and line-break problems."""
    fields = csv_fields(F.col("line"), F.lit(True))
    # An empty line is one empty cell: these files have no blank lines between records.
    cells = F.when(F.col("line") == "", F.array(F.lit(""))).otherwise(fields)
    written = write_clean_csv(spark, root)
    return ingest_reports.check_clean_csv(written.select("file_path", "line_no", (F.col("line_no") == 1).alias("is_header"), cells.alias("fields")))


def check_export_records(spark: SparkSession, root: str) -> DataFrame:
    """Width and line-break problems of the raw export records."""
    return ingest_reports.check_clean_csv(_records(SurveyTables(spark, root)))


def clean_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the clean CSV of every wave file, computed without writing."""
    t = SurveyTables(spark, root)
    records = _records(t)
    headers = ingest_plan.headers_of(records, t.spec.sensitive)
    return ingest_ops.clean_csv_lines(headers, ingest_ops.record_outcomes(records, headers))


def write_clean_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write one clean CSV per wave file into a new run folder; returns the lines as written."""
    return read_csv_files(spark, write_csv_files(clean_csv_lines(spark, root), new_run_dir(spark, "clean-csv")))


def _run_ingest(spark: SparkSession, root: str, folder: str | None = None, stop_after: int | None = None) -> tuple[DataFrame, str]:
    t = SurveyTables(spark, root)
    folder = folder or new_run_dir(spark, "ingest")
    results = ingest_plan.ingest_wave_exports(spark, t.export_files, t.export_lines, t.spec.sensitive, folder, INGEST_DATABASE, stop_after=stop_after)
    return results, folder


def ingest_wave_exports(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole ingest into a new run folder; one result row per wave file."""
    return _run_ingest(spark, root)[0]


def ingest_multiline_exports(spark: SparkSession, root: str) -> DataFrame:
    """Load exports whose quoted answers span lines; one row per loaded record, without sensitive columns."""
    t = SurveyTables(spark, root)
    folder = new_run_dir(spark, "ingest-multiline")
    ingest_plan.ingest_wave_exports(spark, t.export_files, t.export_lines, t.spec.sensitive, folder, "wavefold_multiline_waves", spanning=True)
    kept = spark.read.parquet(f"{folder}/_outcomes").where(F.col("reject_reason").isNull())
    return kept.select("file_path", F.col("wave").cast("long").alias("wave"), "line_no", "last_line_no", "is_jagged", F.col("values").alias("cells"))


def resolve_repeated_respondents(spark: SparkSession, root: str) -> DataFrame:
    """Load each respondent of a wave once; one row per record of the respondents exported more than once."""
    t = SurveyTables(spark, root)
    return respondents.load_respondents_once(spark, t.export_files, t.export_lines, t.spec, new_run_dir(spark, "respondents"), "wavefold_respondents")


def load_waves_within_limit(spark: SparkSession, root: str, limits: tuple[int, ...] = (1000, 0)) -> DataFrame:
    """Load the exports once per limit of bad records, over the loaded waves; one row per run and wave."""
    t = SurveyTables(spark, root)
    folder = new_run_dir(spark, "ingest-limited")
    # Every run starts from the loaded records, so its tables get a database of their own.
    database = f"wavefold_limited_{folder.rsplit('-', 1)[-1]}"
    staged = f"{database}_staged"
    results = ingest_plan.ingest_wave_exports(spark, t.export_files, t.export_lines, t.spec.sensitive, folder, staged, spanning=True)
    outcomes = spark.read.parquet(f"{folder}/_outcomes")
    waves = [r["wave"] for r in results.select("wave").distinct().collect()]
    limit_plan.publish_waves(spark, t.records, waves, t.spec.sensitive, f"{folder}/waves", database)
    runs = [limit_plan.load_within_limit(spark, results, outcomes, staged, limit, f"{folder}/waves", database).select(F.lit(run).cast("long").alias("run"), "*") for run, limit in enumerate(limits, 1)]
    return reduce(DataFrame.unionByName, runs)


def write_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest and read back the run summary it wrote next to its outputs."""
    _, folder = _run_ingest(spark, root)
    return ingest_plan.read_latest_summary(spark, folder)


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Totals of an ingest run."""
    return ingest_reports.ingest_stats(_run_ingest(spark, root)[0])


def redaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Waves each sensitive column was removed from, most first."""
    return ingest_reports.redaction_counts(_run_ingest(spark, root)[0])


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Export records counted through read, repair, redaction and load, per wave file."""
    results, folder = _run_ingest(spark, root)
    audit = ingest_plan.read_audit(spark, folder)
    counts = audit.groupBy("file_path", "wave").agg(
        F.count(F.lit(1)).cast("long").alias("read"), F.count_if(F.col("reject_reason").isNull()).cast("long").alias("repaired")
    )
    loaded = ingest_plan.finished_files(spark, folder).select("file_path", F.col("rows_loaded").alias("loaded"))
    # Files with a header but no data lines still get their four rows.
    with_header = _records(SurveyTables(spark, root)).where("is_header").select("file_path")
    manifest = exports.wave_manifest(SurveyTables(spark, root).export_files).select("file_path", "wave")
    base = with_header.select("file_path").join(manifest, "file_path").join(counts.drop("wave"), "file_path", "left").fillna(0, ["read", "repaired"])
    return ingest_reports.reconcile_row_counts(base, results, loaded)


def resume_wave_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Interrupt an ingest after its first file, restart it, and return the final results."""
    folder = new_run_dir(spark, "ingest-resume")
    try:
        _run_ingest(spark, root, folder, stop_after=1)
    except ingest_plan.StopIngest:
        pass
    return _run_ingest(spark, root, folder)[0]


# -- streams ---------------------------------------------------------------------------------


def arriving_rows(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table read as a stream: each new file of it brings rows.

    Spark streams plain paths from folders only. Written as a pattern that matches
    nothing else, ``path`` may also be a single file.
    """
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")


def stream_answer_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode the respondent table as a stream; returns the selections written."""
    t = SurveyTables(spark, root)
    return stream_answers(spark, t, arriving_rows(spark, t.path("poll_records")), new_run_dir(spark, "answer-stream"))[0]


def stream_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the listed export files as a stream; returns the totals per wave."""
    t = SurveyTables(spark, root)
    files = arriving_rows(spark, t.path("poll_export_files"))
    return stream_exports(spark, files, t.path("poll_export_lines"), t.spec.sensitive, new_run_dir(spark, "export-stream"), "wavefold_stream")


# -- whole-model jobs ----------------------------------------------------------------------


def build_survey_model(spark: SparkSession, root: str) -> DataFrame:
    """Validate the codebook, rebuild and publish all seven tables; rows per table."""
    return model_plan.build_survey_model(spark, _build(spark, root), model_plan.default_model_root(spark))


def publish_model(spark: SparkSession, root: str) -> DataFrame:
    """Publish the seven tables and return their published schema from the catalog."""
    model_plan.build_survey_model(spark, _build(spark, root), model_plan.default_model_root(spark))
    return model_plan.published_schema(spark).drop("description")


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Run every quality check over one build; one verdict row per check."""
    return quality.run_quality_checks(spark, _build(spark, root), new_run_dir(spark, "checks"))


# -- onboarding and merging reloaded waves ----------------------------------------------


def onboard_new_wave(spark: SparkSession, root: str) -> DataFrame:
    """Load the export files, then report per loaded wave and question what the model still needs."""
    t = SurveyTables(spark, root)
    results, _ = _run_ingest(spark, root)
    cols = merge_plan.loaded_columns(spark, merge_plan.loaded_tables(spark, results, INGEST_DATABASE))
    return merge_plan.onboard_new_wave(spark, cols, t.spec, t.choices, t.waves, t.wave_questions)


def merge_wave_into_model(spark: SparkSession, root: str) -> DataFrame:
    """Publish the model, load the export files, and upsert the listed reloaded waves."""
    build = _build(spark, root)
    model_root = model_plan.default_model_root(spark) + "-merge"
    model_plan.build_survey_model(spark, build, model_root, database="survey_model_merge")
    results, _ = _run_ingest(spark, root)
    loaded = merge_plan.loaded_tables(spark, results, INGEST_DATABASE)
    return merge_plan.merge_wave_into_model(spark, build, loaded, model_root, "survey_model_merge")


def compare_model_versions(spark: SparkSession, root: str) -> DataFrame:
    """What each model table gains and loses once the export files are merged; nothing is published."""
    build = _build(spark, root)
    results, _ = _run_ingest(spark, root)
    records, reloaded = merge_plan.merged_records(build.records, merge_plan.loaded_tables(spark, results, INGEST_DATABASE), build.spec)
    return review.compare_reload(build, records, reloaded, new_run_dir(spark, "model-review"))


def unused_model_versions(spark: SparkSession, root: str) -> DataFrame:
    """Published versions that can go: no catalog table shows them and their retention is over.

    Their files are listed in a new run folder, for whoever owns the storage to delete.
    """
    t = SurveyTables(spark, root)
    files = t.read(MODEL_FILES)
    unused = versions.unused_versions(files, t.read(MODEL_TABLES))
    files.join(unused, "version_path", "left_semi").write.parquet(new_run_dir(spark, "unused-versions"))
    return unused
