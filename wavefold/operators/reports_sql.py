"""Reference SQL (DuckDB dialect) for harmonisation, profiles, checks and reports.

Like :mod:`wavefold.operators.model_sql`, each constant is a complete query
over the input tables registered as views under their own names; the tests run
them in DuckDB and compare with the Spark operators.
"""

from wavefold.operators.model_sql import BASE

_CATALOG = """
catalog AS (
  SELECT table_name, table_catalog, lower(column_name) AS column_name
  FROM poll_columns
  WHERE table_name IN (SELECT table_name FROM listed)
    AND lower(column_name) NOT IN (SELECT name FROM reserved)
)
"""

_EXTRA = BASE.rstrip() + ",\n" + _CATALOG

COLUMN_CATALOG_SQL = _EXTRA + "SELECT * FROM catalog"

MASTER_COLUMN_LIST_SQL = _EXTRA + """
SELECT CAST(row_number() OVER (ORDER BY column_name) AS BIGINT) AS position, column_name
FROM (SELECT DISTINCT column_name FROM catalog)"""

SELECT_ANSWER_COLUMNS_SQL = BASE + "SELECT name AS column_name FROM answer_cols"

TAG_WAVE_SQL = """
SELECT table_name, n AS wave_number, 'wave ' || CAST(n AS VARCHAR) AS wave_name
FROM (SELECT DISTINCT table_name,
             CAST(nullif(regexp_extract(table_name, '^.*_wave_([0-9]+)', 1), '') AS BIGINT) AS n
      FROM poll_records)"""

CHECK_SCHEMA_DRIFT_SQL = _EXTRA + """
SELECT name AS column_name, 'MISSING_IN_TABLE' AS discrepancy_type FROM master
WHERE name NOT IN (SELECT column_name FROM catalog)
UNION ALL
SELECT DISTINCT column_name, 'UNEXPECTED_IN_TABLE' FROM catalog
WHERE column_name <> 'wave_name' AND column_name NOT IN (SELECT name FROM master)"""

CHOICE_COUNTS_BY_WAVE_SQL = BASE + """
SELECT wave_name, src_question_id, src_question_response_column_name AS src_column_name,
       selection_value, selection_text, count(*) AS rows
FROM decoded GROUP BY ALL"""

WEIGHTED_CHOICE_SHARE_SQL = BASE + """,
dw AS (SELECT d.*, s.weight FROM decoded d JOIN staged s USING (staged_row_id) WHERE s.weight IS NOT NULL),
num AS (
  SELECT wave_name, src_question_id, src_question_response_column_name AS src_column_name, selection_value,
         selection_text, sum(weight) AS w, count(*) AS unweighted_rows
  FROM dw GROUP BY ALL
),
den AS (
  SELECT wave_name, src_question_id, sum(weight) AS w
  FROM (SELECT DISTINCT wave_name, src_question_id, staged_row_id, weight FROM dw) GROUP BY ALL
)
SELECT n.wave_name, n.src_question_id, n.src_column_name, n.selection_value, n.selection_text,
       CASE WHEN d.w = 0 THEN NULL ELSE n.w / d.w END AS weighted_share, n.unweighted_rows
FROM num n JOIN den d USING (wave_name, src_question_id)"""

_LABELLED = BASE + """,
dl AS (SELECT d.*, g.age_group, g.gender, g.qualification, g.ethnicity, g.government_office_region,
              g.is_english_main_language
       FROM decoded d JOIN demographics g USING (staged_row_id))
"""

DEMOGRAPHIC_CROSSTAB_SQL = _LABELLED + " UNION ALL ".join(
    f"""SELECT wave_name, '{d}' AS dimension, {d} AS label, src_question_id,
       src_question_response_column_name AS src_column_name, selection_value, count(*) AS rows
FROM dl GROUP BY ALL
"""
    for d in ("age_group", "gender", "qualification", "ethnicity", "government_office_region", "is_english_main_language")
)

_ANSWERED = BASE + """,
answered AS (
  SELECT wave_name, src_question_id, count(DISTINCT staged_row_id) AS answered_rows
  FROM decoded GROUP BY ALL
)
"""

QUESTION_COVERAGE_BY_WAVE_SQL = _ANSWERED + """
SELECT a.wave_name, a.src_question_id, a.answered_rows, w.wave_rows,
       CAST(a.answered_rows AS DOUBLE) / w.wave_rows AS coverage
FROM answered a JOIN (SELECT wave_name, count(*) AS wave_rows FROM staged GROUP BY ALL) w USING (wave_name)"""

WAVE_OVER_WAVE_CHANGE_SQL = _ANSWERED + """,
answered_n AS (SELECT *, CAST(regexp_extract(wave_name, '([0-9]+)$', 1) AS BIGINT) AS n FROM answered),
shares AS (
  SELECT c.wave_name, c.src_question_id, c.src_question_response_column_name AS src_column_name, c.selection_value,
         CAST(c.k AS DOUBLE) / a.answered_rows AS share
  FROM (SELECT wave_name, src_question_id, src_question_response_column_name, selection_value, count(*) AS k
        FROM decoded GROUP BY ALL) c
  JOIN answered a USING (wave_name, src_question_id)
),
prev AS (
  SELECT wave_name, src_question_id,
         lag(wave_name) OVER (PARTITION BY src_question_id ORDER BY n) AS previous_wave_name
  FROM answered_n
)
SELECT s.wave_name, p.previous_wave_name, s.src_question_id, s.src_column_name, s.selection_value, s.share,
       coalesce(b.share, 0.0) AS previous_share, s.share - coalesce(b.share, 0.0) AS change
FROM shares s
JOIN prev p ON s.wave_name = p.wave_name AND s.src_question_id = p.src_question_id AND p.previous_wave_name IS NOT NULL
LEFT JOIN shares b ON b.wave_name = p.previous_wave_name AND b.src_question_id = s.src_question_id
  AND b.src_column_name = s.src_column_name AND b.selection_value = s.selection_value"""

RESPONDENT_QUESTION_ANSWERS_SQL = BASE + """
SELECT md5(survey_response_id || '-' || question_id) AS question_response_id, survey_response_id, question_id,
       list_sort(list_distinct(list(selection_text))) AS selections,
       CAST(len(list_distinct(list(selection_text))) AS BIGINT) AS n_selections
FROM decoded GROUP BY survey_response_id, question_id"""

_RULES = {
    "age_code": ["1", "2", "3", "4", "5", "6", "7", "8"],
    "gender_code": ["1", "2", "3", "4", "95", "98"],
    "ethnicity_code": [str(i) for i in range(1, 18)] + ["95", "98"],
    "qualification_code": [str(i) for i in range(1, 10)],
    "government_office_region_code": [str(i) for i in range(1, 13)],
    "is_english_main_language_code": ["1", "2", "98"],
}

CHECK_ROW_CONDITIONS_SQL = BASE + " UNION ALL ".join(
    f"SELECT survey_response_id, '{c}' AS rule, {c} AS value FROM staged "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)})\n"
    for c, vals in _RULES.items()
)

CHECK_CODEBOOK_FANOUT_SQL = BASE + """
SELECT src_column_name, selection_value, list_sort(list_distinct(list(src_question_id))) AS questions
FROM codebook GROUP BY src_column_name, selection_value
HAVING count(DISTINCT question_id) > 1"""

INFER_WAVE_QUESTIONS_SQL = _EXTRA + """
SELECT 'wave ' || CAST(n AS VARCHAR) AS wave_name, n AS wave_number, columns,
       coalesce(questions, []) AS questions
FROM (
  SELECT c.table_name,
         CAST(nullif(regexp_extract(c.table_name, '^.*_wave_([0-9]+)', 1), '') AS BIGINT) AS n,
         list_sort(list_distinct(list(c.column_name))) AS columns,
         list_sort(list_distinct(list(q.src_question_id) FILTER (WHERE q.src_question_id IS NOT NULL))) AS questions
  FROM catalog c
  LEFT JOIN (SELECT DISTINCT src_column_name, src_question_id FROM poll_choices) q ON q.src_column_name = c.column_name
  GROUP BY c.table_name
)"""

NULL_PROFILE_SQL = BASE + """,
cat AS (
  SELECT DISTINCT table_name, lower(column_name) AS column_name FROM poll_columns
  WHERE table_name IN (SELECT table_name FROM listed)
),
record_cells AS (
  UNPIVOT (SELECT * FROM poll_records WHERE table_name IN (SELECT table_name FROM listed))
  ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE v
),
filled AS (SELECT table_name, column_name, count(*) AS k FROM record_cells GROUP BY ALL),
rowcount AS (SELECT table_name, count(*) AS r FROM poll_records GROUP BY ALL),
classed AS (
  SELECT c.table_name,
         CASE WHEN coalesce(f.k, 0) = 0 THEN 'always'
              WHEN coalesce(f.k, 0) = coalesce(r.r, 0) THEN 'never' ELSE 'mixed' END AS status
  FROM cat c
  LEFT JOIN filled f ON f.table_name = c.table_name AND f.column_name = c.column_name
  LEFT JOIN rowcount r ON r.table_name = c.table_name
)
SELECT table_name,
       CAST(count(*) FILTER (WHERE status = 'always') AS BIGINT) AS columns_with_always_null_response,
       CAST(count(*) FILTER (WHERE status = 'mixed') AS BIGINT) AS columns_with_null_and_non_null,
       CAST(count(*) FILTER (WHERE status = 'never') AS BIGINT) AS columns_with_no_nulls
FROM classed GROUP BY table_name"""

WAVE_MANIFEST_SQL = """
SELECT CAST(regexp_extract(name, '^src_[^/]+_wave_([0-9]+)\\.csv$', 1) AS BIGINT) AS wave, name AS filename, file_path,
       round(length / 1048576.0, 1) AS size_mb
FROM (SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM poll_export_files)
WHERE regexp_matches(name, '^src_[^/]+_wave_([0-9]+)\\.csv$')"""

REPORTING_TABLE_SQL = BASE + """
SELECT g.wave_name, r.provider, r.start_date, r.end_date, g.survey_response_id, g.weight, g.imd_quartile_country, g.gender,
       g.age_group, g.qualification, g.ethnicity, g.government_office_region, g.is_english_main_language, q.src_question_id,
       q.question_group_text, q.question_text, q.question_type, d.src_question_response_column_name AS src_column_name, d.selection_text
FROM decoded d JOIN demographics g USING (staged_row_id)
JOIN poll_questions q ON d.src_question_id = q.src_question_id
LEFT JOIN register r ON g.wave_name = r.wave_name"""
