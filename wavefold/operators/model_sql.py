"""Reference SQL (DuckDB dialect) stating what the model queries return.

Each constant is a complete query over the input tables registered as views
under their own names (``poll_records``, ``poll_choices`` …). The test suite
runs them in DuckDB and compares the results with the Spark operators, as an
independent statement of the same rules. ``BASE`` holds the shared steps:
spec lists, staging, unpivot and decoding.
"""

# Unicode White_Space, as in wavefold.functions.text.WHITE_SPACE_CLASS.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


BASE = f"""
WITH spec AS (
  SELECT list_name, position, item, lower(item) AS name
  FROM (SELECT DISTINCT list_name, position, item FROM poll_spec_lists)
  WHERE item IS NOT NULL AND item <> ''
),
reserved AS (SELECT DISTINCT name FROM spec WHERE list_name = 'reserved'),
demographic AS (SELECT DISTINCT name FROM spec WHERE list_name = 'demographic'),
master AS (
  SELECT DISTINCT name FROM spec
  WHERE list_name = 'all_source' AND name NOT IN (SELECT name FROM reserved)
),
answer_cols AS (SELECT name FROM master WHERE name NOT IN (SELECT name FROM demographic)),
listed AS (SELECT DISTINCT item AS table_name FROM spec WHERE list_name = 'wave_tables'),
numbered AS MATERIALIZED (
  SELECT row_number() OVER () AS staged_row_id, r.*,
         'wave ' || CAST(CAST(nullif(regexp_extract(table_name, '^.*_wave_([0-9]+)', 1), '') AS BIGINT) AS VARCHAR) AS wave_name
  FROM poll_records r
  WHERE table_name IN (SELECT table_name FROM listed)
),
staged AS (
  SELECT
    md5(wave_name || '-' || {_trim('coalesce(responseid, respid)')}) AS survey_response_id,
    md5(wave_name) AS survey_wave_id,
    wave_name,
    {_trim('coalesce(responseid, respid)')} AS src_response_id,
    CAST(weight AS DOUBLE) AS weight,
    CAST(quartile_country AS BIGINT) AS imd_quartile_country,
    nullif({_trim('gender')}, '') AS gender_code,
    nullif({_trim('age')}, '') AS age_code,
    {_trim('qualification2020')} AS qualification_code,
    {_trim('gor_code')} AS government_office_region_code,
    {_trim('ethnicity')} AS ethnicity_code,
    nullif({_trim('lang')}, '') AS is_english_main_language_code,
    staged_row_id
  FROM numbered
),
raw_cells AS (
  UNPIVOT (
    SELECT md5(wave_name || '-' || {_trim('coalesce(responseid, respid)')}) AS survey_response_id,
           md5(wave_name) AS survey_wave_id, wave_name AS wave_name_, staged_row_id AS staged_row_id_,
           * EXCLUDE (table_name, wave_name, staged_row_id)
    FROM numbered
  )
  ON COLUMNS(* EXCLUDE (survey_response_id, survey_wave_id, wave_name_, staged_row_id_))
  INTO NAME src_column_name VALUE raw_value
),
cells AS (
  SELECT survey_response_id, survey_wave_id, wave_name_ AS wave_name, staged_row_id_ AS staged_row_id,
         src_column_name, nullif({_trim('raw_value')}, '') AS selection_value
  FROM raw_cells
  WHERE src_column_name IN (SELECT name FROM answer_cols)
    AND nullif({_trim('raw_value')}, '') IS NOT NULL
),
codebook AS (
  SELECT md5(c.src_question_id) AS question_id, c.src_question_id, c.src_column_name,
         c.choice_value AS selection_value, c.choice_text AS selection_text, q.question_type
  FROM poll_choices c LEFT JOIN poll_questions q USING (src_question_id)
),
decoded AS (
  SELECT x.survey_response_id, x.survey_wave_id, x.wave_name, x.staged_row_id,
         x.src_column_name AS src_question_response_column_name,
         k.question_id, k.src_question_id, k.question_type, x.selection_value, k.selection_text
  FROM cells x JOIN codebook k
    ON x.src_column_name = k.src_column_name AND x.selection_value = k.selection_value
  WHERE k.question_type IN ('single', 'multi')
),
register AS (SELECT DISTINCT wave_name, provider, start_date, end_date FROM poll_waves),
model_waves AS (
  SELECT w.survey_wave_id, r.wave_name AS name, r.provider, r.start_date, r.end_date
  FROM (SELECT DISTINCT survey_wave_id, wave_name FROM staged) w
  LEFT JOIN register r ON w.wave_name = r.wave_name
),
model_questions AS (
  SELECT md5(src_question_id) AS question_id, src_question_id,
         nullif(question_group_text, '') AS question_group_text, question_text, question_type
  FROM poll_questions
),
labels AS (SELECT DISTINCT dimension, provider, code, label FROM poll_code_labels),
demographics AS (
  SELECT s.*, r.provider,
    (SELECT label FROM labels l WHERE l.dimension = 'age_group' AND l.provider = r.provider AND l.code = s.age_code) AS age_group,
    (SELECT label FROM labels l WHERE l.dimension = 'gender' AND l.provider = r.provider AND l.code = s.gender_code) AS gender,
    (SELECT label FROM labels l WHERE l.dimension = 'qualification' AND l.provider = r.provider AND l.code = s.qualification_code) AS qualification,
    (SELECT label FROM labels l WHERE l.dimension = 'ethnicity' AND l.provider = r.provider AND l.code = s.ethnicity_code) AS ethnicity,
    (SELECT label FROM labels l WHERE l.dimension = 'government_office_region' AND l.provider = r.provider AND l.code = s.government_office_region_code) AS government_office_region,
    (SELECT label FROM labels l WHERE l.dimension = 'is_english_main_language' AND l.provider = r.provider AND l.code = s.is_english_main_language_code) AS is_english_main_language
  FROM staged s LEFT JOIN register r ON s.wave_name = r.wave_name
),
model_wave_questions AS (
  SELECT md5(w.survey_wave_id || '-' || q.question_id) AS survey_wave_question_id, w.survey_wave_id, q.question_id
  FROM poll_wave_questions d
  LEFT JOIN (SELECT name, survey_wave_id FROM model_waves WHERE name IS NOT NULL) w ON d.wave_name = w.name
  LEFT JOIN model_questions q ON d.src_question_id = q.src_question_id
),
model_question_responses AS (
  SELECT md5(survey_response_id || '-' || question_id) AS question_response_id, survey_response_id, question_id
  FROM (SELECT DISTINCT survey_response_id, question_id FROM decoded)
)
"""

UNPIVOT_ANSWERS_SQL = BASE + "SELECT survey_response_id, src_column_name, selection_value FROM cells"

BUILD_CODEBOOK_SQL = BASE + "SELECT question_id, src_column_name, selection_value, selection_text, question_type FROM codebook"

DECODE_ANSWERS_SQL = BASE + """
SELECT survey_response_id, src_question_response_column_name, question_id, question_type, selection_value, selection_text
FROM decoded"""

DEDUPE_BY_KEY_SQL = BASE + "SELECT DISTINCT survey_response_id, question_id FROM decoded"

DECODE_DEMOGRAPHICS_SQL = BASE + """
SELECT survey_response_id, provider, age_group, gender, qualification, ethnicity, government_office_region, is_english_main_language
FROM demographics"""

SURVEY_WAVES_SQL = BASE + "SELECT * FROM model_waves"

SURVEY_RESPONSES_SQL = BASE + """
SELECT survey_response_id, survey_wave_id, src_response_id, weight, imd_quartile_country,
       gender, age_group, qualification, ethnicity, government_office_region, is_english_main_language
FROM demographics"""

QUESTIONS_SQL = BASE + "SELECT * FROM model_questions"

QUESTION_RESPONSE_CHOICES_SQL = BASE + """
SELECT md5(q.question_id || '-' || c.choice_text) AS question_response_choice_id, q.question_id, c.choice_text, c.choice_value
FROM poll_choices c LEFT JOIN model_questions q USING (src_question_id)"""

SURVEY_WAVE_QUESTIONS_SQL = BASE + "SELECT * FROM model_wave_questions"

QUESTION_RESPONSES_SQL = BASE + "SELECT * FROM model_question_responses"

QUESTION_RESPONSE_SELECTIONS_SQL = BASE + """
SELECT md5(md5(survey_response_id || '-' || question_id) || '-' || question_id || src_question_response_column_name)
         AS question_response_selection_id,
       md5(survey_response_id || '-' || question_id) AS question_response_id,
       src_question_response_column_name, selection_text
FROM decoded"""

OBSERVED_WAVE_QUESTIONS_SQL = BASE + """
SELECT DISTINCT w.name AS wave_name, q.src_question_id
FROM model_question_responses r
JOIN demographics s ON r.survey_response_id = s.survey_response_id
JOIN model_waves w ON s.survey_wave_id = w.survey_wave_id
JOIN model_questions q ON r.question_id = q.question_id"""

DECLARED_WAVE_QUESTIONS_SQL = BASE + """
SELECT DISTINCT w.name AS wave_name, q.src_question_id
FROM model_wave_questions d
JOIN model_waves w ON d.survey_wave_id = w.survey_wave_id
JOIN model_questions q ON d.question_id = q.question_id"""

CHECK_UNDECLARED_QUESTIONS_SQL = (
    "SELECT * FROM (" + OBSERVED_WAVE_QUESTIONS_SQL + ") EXCEPT SELECT * FROM (" + DECLARED_WAVE_QUESTIONS_SQL + ")"
)

CHECK_UNANSWERED_QUESTIONS_SQL = (
    "SELECT * FROM (" + DECLARED_WAVE_QUESTIONS_SQL + ") EXCEPT SELECT * FROM (" + OBSERVED_WAVE_QUESTIONS_SQL + ")"
)

UNMATCHED_ANSWER_CELLS_SQL = BASE + """
SELECT wave_name, src_column_name, selection_value, count(*) AS cells
FROM cells x
WHERE lower(src_column_name) NOT IN (SELECT name FROM spec WHERE list_name = 'sensitive')
  AND NOT EXISTS (
    SELECT 1 FROM codebook k
    WHERE k.question_type IN ('single', 'multi')
      AND k.src_column_name = x.src_column_name AND k.selection_value = x.selection_value)
GROUP BY ALL"""
