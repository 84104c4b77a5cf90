"""DuckDB reference queries for the deterministic results of :mod:`cohortloom.plans.sampling`, used in tests."""

from cohortloom.plans.sql_terms import (
    CAN_STRATIFY,
    IS_FEMALE,
    NO_SINGLETON_CLASS,
    USABLE_QUESTIONNAIRES,
    WEIGHT_COHORT,
    holdout_sql,
    parse_measure,
)


def _visit_holdout_sql(label_col: str, stratify: str) -> str:
    visits_sql = f"(SELECT visit_id, {label_col} FROM survey_visits WHERE {label_col} IS NOT NULL)"
    return holdout_sql(visits_sql, "visit_id", label_col, 3, stratify=stratify)


BALANCED_CLASS_WEIGHTS = f"""
    SELECT respondent_id, diagnosis,
           count(*) OVER () / count(DISTINCT diagnosis) OVER ()
               / count(*) OVER (PARTITION BY diagnosis) AS class_weight,
           [(class = diagnosis)::int FOR class IN range(3)] AS label_vector
    FROM {USABLE_QUESTIONNAIRES}"""

STRATIFIED_HOLDOUT = f"SELECT visit_id, specialty, is_test FROM {_visit_holdout_sql('specialty', 'true')}"

SAFE_HOLDOUT = f"""
    SELECT 'regionoff' AS target_column, visit_id, stratified, is_test
    FROM {_visit_holdout_sql("regionoff", CAN_STRATIFY)}
    UNION ALL SELECT 'diag1', visit_id, stratified, is_test FROM {_visit_holdout_sql("diag1", CAN_STRATIFY)}"""

REPEATED_HOLDOUT = f"""
    SELECT (seed - 2024)::int AS run_no, respondent_id, diagnosis, stratified
    FROM {holdout_sql(USABLE_QUESTIONNAIRES, "respondent_id", "diagnosis", 2, "range(2025, 2055)", NO_SINGLETON_CLASS)}
    WHERE is_test"""

STRATIFIED_KFOLD = f"""
    SELECT respondent_id, diagnosis,
           ((row_number() OVER (ORDER BY diagnosis, md5('42:' || respondent_id)) - 1) % 5 + 1)::int AS fold_no
    FROM {USABLE_QUESTIONNAIRES}"""

PLAIN_KFOLD = f"""
    SELECT visit_id, ntile(5) OVER (ORDER BY md5('42:' || visit_id))::int AS fold_no
    FROM survey_visits WHERE {parse_measure("physwt")} IS NOT NULL"""

CONTIGUOUS_KFOLD = f"""
    WITH dealt AS (
        SELECT respondent_id, diagnosis,
               ((row_number() OVER (ORDER BY diagnosis, respondent_id) - 1) % 30 + 1)::int AS fold_no
        FROM {USABLE_QUESTIONNAIRES})
    SELECT respondent_id, diagnosis, fold_no
    FROM (SELECT respondent_id, diagnosis, row_number() OVER (ORDER BY diagnosis, respondent_id) AS place
          FROM dealt)
    JOIN (SELECT fold_no, row_number() OVER (ORDER BY diagnosis, fold_no) AS place FROM dealt)
    USING (place)"""

FIXED_SIZE_SAMPLE = f"""
    SELECT row_number() OVER (ORDER BY md5('42:' || visit_id))::int AS draw_no,
           visit_id, specialty, age, physwt
    FROM {WEIGHT_COHORT} QUALIFY draw_no <= 500"""

VISIT_BY_POSITION = f"""
    SELECT pick, row_no, visit_id, specialty, age, diag1
    FROM (SELECT *, row_number() OVER (ORDER BY visit_id) - 1 AS row_no, count(*) OVER () AS n
          FROM survey_visits WHERE {IS_FEMALE}),
         unnest(['first', 'middle', 'last']) AS picks(pick)
    WHERE row_no = CASE pick WHEN 'first' THEN 0 WHEN 'middle' THEN n // 2 ELSE n - 1 END"""
