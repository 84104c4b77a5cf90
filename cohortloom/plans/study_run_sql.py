"""DuckDB reference query for :mod:`cohortloom.plans.study_run`, used in tests."""

from cohortloom.plans.ingest_sql import HAS_STUDY_CODE
from cohortloom.plans.sql_terms import DISEASE, IS_FEMALE, LATEST_SURVEY_FILE

SURVEY_STUDY_RUN = f"""
    WITH exported AS (FROM survey_visits SEMI JOIN {LATEST_SURVEY_FILE} USING (file_id)),
    filtered AS (FROM exported WHERE {HAS_STUDY_CODE}),
    classes AS (
        SELECT {DISEASE} AS disease, count(*) AS size FROM filtered WHERE {IS_FEMALE}
        GROUP BY 1 HAVING disease IS NOT NULL),
    stages AS (
        SELECT 1 AS stage_no, 'export' AS stage_name, count(*) AS rows_out FROM exported
        UNION ALL SELECT 2, 'filter', count(*) FROM filtered
        UNION ALL SELECT 3, 'cohort', sum(size)::bigint FROM classes
        UNION ALL SELECT 4, 'train', count(*) * max(size) FROM classes)
    SELECT stage_no, stage_name,
           coalesce(lag(rows_out) OVER (ORDER BY stage_no),
                    (SELECT count(*) FROM survey_visits)) AS rows_in,
           rows_out
    FROM stages"""
