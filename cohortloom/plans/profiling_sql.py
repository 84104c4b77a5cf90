"""DuckDB reference queries for testing the exact results of :mod:`cohortloom.plans.profiling`."""

from cohortloom.domain import DESIGN_COLUMNS, NUMERIC_COLUMNS
from cohortloom.plans.ingest_sql import VISIT_COLUMNS, unpivot_non_null
from cohortloom.plans.sql_terms import cells, parse_number, parse_measure

_CLEANED_MEASURES = f"(SELECT *, {parse_measure('cell')} AS x FROM ({cells('survey_visits', 'visit_id', NUMERIC_COLUMNS)}))"

MEASURE_CLEANING = f"""
    SELECT visit_id, {", ".join(f"{parse_measure(name)} AS {name}" for name in NUMERIC_COLUMNS)}
    FROM survey_visits"""

MEASURE_PROFILE = f"""
    SELECT column_name, count(*) - count(cell) AS n_null, count(*) - count(x) AS n_missing,
           count(x) AS n_readings, count(DISTINCT x) AS n_distinct, min(x) AS min_reading,
           max(x) AS max_reading, avg(x) AS mean_reading, median(x) AS median_reading,
           CASE n_distinct WHEN 0 THEN 'empty' WHEN 1 THEN 'constant' ELSE 'keep' END AS verdict
    FROM {_CLEANED_MEASURES} GROUP BY 1"""

MEDIAN_IMPUTATION = f"""
    WITH readings AS {_CLEANED_MEASURES},
    kept AS (SELECT column_no, median(x) AS middle FROM readings GROUP BY 1 HAVING min(x) < max(x))
    SELECT id AS visit_id, list(coalesce(x, middle) ORDER BY column_no) AS filled,
           count_if(x IS NULL)::int AS n_filled
    FROM readings JOIN kept USING (column_no) GROUP BY id"""

TASK_INFERENCE = f"""
    WITH present AS (
        SELECT column_name, cell, try_cast(cell AS double) AS x
        FROM {unpivot_non_null("survey_visits")} JOIN {VISIT_COLUMNS} USING (column_name)
        WHERE column_type != 'DOUBLE' OR cell NOT LIKE '%nan'),
    figures AS (
        SELECT column_name, column_type = 'VARCHAR' AS is_text, count(cell) AS n_values,
               count(DISTINCT cell) AS n_distinct, bool_and(isfinite(x) AND x = floor(x)) AS whole
        FROM {VISIT_COLUMNS} LEFT JOIN present USING (column_name)
        WHERE column_name != 'visit_id' GROUP BY 1, 2)
    SELECT column_name, n_values, n_distinct,
           CASE WHEN n_values = 0 THEN NULL
                WHEN is_text OR n_distinct <= greatest(20, n_values // 20) THEN 'classification'
                ELSE 'regression' END AS task_by_count,
           CASE WHEN n_values = 0 THEN NULL WHEN is_text OR whole THEN 'classification'
                ELSE 'regression' END AS task_by_kind,
           NOT is_text AND n_distinct > 20 AS needs_bins
    FROM figures"""

SURVEY_COLUMN_SCREENING = f"""
    WITH figures AS (
        SELECT column_name, column_no, column_type = 'VARCHAR' AS is_text, count(cell) AS n_filled,
               count({parse_number("cell")}) AS n_numbers, count(DISTINCT {parse_measure("cell")}) AS n_readings,
               count(DISTINCT cell) AS n_texts, avg(length(cell)) AS mean_chars
        FROM {VISIT_COLUMNS} LEFT JOIN {unpivot_non_null("survey_visits")} USING (column_name) GROUP BY 1, 2, 3)
    SELECT column_name, column_no,
           CASE WHEN column_name IN {DESIGN_COLUMNS} THEN 'design'
                WHEN regexp_matches(column_name, '^(pr)?diag|^depr(n|ess)$') THEN 'leak'
                WHEN if(is_text, n_texts, n_readings) = 0 THEN 'empty'
                WHEN if(is_text, n_texts, n_readings) = 1 THEN 'constant'
                WHEN NOT is_text OR n_numbers >= 0.8 * n_filled AND n_readings > 5 THEN 'numeric'
                WHEN mean_chars >= 20 AND 2 * n_texts > n_filled THEN 'free_text'
                ELSE 'categorical' END AS role
    FROM figures"""
