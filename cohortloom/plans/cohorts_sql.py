"""DuckDB reference queries for testing :mod:`cohortloom.plans.cohorts`."""

from cohortloom.domain import DIAGNOSIS_COLUMNS
from cohortloom.plans.sql_terms import (
    DISEASE,
    DISEASE_BY_CODE,
    IS_FEMALE,
    HAS_DEPRESSION_FLAG,
    any_matches,
    parse_number,
    trim_whitespace,
)

_UPPERCASE_CODES = [f"upper({name})" for name in DIAGNOSIS_COLUMNS]
_DISEASE_BY_SUBSTRING = f"""
    CASE WHEN {any_matches(_UPPERCASE_CODES, "F32|F33|F34")} OR {HAS_DEPRESSION_FLAG} THEN 'Depression'
         WHEN {any_matches(_UPPERCASE_CODES, "M32")} THEN 'Lupus'
         WHEN {any_matches(_UPPERCASE_CODES, "M79[.]?7")} THEN 'Fibromyalgia' END"""
_DISEASE_PER_COLUMN = f"""[
    CASE WHEN code[:3] IN ('F32', 'F33') THEN 'Depression' WHEN code[:3] = 'M32' THEN 'Lupus'
         WHEN code[:4] = 'M797' THEN 'Fibromyalgia' END
    FOR code IN [{trim_whitespace("diag1")}, {trim_whitespace("diag2")}, {trim_whitespace("diag3")}]]"""

LABEL_CLASS_PRIORITY = f"""
    SELECT visit_id, {DISEASE} AS disease, ({DISEASE_BY_CODE}) IS NULL AND {HAS_DEPRESSION_FLAG} AS by_flag
    FROM survey_visits"""

LABEL_COLUMN_PRIORITY = f"""
    SELECT visit_id, list_any_value(meanings) AS disease,
           if(disease IS NULL, NULL, list_position(meanings, disease)) AS diag_no
    FROM (SELECT visit_id, {_DISEASE_PER_COLUMN} AS meanings FROM survey_visits)"""

LABEL_AGREEMENT = f"""
    SELECT *, count(*) AS visits, by_class = by_fragment AND by_class = by_column AS all_agree
    FROM (SELECT coalesce({DISEASE}, 'none') AS by_class,
                 coalesce({_DISEASE_BY_SUBSTRING}, 'none') AS by_fragment,
                 coalesce(list_any_value({_DISEASE_PER_COLUMN}), 'none') AS by_column
          FROM survey_visits)
    GROUP BY ALL"""

COHORT_FUNNEL = f"""
    WITH women AS (SELECT {DISEASE} AS disease FROM survey_visits WHERE {IS_FEMALE})
    SELECT 1 AS step_no, 'all' AS step_name, count(*) AS visits, count(*) AS visits_before
    FROM survey_visits
    UNION ALL SELECT 2, 'female', count(*), (SELECT count(*) FROM survey_visits) FROM women
    UNION ALL SELECT 3, 'labelled', count(disease), count(*) FROM women
    UNION ALL
    SELECT step_no, name, (SELECT count(*) FROM women WHERE disease = name),
           (SELECT count(disease) FROM women)
    FROM (VALUES (4, 'Depression'), (5, 'Fibromyalgia'), (6, 'Lupus')) AS steps(step_no, name)"""

SURVEY_COHORT_CHECK = f"""
    SELECT visit_id, disease, count(*) OVER (PARTITION BY disease) AS class_visits
    FROM (SELECT visit_id, {_DISEASE_BY_SUBSTRING} AS disease FROM survey_visits WHERE {parse_number("sex")} = 2)
    WHERE disease IS NOT NULL"""

DIAGNOSIS_CODE_COUNTS = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, diag1 NULLS LAST) AS rank_no, diag1,
           count(*) AS visits, count(*) / sum(count(*)) OVER () AS visit_share
    FROM survey_visits GROUP BY diag1"""

RARE_CLASS_FILTER = """
    SELECT visit_id, diag1, count(*) OVER (PARTITION BY diag1) AS class_visits
    FROM survey_visits WHERE diag1 IS NOT NULL QUALIFY class_visits >= 5"""
