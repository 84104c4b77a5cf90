"""DuckDB reference queries for testing :mod:`cohortloom.plans.ingest`."""

from cohortloom.plans.sql_terms import (
    LATEST_SURVEY_FILE,
    any_matches,
    cells,
    parse_number,
    normalize_code,
    trim_whitespace,
)

_DIAGNOSIS_COLUMNS = [
    f"{prefix}{i}" for prefix in ("diag", "prdiag") for i in range(1, 6)
]
_STUDY_CODE_PATTERN = "^(F32|F33|F341|M32|M797)"

HAS_STUDY_CODE = any_matches(
    [normalize_code(name) for name in _DIAGNOSIS_COLUMNS], _STUDY_CODE_PATTERN
)
VISIT_COLUMNS = """(
    SELECT column_name, column_type, row_number() OVER ()::int AS column_no
    FROM (DESCRIBE survey_visits))"""


def unpivot_non_null(table: str) -> str:
    """Return a subquery that unpivots all non-null values into ``column_name`` and ``cell`` strings."""
    return f"""(
        UNPIVOT (SELECT COLUMNS(*)::varchar FROM {table}) ON COLUMNS(*)
        INTO NAME column_name VALUE cell)"""


def _value_label_sql(name: str) -> str:
    return f"""coalesce(
        (SELECT min(value_label) FROM value_labels
         WHERE lower({trim_whitespace("column_name")}) = '{name}' AND code = {parse_number(name)}),
        {name}::varchar) AS {name}"""


SURVEY_LATEST_EXPORT = f"""
    SELECT visit_id, file_path, sex, diag1, remark, physwt
    FROM survey_visits JOIN {LATEST_SURVEY_FILE} USING (file_id)"""

SURVEY_DIAGNOSIS_FILTER = f"""
    SELECT id AS visit_id, arg_min(column_name, column_no) AS matched_column,
           arg_min(cell, column_no) AS matched_code,
           bool_or(regexp_matches(cell, '^(F32|F33|F34[.]1|M32|M79[.]7)')) AS literal_match
    FROM ({cells("survey_visits", "visit_id", _DIAGNOSIS_COLUMNS)})
    WHERE regexp_matches({normalize_code("cell")}, '{_STUDY_CODE_PATTERN}') GROUP BY id"""

SURVEY_FEMALE_CLEAN = f"""
    WITH women AS (
        FROM (SELECT * REPLACE ({", ".join(map(_value_label_sql, ["sex", "age", "paytype", "usetobac", "major"]))})
              FROM survey_visits)
        WHERE lower(sex) IN ('female', 'f', '2')),
    filled AS (
        SELECT DISTINCT column_name FROM {unpivot_non_null("women")} JOIN {VISIT_COLUMNS} USING (column_name)
        WHERE column_type != 'DOUBLE' OR cell NOT LIKE '%nan')
    SELECT visit_id, sex, age, paytype, usetobac, major,
           (SELECT coalesce(list(column_name ORDER BY column_no), [])
            FROM {VISIT_COLUMNS} ANTI JOIN filled USING (column_name)) AS dropped_columns
    FROM women"""

SURVEY_CSV_SCHEMA = f"""
    WITH present AS (
        SELECT column_name, {trim_whitespace("cell")} AS text FROM {unpivot_non_null("survey_visits")}
        WHERE cell NOT IN ('', 'nan', 'NaN'))
    SELECT column_name, column_no, count(text) AS n_present,
           CASE WHEN n_present = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
                WHEN bool_and({parse_number("text")} IS NOT NULL
                              OR regexp_full_match(lower(text), '[+-]?inf(inity)?')) THEN 'decimal'
                ELSE 'text' END AS kind
    FROM {VISIT_COLUMNS} LEFT JOIN present USING (column_name) GROUP BY 1, 2"""
