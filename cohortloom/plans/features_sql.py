"""DuckDB reference queries for testing the exact results of :mod:`cohortloom.plans.features`."""

from cohortloom.domain import ANSWER_COLUMNS, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from cohortloom.plans.sql_terms import (
    IS_FEMALE,
    QUESTIONNAIRE_SPLIT,
    WEIGHT_COHORT,
    WEIGHT_SPLIT,
    cells,
    parse_measure,
)

_UNPIVOTED_CATEGORIES = cells("survey_visits", "visit_id", CATEGORICAL_COLUMNS)
_STANDARDISED = """
    (x - avg(x) FILTER (NOT is_test) OVER (PARTITION BY column_no))
    / coalesce(nullif(stddev_pop(x) FILTER (NOT is_test) OVER (PARTITION BY column_no), 0), 1)"""

WEIGHT_QUANTILE_CLASSES = f"""
    WITH cohort AS {WEIGHT_COHORT},
    sorted AS (SELECT list(physwt ORDER BY physwt) AS weights, count(*) - 1 AS last FROM cohort),
    quantiles AS (
        SELECT weights[q * last // 5 + 1] AS low, weights[(q * last + 4) // 5 + 1] AS high,
               low + (high - low) * (q * last % 5 / 5) AS edge
        FROM sorted, range(6) AS fifths(q)),
    bins AS (SELECT list_sort(list(DISTINCT edge)) AS edges FROM quantiles)
    SELECT visit_id, physwt, len([e FOR e IN edges[2:-2] IF e < physwt])::int AS class_no,
           'Q' || (class_no + 1) AS class_name, edges[class_no + 1] AS lower_edge,
           coalesce(edges[class_no + 2], lower_edge) AS upper_edge
    FROM cohort, bins"""

SURVEY_FEATURE_MATRIX = f"""
    WITH split AS {WEIGHT_SPLIT},
    sides AS (SELECT visit_id AS id, is_test FROM split),
    readings AS (
        SELECT *, {parse_measure("cell")} AS raw
        FROM ({cells("split", "visit_id", NUMERIC_COLUMNS)}) JOIN sides USING (id)),
    medians AS (
        SELECT column_no, median(raw) AS middle FROM readings
        WHERE NOT is_test AND raw IS NOT NULL GROUP BY 1),
    scaled AS (
        SELECT id, column_no, {_STANDARDISED} AS z
        FROM (SELECT *, coalesce(raw, middle) AS x FROM readings JOIN medians USING (column_no))),
    texts AS (FROM ({cells("split", "visit_id", CATEGORICAL_COLUMNS)}) JOIN sides USING (id)),
    seen AS (SELECT DISTINCT column_no, cell AS known FROM texts WHERE NOT is_test),
    hot AS (
        SELECT id, list((cell IS NOT DISTINCT FROM known)::double
                        ORDER BY column_no, known NULLS LAST) AS flags
        FROM texts JOIN seen USING (column_no) GROUP BY id)
    SELECT id AS visit_id, is_test, measures || flags AS feature_vector
    FROM (SELECT id, list(z ORDER BY column_no) AS measures FROM scaled GROUP BY id)
    JOIN hot USING (id) JOIN sides USING (id)"""

QUESTIONNAIRE_PREPARATION = f"""
    WITH split AS {QUESTIONNAIRE_SPLIT},
    answers AS (
        SELECT respondent_id, diagnosis, is_test, column_no, cell::double AS x
        FROM ({cells("split", "respondent_id", ANSWER_COLUMNS)}) JOIN split ON id = respondent_id)
    SELECT respondent_id, diagnosis, is_test, list(z ORDER BY column_no) AS scaled
    FROM (SELECT *, {_STANDARDISED} AS z FROM answers) GROUP BY ALL"""

CATEGORY_ONE_HOT = f"""
    WITH texts AS ({_UNPIVOTED_CATEGORIES}),
    slots AS (
        SELECT column_no AS slot_column, cell AS known,
               row_number() OVER (ORDER BY column_no, cell NULLS LAST)::int - 1 AS slot
        FROM texts WHERE id IN (SELECT visit_id FROM survey_visits WHERE {IS_FEMALE}) GROUP BY 1, 2)
    SELECT id AS visit_id, coalesce(list(slot ORDER BY slot) FILTER (slot >= 0), []) AS hot_slots,
           count_if(slot IS NULL)::int AS n_unseen, (SELECT count(*)::int FROM slots) AS n_slots
    FROM texts LEFT JOIN slots ON column_no = slot_column AND cell IS NOT DISTINCT FROM known
    GROUP BY id"""

CATEGORY_DUMMIES = f"""
    WITH named AS (
        SELECT id, column_no,
               if(cell > min(cell) OVER (PARTITION BY column_no), column_name || '_' || cell, NULL) AS dummy
        FROM ({_UNPIVOTED_CATEGORIES}))
    SELECT id AS visit_id,
           coalesce(list(dummy ORDER BY column_no) FILTER (dummy IS NOT NULL), []) AS dummies_set,
           (SELECT count(DISTINCT dummy)::int FROM named) AS n_dummies
    FROM named GROUP BY id"""

CATEGORY_CODES = """
    SELECT visit_id, diag1, coalesce(code, -1) AS class_no, 'class_' || code AS class_name
    FROM (SELECT *, if(diag1 IS NULL, NULL, dense_rank() OVER (ORDER BY diag1 NULLS LAST) - 1) AS code
          FROM survey_visits)"""
