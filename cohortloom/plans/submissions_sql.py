"""DuckDB reference queries for :mod:`cohortloom.plans.submissions`, used in tests."""

from cohortloom.domain import ANSWER_RANGES, ANSWER_COLUMNS
from cohortloom.plans.sql_terms import (
    ILLNESS_PROBABILITIES,
    PREDICTED_LABEL,
    VALID_SUBMISSIONS,
    cells,
    forest_predictions_sql,
    network_predictions_sql,
)

_DISTINCT_SUBMISSIONS = "(SELECT DISTINCT * FROM submissions)"
_ANSWER_RANGE_VALUES = ", ".join(
    str((name, *bounds)) for name, bounds in ANSWER_RANGES.items()
)
_PREDICTION_COLUMNS = (
    f"submission_id, submitted_at, predicted_class, {PREDICTED_LABEL}, confidence"
)

VALID_ANSWERS = cells(VALID_SUBMISSIONS, "submission_id", ANSWER_COLUMNS)

ANSWER_RANGE_QUARANTINE = f"""
    SELECT id AS submission_id, column_name, cell::int AS answer,
           CASE WHEN answer IS NULL THEN 'missing' WHEN answer < low THEN 'too_low'
                WHEN answer > high THEN 'too_high' END AS problem
    FROM ({cells(_DISTINCT_SUBMISSIONS, "submission_id", ANSWER_COLUMNS)})
    JOIN (VALUES {_ANSWER_RANGE_VALUES}) AS ranges(column_name, low, high) USING (column_name)
    WHERE problem IS NOT NULL"""

SUBMISSION_SCORING = f"""
    SELECT {_PREDICTION_COLUMNS}, {ILLNESS_PROBABILITIES}, low_confidence, too_close, unsure
    FROM {forest_predictions_sql("symptom_forest", VALID_ANSWERS)} JOIN {_DISTINCT_SUBMISSIONS} ON id = submission_id"""

SUBMISSION_NETWORK_SCORING = f"""
    SELECT {_PREDICTION_COLUMNS}, {ILLNESS_PROBABILITIES}
    FROM {network_predictions_sql("symptom_network", VALID_ANSWERS)} JOIN {_DISTINCT_SUBMISSIONS} ON id = submission_id"""

SUBMISSION_LOG_LOADS = f"""
    SELECT *, sum(n_appended) OVER (ORDER BY load_month)::bigint AS log_rows
    FROM (SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::date AS load_month,
                 count(*) AS rows_read,
                 count(DISTINCT submission_id) FILTER (unsure IS NULL) AS n_rejected,
                 count(DISTINCT submission_id) FILTER (unsure IS NOT NULL) AS n_appended,
                 count(DISTINCT submission_id) FILTER (unsure) AS n_unsure
          FROM submissions LEFT JOIN ({SUBMISSION_SCORING}) USING (submission_id) GROUP BY 1)"""
