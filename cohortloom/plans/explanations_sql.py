"""DuckDB reference queries for testing the closed-form results of :mod:`cohortloom.plans.explanations`."""

from cohortloom.domain import FEATURE_COLUMNS
from cohortloom.plans.sql_terms import (
    WEIGHT_COHORT,
    cells,
    model_input_ctes,
    network_predictions_sql,
)
from cohortloom.plans.submissions_sql import VALID_ANSWERS

_UNPIVOTED_FEATURES = cells(WEIGHT_COHORT, "visit_id", FEATURE_COLUMNS)

LINEAR_SHAPLEY_VALUES = f"""
    WITH {model_input_ctes("symptom_linear", VALID_ANSWERS)},
    centred AS (SELECT *, avg(x) OVER (PARTITION BY input_no) AS mean FROM inputs)
    SELECT id AS submission_id, feature, predicted_class, weights[input_no + 1] * (x - mean) AS shapley,
           bias + sum(weights[input_no + 1] * mean) OVER (PARTITION BY id) AS base_score
    FROM centred JOIN {network_predictions_sql("symptom_linear", VALID_ANSWERS)} USING (id)
    JOIN model_units ON model_name = 'symptom_linear' AND unit_no = predicted_class"""

LINEAR_MODEL_SIGNED_RANKING = f"""
    WITH {model_input_ctes("weight_linear", _UNPIVOTED_FEATURES)},
    majority AS (
        SELECT predicted_class AS majority_class FROM {network_predictions_sql("weight_linear", _UNPIVOTED_FEATURES)}
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
    means AS (
        SELECT input_no, feature, majority_class, weights[input_no + 1] > 0 AS raises,
               avg(abs(weights[input_no + 1] * centred)) AS mean_abs
        FROM (SELECT *, x - avg(x) OVER (PARTITION BY input_no) AS centred FROM inputs),
             majority JOIN model_units ON model_name = 'weight_linear' AND unit_no = majority_class
        GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY round(mean_abs, 12) DESC, input_no)::int AS rank_no,
           feature, majority_class, mean_abs, raises
    FROM means QUALIFY rank_no <= 20"""
