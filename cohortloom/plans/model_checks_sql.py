"""DuckDB reference queries for testing :mod:`cohortloom.plans.model_checks`."""

from cohortloom.domain import ANSWER_COLUMNS, FEATURE_COLUMNS, ILLNESSES
from cohortloom.plans.model_checks import PROBES
from cohortloom.plans.sql_terms import (
    CAN_STRATIFY,
    ILLNESS_PROBABILITIES,
    QUESTIONNAIRE_SPLIT,
    WEIGHT_COHORT,
    cells,
    class_metrics_sql,
    forest_predictions_sql,
    holdout_sql,
    network_predictions_sql,
    run_metrics_sql,
)

_WEIGHT_PREDICTIONS = f"""(
    SELECT model_name, visit_id, physwt, predicted_class AS prediction,
           len([edge FOR edge IN bin_edges IF edge < physwt])::int AS truth
    FROM {forest_predictions_sql("weight_forest", cells(WEIGHT_COHORT, "visit_id", FEATURE_COLUMNS))}
    JOIN survey_visits ON id = visit_id JOIN saved_models ON model_name = 'weight_forest')"""
_REPORT_COLUMNS = "cases AS n_test, accuracy, precision_weighted, recall_weighted, f1_weighted, false AS refit"
_PROBE_ANSWERS = cells("probes", "probe", ANSWER_COLUMNS)

SAVED_MODEL_TEST = f"""
    WITH pairs AS {_WEIGHT_PREDICTIONS},
    classes AS (SELECT DISTINCT unnest([truth, prediction]) AS class FROM pairs)
    SELECT a.class AS true_class, b.class AS predicted_class,
           (SELECT count(*) FROM pairs WHERE truth = a.class AND prediction = b.class) AS visits,
           accuracy, f1_macro
    FROM classes AS a, classes AS b, {run_metrics_sql("pairs", "model_name")}"""

SAVED_MODEL_KFOLD = f"""
    WITH folds AS (
        SELECT *, ((row_number() OVER (ORDER BY truth, md5('42:' || visit_id)) - 1) % 5 + 1)::int AS fold_no
        FROM {_WEIGHT_PREDICTIONS})
    SELECT fold_no, {_REPORT_COLUMNS} FROM {run_metrics_sql("folds", "fold_no")}"""

SAVED_MODEL_STABILITY = f"""
    WITH tested AS (
        FROM {holdout_sql(_WEIGHT_PREDICTIONS, "visit_id", "truth", 3, "range(43, 73)", CAN_STRATIFY)} WHERE is_test)
    SELECT (seed - 42)::int AS run_no, stratified, {_REPORT_COLUMNS}
    FROM {run_metrics_sql("tested", "seed, stratified")}"""

QUESTIONNAIRE_HOLDOUT_REPORT = f"""
    WITH tested AS (FROM {QUESTIONNAIRE_SPLIT} WHERE is_test),
    pairs AS (
        SELECT seed, diagnosis AS truth, predicted_class AS prediction
        FROM {forest_predictions_sql("symptom_forest", cells("tested", "respondent_id", ANSWER_COLUMNS))}
        JOIN tested ON id = respondent_id),
    classes AS (
        SELECT {list(ILLNESSES)}[class + 1] AS entry, coalesce(COLUMNS('support|_score'), 0),
               (SELECT [count(*) FILTER (prediction = 0), count(*) FILTER (prediction = 1),
                        count(*) FILTER (prediction = 2)]
                FROM pairs WHERE truth = class) AS predicted_as
        FROM range(3) AS listed(class) LEFT JOIN {class_metrics_sql("pairs", "seed")} USING (class)),
    entries AS (
        FROM classes
        UNION ALL SELECT 'macro avg', sum(support)::bigint, avg(COLUMNS('_score')), NULL FROM classes
        UNION ALL SELECT 'weighted avg', sum(support)::bigint,
                         sum(COLUMNS('_score') * support) / sum(support), NULL FROM classes)
    SELECT *, (SELECT avg((truth = prediction)::int) FROM pairs) AS accuracy FROM entries"""

MODEL_PROBE_CHECK = f"""
    WITH probes(probe, expected_class, {", ".join(ANSWER_COLUMNS)}) AS (VALUES {", ".join(map(str, PROBES))}),
    verdicts AS (
        SELECT 'symptom_forest' AS model_name, * FROM {forest_predictions_sql("symptom_forest", _PROBE_ANSWERS)}
        UNION ALL SELECT 'symptom_network', * FROM {network_predictions_sql("symptom_network", _PROBE_ANSWERS)}
        UNION ALL SELECT 'symptom_linear', * FROM {network_predictions_sql("symptom_linear", _PROBE_ANSWERS)})
    SELECT model_name, probe, expected_class, predicted_class, {ILLNESS_PROBABILITIES},
           predicted_class = expected_class AS passed
    FROM verdicts JOIN probes ON id = probe"""

LABEL_MAP_CHECK = """
    SELECT *, bool_and(class_name IS NOT NULL) OVER (PARTITION BY model_name) AS map_complete
    FROM (SELECT model_name, class_no::int AS class_no,
                 try(labels_json ->> ('$."' || class_no || '"')) AS class_name
          FROM saved_models, unnest(range(class_count)) AS classes(class_no))"""
