"""DuckDB reference queries for :mod:`cohortloom.plans.study_scores`, used in tests."""

from cohortloom.plans.sql_terms import class_metrics_sql, run_metrics_sql

_RUN_KEY = "study_id, model_name, run_no"
_CLASS_PREDICTIONS = f"""(
    SELECT DISTINCT {_RUN_KEY}, case_id, true_class AS truth, predicted_class AS prediction
    FROM study_predictions WHERE true_class IS NOT NULL AND predicted_class IS NOT NULL)"""

CONFUSION_MATRICES = f"""
    WITH pairs AS {_CLASS_PREDICTIONS},
    classes AS (SELECT DISTINCT {_RUN_KEY}, unnest([truth, prediction]) AS class FROM pairs)
    SELECT {_RUN_KEY}, truth AS true_class, prediction AS predicted_class, count(case_id) AS cases
    FROM (SELECT * RENAME (class AS truth) FROM classes)
    JOIN (SELECT * RENAME (class AS prediction) FROM classes) USING ({_RUN_KEY})
    LEFT JOIN pairs USING ({_RUN_KEY}, truth, prediction) GROUP BY ALL"""

CLASSIFICATION_SCORES = f"SELECT * FROM {run_metrics_sql(_CLASS_PREDICTIONS, _RUN_KEY)}"

CLASS_REPORTS = f"""
    SELECT {_RUN_KEY}, 'class' AS row_kind, class AS entry, support, precision_score, recall_score, f1_score
    FROM {class_metrics_sql(_CLASS_PREDICTIONS, _RUN_KEY)}
    UNION ALL
    SELECT {_RUN_KEY}, 'summary', unnest(['accuracy', 'macro avg', 'weighted avg']), cases,
           unnest([accuracy, precision_macro, precision_weighted]),
           unnest([accuracy, recall_macro, recall_weighted]),
           unnest([accuracy, f1_macro, f1_weighted])
    FROM ({CLASSIFICATION_SCORES})"""

REGRESSION_SCORES = f"""
    WITH pairs AS (
        SELECT *, true_value - predicted_value AS miss,
               true_value - avg(true_value) OVER (PARTITION BY {_RUN_KEY}) AS deviation
        FROM (SELECT DISTINCT * FROM study_predictions
              WHERE isfinite(true_value) AND isfinite(predicted_value)))
    SELECT {_RUN_KEY}, count(*) AS cases, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
           sqrt(mse) AS rmse,
           CASE WHEN cases = 1 THEN NULL WHEN min(true_value) = max(true_value) THEN (mse = 0)::double
                ELSE 1 - mse / avg(deviation * deviation) END AS r2
    FROM pairs GROUP BY {_RUN_KEY}"""

STABILITY_SUMMARY = f"""
    SELECT study_id, model_name, count(*) AS n_runs,
           avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_std,
           avg(f1_macro) AS f1_macro_mean, stddev_samp(f1_macro) AS f1_macro_std,
           avg(balanced_accuracy) AS balanced_accuracy_mean,
           stddev_samp(balanced_accuracy) AS balanced_accuracy_std,
           stddev_pop(accuracy) AS accuracy_std_pop,
           row_number() OVER (PARTITION BY study_id
                              ORDER BY round(avg(accuracy), 9) DESC, model_name)::int AS rank_no
    FROM ({CLASSIFICATION_SCORES}) GROUP BY 1, 2"""

SCORE_BOX_STATISTICS = f"""
    WITH scores AS (
        SELECT study_id, 'accuracy' AS metric, accuracy AS score FROM ({CLASSIFICATION_SCORES})
        UNION ALL SELECT study_id, unnest(['mae', 'rmse']), unnest([mae, rmse])
        FROM ({REGRESSION_SCORES})),
    boxes AS (
        SELECT study_id, metric, quantile_cont(score, [0.25, 0.5, 0.75]) AS q,
               1.5 * (q[3] - q[1]) + 1e-9 AS reach
        FROM scores GROUP BY 1, 2)
    SELECT study_id, metric, count(*) AS n_scores, avg(score) AS mean_score,
           q[1] AS q1, q[2] AS q2, q[3] AS q3, min(score) FILTER (inside) AS whisker_low,
           max(score) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM (SELECT *, score BETWEEN q[1] - reach AND q[3] + reach AS inside
          FROM scores JOIN boxes USING (study_id, metric))
    GROUP BY study_id, metric, q"""

BEST_MODEL_CHOICE = f"""
    WITH runs AS ({CLASSIFICATION_SCORES}),
    candidates AS (
        SELECT study_id, 'single' AS policy, model_name, run_no, f1_weighted AS score FROM runs
        UNION ALL SELECT study_id, 'mean', model_name, NULL, avg(f1_macro) FROM runs GROUP BY 1, 3)
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY study_id, policy
                               ORDER BY round(score, 9) DESC, model_name, run_no) = 1"""
