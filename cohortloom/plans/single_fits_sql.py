"""Brute-force DuckDB reference queries for the k-NN jobs in :mod:`cohortloom.plans.single_fits`, used in tests."""

from cohortloom.plans.features_sql import (
    QUESTIONNAIRE_PREPARATION,
    SURVEY_FEATURE_MATRIX,
)


def _knn_sql(k: int) -> str:
    return f"""(
        SELECT id, truth, [n.label FOR n IN found] AS labels, found[-1].distance AS farthest_distance
        FROM (SELECT id, truth, min_by({{'label': label, 'distance': distance}},
                                       (round(distance * distance, 9), other), {k}) AS found
              FROM (SELECT a.id, a.label AS truth, b.id AS other, b.label,
                           list_distance(a.vector, b.vector) AS distance
                    FROM points AS a, points AS b WHERE a.is_test AND NOT b.is_test)
              GROUP BY id, truth))"""


KNN_CLASSIFIER = f"""
    WITH points(id, label, is_test, vector) AS ({QUESTIONNAIRE_PREPARATION})
    SELECT id AS respondent_id, truth AS diagnosis,
           list_position(tally, list_max(tally)) - 1 AS predicted_class,
           list_max(tally)::int AS votes, farthest_distance
    FROM (SELECT *, [len([l FOR l IN labels IF l = class]) FOR class IN range(3)] AS tally
          FROM {_knn_sql(5)})"""

KNN_REGRESSOR = f"""
    WITH points AS (
        SELECT visit_id AS id, physwt AS label, is_test, feature_vector AS vector
        FROM ({SURVEY_FEATURE_MATRIX}) JOIN survey_visits USING (visit_id))
    SELECT id AS visit_id, truth AS physwt, list_avg(labels) AS predicted, farthest_distance
    FROM {_knn_sql(7)}"""
