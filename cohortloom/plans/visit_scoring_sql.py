"""DuckDB reference queries for :mod:`cohortloom.plans.visit_scoring`, used in tests."""

from cohortloom.domain import FEATURE_COLUMNS
from cohortloom.plans.sampling_sql import VISIT_BY_POSITION
from cohortloom.plans.sql_terms import (
    ILLNESS_PROBABILITIES,
    cells,
    class_name,
    parse_csv_sql,
    forest_predictions_sql,
    trim_whitespace,
)

_PARSED_UPLOADS = parse_csv_sql("uploads", "csv_text")
_UPLOAD_FIELDS = f"""
    SELECT upload_id AS id, column_name, records[1][list_position(header, column_name)] AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM {_PARSED_UPLOADS} WHERE len(records) = 1)"""

UPLOAD_PREDICTIONS = forest_predictions_sql("weight_forest", _UPLOAD_FIELDS)

SURVEY_BATCH_SCORING = f"""
    SELECT id AS visit_id, predicted_class,
           {class_name("illness_forest", "predicted_class")} AS class_name, {ILLNESS_PROBABILITIES}, unsure
    FROM {forest_predictions_sql("illness_forest", cells("survey_visits", "visit_id", FEATURE_COLUMNS))}"""

UPLOAD_VALIDATION = f"""
    SELECT upload_id,
           CASE WHEN header IS NULL THEN 'unreadable' WHEN len(records) = 0 THEN 'no_rows'
                WHEN len(records) = 1 THEN 'ok' ELSE 'many_rows' END AS outcome,
           len(records) AS n_records,
           if(header IS NULL, NULL, list_filter(required, lambda name, place:
              list_position(required, name) = place AND NOT list_contains(header, name))) AS missing_columns,
           list_filter(header, lambda name, place:
               list_position(header, name) = place AND NOT list_contains(required, name)) AS extra_columns
    FROM {_PARSED_UPLOADS},
         (SELECT [item.source_column FOR item IN inputs] AS required
          FROM saved_models WHERE model_name = 'weight_forest')"""

UPLOAD_COLUMN_ROLES = f"""
    WITH tidy AS (
        SELECT upload_id, [lower({trim_whitespace("name")}) FOR name IN header] AS names
        FROM {_PARSED_UPLOADS} WHERE header IS NOT NULL)
    SELECT upload_id,
           coalesce(keyword, if(list_contains(names, 'physwt'), 'physwt', names[-1])) AS target_column,
           CASE WHEN keyword IS NOT NULL THEN 'keyword'
                WHEN list_contains(names, 'physwt') THEN 'fallback' ELSE 'last' END AS target_reason,
           [n FOR n IN names IF regexp_matches(n, 'gender|sex')][1] AS sex_column,
           [n FOR n IN names IF regexp_matches(n, 'diag|illness|disease|condition')] AS illness_columns,
           [n FOR n IN names IF n LIKE 'diag%' OR n LIKE 'prdiag%'] AS leak_columns,
           list_unique(names) < len(names) AS name_clash
    FROM (SELECT *, [n FOR n IN names IF regexp_matches(
                        n, 'illness|diagnosis|disease|condition|target|label')][1] AS keyword
          FROM tidy)"""

UPLOAD_SCORING = f"""
    SELECT id AS upload_id, class_no::int AS class_no,
           {class_name("weight_forest", "class_no")} AS class_name, round_even(share, 3) AS probability,
           row_number() OVER (PARTITION BY id ORDER BY share DESC, class_no)::int AS rank_no
    FROM (SELECT id, unnest(p) AS share, unnest(range(len(p))) AS class_no FROM {UPLOAD_PREDICTIONS})"""

VISIT_SPOT_PREDICTION = f"""
    WITH picked AS (
        FROM (SELECT pick, visit_id FROM ({VISIT_BY_POSITION})) JOIN survey_visits USING (visit_id))
    SELECT pick, visit_id, class_no::int AS class_no,
           {class_name("weight_forest", "class_no")} AS class_name, round_even(share, 3) AS probability,
           row_number() OVER (PARTITION BY pick ORDER BY share DESC, class_no)::int AS rank_no
    FROM (SELECT id AS pick, unnest(p) AS share, unnest(range(len(p))) AS class_no
          FROM {forest_predictions_sql("weight_forest", cells("picked", "pick", FEATURE_COLUMNS))})
    JOIN picked USING (pick)"""
