"""DuckDB SQL for the expected streaming outputs after all input is processed, used as test references."""

from cohortloom.plans.sql_terms import class_name
from cohortloom.plans.submissions_sql import SUBMISSION_SCORING
from cohortloom.plans.visit_scoring_sql import UPLOAD_VALIDATION, UPLOAD_PREDICTIONS

SUBMISSION_SCORING_STREAM = f"""
    SELECT submission_id, submitted_at, predicted_class, predicted_label, confidence, unsure
    FROM ({SUBMISSION_SCORING})"""

SUBMISSION_COUNTS_STREAM = f"""
    SELECT make_timestamp(epoch_us(submitted_at))::date AS submitted_on, predicted_label,
           count(*) AS n_submissions, count(*) FILTER (unsure) AS n_unsure
    FROM ({SUBMISSION_SCORING}) GROUP BY 1, 2"""

UPLOAD_SCORING_STREAM = f"""
    SELECT upload_id, outcome, predicted_class,
           {class_name("weight_forest", "predicted_class")} AS class_name, top AS probability
    FROM ({UPLOAD_VALIDATION}) LEFT JOIN {UPLOAD_PREDICTIONS} ON id = upload_id"""
