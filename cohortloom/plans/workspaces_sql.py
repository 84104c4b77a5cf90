"""DuckDB SQL equivalents of :mod:`cohortloom.plans.workspaces`, used as test references."""

from cohortloom.operators.result_files import METRIC_ALIASES
from cohortloom.plans.sql_terms import WHITESPACE_PATTERN, parse_csv_sql, parse_number

_WORKSPACES = "(SELECT DISTINCT workspace_id FROM result_files)"
_DATASETS = "unnest(['survey', 'synthetic']) AS datasets(dataset)"
_PARSED_FILES = parse_csv_sql("result_files", "file_text")
_LOCATED_METRICS = f"""(
    SELECT *, [list_any_value([list_position(tidy, name) FOR name IN names])
               FOR names IN {[list(names) for names in METRIC_ALIASES.values()]}] AS fields
    FROM (SELECT *, [regexp_replace(lower(name), '{WHITESPACE_PATTERN}', '', 'g') FOR name IN header] AS tidy
          FROM {_PARSED_FILES}))"""

METRIC_FILE_CHECK = f"""
    SELECT workspace_id, dataset,
           coalesce(list(file_path ORDER BY file_path) FILTER (regexp_full_match(
               file_path, 'models/' || dataset || '_rf([^/]*_metrics|_runs)[.]csv')), []) AS file_paths,
           len(file_paths) > 0 AS is_present
    FROM result_files, {_DATASETS} GROUP BY 1, 2"""

REPORT_BUNDLE = """
    SELECT workspace_id, section_name,
           coalesce(list_sort(list(split_part(file_path, '/', -1))
                              FILTER (regexp_full_match(file_path, pattern))), []) AS file_names,
           len(file_names) AS n_files,
           CASE WHEN bool_or(file_path = 'models/best_model_survey.bin') THEN 'best_model_survey.bin'
                WHEN bool_or(file_path = 'models/best_model_v2.bin') THEN 'best_model_v2.bin'
           END AS best_model
    FROM result_files,
         (VALUES ('crossval', 'results/crossval/(kfold_(metrics|summary)[.]csv|plots/[^/]*[.]png)'),
                 ('stability', 'results/stability/([^/]*[.]csv|plots/[^/]*[.]png)'),
                 ('test', 'outputs/regression_summary[.]csv'),
                 ('shap', '(results|outputs)/[^/]*shap[^/]*[.][^/]*png')
         ) AS sections(section_name, pattern)
    GROUP BY 1, 2"""

METRIC_FILE_UNION = f"""
    SELECT workspace_id, file_path, record_no,
           {parse_number("record[fields[1]]")} AS accuracy, {parse_number("record[fields[2]]")} AS precision_score,
           {parse_number("record[fields[3]]")} AS recall_score, {parse_number("record[fields[4]]")} AS f1_score
    FROM (SELECT workspace_id, file_path, fields, unnest(records) AS record,
                 generate_subscripts(records, 1) AS record_no
          FROM {_LOCATED_METRICS} WHERE list_count(fields) > 0)"""

DATASET_COMPARISON = f"""
    SELECT workspace_id, dataset,
           CASE WHEN modified_at IS NULL THEN 'absent' WHEN header IS NULL THEN 'unreadable'
                WHEN list_count(fields) = 0 THEN 'no_metrics' ELSE 'ok' END AS outcome,
           if(outcome = 'ok', count(record_no), NULL) AS n_records, avg(accuracy) AS accuracy_mean,
           avg(precision_score) AS precision_mean, avg(recall_score) AS recall_mean,
           avg(f1_score) AS f1_mean
    FROM (SELECT *, 'models/' || dataset || '_rf_cv30_metrics.csv' AS file_path
          FROM {_WORKSPACES}, {_DATASETS})
    LEFT JOIN {_LOCATED_METRICS} USING (workspace_id, file_path)
    LEFT JOIN ({METRIC_FILE_UNION}) USING (workspace_id, file_path)
    GROUP BY 1, 2, 3"""

METRIC_FILE_SUMMARY = f"""
    WITH lines AS (SELECT workspace_id, file_path, header, unnest(records) AS record FROM {_PARSED_FILES}),
    named AS (SELECT *, unnest(list_distinct(header)) AS column_name FROM lines)
    SELECT workspace_id, file_path, column_name, count(*) AS n_values, avg(x) AS mean_value,
           stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT *, {parse_number("record[list_position(header, column_name)]")} AS x FROM named)
    WHERE x IS NOT NULL GROUP BY 1, 2, 3"""
