"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define a single-node reference query for each job, which the tests compare with
the job's output. Nothing here runs on Spark.
"""

from collections.abc import Sequence

from cohortloom.domain import ANSWER_RANGES, DIAGNOSIS_COLUMNS, ILLNESSES

WHITESPACE_PATTERN = r"[\s\x{0B}\x{85}\pZ]"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def trim_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_number(expr: str, condition: str = "true") -> str:
    """Return SQL that parses a value of any type as a finite double.

    The result is null if parsing fails or ``condition``, a predicate on ``v``, is not met.
    """
    parsed_expr = f"try_cast(regexp_extract({expr}::varchar, '^{WHITESPACE_PATTERN}*({NUMBER_PATTERN}){WHITESPACE_PATTERN}*$', 1) AS double)"
    return f"list_filter([{parsed_expr}], lambda v: isfinite(v) AND {condition})[1]"


def parse_measure(expr: str) -> str:
    """Return SQL that parses a number, treating sentinel values as null."""
    return parse_number(expr, "v NOT IN (-7, -8, -9, -900, -999)")


def normalize_code(expr: str) -> str:
    """Return SQL that trims and upper-cases a diagnosis code and removes its dots."""
    return f"replace(upper({trim_whitespace(expr)}), '.', '')"


def any_matches(exprs: Sequence[str], pattern: str) -> str:
    """Return a predicate that is true if any expression matches the regex, and is never null."""
    predicate = " OR ".join(f"regexp_matches({expr}, '{pattern}')" for expr in exprs)
    return f"coalesce({predicate}, false)"


def cells(table: str, key_col: str, columns: Sequence[str]) -> str:
    """Return a query that unpivots ``columns`` to one row per cell.

    The output columns are ``id``, ``column_no`` (1-based), ``column_name`` and ``cell`` (as text).
    """
    return f"""
        SELECT {key_col} AS id, unnest(range(1, {len(columns) + 1})) AS column_no,
               unnest({list(columns)}) AS column_name,
               unnest([{", ".join(f"{name}::varchar" for name in columns)}]) AS cell
        FROM {table}"""


IS_FEMALE = f"({parse_number('sex')} = 2 OR lower(sex) IN ('f', 'female'))"
HAS_DEPRESSION_FLAG = (
    f"coalesce({parse_number('deprn')} = 1 OR {parse_number('depress')} = 1, false)"
)
NORMALIZED_CODES = [normalize_code(name) for name in DIAGNOSIS_COLUMNS]
DISEASE_BY_CODE = f"""
    CASE WHEN {any_matches(NORMALIZED_CODES, "^(M32|L93)")} THEN 'Lupus'
         WHEN {any_matches(NORMALIZED_CODES, "^M797")} THEN 'Fibromyalgia'
         WHEN {any_matches(NORMALIZED_CODES, "^(F32|F33|F341)")} THEN 'Depression' END"""
DISEASE = f"coalesce({DISEASE_BY_CODE}, CASE WHEN {HAS_DEPRESSION_FLAG} THEN 'Depression' END)"
ANSWERS_IN_RANGE = " AND ".join(
    f"{name} BETWEEN {low} AND {high}" for name, (low, high) in ANSWER_RANGES.items()
)

WEIGHT_COHORT = (
    f"(FROM survey_visits WHERE {IS_FEMALE} AND {parse_measure('physwt')} IS NOT NULL)"
)
USABLE_QUESTIONNAIRES = (
    f"(FROM questionnaires WHERE {ANSWERS_IN_RANGE} AND diagnosis IN (0, 1, 2))"
)
VALID_SUBMISSIONS = f"(SELECT DISTINCT * FROM submissions WHERE {ANSWERS_IN_RANGE})"
LATEST_SURVEY_FILE = """(
    FROM survey_files WHERE ends_with(file_path, '.sav')
    ORDER BY modified_at DESC, file_path, file_id LIMIT 1)"""
PREDICTED_LABEL = f"{list(ILLNESSES)}[predicted_class + 1] AS predicted_label"
ILLNESS_PROBABILITIES = "p[1] AS p_depression, p[2] AS p_lupus, p[3] AS p_fibromyalgia"

NO_SINGLETON_CLASS = "min(size) OVER () > 1"
CAN_STRATIFY = f"{NO_SINGLETON_CLASS} AND count(*) OVER () <= least(t, n - t)"


def holdout_sql(
    table: str,
    key_col: str,
    label_expr: str,
    test_tenths: int,
    seeds: str = "[42]",
    stratify: str = "true",
) -> str:
    """Return a train/test split subquery that repeats each row per ``seed`` and adds ``stratified`` and ``is_test``."""
    shuffle_key = f"md5(seed || ':' || {key_col})"
    return f"""(
        WITH split_rows AS (FROM {table}),
        sizes AS (
            SELECT {label_expr} AS class, count(*) AS size, sum(count(*)) OVER () AS n,
                   (n * {test_tenths} + 9) // 10 AS t
            FROM split_rows GROUP BY 1),
        quotas AS (
            SELECT class, t, {stratify} AS stratified,
                   size * t // n + (row_number() OVER (ORDER BY size * t % n DESC, class)
                                    <= t - sum(size * t // n) OVER ())::int AS places
            FROM sizes)
        SELECT split_rows.*, seed, stratified,
               if(stratified, row_number() OVER (PARTITION BY seed, class ORDER BY {shuffle_key}) <= places,
                  row_number() OVER (PARTITION BY seed ORDER BY {shuffle_key}) <= t) AS is_test
        FROM split_rows JOIN quotas ON class = {label_expr}, unnest({seeds}) AS seeds(seed))"""


QUESTIONNAIRE_SPLIT = holdout_sql(
    USABLE_QUESTIONNAIRES, "respondent_id", "diagnosis", 2
)
WEIGHT_SPLIT = holdout_sql(WEIGHT_COHORT, "visit_id", "'all'", 3)


def model_input_ctes(model_name: str, raw_cells_sql: str) -> str:
    """Return the CTEs that encode a saved model's features, ending in ``inputs(id, input_no, feature, x)``."""
    return f"""
        raw_cells AS ({raw_cells_sql}),
        wanted AS (
            SELECT unnest(inputs, recursive := true), unnest(range(len(inputs))) AS input_no
            FROM saved_models WHERE model_name = '{model_name}'),
        inputs AS (
            SELECT ids.id, input_no, feature,
                   if(category IS NULL, (coalesce({parse_measure("cell")}, fill_value) - center) / spread,
                      coalesce(cell = category, false)::double) AS x
            FROM (SELECT DISTINCT id FROM raw_cells) AS ids CROSS JOIN wanted
            LEFT JOIN raw_cells ON raw_cells.id = ids.id AND column_name = source_column)"""


_PREDICTION_SELECT = """
    SELECT id, list(share ORDER BY class_no) AS p, max(share) AS top,
           first(class_no ORDER BY share DESC, class_no)::int AS predicted_class,
           round_even(top * 100, 2) AS confidence, top < 0.6 AS low_confidence,
           top - max(share, 2)[2] < 0.08 AS too_close, low_confidence OR too_close AS unsure
    FROM shares GROUP BY id"""


def forest_predictions_sql(model_name: str, raw_cells_sql: str) -> str:
    """Return a subquery of a saved forest's probabilities ``p``, predicted class and uncertainty flags per ``id``."""
    return f"""(
        WITH RECURSIVE {model_input_ctes(model_name, raw_cells_sql)},
        nodes AS (FROM forest_nodes WHERE model_name = '{model_name}'),
        walk AS (
            SELECT id, tree_id, node_no FROM inputs, nodes WHERE inputs.input_no = 0 AND node_no = 0
            UNION ALL
            SELECT id, tree_id, if(x <= threshold, left_no, right_no)
            FROM walk JOIN nodes USING (tree_id, node_no) JOIN inputs USING (id, input_no)),
        leaves AS (
            SELECT id, unnest(class_shares) AS share, unnest(range(len(class_shares))) AS class_no
            FROM walk JOIN nodes USING (tree_id, node_no)),
        shares AS (SELECT id, class_no, avg(share) AS share FROM leaves GROUP BY ALL)
        {_PREDICTION_SELECT})"""


def network_predictions_sql(model_name: str, raw_cells_sql: str) -> str:
    """Return the equivalent of :func:`forest_predictions_sql` for a saved neural network or linear model."""
    return f"""(
        WITH RECURSIVE {model_input_ctes(model_name, raw_cells_sql)},
        layers AS (
            SELECT layer_no, list({{'bias': bias, 'weights': weights}} ORDER BY unit_no) AS units
            FROM model_units WHERE model_name = '{model_name}' GROUP BY 1),
        passes AS (
            SELECT id, 0 AS layer_no, list(x ORDER BY input_no) AS sums, sums AS passed_on
            FROM inputs GROUP BY id
            UNION ALL
            SELECT id, layer_no + 1, next_sums, [greatest(value, 0) FOR value IN next_sums]
            FROM (SELECT *, [u.bias + list_dot_product(u.weights, passed_on) FOR u IN units] AS next_sums
                  FROM passes JOIN layers USING (layer_no))),
        scores AS (
            SELECT id, unnest(sums) AS score, unnest(range(len(sums))) AS class_no
            FROM passes WHERE layer_no = (SELECT count(*) FROM layers)),
        shares AS (
            SELECT id, class_no, exp(score) / sum(exp(score)) OVER (PARTITION BY id) AS share
            FROM scores)
        {_PREDICTION_SELECT})"""


def class_name(model_name: str, class_no: str) -> str:
    """Return a scalar subquery that looks up a class name in a saved model's label map."""
    return f"""(
        SELECT try(labels_json ->> ('$."' || {class_no} || '"'))
        FROM saved_models WHERE model_name = '{model_name}')"""


def class_metrics_sql(predictions_sql: str, group_by: str) -> str:
    """Return a subquery of support, true positives, precision, recall and F1 per run and ``class``.

    The input must have ``truth`` and ``prediction`` columns.
    """
    return f"""(
        SELECT {group_by}, class, count_if(truth = class)::bigint AS support,
               count_if(truth = prediction) AS hits,
               coalesce(hits / nullif(count_if(prediction = class), 0), 0) AS precision_score,
               coalesce(hits / nullif(support, 0), 0) AS recall_score,
               if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
        FROM (SELECT *, unnest(list_distinct([truth, prediction])) AS class FROM {predictions_sql})
        GROUP BY {group_by}, class)"""


def run_metrics_sql(predictions_sql: str, group_by: str) -> str:
    """Return a subquery of the case count and all averaged classification metrics per run."""
    return f"""(
        SELECT {group_by}, sum(support)::bigint AS cases, sum(hits) / cases AS accuracy,
               avg(precision_score) AS precision_macro, avg(recall_score) AS recall_macro,
               avg(f1_score) AS f1_macro,
               sum(precision_score * support) / cases AS precision_weighted,
               sum(recall_score * support) / cases AS recall_weighted,
               sum(f1_score * support) / cases AS f1_weighted,
               avg(recall_score) FILTER (support > 0) AS balanced_accuracy
        FROM {class_metrics_sql(predictions_sql, group_by)} GROUP BY {group_by})"""


def parse_csv_sql(table: str, csv_col: str) -> str:
    """Return a subquery that adds ``header`` and ``records`` parsed from a CSV column, both null if malformed."""
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
    return rf"""(
        WITH split AS (
            SELECT *, [[nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                        FOR f IN regexp_extract_all(line || ',', '({field_pattern}),', 1)]
                       FOR line IN regexp_extract_all({csv_col}, '(?:"[^"]*"|[^"\r\n])+')] AS lines
            FROM {table}),
        judged AS (
            SELECT *, regexp_full_match({csv_col}, '{field_pattern}(?:(?:,|\r?\n){field_pattern})*')
                      AND list_unique([len(line) FOR line IN lines]) = 1 AS readable
            FROM split)
        SELECT * EXCLUDE (lines, readable), if(readable, lines[1], NULL) AS header,
               if(readable, lines[2:], NULL) AS records
        FROM judged)"""
