"""Test labelling, profiling, encoding and splitting jobs on small synthetic tables against hand-computed results."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortloom.domain import ANSWER_RANGES
from cohortloom.plans import features, ingest, profiling, sampling, submissions
from tests.support import draw, collect_sorted_rows, create_data_dir_with_overrides

VISITS = {
    "visit_id": [1, 2, 3, 4, 5, 6],
    "file_id": [1] * 6,
    "sex": ["2", "F", "1", "2.0", "female", None],
    "specialty": ["a", "b", "c", "a", None, "a"],
    "regionoff": ["N", "N", "N", "S", "S", "S"],
    "rfv1": ["r"] * 6,
    "age": [20, -9, 40, None, 90, 50],
    "formver": [1] * 6,
    "a1c": ["5.5", " 6.5 ", "5,4", "inf", None, "-7"],
    "diag1": ["F32", " m79.7", "M797", None, "F32", "xF34"],
    "diag2": ["M32.1", None, None, None, None, None],
    "deprn": ["0", "1", None, "Yes", None, None],
    "physwt": [10, 20, 99.5, 20, 60, -9],
}
FEMALE_VISIT_IDS = [1, 2, 4, 5]

# The last respondent has an unrecognized diagnosis code.
RESPONDENTS = {
    "respondent_id": list(range(1, 12)),
    "diagnosis": [0] * 5 + [1] * 3 + [2] * 2 + [7],
    "age": [20] * 5 + [50] * 3 + [60] * 3,
}
RESPONDENT_IDS_BY_CLASS = [[1, 2, 3, 4, 5], [6, 7, 8], [9, 10]]

SUBMISSIONS = {
    "submission_id": [1, 2, 2],
    "age": [100, 17, 17],
    "anxiety": [3, None, None],
    "smoking": [1, 999, 999],
}


def sort_by_random_draw(ids, seed=42):
    return sorted(ids, key=partial(draw, seed))


@pytest.fixture(scope="module")
def run(spark, tiny, tmp_path_factory):
    """Return a job runner for the rows above. Unspecified answers default to their minimum, other columns to null."""

    def build_table(name, columns, defaults):
        rows = [defaults | dict(zip(columns, row)) for row in zip(*columns.values())]
        return pa.Table.from_pylist(rows, pq.read_schema(f"{tiny}/{name}.parquet"))

    min_answers = {name: low for name, (low, _) in ANSWER_RANGES.items()}
    data_dir = create_data_dir_with_overrides(
        tiny,
        tmp_path_factory.mktemp("tables"),
        survey_visits=build_table("survey_visits", VISITS, {}),
        questionnaires=build_table("questionnaires", RESPONDENTS, min_answers),
        submissions=build_table(
            "submissions",
            SUBMISSIONS,
            min_answers | {"submitted_at": 0, "received_at": 0},
        ),
    )
    return lambda job: collect_sorted_rows(job(spark, data_dir))


def test_median_imputation_drops_constant_columns_and_fills_missing_values(run):
    assert [row[1:] for row in run(profiling.median_imputation)] == [
        ([20, 5.5], 0),
        ([45, 6.5], 1),
        ([40, 6], 1),
        ([45, 6], 2),
        ([90, 6], 1),
        ([50, 6], 1),
    ]


def test_task_type_is_inferred_from_column_values(run):
    assert {row[0]: row[1:] for row in run(profiling.task_inference)}.items() >= {
        "age": (5, 5, "classification", "classification", False),
        "physwt": (6, 5, "classification", "regression", False),
        "a1c": (5, 5, "classification", "classification", False),
        "med1": (0, 0, None, None, False),
    }.items()


def test_single_nonconforming_value_widens_inferred_csv_column_type(run):
    assert {row[0]: row[2:] for row in run(ingest.survey_csv_schema)}.items() >= {
        "age": (5, "integer"),
        "physwt": (6, "decimal"),
        "a1c": (5, "text"),
        "deprn": (3, "text"),
        "med1": (0, "empty"),
    }.items()


def test_quantile_bins_merge_duplicate_edges_and_include_upper_edge(run):
    expected = [
        (1, 10, 0, "Q1", 10, 16),
        (2, 20, 1, "Q2", 16, 20),
        (4, 20, 1, "Q2", 16, 20),
        (5, 60, 3, "Q4", 36, 60),
    ]
    assert run(features.weight_quantile_classes) == list(map(pytest.approx, expected))


def test_one_hot_encoding_ignores_categories_unseen_in_female_visits(run):
    assert run(features.category_one_hot) == [
        (1, [0, 4, 7, 9, 10], 0, 11),
        (2, [2, 5, 7, 9, 10], 0, 11),
        (3, [7, 9, 10], 2, 11),
        (4, [1, 4, 8, 9, 10], 0, 11),
        (5, [3, 6, 8, 9, 10], 0, 11),
        (6, [4, 8, 9, 10], 1, 11),
    ]


def test_dummy_encoding_drops_first_category_and_ignores_nulls(run):
    assert run(features.category_dummies) == [
        (1, ["sex_2"], 7),
        (2, ["sex_F", "specialty_b"], 7),
        (3, ["specialty_c"], 7),
        (4, ["sex_2.0", "regionoff_S"], 7),
        (5, ["sex_female", "regionoff_S"], 7),
        (6, ["regionoff_S"], 7),
    ]


def test_classes_have_equal_total_weight(run):
    weights = (
        [(10 / 15, [1, 0, 0])] * 5
        + [(10 / 9, [0, 1, 0])] * 3
        + [(10 / 6, [0, 0, 1])] * 2
    )
    assert [row[2:] for row in run(sampling.balanced_class_weights)] == weights


def test_samples_and_unstratified_folds_follow_seeded_random_order(run):
    assert [row[:2] for row in run(sampling.fixed_size_sample)] == list(
        enumerate(sort_by_random_draw(FEMALE_VISIT_IDS), 1)
    )
    assert dict(run(sampling.plain_kfold)) == dict(
        zip(sort_by_random_draw([1, 2, 3, 4, 5]), [1, 2, 3, 4, 5])
    )


def test_stratified_folds_continue_round_robin_across_classes(run):
    ordered_ids = [
        respondent_id
        for member_ids in RESPONDENT_IDS_BY_CLASS
        for respondent_id in sort_by_random_draw(member_ids)
    ]
    assert {row[0]: row[2] for row in run(sampling.stratified_kfold)} == dict(
        zip(ordered_ids, [1, 2, 3, 4, 5] * 2)
    )
    assert [row[2] for row in run(sampling.contiguous_kfold)] == list(range(1, 11))


def test_singleton_class_falls_back_to_unstratified_holdout(run):
    region_test_rows = [
        ("regionoff", sort_by_random_draw(ids)[0], True, True)
        for ids in ([1, 2, 3], [4, 5, 6])
    ]
    diagnosis_test_rows = [
        ("diag1", visit_id, False, True)
        for visit_id in sort_by_random_draw([1, 2, 3, 5, 6])[:2]
    ]
    split_rows = run(sampling.safe_holdout)
    assert len(split_rows) == 11 and [row for row in split_rows if row[3]] == sorted(
        diagnosis_test_rows + region_test_rows
    )


def test_repeated_holdout_allocates_second_test_row_by_largest_remainder(run):
    assert run(sampling.repeated_holdout) == [
        (
            run_no,
            sort_by_random_draw(RESPONDENT_IDS_BY_CLASS[label], 2024 + run_no)[0],
            label,
            True,
        )
        for run_no in range(1, 31)
        for label in (0, 1)
    ]


def test_duplicate_submission_quarantines_each_invalid_answer_once(run):
    assert run(submissions.answer_range_quarantine) == [
        (2, "age", 17, "too_low"),
        (2, "anxiety", None, "missing"),
        (2, "smoking", 999, "too_high"),
    ]
