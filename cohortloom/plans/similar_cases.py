"""Nearest-neighbour search for labelled cases similar to a new submission."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.domain import ANSWER_COLUMNS
from cohortloom.operators.encoding import fit_scalers
from cohortloom.operators.neighbours import approximate_neighbours
from cohortloom.operators.splits import Splits
from cohortloom.plans.inputs import questionnaire_examples, read_valid_submissions
from cohortloom.sources.scratch import materialize


def knn_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each submission's approximate five nearest questionnaires, avoiding an all-pairs comparison."""
    examples_df = questionnaire_examples(spark, data_dir)
    submissions_df = read_valid_submissions(spark, data_dir)
    (scaler,) = fit_scalers(Splits.all_training(examples_df), ANSWER_COLUMNS)
    points_df = examples_df.select(
        "row_id", "label", scaler.vector(examples_df).alias("inputs")
    )
    queries_df = materialize(
        submissions_df.select("submission_id", scaler.vector(submissions_df)).toDF(
            "row_id", "inputs"
        )
    )
    neighbours_df = approximate_neighbours(queries_df, points_df, k=5)
    sort_expr = (
        "sort_array(transform(neighbours, n -> struct(n.distance, n.row_id, n.label)))"
    )
    return neighbours_df.selectExpr(
        "row_id", f"posexplode({sort_expr}) AS (place, neighbour)"
    ).selectExpr(
        "row_id AS submission_id",
        "place + 1 AS rank_no",
        "neighbour.row_id AS respondent_id",
        "int(neighbour.label) AS diagnosis",
        "neighbour.distance",
    )
