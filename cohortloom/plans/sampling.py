"""Jobs for holdout splits, cross-validation folds, sampling and class balancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from cohortloom.domain import ILLNESSES
from cohortloom.functions.cells import clean_numeric
from cohortloom.functions.probabilities import one_hot
from cohortloom.operators import balancing, splits
from cohortloom.operators.ranking import find_key_at_position
from cohortloom.operators.splits import StratifyMode
from cohortloom.plans import inputs
from cohortloom.plans.inputs import SEED
from cohortloom.session import spread
from cohortloom.sources.scratch import create_local_dataframe, materialize
from cohortloom.sources.tables import Outputs

SAMPLE_SIZE = 500
REPEATED_SEEDS = inputs.get_run_seeds(base=2024)


def _read_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_usable_questionnaires(spark, data_dir).select(
        "respondent_id", "diagnosis"
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a balanced class weight and a one-hot label to each questionnaire."""
    questionnaires = _read_diagnoses(spark, data_dir)
    return questionnaires.withColumns(
        {
            "class_weight": balancing.balanced_weight_expr(questionnaires, "diagnosis"),
            "label_vector": one_hot(col("diagnosis"), len(ILLNESSES)),
        }
    )


def class_oversampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an oversampled, class-balanced set of questionnaires and return each row's copy count."""
    questionnaires = inputs.read_usable_questionnaires(spark, data_dir)
    class_counts = balancing.get_class_counts(questionnaires, "diagnosis")
    copies_df = materialize(
        balancing.with_copies(
            questionnaires, "respondent_id", "diagnosis", class_counts, SEED
        )
    )
    Outputs(spark, output_dir).write("balanced", balancing.replicate_rows(copies_df))
    class_total = lit(max(class_counts.values(), default=0)).cast("bigint")
    return copies_df.select(
        "respondent_id", "diagnosis", "copies", class_total.alias("class_total")
    )


def _make_visit_holdout(
    visits: DataFrame, label: str, stratify_mode: StratifyMode
) -> splits.Splits:
    labelled_df = visits.select("visit_id", label).filter(col(label).isNotNull())
    return splits.make_stratified_holdouts(
        labelled_df, "visit_id", label, 0.3, [SEED], stratify_mode
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 30% of the visits, stratified by specialty."""
    return _make_visit_holdout(
        inputs.read_visits(spark, data_dir), "specialty", StratifyMode.ALWAYS
    ).marked()


def safe_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one holdout by region and one by first diagnosis, stratifying each only if feasible."""
    visits = inputs.read_visits(spark, data_dir)

    def split_by(label: str) -> DataFrame:
        split = _make_visit_holdout(visits, label, StratifyMode.IF_FEASIBLE)
        return split.marked().select(
            lit(label).alias("target_column"),
            "visit_id",
            lit(split.stratified).alias("stratified"),
            "is_test",
        )

    return split_by("regionoff").union(split_by("diag1"))


def repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows of 30 stratified 80/20 questionnaire splits, computed in one batch."""
    questionnaires = materialize(spread(_read_diagnoses(spark, data_dir)))
    holdouts = splits.make_stratified_holdouts(
        questionnaires,
        "respondent_id",
        "diagnosis",
        0.2,
        REPEATED_SEEDS,
        StratifyMode.UNLESS_SINGLETON,
    )
    stratified = lit(holdouts.stratified).alias("stratified")
    return holdouts.test_rows().select(
        "run_no", "respondent_id", "diagnosis", stratified
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the questionnaires to five shuffled folds, stratified by diagnosis."""
    return splits.assign_stratified_folds(
        _read_diagnoses(spark, data_dir), "respondent_id", "diagnosis", 5, SEED
    ).rows


def plain_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the visits that have a physician weight to five shuffled folds of equal size."""
    visits = inputs.read_visits(spark, data_dir)
    visits_with_weight = visits.filter(
        clean_numeric(visits, "physwt").isNotNull()
    ).select("visit_id")
    return splits.assign_random_folds(visits_with_weight, "visit_id", 5, SEED).rows


def contiguous_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the questionnaires to 30 unshuffled folds, in contiguous blocks within each class."""
    return splits.assign_contiguous_folds(
        _read_diagnoses(spark, data_dir), "respondent_id", "diagnosis", 30
    ).rows


def fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 500 visits with their target, for inspection."""
    visits = inputs.select_weight_cohort(inputs.read_visits(spark, data_dir))
    output_columns = ["visit_id", "specialty", "age", "physwt"]
    return splits.sample_rows(
        visits.select(output_columns), "visit_id", SAMPLE_SIZE, SEED
    ).select("draw_no", *output_columns)


def visit_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, middle and last female visit by ID, as inputs for spot-checking predictions."""
    visits = inputs.filter_female_visits(inputs.read_visits(spark, data_dir))
    output_columns = ["visit_id", "specialty", "age", "diag1"]
    n_rows, first_id, last_id = visits.agg(
        count("*"), F.min("visit_id"), F.max("visit_id")
    ).first()
    positions = []
    if n_rows:
        middle_id = find_key_at_position(
            visits, "visit_id", n_rows // 2, first_id, last_id
        )
        positions = [
            ("first", 0, first_id),
            ("middle", n_rows // 2, middle_id),
            ("last", n_rows - 1, last_id),
        ]
    positions_df = create_local_dataframe(
        spark, positions, "pick string, row_no bigint, visit_id bigint"
    )
    selected_visits = visits.filter(
        col("visit_id").isin([visit_id for *_, visit_id in positions])
    )
    return selected_visits.join(broadcast(positions_df), "visit_id").select(
        "pick", "row_no", *output_columns
    )
