"""Input readers, cohorts and standard train/test splits shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col

from cohortloom.domain import (
    ANSWER_RANGES,
    ANSWER_COLUMNS,
    FEATURE_COLUMNS,
    ILLNESSES,
    NUMERIC_COLUMNS,
    QUESTIONNAIRE_SCHEMA,
    SUBMISSION_SCHEMA,
)
from cohortloom.functions.cells import clean_numeric, clean_numeric_columns
from cohortloom.functions.literals import array_literal
from cohortloom.operators.columns import enforce_schema
from cohortloom.operators.filters import in_range, is_female
from cohortloom.operators.labels import by_class_priority
from cohortloom.operators.splits import (
    Splits,
    make_random_holdouts,
    make_stratified_holdouts,
)
from cohortloom.session import spread
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import read_table

SEED = 42
RUNS = 30
WEIGHT_BINS = 5


def get_run_seeds(n_runs: int = RUNS, base: int = SEED) -> range:
    """Return one seed per run: ``base`` plus the 1-based run number."""
    return range(base + 1, base + n_runs + 1)


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw survey visits."""
    return read_table(spark, data_dir, "survey_visits")


def filter_female_visits(visits: DataFrame) -> DataFrame:
    """Return the visits of female patients."""
    return visits.filter(is_female(visits))


def select_weight_cohort(visits: DataFrame) -> DataFrame:
    """Return the female visits with a valid physician weight, the continuous target."""
    return filter_female_visits(visits).filter(
        clean_numeric(visits, "physwt").isNotNull()
    )


def with_disease_label(visits: DataFrame, disease: Column) -> DataFrame:
    """Filter to visits with a non-null ``disease`` and add its class index as ``label``."""
    class_no = (
        array_position(array_literal(ILLNESSES, "array<string>"), col("disease")) - 1
    )
    diagnosed_df = visits.withColumn("disease", disease).filter(
        col("disease").isNotNull()
    )
    return diagnosed_df.withColumn("label", class_no.cast("int"))


def illness_cohort(visits: DataFrame) -> DataFrame:
    """Return the female visits with a study illness, labelled by class priority."""
    return with_disease_label(
        filter_female_visits(visits), by_class_priority(visits).disease
    )


def build_visit_examples(visits: DataFrame, label: Column | str) -> DataFrame:
    """Materialise visits as training examples with ``row_id``, ``label`` and the cleaned features."""
    labelled_df = visits.select("visit_id", label, *FEATURE_COLUMNS).toDF(
        "row_id", "label", *FEATURE_COLUMNS
    )
    return materialize(clean_numeric_columns(spread(labelled_df), NUMERIC_COLUMNS))


def load_weight_holdout(spark: SparkSession, data_dir: str) -> Splits:
    """Return the standard 70/30 train/test split of the weight cohort."""
    examples = build_visit_examples(
        select_weight_cohort(read_visits(spark, data_dir)), "physwt"
    )
    return make_random_holdouts(examples, "row_id", 0.3, [SEED])


def read_questionnaires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all questionnaires and enforce their schema."""
    return enforce_schema(
        read_table(spark, data_dir, "questionnaires"), QUESTIONNAIRE_SCHEMA
    )


def is_usable() -> Column:
    """Return a predicate that is true for questionnaires with all answers in range and a known diagnosis."""
    return in_range({**ANSWER_RANGES, "diagnosis": (0, len(ILLNESSES) - 1)})


def read_usable_questionnaires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the questionnaires that are valid for training."""
    return read_questionnaires(spark, data_dir).filter(is_usable())


def questionnaire_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid questionnaires as training examples with ``row_id``, ``label`` and the answers."""
    questionnaires = read_usable_questionnaires(spark, data_dir)
    return questionnaires.selectExpr(
        "respondent_id AS row_id", "diagnosis AS label", *ANSWER_COLUMNS
    )


def _make_diagnosis_holdout(examples: DataFrame) -> Splits:
    return make_stratified_holdouts(examples, "row_id", "label", 0.2, [SEED])


def load_questionnaire_holdout(spark: SparkSession, data_dir: str) -> Splits:
    """Return the standard stratified 80/20 train/test split of the valid questionnaires."""
    return _make_diagnosis_holdout(questionnaire_examples(spark, data_dir))


def materialize_questionnaire_holdout(spark: SparkSession, data_dir: str) -> Splits:
    """Materialise the standard questionnaire split, caching the input so it is read and validated once."""
    examples = questionnaire_examples(spark, data_dir).persist()
    try:
        return _make_diagnosis_holdout(examples).stored()
    finally:
        examples.unpersist()


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all symptom form submissions, including duplicates."""
    return enforce_schema(read_table(spark, data_dir, "submissions"), SUBMISSION_SCHEMA)


def read_valid_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the submissions with all answers in range."""
    return read_submissions(spark, data_dir).filter(in_range(ANSWER_RANGES)).distinct()
