"""Synthetic symptom questionnaires with known diagnoses, for testing a model before real data exists."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, shiftrightunsigned, xxhash64

from cohortloom.domain import ANSWER_COLUMNS
from cohortloom.operators.quantiles import count_edges_below

CLASS_PROPORTIONS = (0.33, 0.33, 0.34)

# Default inclusive range of each answer, used when the diagnosis does not affect it.
BASELINE_ANSWER_RANGES = {
    "age": (18, 59),
    "height_cm": (150, 179),
    "weight_kg": (45, 89),
    "family_autoimmune_history": (0, 0),
    "family_psych_history": (0, 0),
    "chronic_fatigue": (0, 1),
    "joint_pain": (0, 1),
    "muscle_pain": (0, 1),
    "skin_rash": (0, 0),
    "brain_fog": (0, 1),
    "depression_symptoms": (0, 1),
    "anxiety": (0, 1),
    "suicidal_thoughts": (0, 0),
    "menstrual_irregularities": (0, 1),
    "stress_level": (2, 5),
    "sleep_quality": (4, 6),
    "physical_activity_level": (0, 2),
    "smoking": (0, 1),
    "alcohol": (0, 1),
}

# Inclusive ranges that override the baseline for each diagnosis, indexed by class.
CLASS_ANSWER_RANGES = (
    {
        "depression_symptoms": (2, 3),
        "anxiety": (1, 3),
        "suicidal_thoughts": (0, 1),
        "stress_level": (6, 9),
        "sleep_quality": (0, 4),
    },
    {
        "family_autoimmune_history": (1, 1),
        "chronic_fatigue": (1, 2),
        "joint_pain": (1, 3),
        "skin_rash": (1, 2),
    },
    {
        "chronic_fatigue": (2, 3),
        "muscle_pain": (2, 3),
        "brain_fog": (2, 3),
        "stress_level": (4, 7),
    },
)


def generate_questionnaires(spark: SparkSession, n_rows: int, seed: int) -> DataFrame:
    """Generate ``n_rows`` questionnaires, each determined only by the seed and its ``respondent_id``."""

    def uniform(salt: str) -> Column:
        hash_value = xxhash64(lit(seed), lit(salt), "respondent_id")
        return shiftrightunsigned(hash_value, 11) / float(1 << 53)

    def generate_answer(name: str) -> Column:
        ranges = [
            overrides.get(name, BASELINE_ANSWER_RANGES[name])
            for overrides in CLASS_ANSWER_RANGES
        ]
        low, high = (lit(list(bounds))[col("diagnosis")] for bounds in zip(*ranges))
        return (low + floor(uniform(name) * (high - low + 1))).cast("int").alias(name)

    diagnosis = count_edges_below(
        uniform("diagnosis"), list(accumulate(CLASS_PROPORTIONS[:-1]))
    )
    respondents_df = (
        spark.range(1, n_rows + 1)
        .toDF("respondent_id")
        .withColumn("diagnosis", diagnosis)
    )
    return respondents_df.select(
        "respondent_id", *map(generate_answer, ANSWER_COLUMNS), "diagnosis"
    )
