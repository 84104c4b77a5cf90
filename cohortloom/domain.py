"""Domain constants and schemas: survey columns, form answers and illness labels."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

# Class names, indexed by class label.
ILLNESSES = ("Depression", "Lupus", "Fibromyalgia")

# Categorical feature columns of a visit, in table order.
CATEGORICAL_COLUMNS = ("sex", "specialty", "regionoff", "rfv1", "med1")

# Numeric feature columns of a visit, in table order.
NUMERIC_COLUMNS = (
    "vmonth",
    "vdayr",
    "age",
    "ethnic",
    "racer",
    "paytype",
    "usetobac",
    "major",
    "pastvis",
    "timemd",
    "bpsys",
    "bpdias",
    "gestwk",
    "arthrtis",
    "asthma",
    "ckd",
    "htn",
    "obesity",
    "totchron",
    "nummed",
    "cbc",
    "skinexam",
    "mentalsvc",
    "physther",
    "msa",
    "solo",
    "numphys",
    "weekvis",
    "formver",
    "bonescan",
    "htin",
    "wtlb",
    "bmi",
    "tempf",
    "psa",
    "ogtt",
    "a1c",
    "tsh",
)

# Visit identifiers, survey weights and sampling design columns.
DESIGN_COLUMNS = (
    "visit_id",
    "file_id",
    "phycode",
    "patcode",
    "survey_year",
    "settype",
    "cstratm",
    "cpsum",
    "patwt",
    "physwt",
)

FEATURE_COLUMNS = CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
DIAGNOSIS_COLUMNS = ("diag1", "diag2", "diag3", "diag4", "diag5")
DEPRESSION_FLAGS = ("deprn", "depress")

# Inclusive valid range of each symptom form answer, in table order.
ANSWER_RANGES = {
    "age": (18, 100),
    "height_cm": (140, 200),
    "weight_kg": (40, 120),
    "family_autoimmune_history": (0, 1),
    "family_psych_history": (0, 1),
    "chronic_fatigue": (0, 3),
    "joint_pain": (0, 3),
    "muscle_pain": (0, 3),
    "skin_rash": (0, 3),
    "brain_fog": (0, 3),
    "depression_symptoms": (0, 3),
    "anxiety": (0, 3),
    "suicidal_thoughts": (0, 1),
    "menstrual_irregularities": (0, 1),
    "stress_level": (0, 10),
    "sleep_quality": (0, 10),
    "physical_activity_level": (0, 2),
    "smoking": (0, 1),
    "alcohol": (0, 1),
}
ANSWER_COLUMNS = tuple(ANSWER_RANGES)

ANSWER_FIELDS = tuple(StructField(name, IntegerType()) for name in ANSWER_COLUMNS)
QUESTIONNAIRE_SCHEMA = StructType(
    [
        StructField("respondent_id", LongType()),
        *ANSWER_FIELDS,
        StructField("diagnosis", IntegerType()),
    ]
)
SUBMISSION_SCHEMA = StructType(
    [
        StructField("submission_id", LongType()),
        StructField("submitted_at", TimestampType()),
        StructField("received_at", TimestampType()),
        *ANSWER_FIELDS,
    ]
)
UPLOAD_SCHEMA = "upload_id bigint, uploaded_at timestamp, csv_text string"
