"""Feature engineering jobs that build targets and feature vectors from raw columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, size

from cohortloom.domain import ANSWER_COLUMNS, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from cohortloom.functions.literals import array_literal
from cohortloom.functions.probabilities import index_to_name
from cohortloom.models.store import write_encoder
from cohortloom.operators.categories import Dummies, Vocabulary, build_ordinal_codes
from cohortloom.operators.encoding import fit_encoders, fit_scalers
from cohortloom.operators.lookups import join_lookup
from cohortloom.operators.quantiles import QuantileBins
from cohortloom.plans import inputs
from cohortloom.sources.label_maps import write_label_map
from cohortloom.sources.scratch import create_local_dataframe
from cohortloom.sources.tables import Outputs


def weight_quantile_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin the physician weight into at most five exact quantile classes and save the bin edges."""
    visits = inputs.select_weight_cohort(inputs.read_visits(spark, data_dir))
    bins = QuantileBins.fit(visits, "physwt", inputs.WEIGHT_BINS)
    out = Outputs(spark, output_dir)
    out.write(
        "bin_edges",
        create_local_dataframe(spark, [(list(bins.edges),)], "edges array<double>"),
    )
    write_label_map(spark, bins.names, out.path("labels"))
    class_no = col("class_no")
    edges = array_literal(bins.edges, "array<double>")
    binned_df = visits.select(
        "visit_id", "physwt", bins.class_of(col("physwt")).alias("class_no")
    )
    return binned_df.withColumns(
        {
            "class_name": index_to_name(class_no, bins.names),
            "lower_edge": get(edges, class_no),
            "upper_edge": get(edges, class_no + 1),
        }
    )


def weight_quantile_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate physician weight quintile edges and the exact cumulative visit count at each."""
    weights = inputs.select_weight_cohort(inputs.read_visits(spark, data_dir)).select(
        "physwt"
    )
    probabilities = [i / inputs.WEIGHT_BINS for i in range(1, inputs.WEIGHT_BINS)]
    edges = weights.approxQuantile("physwt", probabilities, relativeError=1e-4)
    n_visits, *cumulative_counts = weights.agg(
        F.count("*"), *(count_if(col("physwt") <= edge) for edge in edges)
    ).first()
    return create_local_dataframe(
        spark,
        [
            (edge_no, n_visits, edge, count)
            for edge_no, (edge, count) in enumerate(zip(edges, cumulative_counts), 1)
        ],
        "edge_no int, n_visits bigint, edge double, visits_up_to bigint",
    )


def survey_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the survey feature vectors and save the fitted encoder with its feature names."""
    splits = inputs.load_weight_holdout(spark, data_dir)
    (encoder,) = fit_encoders(splits, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)
    write_encoder(spark, encoder, Outputs(spark, output_dir).path("features"))
    split_df = splits.marked()
    return split_df.select(
        col("row_id").alias("visit_id"),
        "is_test",
        encoder.vector(split_df).alias("feature_vector"),
    )


def questionnaire_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write standardised questionnaire training and test sets, and quarantine invalid rows."""
    out = Outputs(spark, output_dir)
    splits = inputs.load_questionnaire_holdout(spark, data_dir).stored()
    (scaler,) = fit_scalers(splits, ANSWER_COLUMNS)
    write_encoder(spark, scaler, out.path("scaling"))
    split_df = splits.marked()
    scaled_df = split_df.select("row_id", "label", "is_test", scaler.vector(split_df))
    scaled_df = scaled_df.toDF("respondent_id", "diagnosis", "is_test", "scaled")
    train_df, test_df, _ = out.write_all(
        train=scaled_df.filter("NOT is_test"),
        test=scaled_df.filter("is_test"),
        unusable=inputs.read_questionnaires(spark, data_dir).filter(
            ~inputs.is_usable()
        ),
    )
    return train_df.union(test_df)


def category_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns of all visits with a vocabulary fitted on female visits."""
    visits = inputs.read_visits(spark, data_dir).select(
        "visit_id", *CATEGORICAL_COLUMNS
    )
    vocabulary = Vocabulary.fit(
        inputs.filter_female_visits(visits), CATEGORICAL_COLUMNS
    )
    Outputs(spark, output_dir).write("vocabulary", vocabulary.slots)
    return vocabulary.apply(visits).select(
        "visit_id",
        "hot_slots",
        (len(CATEGORICAL_COLUMNS) - size("hot_slots")).alias("n_unseen"),
        lit(vocabulary.n_slots).alias("n_slots"),
    )


def category_dummies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the categorical columns as named dummy variables, dropping each column's first category."""
    visits = inputs.read_visits(spark, data_dir)
    dummies = Dummies.fit(visits, CATEGORICAL_COLUMNS)
    n_dummies = Outputs(spark, output_dir).write("dummy_names", dummies.names).count()
    return dummies.apply(visits).select(
        "visit_id", "dummies_set", lit(n_dummies).alias("n_dummies")
    )


def category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the first diagnosis in sorted order and write the lookup table for decoding it."""
    visits = inputs.read_visits(spark, data_dir).select("visit_id", "diag1")
    code_map = Outputs(spark, output_dir).write(
        "code_map", build_ordinal_codes(visits, "diag1")
    )
    return join_lookup(visits, code_map, ["diag1"]).selectExpr(
        "visit_id",
        "diag1",
        "coalesce(code, -1) AS class_no",
        "concat('class_', code) AS class_name",
    )
