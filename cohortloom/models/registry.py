"""Look up classifiers by name in a model store or in the input tables.

``saved_models`` has one row per model with its features, bin edges and label map. Trees are stored in
``forest_nodes``, and linear models and networks in ``model_units``. These tables are read-only. A
published model is a directory in the store and takes precedence over a model of the same name in the tables.
"""

from dataclasses import dataclass, replace
from urllib.parse import quote

import numpy as np
from pyspark.ml.classification import (
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from cohortloom.functions.probabilities import most_probable, index_to_name
from cohortloom.functions.vectors import map_vectors
from cohortloom.models.base import Predictor
from cohortloom.models.classifiers import BlackBoxModel, Forest, Network
from cohortloom.models.forests import ForestPredictor
from cohortloom.models.least_squares import LinearPredictor, RbfFeatures
from cohortloom.models.mllib import MLlibPredictor, read_boosted_trees
from cohortloom.models.network_loss import build_sigmoid_network
from cohortloom.models.store import TrainedModel
from cohortloom.operators.encoding import Encoder, Input
from cohortloom.sources.label_maps import class_names
from cohortloom.sources.tables import read_if_exists, read_table

MODEL_STORE_CONF_KEY = "spark.cohortloom.modelStore"


@dataclass(frozen=True)
class SavedModel:
    """A classifier together with everything needed to score raw rows.

    ``classifier`` runs on dense features inside a task, which model explanations require. It is None for
    nearest-neighbour models because their training data stays distributed.
    """

    encoder: Encoder
    classifier: Forest | Network | BlackBoxModel | None
    class_names: tuple[str | None, ...]
    bin_edges: tuple[float, ...] = ()
    published: TrainedModel | None = None

    def score(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Add ``probabilities`` and ``predicted_class`` columns. ``key`` optionally names a unique key column."""
        if self.published:
            scored_df = self.published.score(df, key)
            return scored_df.withColumnRenamed("prediction", "predicted_class").drop(
                "neighbours"
            )
        features = self.encoder.vector(df)
        probabilities = map_vectors(
            self.classifier.probabilities, features, "array<double>"
        )
        scored_df = df.withColumn("probabilities", probabilities)
        return scored_df.withColumn(
            "predicted_class", most_probable(col("probabilities"))
        )

    def class_name(self, class_index: Column) -> Column:
        """Return the display name for a class index, or null if it has none."""
        return index_to_name(class_index, self.class_names)


def _published_path(
    spark: SparkSession, name: str, store_dir: str | None
) -> str | None:
    store_dir = store_dir or spark.conf.get(MODEL_STORE_CONF_KEY, None)
    return (
        f"{store_dir.rstrip('/')}/model-{quote(name, safe='')}" if store_dir else None
    )


def publish_model(
    spark: SparkSession, model: TrainedModel, name: str, store_dir: str | None = None
) -> None:
    """Save a trained classifier of any type to a model store, overwriting any model of the same name.

    ``store_dir`` defaults to the directory set under :data:`MODEL_STORE_CONF_KEY` in the session config.
    """
    path = _published_path(spark, name, store_dir)
    if path is None:
        raise ValueError(f"Pass a model store, or set {MODEL_STORE_CONF_KEY}.")
    if not model.class_names:
        raise ValueError("Only classifiers can be published.")
    model.save(spark, path)


def _one_vs_rest_model(margin_forest: Forest, n_features: int) -> BlackBoxModel:
    def predict_proba(features: np.ndarray) -> np.ndarray:
        class_scores = 1 / (1 + np.exp(-2 * margin_forest.probabilities(features)))
        return class_scores / class_scores.sum(axis=1, keepdims=True)

    return BlackBoxModel(predict_proba, n_features)


def _to_dense_classifier(
    spark: SparkSession, predictor: Predictor, n_features: int, path: str
) -> Forest | Network | BlackBoxModel | None:
    match predictor:
        case ForestPredictor(forest=forest):
            return forest
        case LinearPredictor(kernel=(landmarks, gamma, layout)):
            return BlackBoxModel(
                replace(
                    predictor, kernel=RbfFeatures(layout.dense(landmarks), gamma)
                ).probabilities,
                n_features,
            )
        case MLlibPredictor(models=(LogisticRegressionModel() as model,)):
            return Network(
                (model.coefficientMatrix.toArray().T,),
                (model.interceptVector.toArray(),),
            )
        case MLlibPredictor(
            models=(MultilayerPerceptronClassificationModel() as model,)
        ):
            return build_sigmoid_network(model.weights.toArray(), model.getLayers())
        case MLlibPredictor():
            return _one_vs_rest_model(
                read_boosted_trees(spark, predictor, path), n_features
            )
    return None


def _load_published(
    spark: SparkSession, name: str, store_dir: str | None
) -> SavedModel | None:
    path = _published_path(spark, name, store_dir)
    if path is None or read_if_exists(spark, f"{path}/description") is None:
        return None
    model = TrainedModel.load(spark, path)
    classifier = _to_dense_classifier(
        spark, model.predictor, len(model.encoder.inputs), f"{path}/predictor"
    )
    return SavedModel(
        model.encoder, classifier, model.class_names, model.bin_edges, model
    )


def _load_model_metadata(spark: SparkSession, data_dir: str, name: str) -> Row:
    models_df = read_table(spark, data_dir, "saved_models").filter(
        col("model_name") == name
    )
    class_names_expr = class_names(col("labels_json"), col("class_count"))
    metadata = models_df.withColumn("class_names", class_names_expr).first()
    if metadata is None:
        raise LookupError(f"There is no saved model called {name}.")
    return metadata


def _encoder_from_metadata(metadata: Row) -> Encoder:
    return Encoder(tuple(Input(**feature.asDict()) for feature in metadata.inputs))


def load_encoder(spark: SparkSession, data_dir: str, name: str) -> Encoder:
    """Return only the feature encoder of a saved model."""
    published = _load_published(spark, name, None)
    return (
        published.encoder
        if published
        else _encoder_from_metadata(_load_model_metadata(spark, data_dir, name))
    )


def load_model(
    spark: SparkSession, data_dir: str, name: str, store_dir: str | None = None
) -> SavedModel:
    """Load a model from the store, falling back to the tables. Raise if the model or any part is missing."""
    if published := _load_published(spark, name, store_dir):
        return published
    metadata = _load_model_metadata(spark, data_dir, name)
    model_filter = col("model_name") == name
    if metadata.model_kind == "forest":
        classifier = Forest.from_nodes(
            read_table(spark, data_dir, "forest_nodes").filter(model_filter)
        )
    else:
        classifier = Network.from_units(
            read_table(spark, data_dir, "model_units").filter(model_filter)
        )
    return SavedModel(
        _encoder_from_metadata(metadata),
        classifier,
        tuple(metadata.class_names),
        tuple(metadata.bin_edges),
    )
