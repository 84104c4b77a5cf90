"""Gradient-boosted trees, logistic regression and neural networks backed by MLlib models."""

import logging
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from cohortloom.functions.literals import array_literal
from cohortloom.functions.vectors import chunks, map_vectors
from cohortloom.models.base import Examples, Predictor, with_probabilities
from cohortloom.models.classifiers import Forest, Network
from cohortloom.models.network_loss import (
    pack_into_blocks,
    loss_and_gradient,
    build_sigmoid_network,
)
from cohortloom.models.quasi_newton import Objective, minimise, remembering
from cohortloom.models.split_logistic import Softmax, fit_logistic_splits
from cohortloom.operators.input_layout import FeatureLayout
from cohortloom.operators.split_blocks import SplitBlocks
from cohortloom.session import concurrently
from cohortloom.sources.scratch import create_local_dataframe

log = logging.getLogger(__name__)

_ROWS_PER_LIGHT_TASK = 15_000
_ROWS_PER_NETWORK_TASK = 20_000
_DENSE_BATCH_ROWS = 512
_LOGISTIC_ITERATIONS = 1000


def _nominal_metadata(num_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


def _with_features(
    rows: DataFrame, layout: FeatureLayout, n_features: int
) -> DataFrame:
    """Expand packed inputs into a ``features`` vector column, which is sparse if there are categorical features."""
    n_scaled = n_features - sum(layout.category_sizes)
    scaled = array_to_vector(F.slice("inputs", 1, n_scaled))
    size_metadata = {"ml_attr": {"num_attrs": n_scaled}}
    if not layout.category_sizes:
        return rows.select("*", scaled.alias("features", metadata=size_metadata))
    code_cols, one_hot_cols = (
        [f"_{prefix}{i}" for i in range(len(layout.category_sizes))]
        for prefix in ("code", "hot")
    )
    # Map unseen values to an extra last category, which the encoder drops.
    indexed_df = rows.select(
        "*",
        scaled.alias("_scaled", metadata=size_metadata),
        *(
            pmod(col("inputs")[n_scaled + i], lit(size + 1)).alias(
                code_cols[i], metadata=_nominal_metadata(size + 1)
            )
            for i, size in enumerate(layout.category_sizes)
        ),
    )
    encoded_df = (
        OneHotEncoder(inputCols=code_cols, outputCols=one_hot_cols)
        .fit(indexed_df)
        .transform(indexed_df)
    )
    assembled_df = VectorAssembler(
        inputCols=["_scaled"] * bool(n_scaled) + one_hot_cols, outputCol="features"
    ).transform(encoded_df)
    return assembled_df.drop("_scaled", *code_cols, *one_hot_cols).withMetadata(
        "features", {"ml_attr": {"num_attrs": n_features}}
    )


def _build_training_df(train: Examples) -> DataFrame:
    """Build the training DataFrame, with metadata that lets MLlib skip its scans to count classes and features."""
    label = (
        col("label")
        .cast("double")
        .alias("label", metadata=_nominal_metadata(train.class_count))
    )
    return _with_features(train.rows, train.layout, train.width).select(
        "features", label
    )


@dataclass(frozen=True)
class MLlibPredictor:
    """A single MLlib classifier, or a one-vs-rest ensemble with one binary model per class."""

    models: tuple[Model, ...]
    layout: FeatureLayout = FeatureLayout()

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, layout: FeatureLayout
    ) -> "MLlibPredictor":
        """Load a model written by :meth:`save`."""
        return cls(tuple(PipelineModel.read().session(spark).load(path).stages), layout)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the models as the stages of an MLlib pipeline."""
        PipelineModel(list(self.models)).write().overwrite().save(path)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probabilities`` columns."""
        scored_df = _with_features(rows, self.layout, self.models[0].numFeatures)
        prob_cols = [f"_shares{i}" for i in range(len(self.models))]
        for col_name, model in zip(prob_cols, self.models):
            scored_df = model.transform(scored_df).withColumn(
                col_name, vector_to_array("probability")
            )
            scored_df = scored_df.drop("rawPrediction", "probability", "prediction")
        probabilities = col(prob_cols[0])
        if len(prob_cols) > 1:
            positive_probs = [col(col_name)[1] for col_name in prob_cols]
            probabilities = array(
                *(prob / sum(positive_probs) for prob in positive_probs)
            )
        return with_probabilities(scored_df, probabilities).drop("features", *prob_cols)


@dataclass(frozen=True)
class BoostedTrees:
    """One-vs-rest gradient-boosted trees, trained without row or feature subsampling."""

    iterations: int = 100
    depth: int = 6
    randomized: ClassVar[bool] = False

    def fit(self, train: Examples, seed: int) -> Predictor:
        """Fit the per-class models concurrently."""
        train = train.coarser(_ROWS_PER_LIGHT_TASK)

        def fit_one_vs_rest(class_idx: int) -> Model:
            binary_df = train.rows.withColumn("label", col("label") == class_idx)
            estimator = GBTClassifier(
                maxIter=self.iterations, maxDepth=self.depth, seed=0
            )
            return estimator.fit(
                _build_training_df(replace(train, rows=binary_df, class_count=2))
            )

        spark = train.rows.sparkSession
        classes = range(train.class_count)
        return MLlibPredictor(
            tuple(concurrently(spark, fit_one_vs_rest, classes, len(classes))),
            train.layout,
        )


def read_boosted_trees(
    spark: SparkSession, predictor: MLlibPredictor, path: str
) -> Forest:
    """Read fitted :class:`BoostedTrees` as a single forest that outputs the margin of each class.

    PySpark exposes tree nodes only in the saved model, so ``path`` must be where ``predictor`` was saved.
    """
    tree_weights = [list(model.treeWeights) for model in predictor.models]
    n_trees = sum(map(len, tree_weights))
    class_idx = regexp_extract("_metadata.file_path", r".*/stages/(\d+)_", 1).cast(
        "int"
    )
    weight = array_literal(tree_weights, "array<array<double>>")[class_idx][
        col("treeID")
    ]
    nodes_df = spark.read.parquet(f"{path}/stages/*/data").select(
        class_idx.alias("class_no"), "treeID", weight.alias("weight"), "nodeData.*"
    )
    margin_sql = f"if(no = class_no, prediction * weight * {n_trees}, 0)"
    return Forest.from_nodes(
        nodes_df.selectExpr(
            f"class_no * {n_trees} + treeID AS tree_id",
            "id AS node_no",
            "split.featureIndex AS input_no",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "leftChild AS left_no",
            "rightChild AS right_no",
            "rawCount AS cover",
            f"transform(sequence(0, {len(tree_weights) - 1}), no -> {margin_sql}) AS class_shares",
        )
    )


@dataclass(frozen=True)
class LogisticLearner:
    """Multinomial logistic regression that minimises summed cross-entropy plus an L2 penalty of 0.5 * ||w||^2."""

    tolerance: float = 1e-4
    randomized: ClassVar[bool] = False

    def fit(self, train: Examples, seed: int) -> Predictor:
        """Fit the model, dividing the penalty by the row count because MLlib averages the loss over rows."""
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1 / train.n_rows,
            standardization=False,
            maxIter=_LOGISTIC_ITERATIONS,
            tol=self.tolerance,
        )
        return MLlibPredictor(
            (estimator.fit(_build_training_df(train.coarser(_ROWS_PER_LIGHT_TASK))),),
            train.layout,
        )

    def fit_splits(
        self, split_blocks: SplitBlocks, class_count: int
    ) -> dict[int, Softmax]:
        """Fit the same model as :meth:`fit` on each trainable split, sharing scans. Results are keyed by run."""
        return fit_logistic_splits(
            split_blocks, class_count, _LOGISTIC_ITERATIONS, self.tolerance
        )


@dataclass(frozen=True)
class FeedForwardLearner:
    """A feed-forward network with sigmoid hidden layers, trained with L-BFGS and early stopping.

    20% of the training rows are held out for validation. Training runs in stages for as long as the
    relative improvement in validation loss exceeds ``min_gain``, and the best stage is kept.
    If ``balanced`` is set, all classes are weighted equally.
    """

    hidden: tuple[int, ...]
    balanced: bool = False
    iterations_per_stage: int = 15
    max_stages: int = 20
    min_gain: float = 0.01
    randomized: ClassVar[bool] = True

    def fit(self, train: Examples, seed: int) -> Predictor:
        """Fit the network. Class balancing uses oversampling because MLlib's MLP does not support sample weights."""
        is_validation = pmod(xxhash64(lit(seed), "row_id"), 5) == 0
        train_set = replace(train, rows=train.rows.filter(~is_validation))
        train_set = train_set.oversampled(seed) if self.balanced else train_set
        layers = [train.width, *self.hidden, train.class_count]
        # With maxIter=0, MLlib only initialises random weights, or wraps the given weights in a model.
        estimator = MultilayerPerceptronClassifier(layers=layers, maxIter=0, seed=seed)
        dummy_df = create_local_dataframe(
            train.rows.sparkSession,
            [(0, [0.0] * train.width)],
            "label int, inputs array<double>",
        )
        dummy_df = _build_training_df(
            Examples(dummy_df, 1, train.width, train.class_count, 1)
        )
        validation_set = replace(train, rows=train.rows.filter(is_validation)).coarser(
            _ROWS_PER_NETWORK_TASK
        )
        blocks_df = pack_into_blocks(train_set.rows, train.layout).persist()
        try:
            loss_fn = partial(
                loss_and_gradient,
                replace(train_set, rows=blocks_df).coarser(_ROWS_PER_NETWORK_TASK),
                layers,
            )
            weights = self._best_stage(
                validation_set,
                layers,
                remembering(loss_fn),
                estimator.fit(dummy_df).weights.toArray(),
            )
        finally:
            blocks_df.unpersist()
        return MLlibPredictor(
            (estimator.setInitialWeights(Vectors.dense(weights)).fit(dummy_df),),
            train.layout,
        )

    def _best_stage(
        self,
        validation_set: Examples,
        layers: list[int],
        objective: Objective,
        weights: np.ndarray,
    ) -> np.ndarray:
        best_weights, best_loss = weights, float("inf")
        for _ in range(self.max_stages):
            weights = minimise(objective, weights, self.iterations_per_stage)
            loss = self._loss(validation_set, build_sigmoid_network(weights, layers))
            if loss >= best_loss * (1 - self.min_gain):
                return weights if loss < best_loss else best_weights
            best_weights, best_loss = weights, loss
        log.warning("The network was still improving after %d stages.", self.max_stages)
        return best_weights

    def _loss(self, validation_set: Examples, network: Network) -> float:
        layout = validation_set.layout

        def predict_probabilities(inputs: np.ndarray) -> np.ndarray:
            row_chunks = chunks(len(inputs), _DENSE_BATCH_ROWS)
            return np.vstack(
                [
                    network.probabilities(layout.dense(inputs[chunk]))
                    for chunk in row_chunks
                ]
            )

        scored_df = validation_set.rows.withColumn(
            "probabilities",
            map_vectors(predict_probabilities, "inputs", "array<double>"),
        )
        loss = -F.log(greatest(col("probabilities")[col("label")], lit(1e-15)))
        group_losses = (
            scored_df.groupBy(col("label") if self.balanced else lit("all"))
            .agg(avg(loss))
            .collect()
        )
        return sum(mean_loss for _, mean_loss in group_losses) / max(
            len(group_losses), 1
        )
