"""K-nearest-neighbour classification and regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, sequence, size, transform

from cohortloom.models.base import Examples, Predictor, with_probabilities
from cohortloom.operators.encoding import Encoder
from cohortloom.operators.input_layout import FeatureLayout
from cohortloom.operators.neighbours import exact_neighbours
from cohortloom.operators.split_neighbours import held_out_neighbours
from cohortloom.operators.splits import Splits
from cohortloom.sources.tables import write_table


@dataclass(frozen=True)
class NeighbourPredictor:
    """An exact k-NN model that predicts by majority vote or mean label. The training rows stay distributed."""

    points: DataFrame
    k: int
    class_count: int
    layout: FeatureLayout = FeatureLayout()

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, layout: FeatureLayout
    ) -> "NeighbourPredictor":
        """Load a model written by :meth:`save`."""
        points_df = spark.read.parquet(path)
        return cls(points_df, layout=layout, **points_df.schema["label"].metadata)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the training rows, storing the model parameters as metadata on the ``label`` column."""
        params = {"k": self.k, "class_count": self.class_count}
        write_table(self.points.withMetadata("label", params), path)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``neighbours`` and ``prediction`` columns and, for classification, vote fractions as ``probabilities``."""
        return _with_prediction(
            exact_neighbours(rows, self.points, self.k, self.layout), self.class_count
        )


def _with_prediction(neighbours_df: DataFrame, class_count: int) -> DataFrame:
    labels = col("neighbours.label")
    if not class_count:
        label_sum = aggregate(labels, lit(0.0), lambda acc, label: acc + label)
        return neighbours_df.withColumn("prediction", label_sum / size(labels))
    probabilities = transform(
        sequence(lit(0), lit(class_count - 1)),
        lambda class_idx: size(F.filter(labels, lambda label: label == class_idx))
        / size(labels),
    )
    return with_probabilities(neighbours_df, probabilities)


@dataclass(frozen=True)
class NearestNeighbours:
    """A k-nearest-neighbour learner for classification or regression."""

    k: int
    randomized: ClassVar[bool] = False

    def fit(self, train: Examples, seed: int) -> Predictor:
        """Wrap the training rows in a predictor; all computation is deferred until prediction."""
        points_df = train.rows.select("row_id", "label", "inputs")
        return NeighbourPredictor(points_df, self.k, train.class_count, train.layout)

    def predict_splits(
        self, splits: Splits, encoders: Sequence[Encoder], class_count: int
    ) -> DataFrame:
        """Predict the held-out rows of each split, keyed by ``run_no``, using one shared neighbour search."""
        return _with_prediction(
            held_out_neighbours(splits, encoders, self.k), class_count
        )
