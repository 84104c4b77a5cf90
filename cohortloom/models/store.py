"""Save and load trained models as directories containing everything needed to score raw rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from cohortloom.functions.literals import quoted
from cohortloom.models.base import Predictor
from cohortloom.models.forests import ForestPredictor
from cohortloom.models.least_squares import LinearPredictor
from cohortloom.models.mllib import MLlibPredictor
from cohortloom.models.nearest import NeighbourPredictor
from cohortloom.operators.encoding import FEATURE_SPEC_SCHEMA, Encoder, Input
from cohortloom.sources.label_maps import read_label_map, write_label_map
from cohortloom.sources.scratch import create_local_dataframe, materialize
from cohortloom.sources.tables import write_table

_PREDICTOR_CLASSES = {
    predictor_cls.__name__: predictor_cls
    for predictor_cls in (
        ForestPredictor,
        LinearPredictor,
        MLlibPredictor,
        NeighbourPredictor,
    )
}


def write_encoder(spark: SparkSession, encoder: Encoder, path: str) -> None:
    """Write one row per feature vector index, with the feature's name and fitted statistics."""
    rows = [(index, *feature) for index, feature in enumerate(encoder.inputs)]
    write_table(
        create_local_dataframe(
            spark, rows, f"input_no int, {FEATURE_SPEC_SCHEMA}"
        ).coalesce(1),
        path,
    )


def read_encoder(spark: SparkSession, path: str) -> Encoder:
    """Read an encoder written by :func:`write_encoder`."""
    rows = sorted(spark.read.parquet(path).collect(), key=lambda row: row.input_no)
    return Encoder(tuple(Input(*row[1:]) for row in rows))


@dataclass(frozen=True)
class TrainedModel:
    """A fitted predictor with its feature encoder, class names and target bin edges."""

    encoder: Encoder
    predictor: Predictor
    class_names: tuple[str, ...] = ()
    bin_edges: tuple[float, ...] = ()

    def score(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Add ``prediction`` and, for classifiers, ``probabilities`` to raw rows.

        Nearest-neighbour models use ``key`` as a unique join key. If it is omitted, they generate row IDs
        and materialize the rows first.
        """
        encoded_df = df.withColumn("inputs", self.encoder.packed(df))
        if not isinstance(self.predictor, NeighbourPredictor):
            return self.predictor.predict(encoded_df).drop("inputs")
        keyed_df = encoded_df.select(
            (col(key) if key else monotonically_increasing_id()).alias("row_id"),
            "inputs",
            struct(*map(quoted, df.columns)).alias("raw"),
        )
        scored_df = self.predictor.predict(keyed_df if key else materialize(keyed_df))
        return scored_df.select(
            "raw.*",
            *(name for name in scored_df.columns if name not in keyed_df.columns),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model regardless of its type."""
        self.predictor.save(spark, f"{path}/predictor")
        write_encoder(spark, self.encoder, f"{path}/features")
        write_label_map(spark, self.class_names, f"{path}/labels")
        row = (type(self.predictor).__name__, list(self.bin_edges))
        metadata_df = create_local_dataframe(
            spark, [row], "kind string, bin_edges array<double>"
        )
        write_table(metadata_df, f"{path}/description")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModel":
        """Load a model written by :meth:`save`."""
        predictor_type, bin_edges = spark.read.parquet(f"{path}/description").first()
        encoder = read_encoder(spark, f"{path}/features")
        return cls(
            encoder,
            _PREDICTOR_CLASSES[predictor_type].load(
                spark, f"{path}/predictor", encoder.layout
            ),
            tuple(read_label_map(spark, f"{path}/labels").values()),
            tuple(bin_edges),
        )
