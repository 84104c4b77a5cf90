"""Persist fitted models as single-row Parquet tables so later jobs can reuse them."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Row, SparkSession

from cohortloom.functions.vectors import to_arrow_array


def _to_single_row_array(values: ArrayLike | pa.Array) -> pa.Array:
    if isinstance(values, pa.Array):
        return pa.ListArray.from_arrays([0, len(values)], values)
    return to_arrow_array(np.asarray(values)[None])


def write_model_params(
    spark: SparkSession, path: str, **params: ArrayLike | pa.Array
) -> None:
    """Write each scalar or array as a column of a new table. Fails if ``path`` already exists."""
    table = pa.table(
        {name: _to_single_row_array(values) for name, values in params.items()}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def read_model_params(spark: SparkSession, path: str) -> Row:
    """Read the row written by :func:`write_model_params`, with arrays as nested lists."""
    return spark.read.parquet(path).first()
