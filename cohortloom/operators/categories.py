"""Categorical encodings for string columns whose vocabularies may be too large to collect to the driver."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    when,
)

from cohortloom.functions.literals import quoted
from cohortloom.functions.probabilities import index_to_name
from cohortloom.operators.lookups import join_lookup, is_broadcastable
from cohortloom.operators.ranking import with_position
from cohortloom.sources.scratch import materialize


def _get_distinct_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivot_expr = posexplode(
        array(*(col(quoted(name)).cast("string") for name in columns))
    )
    distinct_df = df.select(unpivot_expr.alias("column_no", "value")).distinct()
    return distinct_df.withColumn(
        "column_name", index_to_name(col("column_no"), columns)
    )


def build_ordinal_codes(df: DataFrame, column: str) -> DataFrame:
    """Assign a 0-based ``code`` to each distinct non-null value, in ascending order."""
    values_df = df.select(column).dropna().distinct()
    return with_position(values_df, column).rows.withColumnRenamed("position", "code")


@dataclass(frozen=True)
class Vocabulary:
    """One-hot indices numbered consecutively across columns, with each column's values ascending and nulls last."""

    columns: tuple[str, ...]
    slots: DataFrame
    n_slots: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Assign a one-hot index to every distinct value in each of ``columns``."""
        values_df = _get_distinct_column_values(df, columns)
        indexed_df, vocab_size = with_position(
            values_df, "column_no", asc_nulls_last("value")
        )
        index_expr = col("position").cast("int").alias("slot")
        return cls(
            tuple(columns),
            indexed_df.select(index_expr, "column_name", "value"),
            vocab_size,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``hot_slots``, the active one-hot indices in ascending order. Unseen values are skipped."""
        can_broadcast = is_broadcastable(self.slots)
        index_cols = [f"_slot{i}" for i in range(len(self.columns))]
        for name, index_col in zip(self.columns, index_cols):
            column_vocab_df = self.slots.filter(col("column_name") == name)
            lookup_df = column_vocab_df.select(
                col("value").alias(name), col("slot").alias(index_col)
            )
            df = join_lookup(df, lookup_df, [name], small=can_broadcast)
            # The shuffle join scans its input several times; materialize so this doesn't compound across columns.
            df = df if can_broadcast else materialize(df)
        return df.withColumn("hot_slots", array_compact(array(*index_cols))).drop(
            *index_cols
        )


@dataclass(frozen=True)
class Dummies:
    """Named 0/1 dummy variables for every value except each column's smallest, which is the baseline category."""

    baselines: dict[str, str | None]
    names: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Dummies":
        """Find each column's baseline and name a ``dummy`` for every other value as ``<column>_<value>``."""
        values_df = materialize(
            _get_distinct_column_values(df, columns).filter(col("value").isNotNull())
        )
        min_values = dict(
            values_df.groupBy("column_name").agg(F.min("value")).collect()
        )
        baselines = {name: min_values.get(name) for name in columns}
        non_baseline_df = values_df.filter(
            col("value") != index_to_name(col("column_no"), list(baselines.values()))
        )
        dummy_name = concat_ws("_", "column_name", "value").alias("dummy")
        return cls(
            baselines, non_baseline_df.select("column_name", "value", dummy_name)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``dummies_set``, the names of the dummies equal to 1, to the data used for fitting."""
        dummy_names = []
        for name, baseline in self.baselines.items():
            value = col(quoted(name)).cast("string")
            dummy_names.append(
                when(value != lit(baseline), concat(lit(f"{name}_"), value))
            )
        return df.withColumn("dummies_set", array_compact(array(*dummy_names)))
