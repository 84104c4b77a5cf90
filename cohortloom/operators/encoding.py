"""Encode raw columns as model features, with all statistics fitted on training rows only.

The encoders for all runs of a study are fitted together: a single pass counts each distinct value
per run, and medians, means, standard deviations and vocabularies are derived from those counts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    broadcast,
    concat,
    expr,
    lit,
    pmod,
    posexplode,
)

from cohortloom.functions.cells import clean_numeric_sql
from cohortloom.functions.literals import quoted, string_literal_sql
from cohortloom.operators.input_layout import UNSEEN_CODE, FeatureLayout
from cohortloom.operators.quantiles import MEDIAN, exact_quantiles
from cohortloom.operators.splits import Splits
from cohortloom.sources.scratch import materialize

# Maximum cardinality for comparing categorical values one by one; above it a hash lookup is used.
FEW_VALUES = 100

FEATURE_SPEC_SCHEMA = (
    "feature string, source_column string, category string, "
    "fill_value double, center double, spread double"
)


class Input(NamedTuple):
    """The specification of a single model feature.

    A scaled feature is ``(coalesce(value, fill_value) - center) / spread``. An indicator is 1 where
    the source column equals ``category``. A spec with neither category nor spread is a null indicator.
    """

    feature: str
    source_column: str
    category: str | None = None
    fill_value: float | None = None
    center: float | None = None
    spread: float | None = None

    @property
    def is_indicator(self) -> bool:
        """Whether the feature is a one-hot indicator for a categorical value."""
        return self.category is not None or self.spread is None

    def cell_sql(self, rows: DataFrame) -> str:
        """Return SQL that casts the source column to string. A missing column is treated as null."""
        return f"string({quoted(self.source_column) if self.source_column in rows.schema.names else 'NULL'})"

    def sql(self, rows: DataFrame) -> str:
        """Return SQL that computes the feature. A missing source column is treated as null."""
        if self.is_indicator:
            return (
                f"double({self.cell_sql(rows)} <=> {string_literal_sql(self.category)})"
            )
        value_sql = (
            clean_numeric_sql(rows, self.source_column)
            if self.source_column in rows.schema.names
            else "NULL"
        )
        return f"(coalesce({value_sql}, {self.fill_value!r}D) - {self.center!r}D) / {self.spread!r}D"


def _build_feature_array(specs: Sequence[Input], rows: DataFrame) -> Column:
    return expr(
        f"CAST(array({', '.join(spec.sql(rows) for spec in specs)}) AS ARRAY<DOUBLE>)"
    )


def _code(indicators: Sequence[Input], rows: DataFrame) -> Column:
    """Return the index of the active indicator of one categorical column, or ``UNSEEN_CODE`` if none is."""
    value_sql = indicators[0].cell_sql(rows)
    values = [spec.category for spec in indicators]
    if len(values) <= FEW_VALUES:
        cases = " ".join(
            f"WHEN {value_sql} <=> {string_literal_sql(value)} THEN {i}"
            for i, value in enumerate(values)
        )
        return expr(f"CASE {cases} ELSE {UNSEEN_CODE} END")
    vocabulary = pa.array(values, pa.string())

    @arrow_udf("int")
    def look_up_codes(raw_values: pa.Array) -> pa.Array:
        return pc.index_in(raw_values, value_set=vocabulary).fill_null(UNSEEN_CODE)

    return look_up_codes(expr(value_sql))


@dataclass(frozen=True)
class Encoder:
    """Encodes raw columns using an ordered sequence of feature specs."""

    inputs: tuple[Input, ...]

    @classmethod
    def unscaled(cls, columns: Sequence[str]) -> "Encoder":
        """Create an encoder that passes numeric columns through without scaling."""
        return cls(tuple(Input(name, name, None, 0.0, 0.0, 1.0) for name in columns))

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in vector order."""
        return [spec.feature for spec in self.inputs]

    @property
    def source_columns(self) -> list[str]:
        """The distinct source columns of the features, in order of first use."""
        return list(dict.fromkeys(spec.source_column for spec in self.inputs))

    def _runs(self) -> list[list[Input]]:
        """Group consecutive scaled features, and consecutive indicators of the same source column."""
        groups = groupby(
            self.inputs, lambda spec: spec.source_column if spec.is_indicator else None
        )
        return [list(group) for _, group in groups]

    @property
    def layout(self) -> FeatureLayout:
        """The layout mapping :meth:`packed` rows to dense rows. Assumes all scaled features come first."""
        return FeatureLayout(
            tuple(len(group) for group in self._runs() if group[0].is_indicator)
        )

    def packed(self, rows: DataFrame) -> Column:
        """Return the packed vector used by learners: scaled features, then one code per categorical column."""
        codes = (
            _code(group, rows).cast("double")
            for group in self._runs()
            if group[0].is_indicator
        )
        scaled = (expr(spec.sql(rows)) for spec in self.inputs if not spec.is_indicator)
        return array(*scaled, *codes).cast("array<double>")

    def vector(self, rows: DataFrame) -> Column:
        """The dense inputs of the rows as an ``array<double>`` without null or NaN."""
        if max(self.layout.category_sizes, default=0) <= FEW_VALUES:
            return _build_feature_array(self.inputs, rows)

        def one_hot(group: list[Input]) -> Column:
            zeros = array_repeat(lit(0.0), len(group))
            leading_zeros = pmod(_code(group, rows), lit(len(group) + 1))
            return F.slice(
                concat(zeros, array(lit(1.0)), zeros),
                len(group) + 1 - leading_zeros,
                len(group),
            )

        return concat(
            *(
                (
                    one_hot(group)
                    if group[0].is_indicator
                    else _build_feature_array(group, rows)
                )
                for group in self._runs()
            )
        )


def _count_training_values(splits: Splits, value_exprs: Sequence[str]) -> DataFrame:
    """Return each distinct ``column_no`` and ``value`` with ``counts``, its training row count per run."""
    runs = range(splits.runs)
    return (
        splits.rows.selectExpr(
            f"array({', '.join(value_exprs)}) AS cells",
            *(f"int(NOT held_out[{run}]) AS trains{run}" for run in runs),
        )
        .select("*", posexplode("cells").alias("column_no", "value"))
        .groupBy("column_no", "value")
        .agg(expr(f"array({', '.join(f'sum(trains{run})' for run in runs)}) AS counts"))
    )


def _fit_scaled_features(
    splits: Splits, numeric_cols: Sequence[str], drop_constant: bool
) -> list[list[Input]]:
    value_counts_df = _count_training_values(
        splits, [clean_numeric_sql(splits.rows, name) for name in numeric_cols]
    )
    run_counts_df = materialize(
        value_counts_df.select(
            "column_no", "value", posexplode("counts").alias("run", "n")
        ).filter("n > 0")
    )
    group_cols = ["run", "column_no"]
    medians_df = exact_quantiles(
        run_counts_df.filter("value IS NOT NULL"), group_cols, [MEDIAN]
    )
    # Moments about the median are numerically stable, and median-imputed values contribute zero to their sums.
    moments_df = (
        run_counts_df.join(
            broadcast(medians_df.selectExpr(*group_cols, "quantiles[0] AS median")),
            group_cols,
        )
        .groupBy(*group_cols, "median")
        .agg(
            expr("sum(n * (value - median)) / sum(n)"),
            expr("sum(n * (value - median) * (value - median)) / sum(n)"),
        )
    )
    specs_by_run: list[list[Input]] = [[] for _ in range(splits.runs)]
    for run, column_no, median, first_moment, second_moment in sorted(
        moments_df.collect()
    ):
        name = numeric_cols[column_no]
        stddev = math.sqrt(max(second_moment - first_moment * first_moment, 0.0))
        if stddev or not drop_constant:
            specs_by_run[run].append(
                Input(name, name, None, median, median + first_moment, stddev or 1.0)
            )
    return specs_by_run


def _fit_one_hot_features(
    splits: Splits, categorical_cols: Sequence[str]
) -> list[list[Input]]:
    value_counts_df = _count_training_values(
        splits, [f"string({quoted(name)})" for name in categorical_cols]
    )
    value_counts = zip(*value_counts_df.toArrow().to_pydict().values())
    specs_by_run: list[list[Input]] = [[] for _ in range(splits.runs)]
    for column_no, value, counts in sorted(
        value_counts, key=lambda row: (row[0], row[1] is None, row[1] or "")
    ):
        name = categorical_cols[column_no]
        indicator = Input(
            f"{name} is null" if value is None else f"{name}={value}", name, value
        )
        for run, count in enumerate(counts):
            if count:
                specs_by_run[run].append(indicator)
    return specs_by_run


def fit_encoders(
    splits: Splits,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    drop_constant: bool = False,
) -> list[Encoder]:
    """Fit one encoder per run: median-imputed, standardised numeric features, then one-hot features.

    Numeric columns with no training values are dropped, as are constant ones if ``drop_constant``
    is set. Scaling uses the population standard deviation, or 1 if that is 0. Categorical values
    are sorted in ascending order with nulls last; unseen values are encoded as all zeros.
    """
    empty_specs: list[list[Input]] = [[]] * splits.runs
    scaled = (
        _fit_scaled_features(splits, numeric_cols, drop_constant)
        if numeric_cols
        else empty_specs
    )
    indicators = (
        _fit_one_hot_features(splits, categorical_cols)
        if categorical_cols
        else empty_specs
    )
    return [
        Encoder((*run_scaled, *run_indicators))
        for run_scaled, run_indicators in zip(scaled, indicators)
    ]


def fit_scalers(splits: Splits, columns: Sequence[str]) -> list[Encoder]:
    """Fit one standard scaler per run in a single aggregation. Columns must have no missing values."""
    runs_df = splits.rows.select(
        *map(quoted, columns), posexplode("held_out").alias("_run", "_out")
    )
    stats_sql = ", ".join(
        f"array(avg({quoted(n)}), stddev_pop({quoted(n)}))" for n in columns
    )
    stats_by_run = dict(
        runs_df.filter("NOT _out")
        .groupBy("_run")
        .agg(expr(f"array({stats_sql})"))
        .collect()
    )
    default_stats = [(0.0, 1.0)] * len(columns)
    return [
        Encoder(
            tuple(
                Input(name, name, None, mean, mean, stddev or 1.0)
                for name, (mean, stddev) in zip(
                    columns, stats_by_run.get(run, default_stats)
                )
            )
        )
        for run in range(splits.runs)
    ]
