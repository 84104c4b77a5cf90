"""Exact quantiles for groups of any size, and quantile binning."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from cohortloom.operators.ranking import with_running_total

MEDIAN = Fraction(1, 2)


def _value_at_sql(position: str) -> str:
    return f"max(if({position} BETWEEN weight_before AND weight_before + n - 1, value, NULL))"


def _quantile_sql(share: Fraction) -> str:
    # Compute the position with integer arithmetic, so a quantile that falls on a value returns it exactly.
    scaled_position = f"(weight_total - 1) * {share.numerator}"
    floor_position = f"{scaled_position} div {share.denominator}"
    low = _value_at_sql(floor_position)
    high = _value_at_sql(f"least({floor_position} + 1, weight_total - 1)")
    return f"{low} + ({high} - {low}) * (max({scaled_position} % {share.denominator}) / {share.denominator})"


def exact_quantiles(
    counts_df: DataFrame, group_cols: Sequence[str], probabilities: Sequence[Fraction]
) -> DataFrame:
    """Return one row per group with ``quantiles``, interpolated linearly at position q(n - 1).

    ``counts_df`` has one row per group and distinct non-null ``value``, with its frequency ``n``.
    Unlike the built-in ``percentile``, this never holds all of a group's values in one task.
    """
    cumulative_df = with_running_total(
        counts_df.select(*group_cols, "value", "n"), group_cols, "value", "n"
    )
    quantiles = expr(f"array({', '.join(map(_quantile_sql, probabilities))})")
    return cumulative_df.groupBy(*group_cols).agg(quantiles.alias("quantiles"))


def count_edges_below(value: Column, edges: Sequence[float]) -> Column:
    """Count the edges strictly below the value, which gives its index in right-closed bins."""
    return sum(((value > edge).cast("int") for edge in edges), lit(0))


@dataclass(frozen=True)
class QuantileBins:
    """Right-closed bins between ascending edges; the first bin also includes its lower edge."""

    edges: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, column: str, n_bins: int) -> "QuantileBins":
        """Fit at most ``n_bins`` equal-frequency bins to a column, dropping duplicate edges."""
        counts_df = (
            df.select(col(column).cast("double").alias("value"))
            .dropna()
            .groupBy("value")
            .agg(count("*").alias("n"))
        )
        probabilities = [Fraction(i, n_bins) for i in range(n_bins + 1)]
        quantiles = exact_quantiles(counts_df, [], probabilities).first().quantiles
        edges = sorted({edge for edge in quantiles if edge is not None})
        return cls(tuple(edges * 2 if len(edges) == 1 else edges))

    @property
    def inner_edges(self) -> tuple[float, ...]:
        """The edges between adjacent bins."""
        return self.edges[1:-1]

    @property
    def names(self) -> tuple[str, ...]:
        """Bin labels in index order: Q1, Q2 and so on."""
        return tuple(f"Q{i}" for i in range(1, len(self.edges)))

    def class_of(self, value: Column) -> Column:
        """Return the zero-based index of the bin containing the value."""
        return count_edges_below(value, self.inner_edges)
