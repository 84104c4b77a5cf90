"""Schema inference for tables read as strings, based on a full scan rather than a sample."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, posexplode, when

from cohortloom.functions.cells import (
    WHITE_SPACE,
    parse_number,
    padded,
    trim_white_space,
)
from cohortloom.functions.literals import quoted, string_literal_sql

# Ordered from narrowest to widest; a column takes the widest type among its values.
INFERRED_TYPES = ("empty", "integer", "decimal", "text")
NULL_TOKENS = ("", "nan", "NaN")

_INTEGER_PATTERN = "[+-]?+[0-9]++"
_INFINITY_PATTERN = "[+-]?+(?i:inf(?:inity)?)"


class InferredColumn(NamedTuple):
    """The inferred type and statistics of a string column; ``column_no`` is one-based."""

    column_name: str
    column_no: int
    n_present: int
    kind: str
    longest_cell: int


def infer_column_types(raw_df: DataFrame) -> list[InferredColumn]:
    """Infer each column's type in a single pass that shuffles only a few aggregates per column and task."""
    cells_df = raw_df.select(
        posexplode(expr(f"array({', '.join(map(quoted, raw_df.columns))})")).alias(
            "no", "cell"
        )
    )
    cell = col("cell")
    type_idx = (
        when(cell.rlike(padded(_INTEGER_PATTERN)), INFERRED_TYPES.index("integer"))
        .when(
            parse_number(cells_df, "cell").isNotNull()
            | cell.rlike(padded(_INFINITY_PATTERN)),
            INFERRED_TYPES.index("decimal"),
        )
        .otherwise(INFERRED_TYPES.index("text"))
    )
    grouped_cells = cells_df.filter(~cell.isin(*NULL_TOKENS)).groupBy("no")
    column_stats = {
        column_idx: (n_present, INFERRED_TYPES[widest_type_idx], max_length)
        for column_idx, n_present, widest_type_idx, max_length in grouped_cells.agg(
            count("*"), F.max(type_idx), F.max(octet_length(trim_white_space(cell)))
        ).collect()
    }
    return [
        InferredColumn(
            name, column_idx + 1, *column_stats.get(column_idx, (0, "empty", 0))
        )
        for column_idx, name in enumerate(raw_df.columns)
    ]


def _cast_sql(column: InferredColumn) -> str:
    value_sql = quoted_name = quoted(column.column_name)
    # Integers too long for any exact numeric type stay as strings to avoid losing precision.
    if column.kind == "decimal" or column.kind != "text" and column.longest_cell <= 38:
        data_type = "DOUBLE"
        if column.kind == "integer":
            data_type = "BIGINT" if column.longest_cell <= 18 else "DECIMAL(38, 0)"
        value_sql = f"CAST(btrim({quoted_name}, {string_literal_sql(WHITE_SPACE)}) AS {data_type})"
    return f"if({quoted_name} IN {NULL_TOKENS}, NULL, {value_sql})"


def cast_to_inferred_types(
    raw_df: DataFrame, inferred_columns: Sequence[InferredColumn]
) -> DataFrame:
    """Cast each string column to a type that fits all its values, converting ``NULL_TOKENS`` to null."""
    return raw_df.selectExpr(
        *(
            f"{_cast_sql(column)} AS {quoted(column.column_name)}"
            for column in inferred_columns
        )
    )
