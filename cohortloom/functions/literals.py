"""Names and constants in expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays, try_element_at


def quoted(name: str) -> str:
    """A column name as SQL text, safe for dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal_sql(value: str | None) -> str:
    """A text value as SQL. It is spelled in hex, so nothing in the data can be read as syntax."""
    return (
        "CAST(NULL AS STRING)"
        if value is None
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )


def array_literal(value: list | tuple, data_type: str) -> Column:
    """An array of any size and nesting as one literal, built with a single call to the JVM."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(key: Column, pairs: Mapping, key_type: str, value_type: str) -> Column:
    """Look ``key`` up in a small constant table; null where it has no entry."""
    table = map_from_arrays(
        array_literal(list(pairs), f"array<{key_type}>"),
        array_literal(list(pairs.values()), f"array<{value_type}>"),
    )
    return try_element_at(table, key)
