"""Label maps: JSON objects that map class indices to class names."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)

from cohortloom.sources.scratch import create_local_dataframe

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def class_names(label_map: Column, class_count: Column) -> Column:
    """Return each class's name, or null if it is unmapped or the map is not a single valid JSON object."""
    # The JSON parser ignores trailing content; wrapping the input in brackets forces it to keep parsing.
    wrapped = concat(lit("[["), label_map, lit("]]"))
    is_single_object = (
        size(get(from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS), 0))
        == 1
    )
    names = when(
        is_single_object,
        from_json(label_map, "map<string, string>", _STRICT_JSON_OPTIONS),
    )
    class_indices = sequence(lit(0), class_count - 1)
    return transform(
        class_indices, lambda index: try_element_at(names, index.cast("string"))
    )


def serialize_label_map(names: Sequence[str]) -> str:
    """Serialize class names as a JSON object keyed by zero-based class index."""
    return json.dumps(dict(enumerate(names)), ensure_ascii=False)


def write_label_map(spark: SparkSession, names: Sequence[str], path: str) -> None:
    """Write the output of :func:`serialize_label_map`, overwriting any existing label map."""
    create_local_dataframe(
        spark, [(serialize_label_map(names),)], "value string"
    ).write.mode("overwrite").text(path)


def read_label_map(spark: SparkSession, path: str) -> dict[int, str]:
    """Read a label map file, which may span several lines."""
    text = spark.read.text(path, wholetext=True).first().value
    return {int(index): name for index, name in json.loads(text).items()}
