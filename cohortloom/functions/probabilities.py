"""Column expressions that derive predictions and review flags from class probability arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    bround,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from cohortloom.functions.literals import array_literal

# A prediction needs review below this probability, or within this margin of the runner-up.
CONFIDENCE_THRESHOLD = 0.60
MIN_CONFIDENCE_MARGIN = 0.08


def most_probable(probabilities: Column) -> Column:
    """Return the index of the most probable class, breaking ties by lowest index."""
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")


def confidence(probabilities: Column) -> Column:
    """Return the highest probability as a percentage, rounded half to even to two decimals."""
    return bround(array_max(probabilities) * 100, 2)


def has_low_confidence(probabilities: Column) -> Column:
    """Check whether the highest probability is below ``CONFIDENCE_THRESHOLD``."""
    return array_max(probabilities) < CONFIDENCE_THRESHOLD


def is_too_close(probabilities: Column) -> Column:
    """Check whether the top two probabilities differ by less than ``MIN_CONFIDENCE_MARGIN``."""
    sorted_probs = sort_array(probabilities, asc=False)
    return (
        sorted_probs[0] - coalesce(get(sorted_probs, 1), lit(0.0))
        < MIN_CONFIDENCE_MARGIN
    )


def needs_review(probabilities: Column) -> Column:
    """Check whether the prediction needs manual review because of low confidence or a narrow margin."""
    return has_low_confidence(probabilities) | is_too_close(probabilities)


def index_to_name(index: Column, names: Sequence[str | None]) -> Column:
    """Map a class or input index to its name, or null if it has none."""
    return get(array_literal(list(names), "array<string>"), index)


def class_probability_columns(
    probabilities: Column, class_names: Sequence[str]
) -> list[Column]:
    """Expand the probabilities into ``p_<class name>`` columns, using 0 for classes the model lacks."""
    resized_probs = resize_array(probabilities, len(class_names))
    return [
        resized_probs[i].alias(f"p_{name.lower()}")
        for i, name in enumerate(class_names)
    ]


def classes_by_probability(probabilities: Column) -> Column:
    """Return the class indices sorted by descending probability, breaking ties by lowest index."""
    sort_keys = transform(
        probabilities, lambda p, i: struct((-p).alias("key"), i.alias("no"))
    )
    return sort_array(sort_keys)["no"]


def one_hot(label: Column, n_classes: int) -> Column:
    """One-hot encode a class label as an integer array."""
    return array(*((label == i).cast("int") for i in range(n_classes)))


def resize_array(values: Column, length: int) -> Column:
    """Truncate or zero-pad an array to ``length``."""
    return F.slice(concat(values, array_repeat(lit(0.0), length)), 1, length)
