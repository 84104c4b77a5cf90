"""Extract metrics from analysts' workspace files with varying headers, and list files by path pattern.

Each input row is one file, with ``workspace_id``, ``file_path`` and ``file_text``.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sort_array,
    transform,
    when,
)

from cohortloom.functions.cells import parse_number
from cohortloom.functions.csv_text import with_csv_records
from cohortloom.functions.literals import array_literal

FILE_KEY = ("workspace_id", "file_path")

# Accepted header names for each metric, in order of preference.
METRIC_ALIASES = {
    "accuracy": ("accuracy", "acc", "acc_score", "accuracy_mean", "test_accuracy"),
    "precision": (
        "precision",
        "prec",
        "precision_mean",
        "precision_macro",
        "test_precision_macro",
    ),
    "recall": (
        "recall",
        "tpr",
        "sensitivity",
        "recall_mean",
        "recall_macro",
        "test_recall_macro",
    ),
    "f1": ("f1", "f1_score", "f1score", "f1_mean", "f1_macro", "test_f1_macro"),
}


def locate_metrics(files_df: DataFrame) -> DataFrame:
    """Parse each file as CSV and locate its metric columns, ignoring case and whitespace in the header.

    Adds ``metric_fields``, each metric's one-based column position or 0 if missing; ``lacking``,
    the missing metrics; and ``outcome``, which is unreadable, no_metrics or ok.
    """
    normalized_header = transform(
        "header", lambda name: regexp_replace(lower(name), r"\p{IsWhite_Space}", "")
    )

    def find_position(aliases: Column) -> Column:
        positions = array_remove(
            transform(aliases, lambda name: array_position("header", name)), 0
        )
        return coalesce(get(positions, 0).cast("int"), lit(0))

    metric_positions = transform(
        array_literal(list(METRIC_ALIASES.values()), "array<array<string>>"),
        find_position,
    )
    metric_names = array_literal(list(METRIC_ALIASES), "array<string>")
    outcome = (
        when(col("header").isNull(), "unreadable")
        .when(array_max("metric_fields") == 0, "no_metrics")
        .otherwise("ok")
    )
    return (
        with_csv_records(files_df, "file_text")
        .withColumn("header", normalized_header)
        .withColumn("metric_fields", metric_positions)
        .withColumn(
            "lacking", F.filter(metric_names, lambda _, i: col("metric_fields")[i] == 0)
        )
        .withColumn("outcome", outcome)
    )


def extract_metric_records(parsed_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per record, with a one-based ``record_no`` and a numeric column per metric.

    A file without usable records yields a single row with a null ``record_no``.
    """
    usable_records = when(col("outcome") == "ok", col("records"))
    records_df = parsed_df.select(
        *keep_cols,
        "metric_fields",
        posexplode_outer(usable_records).alias("no", "record"),
    )
    raw_metrics_df = records_df.select(
        *keep_cols,
        (col("no") + 1).cast("bigint").alias("record_no"),
        *(
            get("record", col("metric_fields")[i] - 1).alias(metric)
            for i, metric in enumerate(METRIC_ALIASES)
        ),
    )
    return raw_metrics_df.withColumns(
        {metric: parse_number(raw_metrics_df, metric) for metric in METRIC_ALIASES}
    )


def extract_numeric_values(files_df: DataFrame) -> DataFrame:
    """Unpivot numeric cells to ``column_name`` and ``value``; for duplicate headers, use the first column."""
    deduplicated_header = transform(
        "header", lambda name, i: when(array_position("header", name) == i + 1, name)
    )
    cells_df = (
        with_csv_records(files_df, "file_text")
        .select(*FILE_KEY, deduplicated_header.alias("column_name"), "records")
        .withColumn("cell", explode("records"))
        .select(*FILE_KEY, inline(arrays_zip("column_name", "cell")))
    )
    return cells_df.select(
        *FILE_KEY, "column_name", parse_number(cells_df, "cell").alias("value")
    ).dropna()


def path_matches(patterns: Sequence[str]) -> Column:
    """Check whether ``file_path`` fully matches any glob pattern, where ``*`` matches anything but ``/``."""
    regexes = ("[^/]*".join(map(re.escape, pattern.split("*"))) for pattern in patterns)
    return col("file_path").rlike(rf"\A(?:{'|'.join(regexes)})\z")


def build_file_inventory(
    files_df: DataFrame, pattern_groups: Mapping[str, Sequence[str]], entry: Column
) -> DataFrame:
    """Return one row per workspace, with a sorted array of ``entry`` for each group of path patterns.

    Files that match no pattern add nothing to the shuffle.
    """
    return files_df.groupBy("workspace_id").agg(
        *(
            sort_array(collect_list(when(path_matches(patterns), entry))).alias(group)
            for group, patterns in pattern_groups.items()
        )
    )
