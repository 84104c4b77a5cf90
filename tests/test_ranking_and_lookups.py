import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id

from cohortloom.functions.vectors import to_matrix
from cohortloom.operators import array_sums
from cohortloom.operators.lookups import join_lookup
from cohortloom.operators.quantiles import QuantileBins, exact_quantiles
from cohortloom.operators.ranking import with_position
from cohortloom.sources.scratch import create_local_dataframe


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_with_position_follows_sort_order_without_partition_skew(
    spark, many_partitions
):
    rows = [(i, 0 if i % 2 else i % 7) for i in range(4000)]
    ranked_df, n_rows = with_position(
        create_local_dataframe(spark, rows, "id int, class int"), "class", desc("id")
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1], -row[0]))
    assert n_rows == len(rows)
    assert ranked_df.orderBy("position").collect() == [
        (*row, i) for i, row in enumerate(sorted_rows)
    ]
    assert get_max_partition_size(ranked_df) < len(rows) / 4


def test_with_position_handles_empty_dataframe(spark):
    ranked_df, n_rows = with_position(spark.range(0), "id")
    assert (ranked_df.collect(), n_rows) == ([], 0)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_is_null_safe(spark, either_size, how):
    keys = ["hot"] * 50 + [None] * 20 + ["a", "b", "unknown"]
    lookup = {"hot": 1, None: 2, "a": 3, "b": 4, "unused": 5}
    df = create_local_dataframe(spark, enumerate(keys), "id int, key string")
    joined_df = join_lookup(
        df,
        create_local_dataframe(spark, lookup.items(), "key string, value int"),
        ["key"],
        how,
    )
    assert joined_df.orderBy("id").collect() == [
        (i, key, lookup.get(key))
        for i, key in enumerate(keys)
        if how == "left" or key in lookup
    ]


def test_lookup_join_spreads_skewed_key_across_partitions(spark, either_size):
    df = spark.range(0, 8000, numPartitions=8).withColumn(
        "key", expr("if(id % 2 = 0, 0, id)")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = join_lookup(
            df,
            spark.range(8000).selectExpr("id AS key", "-id AS value"),
            ["key"],
            "inner",
        )
        assert get_max_partition_size(joined_df) < 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_exact_quantiles_match_numpy_across_partitions(spark, many_partitions):
    rng = random.Random(3)
    groups = {
        "large": [rng.gauss(0, 1) for _ in range(3000)],
        "tied": [rng.choice([1.0, 2.5, 2.5, 9.0]) for _ in range(500)],
        "pair": [1.0, 2.0],
        "single": [7.0],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, "g string, value double")
    counts_df = df.groupBy("g", "value").agg(count("*").alias("n"))
    probabilities = [Fraction(i, 10) for i in range(11)]
    actual = dict(exact_quantiles(counts_df, ["g"], probabilities).collect())
    for group, values in groups.items():
        assert actual[group] == pytest.approx(
            np.quantile(values, np.linspace(0, 1, 11))
        )


@pytest.mark.parametrize(
    "values", [np.sqrt(range(103)), [1.0] * 50 + [2.0, 3.0, 4.0] * 9, [3.0, 8.0]]
)
def test_quantile_bins_match_pandas_qcut(spark, values):
    df = create_local_dataframe(
        spark, [(float(value),) for value in values], "x double"
    )
    bins = QuantileBins.fit(df, "x", 5)
    expected_bins, expected_edges = pd.qcut(
        values, 5, labels=False, duplicates="drop", retbins=True
    )
    assert bins.edges == pytest.approx(expected_edges)
    assert [
        bin_index for (bin_index,) in df.select(bins.class_of(col("x"))).collect()
    ] == list(expected_bins)


def test_quantile_bins_handle_degenerate_columns(spark):
    def fit_bins(*values):
        return QuantileBins.fit(
            create_local_dataframe(spark, [(value,) for value in values], "x double"),
            "x",
            5,
        )

    assert fit_bins(0.1, 0.2, 0.3, 0.7, 1.1, 1.3).edges == (
        0.1,
        0.2,
        0.3,
        0.7,
        1.1,
        1.3,
    )
    constant_bins = fit_bins(4.0, 4.0)
    assert (constant_bins.edges, constant_bins.names) == ((4.0, 4.0), ("Q1",))
    assert fit_bins().names == ()


@pytest.mark.parametrize("partitions", [1, 2, 9])
def test_sum_arrays_at_any_tree_aggregation_depth(spark, monkeypatch, partitions):
    monkeypatch.setattr(array_sums, "FAN_IN", 2)
    df = spark.range(0, 100, numPartitions=partitions).selectExpr(
        "array(double(id), 1D) AS v"
    )
    sums = array_sums.sum_arrays(
        df,
        partitions,
        lambda batch: [to_matrix(batch["v"]).sum(axis=0), np.eye(2) * len(batch)],
        lambda index, total: total + index,
    )
    assert [total.tolist() for total in sums] == [[4950, 100], [[101, 1], [1, 101]]]
