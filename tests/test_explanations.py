import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from cohortloom.explain.permutation import permutation_importance, with_donor_inputs
from cohortloom.models.classifiers import Forest, Network
from cohortloom.models.registry import SavedModel
from cohortloom.operators.encoding import Encoder
from cohortloom.operators.splits import sample_rows
from cohortloom.plans import inputs
from cohortloom.sources.scratch import create_local_dataframe


def brute_force_shapley_values(value_fn, players):
    values = {}
    for player in players:
        others = [other for other in players if other != player]
        values[player] = sum(
            (value_fn({player, *coalition}) - value_fn(set(coalition)))
            / (len(players) * math.comb(len(others), size))
            for size in range(len(players))
            for coalition in itertools.combinations(others, size)
        )
    return values


def expected_tree_output(forest, node, row, known_features):
    if forest.input_no[node] < 0:
        return forest.values[node]
    if forest.input_no[node] in known_features:
        child = forest.children[
            node, int(row[forest.input_no[node]] > forest.threshold[node])
        ]
        return expected_tree_output(forest, child, row, known_features)
    weighted_outputs = (
        forest.cover[c] * expected_tree_output(forest, c, row, known_features)
        for c in forest.children[node]
    )
    return sum(weighted_outputs) / forest.cover[node]


def build_random_forest(spark, width, depths):
    """Build random trees that split repeatedly on the same feature, with their nodes out of order."""
    rng, nodes = np.random.default_rng(11), []

    def build_subtree(tree_id, node_no, depth):
        if depth == 0 or (node_no and rng.random() < 0.25):
            split = (-1, 0.0, -1, -1)
            cover = int(rng.integers(1, 40))
            class_probs = rng.dirichlet([1, 1, 1]).tolist()
        else:
            children = (2 * node_no + 2, 2 * node_no + 1)
            split = (int(rng.integers(width - 1)), float(rng.integers(3)), *children)
            cover = sum(build_subtree(tree_id, child, depth - 1) for child in children)
            class_probs = []
        nodes.append((tree_id, node_no, *split, cover, class_probs))
        return cover

    for i, depth in enumerate(depths):
        build_subtree(2**40 - i, 0, depth)
    schema = (
        "tree_id bigint, node_no int, input_no int, threshold double, left_no int, right_no int, "
        "cover bigint, class_shares array<double>"
    )
    return Forest.from_nodes(create_local_dataframe(spark, nodes, schema))


def encoded(df, model, key_column):
    keys, vectors = zip(
        *sorted(df.select(key_column, model.encoder.vector(df)).collect())
    )
    return list(keys), np.array(vectors)


def test_each_shuffle_is_a_permutation_of_the_whole_table(spark, many_partitions):
    df = spark.range(2000).selectExpr("id AS row_id", "array(double(id)) AS inputs")
    pairs_pdf = (
        with_donor_inputs(df, 3, seed=1)
        .selectExpr("shuffle_no", "row_id", "donor[0] AS donor")
        .toPandas()
    )
    permutations_pdf = pairs_pdf.pivot(
        index="row_id", columns="shuffle_no", values="donor"
    ).reset_index()
    assert all(
        sorted(permutations_pdf[column]) == list(range(2000))
        for column in permutations_pdf
    )
    assert permutations_pdf.corr().to_numpy() == pytest.approx(np.eye(4), abs=0.08)


def expected_accuracy_drop(model, vectors, labels, column):
    """Return the baseline accuracy and its mean drop over all permutations of `column`.

    The mean is exact: each row is scored with every row's value for that column.
    """
    feature_indices = [
        i for i, spec in enumerate(model.encoder.inputs) if spec.source_column == column
    ]

    def compute_accuracy(matrix):
        return np.mean(model.classifier.probabilities(matrix).argmax(axis=1) == labels)

    permuted_accuracy = 0.0
    for value, count in zip(
        *np.unique(vectors[:, feature_indices], axis=0, return_counts=True)
    ):
        perturbed_vectors = vectors.copy()
        perturbed_vectors[:, feature_indices] = value
        permuted_accuracy += compute_accuracy(perturbed_vectors) * count / len(vectors)
    return compute_accuracy(vectors), compute_accuracy(vectors) - permuted_accuracy


def test_unused_feature_has_zero_importance(spark):
    network = Network((np.array([[-1.0, 1.0], [0.0, 0.0]]),), (np.zeros(2),))
    df = spark.range(1000).selectExpr(
        "id AS row_id", "int(id % 2) AS label", "id % 2 * 2 - 1 AS a", "id AS b"
    )
    model = SavedModel(Encoder.unscaled("ab"), network, ())
    used_feature, unused_feature = (
        permutation_importance(df, model, "ab", 4, seed=1).orderBy("rank_no").collect()
    )
    assert used_feature[:3] == ("a", 1.0, pytest.approx(0.5, abs=0.04))
    assert unused_feature == ("b", 1.0, 0.0, 0.0, 2)
