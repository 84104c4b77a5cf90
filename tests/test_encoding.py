import numpy as np
import pandas as pd
import pytest

from cohortloom.operators.categories import Dummies, Vocabulary, build_ordinal_codes
from cohortloom.operators.encoding import Encoder, Input, fit_encoders, fit_scalers
from cohortloom.operators.splits import make_random_holdouts
from cohortloom.sources.scratch import create_local_dataframe


def test_encoders_and_scalers_are_fit_on_training_rows_of_each_split(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "id": range(60),
            "huge": 1e12 + rng.random(60),
            "gappy": rng.choice([1.0, 2.0, 7.5, -9.0, np.nan], 60),
            "same": 0.1,
            "nothing": -7.0,
            "word": [None, "b", "B", "", "it's"] * 11 + [f"rare{i}" for i in range(5)],
        }
    )
    splits = make_random_holdouts(
        spark.createDataFrame(pdf), "id", 0.3, [1, 2, 3]
    ).stored()
    numeric_columns = ["huge", "gappy", "same", "nothing"]
    encoders = fit_encoders(splits, numeric_columns, ["word"])
    scalers = fit_scalers(splits, ["id", "same"])
    for run_no, (encoder, scaler) in enumerate(zip(encoders, scalers), 1):
        train_pdf = (
            splits.marked(run_no).where("NOT is_test").toPandas().replace(-9.0, np.nan)
        )
        for spec in encoder.inputs[:2]:
            column = train_pdf[spec.source_column]
            centered = column.fillna(column.median()) - column.median()
            expected = (
                column.median(),
                column.median() + centered.mean(),
                centered.std(ddof=0),
            )
            assert spec[3:] == pytest.approx(expected, rel=1e-13)
        assert encoder.inputs[2] == Input("same", "same", None, 0.1, 0.1, 1.0)
        assert [spec.category for spec in encoder.inputs[3:]] == [
            *sorted(set(train_pdf.word.dropna())),
            None,
        ]
        assert scaler.inputs[0][4:] == pytest.approx(
            (train_pdf.id.mean(), train_pdf.id.std(ddof=0))
        )
        assert scaler.inputs[1].spread == 1.0
    assert fit_encoders(splits, numeric_columns, [], drop_constant=True)[
        0
    ].source_columns == ["huge", "gappy"]


def test_encoder_handles_missing_values_unseen_categories_and_missing_columns(spark):
    encoder = Encoder(
        (
            Input("x", "x", None, 3.0, -1.0, 2.0),
            Input("gone", "gone", None, 1e-7, 0.0, 1e-7),
            Input("w=a", "w", "a"),
            Input("w is null", "w"),
            Input("lost=a", "lost", "a"),
        )
    )
    df = create_local_dataframe(
        spark, [("5", "a"), ("-9", None), ("?", "A")], "x string, w string"
    )
    assert [row[0] for row in df.select(encoder.vector(df)).collect()] == [
        [3, 1, 1, 0, 0],
        [2, 1, 0, 1, 0],
        [2, 1, 0, 0, 0],
    ]


def test_vocabulary_assigns_one_hot_indices(spark, either_size):
    rows = [(1, "b", None), (2, "B", "x"), (3, None, "x"), (4, "new", "")]
    df = create_local_dataframe(spark, rows, "id int, first string, second string")
    vocabulary = Vocabulary.fit(df.where("id < 3"), ["first", "second"])
    assert vocabulary.n_slots == 4
    encoded_df = vocabulary.apply(df).orderBy("id")
    assert [row.hot_slots for row in encoded_df.collect()] == [[1, 3], [0, 2], [2], []]


def test_ordinal_codes_and_dummies_follow_code_point_order(spark, many_partitions):
    values = ["😀", "ｚ", "é", "a", "Z", " ", ""]
    df = create_local_dataframe(
        spark,
        [(value, None) for value in [*values, None, "a"]],
        "word string, gap string",
    )
    assert dict(build_ordinal_codes(df, "word").collect()) == {
        v: i for i, v in enumerate(sorted(values))
    }
    dummies = Dummies.fit(df, ["word", "gap"])
    assert dummies.names.count() == 6
    for row in dummies.apply(df).collect():
        assert row.dummies_set == ([f"word_{row.word}"] if row.word else [])
