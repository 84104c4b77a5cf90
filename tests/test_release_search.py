"""A release compares its classifiers without running a nearest-neighbour search for each split."""

from cohortloom.models import nearest
from cohortloom.operators.splits import make_random_holdouts


def test_selecting_test_rows_computes_split_hash_once(spark):
    test_df = make_random_holdouts(spark.range(50), "id", 0.3, [1, 2]).test_rows()
    assert test_df._jdf.queryExecution().optimizedPlan().toString().count("md5(") == 1
    assert test_df.count() == 30
