import itertools
import math

from martflow.operators import aggregation
from tests.helpers import make_df, collect_sorted


def test_group_sum_and_count_null_handling(spark):
    df = make_df(spark, "k string, v long", ("a", 1), ("a", 2), ("b", None), (None, 5))
    assert collect_sorted(aggregation.group_sum(df, ["k"], "v")) == [("a", 3), ("b", 0)]
    assert collect_sorted(
        aggregation.group_sum(df, ["k"], "v", drop_null_keys=False)
    ) == [(None, 5), ("a", 3), ("b", None)]
    assert collect_sorted(aggregation.group_count(df, ["k"], "v", "n")) == [
        (None, 1),
        ("a", 2),
        ("b", 0),
    ]


def test_sum_across_frames_zero_fills_missing_measures_and_groups_null_keys(spark):
    left_df = make_df(spark, "k string, a long", ("x", 1), ("x", 2), (None, 4))
    right_df = make_df(spark, "k string, b long", ("y", 8), (None, 16))
    assert collect_sorted(
        aggregation.sum_across_frames([left_df, right_df], ["k"])
    ) == [(None, 4, 16), ("x", 3, 0), ("y", 0, 8)]


def test_dedupe_treats_nulls_as_equal(spark):
    df = make_df(spark, "a string, b string", ("x", None), ("x", None), ("X", None))
    assert collect_sorted(aggregation.dedupe(df)) == [("X", None), ("x", None)]


def test_greatest_per_key_is_independent_of_row_order(spark):
    versions = [("z", 9.0, 1), ("🛒", math.nan, 2), ("🛒", 5.0, 2), ("￿", 5.0, 2)]
    rows = [
        (key, *version)
        for key, permutation in enumerate(itertools.permutations(versions))
        for version in permutation
    ]
    df = make_df(
        spark,
        "id int, name string, size double, time int",
        *rows,
        (0, "zz", None, None)
    )
    latest_df = aggregation.greatest_per_key(df, ["id"], by=["time"])
    assert latest_df.columns == df.columns
    assert {
        (row.name, math.isnan(row.size), row.time) for row in latest_df.collect()
    } == {("🛒", True, 2)}
