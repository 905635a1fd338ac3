import math

from pyspark.sql import functions as F

from martflow.operators.inference import infer_types, cast_to_inferred_types
from martflow.operators.profiling import profile_columns
from martflow.operators.sketches import approx_top_k
from tests.helpers import make_df, collect_sorted


def test_profile_columns_uses_type_specific_equality(spark):
    mixed_df = make_df(
        spark,
        "text string, real double, flag boolean, blob binary, blank string",
        ("é🛒", 0.0, True, b"", None),
        ("NaN", -0.0, True, b"\xff", None),
        ("NaN", math.nan, False, b"\xfe", None),
        (None, math.nan, None, None, None),
    )
    assert collect_sorted(
        profile_columns({"mixed": mixed_df, "empty": make_df(spark, "n long")})
    ) == [
        ("empty", "n", 0, 0, 0, 0, None),
        ("mixed", "blank", 4, 4, 0, 0, None),
        ("mixed", "blob", 4, 1, 0, 3, None),
        ("mixed", "flag", 4, 1, 0, 2, None),
        ("mixed", "real", 4, 0, 0, 2, None),
        ("mixed", "text", 4, 1, 2, 2, 6),
    ]


def test_single_nonconforming_value_widens_inferred_type(spark):
    df = make_df(
        spark,
        "zip string, huge string, real string, odd string, blank string",
        ("0800", "1", "1", "1", None),
        (" -7 ", str(2**63), "2.5e3", "1d", None),
        (None, "3", "3", "3", None),
    )
    assert [tuple(row) for row in infer_types(df).collect()] == [
        ("zip", "integer", 3, 1),
        ("huge", "float", 3, 0),
        ("real", "float", 3, 0),
        ("odd", "text", 3, 0),
        ("blank", "float", 3, 3),
    ]
    assert collect_sorted(cast_to_inferred_types(df))[1] == (
        -7,
        float(2**63),
        2500.0,
        "1d",
        None,
    )


def test_approx_top_k_counts_are_within_error_bound(spark):
    row_count = 200_000
    value = (
        F.when(F.col("id") % 10 == 0, -1)
        .when(F.col("id") % 100 == 1, -2)
        .otherwise(F.col("id"))
    )
    first, second = approx_top_k(
        spark.range(row_count, numPartitions=40), value, k=2, tracked=2000
    ).collect()
    assert (first.value, second.value, first.all_rows) == (-1, -2, row_count)
    assert (
        abs(first.approx_rows - row_count / 10)
        < 3 * row_count / 2000
        > abs(second.approx_rows - row_count / 100)
    )
