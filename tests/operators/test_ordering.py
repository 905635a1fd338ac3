import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.operators import ordering
from tests.helpers import make_df, get_physical_plan, collect_sorted


@pytest.mark.parametrize(
    "descending, nulls, order",
    [
        (False, "last", "cbda"),
        (False, "first", "acbd"),
        (True, "last", "bdca"),
        (True, "first", "abdc"),
    ],
)
def test_sort_by_respects_null_ordering(spark, descending, nulls, order):
    df = make_df(spark, "name string, n int", ("a", None), ("d", 2), ("c", 1), ("b", 2))
    assert (
        "".join(
            row.name
            for row in ordering.sort_by(df, "n", descending, nulls, ["name"]).collect()
        )
        == order
    )


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.least(F.col("id"), F.lit(1)))
    top_k_df = ordering.top_k_per_group(df, ["group"], [F.desc("id")], 2)
    assert "Partial" in get_physical_plan(top_k_df)
    assert collect_sorted(top_k_df, "group", "position", "id") == [
        (0, 1, 0),
        (1, 1, 99),
        (1, 2, 98),
    ]


def test_running_totals_accumulate_across_buckets(spark):
    rng = random.Random(1)
    boundary_values = {0, 2**21 - 1, 2**21, 2**42 - 1, 2**42, 2**63 - 1}
    values = boundary_values | {
        rng.getrandbits(rng.choice([8, 22, 43, 63])) for _ in range(200)
    }
    rows = [(rng.choice("ab"), value, rng.randint(1, 9)) for value in values]
    totals_df = ordering.running_totals(
        make_df(spark, "k string, v long, n long", *rows), ["k"], "v", ["n"]
    )
    expected = [
        (
            key,
            value,
            sum(n for k, v, n in rows if k == key and v < value),
            sum(n for k, _, n in rows if k == key),
        )
        for key, value, _ in rows
    ]
    assert collect_sorted(totals_df, "k", "v", "n_below", "n_total") == sorted(expected)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([7, rng.getrandbits(39)]) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 200)
    }
    df = make_df(
        spark,
        "k int, v long",
        *((key, value) for key, values in groups.items() for value in values)
    )
    probabilities = {"low": 0.0, "quarter": 0.25, "half": 0.5, "most": 0.9, "high": 1.0}
    for key, row_count, *quantiles in ordering.exact_quantiles(
        df, ["k"], "v", probabilities
    ).collect():
        assert row_count == key
        assert quantiles == pytest.approx(
            np.quantile(groups.pop(key), list(probabilities.values())), rel=1e-12
        )
    assert not groups
