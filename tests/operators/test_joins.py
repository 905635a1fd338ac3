import pytest
from pyspark.sql import functions as F

from martflow.operators.joins import (
    full_outer_join_summaries,
    find_hot_keys,
    salted_join,
)
from tests.helpers import make_df, get_physical_plan, collect_sorted

ROW_COUNT = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(ROW_COUNT).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        "key long, label string",
        (0, "twice"),
        *((key, str(key)) for key in range(400)),
    )


def test_full_outer_join_summaries_does_not_match_null_keys(spark):
    left_df = make_df(spark, "k string, a long", ("x", 1), (None, 2))
    right_df = make_df(
        spark, "k string, b long", ("x", 4), ("x", 8), ("y", 16), (None, 32)
    )
    expected = [(None, 0, 32), (None, 2, 0), ("x", 1, 4), ("x", 1, 8), ("y", 0, 16)]
    assert collect_sorted(full_outer_join_summaries(left_df, right_df, "k")) == expected


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert find_hot_keys(skewed, ["id"]) == {}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, lookup, no_broadcast, how):
    salted_df = salted_join(skewed, lookup, ["key"], ["id"], how)
    assert "_slice" in get_physical_plan(salted_df)
    assert collect_sorted(salted_df) == collect_sorted(skewed.join(lookup, "key", how))


@pytest.mark.parametrize(
    "spread_by", [["id"], ["key"]], ids=["different rows", "exact copies"]
)
def test_salted_join_spreads_hot_key_across_partitions(
    skewed, lookup, no_broadcast, configure, spread_by
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(skewed.repartition(16), lookup, ["key"], spread_by)
    partitions_df = (
        joined_df.select("key", F.spark_partition_id()).distinct().filter("key = 0")
    )
    assert partitions_df.count() >= 3


def test_small_table_is_broadcast_without_salting(skewed, lookup):
    plan = get_physical_plan(salted_join(skewed, lookup, ["key"], ["id"]))
    assert "BroadcastHashJoin" in plan and "_slice" not in plan
