import itertools
import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from martflow.operators.aggregation import greatest_per_key
from martflow.sources import KeyedTable, Warehouse
from tests.helpers import make_df, collect_sorted

TABLE = "silver.versions"
get_latest_records = partial(greatest_per_key, keys=["id"], by=["version"])


@pytest.fixture
def table(spark, warehouse):
    keyed_table = KeyedTable(warehouse, TABLE, ["id"], get_latest_records)
    keyed_table.merge(spark.range(3000).withColumn("version", F.lit(1)))
    return keyed_table


def get_input_files(table):
    return set(table.warehouse.read(table.layers_table).inputFiles())


def test_merge_writes_only_changed_rows_and_is_idempotent(spark, table):
    batch_df = make_df(
        spark, "id long, version int", (1, 3), (1, 2), (2, 0), (3, 1), (3000, 1)
    )
    files_before = get_input_files(table)
    table.merge(batch_df)
    files_after = get_input_files(table)
    assert files_before < files_after and collect_sorted(
        spark.read.parquet(*(files_after - files_before))
    ) == [(1, 3), (3000, 1)]

    current_df = table.merge(batch_df)
    assert get_input_files(table) == files_after
    assert (
        collect_sorted(current_df)
        == collect_sorted(spark.table(TABLE))
        == [(key, 3 if key == 1 else 1) for key in range(3001)]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["small", "large"])
def test_ranked_and_unranked_merges_write_same_rows(
    spark, warehouse, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    versions = list(
        itertools.product([None, "", "🛒"], [None, -0.0, 0.0, math.nan], [None, 1])
    )
    pairs = [*enumerate(itertools.product(versions, repeat=2)), (None, versions[:2])]
    schema = "id long, name string, size double, version int"
    first_df, second_df = (
        make_df(spark, schema, *((key, *pair[index]) for key, pair in pairs * 2))
        for index in (0, 1)
    )

    written_rows = []
    for table_name, ranked_by in (
        ("silver.combined", []),
        ("silver.ranked", ["version"]),
    ):
        table = KeyedTable(warehouse, table_name, ["id"], get_latest_records, ranked_by)
        for batch_df in (
            first_df,
            make_df(spark, schema),
            second_df,
            second_df.withColumn("id", F.col("id").cast("int")),
        ):
            table.merge(batch_df)
        written_rows.append(
            sorted(map(str, warehouse.read(table.layers_table).collect()))
        )
    assert written_rows[0] == written_rows[1]


def test_merge_compacts_small_layers_without_rewriting_large_layer(spark, table):
    files_before = get_input_files(table)
    for key in range(6):
        current_df = table.merge(
            make_df(spark, "id long, version int", (key, 2), (2999, 2 + key))
        )
    assert (
        files_before < get_input_files(table)
        and len(table.warehouse.partitions(table.layers_table)) <= 3
    )
    assert collect_sorted(current_df.filter("version > 1")) == [
        *((key, 2) for key in range(6)),
        (2999, 7),
    ]
    assert current_df.count() == 3000


def test_compaction_preserves_rows_with_one_scan_and_one_shuffle(
    spark, warehouse, no_broadcast, written_plans
):
    table = KeyedTable(warehouse, TABLE, ["id"], get_latest_records)
    for version in (3, 2, 1):
        table.append(
            make_df(
                spark,
                "id long, version int",
                (None, version),
                (0, version),
                (version, None),
            )
        )
    rows_before = collect_sorted(table.read())
    table.compact()
    assert len(warehouse.partitions(table.layers_table)) == 1
    assert (
        collect_sorted(table.read())
        == rows_before
        == [(None, 1), (None, 2), (None, 3), (0, 1), (1, None), (2, None), (3, None)]
    )
    assert [
        written_plans[-1].count(f") {operator}")
        for operator in ("Scan parquet", "Exchange")
    ] == [1, 1]


def test_small_batch_joins_only_rows_with_matching_keys(spark, table):
    batch_df = make_df(spark, "id long, version int", (1, 2), (1, 3), (-1, 1))
    assert collect_sorted(table.rows_to_join(batch_df), "id", "version") == [(1, 1)]


def test_snapshot_is_isolated_from_later_merges_and_other_warehouses(spark, table):
    snapshot_df = table.read()
    batch_df = make_df(spark, "id long, version int", (1, 2), (-1, 1))
    table.merge(batch_df)
    KeyedTable(Warehouse.fresh(spark), TABLE, ["id"], get_latest_records).merge(
        batch_df
    )
    assert collect_sorted(snapshot_df) == [(key, 1) for key in range(3000)]


def test_merging_empty_batch_is_noop(spark, warehouse):
    table = KeyedTable(warehouse, TABLE, ["id"], get_latest_records)
    empty_df = make_df(spark, "id long, version int")
    assert collect_sorted(table.merge(empty_df)) == []
    table.merge(make_df(spark, "id long, version int", (1, 1), (2, 1)))
    assert collect_sorted(table.merge(empty_df)) == [(1, 1), (2, 1)]
