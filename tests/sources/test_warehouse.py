import pytest
from pyspark.sql import functions as F

from martflow import files
from martflow.sources import Warehouse
from martflow.sources.warehouse import RETAINED_VERSIONS
from tests.helpers import make_df, collect_sorted

TABLE = "layer.things"


def test_replace_creates_database_and_overwrites_data_and_schema(spark, warehouse):
    warehouse.replace(make_df(spark, "id int, old string", (1, "a")), TABLE)
    assert collect_sorted(
        warehouse.replace(make_df(spark, "id int, old string", (2, "b")), TABLE)
    ) == [(2, "b")]
    warehouse.replace(
        make_df(spark, "`Persons (no.)` double, `Kab/Kota` string", (0.5, "c")), TABLE
    )
    assert spark.table(TABLE).dtypes == [
        ("Persons (no.)", "double"),
        ("Kab/Kota", "string"),
    ]
    assert collect_sorted(spark.table(TABLE)) == [(0.5, "c")]


def test_failed_load_preserves_existing_table(spark, warehouse):
    warehouse.replace(spark.range(2), TABLE)
    with pytest.raises(Exception, match="broken"):
        warehouse.replace(
            spark.range(99).filter(F.assert_true(F.col("id") < 98, "broken").isNull()),
            TABLE,
        )
    assert collect_sorted(warehouse.read(TABLE)) == [(0,), (1,)]


def test_self_overwrite_keeps_previous_snapshot_readable(spark, warehouse):
    previous_df = warehouse.replace(spark.range(3), TABLE)
    assert warehouse.replace(previous_df.filter("id > 0"), TABLE).count() == 2
    assert previous_df.count() == 3


def test_warehouse_owns_only_tables_under_its_root(spark, warehouse, tmp_path):
    warehouse.replace(spark.range(1), TABLE)
    assert warehouse.holds(TABLE) and Warehouse(spark, warehouse.root).holds(TABLE)
    assert not warehouse.holds("layer.absent") and not Warehouse(
        spark, str(tmp_path / "other")
    ).holds(TABLE)


def test_persistent_warehouses_cannot_read_or_overwrite_each_others_tables(
    spark, tmp_path
):
    production, staging = (
        Warehouse(spark, str(tmp_path / root)) for root in ("production", "staging")
    )
    production.replace(spark.range(3), "apart.things")
    with pytest.raises(LookupError, match="does not hold"):
        staging.read("apart.things")
    with pytest.raises(LookupError, match="does not hold"):
        staging.query("SELECT (SELECT count(*) FROM spark_catalog.`apart`.Things)")
    with pytest.raises(Exception, match="NOT_FOUND"):
        staging.query("SELECT * FROM things", "apart")
    with pytest.raises(ValueError, match="another lasting warehouse"):
        staging.replace(spark.range(10), "apart.things")
    assert production.read("apart.things").count() == 3


def test_partitioned_table_swap_keeps_table_available_and_preserves_previous_snapshot(
    spark, warehouse, monkeypatch
):
    previous_df = warehouse.replace(
        make_df(spark, "n int, p string", (1, "a"), (1, "b")), TABLE, "p"
    )
    original_sql, existence_checks = spark.sql, []

    def sql_spy(*args):
        result = original_sql(*args)
        existence_checks.append(spark.catalog.tableExists(TABLE))
        return result

    monkeypatch.setattr(spark, "sql", sql_spy)
    current_df = warehouse.replace(
        make_df(spark, "n int, p string", (2, "b"), (2, "c")), TABLE, "p"
    )
    assert existence_checks and all(existence_checks)
    assert (collect_sorted(previous_df), collect_sorted(current_df)) == (
        [(1, "a"), (1, "b")],
        [(2, "b"), (2, "c")],
    )


@pytest.mark.parametrize(
    "root, table", [("plain", "layer.parts"), ("it's 100% odd", "layer.odd_parts")]
)
def test_partitions_are_overwritten_added_and_dropped_individually(
    spark, tmp_path, root, table
):
    warehouse = Warehouse(spark, str(tmp_path / root))

    def load_partitions(*rows, **options):
        return collect_sorted(
            warehouse.replace_partitions(
                make_df(spark, "n int, p string", *rows), table, "p", **options
            )
        )

    load_partitions((1, "a"), (1, "b:c"), (1, "d"))
    assert load_partitions((2, "b:c"), (2, "e")) == [
        (1, "a"),
        (1, "d"),
        (2, "b:c"),
        (2, "e"),
    ]
    assert warehouse.superseded(table) == []
    assert load_partitions((3, "a"), covers=lambda value: value < "e") == [
        (2, "e"),
        (3, "a"),
    ]
    assert warehouse.superseded(table) == [f"{warehouse.folder(table)}/v1"]
    assert load_partitions((4, "e"), (4, "f"), covers=lambda value: True) == [
        (4, "e"),
        (4, "f"),
    ]
    with pytest.raises(ValueError, match="columns"):
        warehouse.replace_partitions(make_df(spark, "other int, p string"), table, "p")


def test_table_missing_from_catalog_is_not_silently_recreated(spark, warehouse):
    assert warehouse.is_new(TABLE)
    df = warehouse.replace(make_df(spark, "n int, p string", (1, "a")), TABLE, "p")
    spark.sql(f"DROP TABLE {TABLE}")
    with pytest.raises(LookupError, match="does not know"):
        warehouse.replace_partitions(df, TABLE, "p")


def test_temporary_warehouse_cannot_overwrite_persistent_table(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).replace(spark.range(2), "layer.lasting")
    with pytest.raises(ValueError, match="lasting warehouse"):
        Warehouse.fresh(spark).replace(spark.range(5), "layer.lasting")
    assert spark.table("layer.lasting").count() == 2


def test_job_deletes_only_its_own_old_versions(spark, warehouse):
    warehouse.replace(spark.range(1), TABLE)
    next_job_warehouse = Warehouse(spark, warehouse.root)
    for row_count in range(RETAINED_VERSIONS + 2):
        next_job_warehouse.replace(spark.range(row_count), TABLE)

    remaining_versions = files.list_versions(spark, warehouse.folder(TABLE))
    assert [path.rpartition("/")[2] for path in remaining_versions] == [
        "v1",
        "v4",
        "v5",
        "v6",
    ]
    assert next_job_warehouse.superseded(TABLE) == remaining_versions[:-1]


def test_recovers_from_interrupted_schema_change(spark, warehouse):
    warehouse.replace(spark.range(2), TABLE)
    spark.sql(f"ALTER TABLE {TABLE} RENAME TO {TABLE}__incoming")
    assert warehouse.holds(TABLE) and warehouse.read(TABLE).count() == 2


def test_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    warehouse.ensure_schema("theirs")
    spark.range(2).write.saveAsTable("theirs.things")
    with pytest.raises(ValueError, match="managed"):
        warehouse.replace(spark.range(5), "theirs.things")
    assert spark.table("theirs.things").count() == 2


@pytest.mark.parametrize(
    "name", ["things", "a.b.c", "layer.../up", "layer.x; SELECT 1"]
)
def test_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.replace(spark.range(1), name)
