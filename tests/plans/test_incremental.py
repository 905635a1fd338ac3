import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from martflow.plans.market import incremental
from martflow.plans.market.loads import CLEANED_CENSUS_TABLE
from martflow.sources import Warehouse
from tests.helpers import make_df, collect_sorted, make_source_df

STATE_LAYERS = f"{incremental.COUNTED_POIS_TABLE}__layers"


@pytest.fixture
def delivery(spark):
    """Return a factory that builds a POI batch from (id, month, district, tags) tuples."""

    def make_record(poi_id, month, district, tags="Retail"):
        attributes = {
            "poi_name": "Toko",
            "tags": tags,
            "source": "web",
            "address": "Jl. Mawar 1",
            "district": district,
        }
        return {
            "poi_id": poi_id,
            "updated_at": month and datetime(2024, month, 1),
            **attributes,
        }

    return lambda *rows: make_source_df(
        spark, "data_services", *(make_record(*row) for row in rows)
    )


@pytest.fixture
def with_census(spark, warehouse):
    warehouse.replace(
        make_df(
            spark, "Kecamatan string, Total_SES_A long", ("Gubeng", 10), ("EMPTY", 0)
        ),
        CLEANED_CENSUS_TABLE,
    )


def count_table_scans(table, plans):
    return len(re.findall(rf"Location: [^\n]*{table}", "".join(plans)))


def test_late_and_replayed_batches_do_not_overwrite_newer_records(warehouse, delivery):
    newer_df = delivery((1, 5, "new"), (1, 5, "new"), (2, 1, "a"), (3, 1, "dated"))
    older_df = delivery(
        (1, 2, "old"), (2, 1, "b"), (3, None, "undated"), (4, None, "N/A")
    )
    for batch_df in (newer_df, older_df, older_df):
        current_df = incremental.upsert_pois(warehouse, batch_df)
    assert collect_sorted(current_df, "poi_id", "district") == [
        (1, "new"),
        (2, "b"),
        (3, "dated"),
        (4, "N/A"),
    ]
    assert current_df.columns == newer_df.columns


def test_large_upsert_scans_source_and_target_once(
    source, warehouse, no_broadcast, written_plans
):
    for _ in range(2):
        incremental.upsert_pois(warehouse, source.read("data_services"))
    assert [
        count_table_scans(table, written_plans[1:])
        for table in ("data_services", "poi_current__layers")
    ] == [1, 1]


def test_moved_or_closed_outlets_are_subtracted_from_previous_district(
    warehouse, with_census, delivery
):
    mart_df = incremental.update_mart(
        warehouse, delivery((1, 1, "gubeng"), (2, 1, "Tandes"), (3, 1, "Rungkut"))
    )
    assert collect_sorted(mart_df) == [
        ("EMPTY", 0, 0),
        ("GUBENG", 10, 1),
        ("RUNGKUT", 0, 1),
        ("TANDES", 0, 1),
    ]

    changes_df = delivery(
        (1, 2, "Gubeng", "Office"), (2, 2, "Rungkut"), (3, None, "Elsewhere")
    )
    for _ in range(2):
        mart_df = incremental.update_mart(warehouse, changes_df)
        assert collect_sorted(mart_df) == [
            ("EMPTY", 0, 0),
            ("GUBENG", 10, 0),
            ("RUNGKUT", 0, 2),
        ]


def test_update_writes_only_changed_rows(warehouse, with_census, delivery):
    incremental.update_mart(warehouse, delivery((1, 1, "A"), (2, 1, "A"), (3, 2, "A")))
    initial_files = set(warehouse.read(STATE_LAYERS).inputFiles())
    incremental.update_mart(
        warehouse, delivery((1, 2, "B"), (1, 3, "C"), (2, 1, "A"), (3, 1, "late"))
    )

    state_df = warehouse.read(STATE_LAYERS)
    assert initial_files < set(state_df.inputFiles())
    assert collect_sorted(
        state_df.filter("layer = 2"), "poi_id", "counted_before", "district"
    ) == [(1, "A", "C")]


def test_out_of_order_batches_match_full_load(spark, source, warehouse, with_census):
    pois_df = source.read("data_services")
    for month_group in (2, 0, 3, 1, 0):
        in_group = F.coalesce(F.month("updated_at"), F.lit(0)) % 4 == month_group
        incremental_rows = collect_sorted(
            incremental.update_mart(warehouse, pois_df.filter(in_group))
        )
    full_load_warehouse = Warehouse.fresh(spark)
    full_load_warehouse.replace(
        warehouse.read(CLEANED_CENSUS_TABLE), CLEANED_CENSUS_TABLE
    )
    assert incremental_rows == collect_sorted(
        incremental.update_mart(full_load_warehouse, pois_df)
    )


def test_update_prunes_columns_and_keeps_state_bounded(
    warehouse, with_census, delivery, written_plans
):
    for month in range(1, 7):
        mart_df = incremental.update_mart(
            warehouse, delivery(*((poi_id, month, f"D{month}") for poi_id in range(50)))
        )
        assert warehouse.read(STATE_LAYERS).count() <= 100
    assert collect_sorted(mart_df.filter("total_poi > 0")) == [("D6", 0, 50)]
    non_compaction_plans = "".join(
        plan for plan in written_plans if "REBALANCE" not in plan
    )
    state_scans = re.findall(
        r"Location: [^\n]*poi_counted__layers.*?ReadSchema: (\S+)",
        non_compaction_plans,
        re.DOTALL,
    )
    assert state_scans and not any(
        "address" in read_schema for read_schema in state_scans
    )


def test_update_scans_large_batch_once(
    source, warehouse, with_census, no_broadcast, written_plans
):
    pois_df = source.read("data_services")
    for parity in (0, 1):
        incremental.update_mart(
            warehouse, pois_df.filter(F.col("poi_id") % 2 == parity)
        )
    assert count_table_scans("data_services", written_plans) == 2


def test_large_updates_handle_nulls_duplicates_and_empty_batches(
    warehouse, with_census, delivery, no_broadcast
):
    first_df = delivery(
        (None, 1, "A"),
        (1, None, "A"),
        (2, 1, "A"),
        (2, 1, "A"),
        (3, 1, None),
        (4, 1, "A"),
    )
    second_df = delivery(
        (None, 2, "B"), (1, None, "B"), (2, 2, None), (3, 2, "B"), (3, 2, "B")
    )
    for batch_df in (first_df, delivery(), second_df):
        mart_df = incremental.update_mart(warehouse, batch_df)
    assert collect_sorted(mart_df.filter("total_poi > 0")) == [("A", 0, 2), ("B", 0, 3)]


def test_timestamp_ties_are_broken_by_full_row_comparison(
    warehouse, with_census, delivery
):
    incremental.update_mart(
        warehouse, delivery((1, 1, "B"), (2, 1, "B"), (3, None, "B"))
    )
    mart_df = incremental.update_mart(
        warehouse, delivery((1, 1, "A"), (2, 1, "C"), (3, None, "C"))
    )
    assert collect_sorted(mart_df.filter("total_poi > 0")) == [("B", 0, 1), ("C", 0, 2)]


def test_mart_updates_after_outlet_count_drops_to_zero(
    warehouse, with_census, delivery
):
    for batch_df in (
        delivery(),
        delivery((1, 1, "Tandes")),
        delivery((1, 2, "Tandes", None)),
        delivery((2, 3, "Gubeng")),
    ):
        mart_df = incremental.update_mart(warehouse, batch_df)
    assert collect_sorted(mart_df) == [("EMPTY", 0, 0), ("GUBENG", 10, 1)]


def test_next_update_recovers_from_partial_failure(
    warehouse, with_census, delivery, monkeypatch
):
    incremental.update_mart(warehouse, delivery((1, 1, "A"), (2, 1, "A")))
    original_replace = warehouse.replace

    def fail_on_totals_write(df, table, *args):
        if table == incremental.OUTLET_TOTALS_TABLE:
            raise ConnectionError("cluster lost")
        return original_replace(df, table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "replace", fail_on_totals_write)
        incremental.update_mart(warehouse, delivery((1, 2, "B"), (2, 2, "B")))

    mart_df = incremental.update_mart(warehouse, delivery((2, 3, "C")))
    assert collect_sorted(mart_df.filter("total_poi > 0")) == [("B", 0, 1), ("C", 0, 1)]
