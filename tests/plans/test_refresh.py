from dataclasses import dataclass, field

import pytest
from pyspark.sql import functions as F

from martflow.plans.market import loads
from martflow.plans.public_data.loads import refresh_public_data
from martflow.plans.refresh import raise_failures
from martflow.sources import ParquetFolder, StageArea, Warehouse
from tests.helpers import collect_sorted

MARKET_TABLES = (
    loads.CLEANED_PLACES_TABLE,
    loads.CLEANED_CENSUS_TABLE,
    loads.CLEANED_OUTLETS_TABLE,
    loads.MART_TABLE,
)


@dataclass(frozen=True)
class SpyFolderSource(ParquetFolder):
    """A source that records table reads and simulates a mid-scan failure for the tables in `breaking`."""

    breaking: tuple = ()
    asked_for: list = field(default_factory=list)

    def read(self, table):
        self.asked_for.append(table)
        df = super().read(table)
        is_before_failure = F.col(df.columns[0]) < 100
        return (
            df.filter(F.assert_true(is_before_failure, "connection lost").isNull())
            if table in self.breaking
            else df
        )


@pytest.fixture
def stages(spark, tmp_path):
    return StageArea(spark, str(tmp_path / "stages"), "csv")


def get_statuses(outcomes):
    return [outcome.status for outcome in outcomes]


def get_attempts_by_table(outcomes):
    return {
        outcome.table: [receipt.attempt for receipt in outcome.receipts.values()]
        for outcome in outcomes
    }


def test_resumed_run_matches_uninterrupted_run(spark, source, warehouse, stages):
    baseline_warehouse = Warehouse.fresh(spark)
    expected = [
        collect_sorted(df)
        for df in loads.load_cleaned(source, baseline_warehouse, *loads.TRANSFORMS)
    ]
    expected.append(collect_sorted(loads.build_mart_from_cleaned(baseline_warehouse)))

    failing_source = SpyFolderSource(spark, source.path, ("data_services",))
    initial_outcomes = loads.refresh_market(
        failing_source, warehouse, stages, run_id="day 1"
    )
    assert get_statuses(initial_outcomes) == ["loaded", "loaded", "failed", "skipped"]
    assert not warehouse.holds(loads.CLEANED_OUTLETS_TABLE) and not warehouse.holds(
        loads.MART_TABLE
    )

    healthy_source = SpyFolderSource(spark, source.path)
    resumed_outcomes = loads.refresh_market(
        healthy_source, Warehouse(spark, warehouse.root), stages, run_id="day 1"
    )
    assert healthy_source.asked_for == ["data_services"]
    assert get_attempts_by_table(resumed_outcomes) == {
        "favorite_place": [1, 1, 1],
        "demografi": [1, 1, 1],
        "data_services": [2, 2, 2],
        "market_datamart": [2],
    }
    assert [
        collect_sorted(warehouse.read(table)) for table in MARKET_TABLES
    ] == expected


def test_rerun_rebuilds_missing_outputs_and_new_run_reloads_all_tables(
    spark, source, warehouse, stages
):
    loads.refresh_market(source, warehouse, stages, run_id="day 1")
    spark.sql(f"DROP TABLE {loads.CLEANED_CENSUS_TABLE}")
    attempts_by_table = get_attempts_by_table(
        loads.refresh_market(source, warehouse, stages, run_id="day 1")
    )
    assert list(attempts_by_table.values()) == [[1, 1, 1], [1, 1, 2], [1, 1, 1], [2]]

    spy_source = SpyFolderSource(spark, source.path)
    loads.refresh_market(spy_source, warehouse, stages, run_id="day 2")
    assert sorted(spy_source.asked_for) == sorted(loads.TRANSFORMS)


def test_failed_table_load_preserves_existing_mart(spark, source, warehouse, stages):
    warehouse.replace(spark.range(1), loads.MART_TABLE)
    outcomes = loads.refresh_market(
        source, warehouse, stages, ["district", "demografi", "data_services"]
    )
    assert get_statuses(outcomes) == ["failed", "loaded", "loaded", "skipped"]
    assert collect_sorted(warehouse.read(loads.MART_TABLE)) == [
        (0,)
    ] and not warehouse.holds("silver.district")
    with pytest.raises(ExceptionGroup, match="district"):
        raise_failures(outcomes)


def test_remaining_public_tables_load_when_one_fails(spark, source, warehouse):
    failing_source = SpyFolderSource(spark, source.path, ("australian_accident",))
    with pytest.raises(ExceptionGroup, match="australian_accident"):
        refresh_public_data(failing_source, warehouse, StageArea.fresh(spark))
    loaded_tables = [
        table
        for table in sorted(failing_source.asked_for)
        if warehouse.holds(f"silver.{table}")
    ]
    assert loaded_tables == ["australian_population", "australian_property", "district"]
