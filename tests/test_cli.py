import shlex

import pytest

from martflow.cli import main
from martflow.plans.market.incremental import CURRENT_MART_TABLE, CURRENT_POIS_TABLE
from martflow.streaming.listings import LISTING_STATE_TABLE
from tests.helpers import collect_sorted


@pytest.fixture
def run(source, warehouse, tmp_path, capsys):
    """Return a function that substitutes path placeholders in a CLI command, runs it and returns its stdout."""
    placeholder_paths = {
        "SOURCE": source.path,
        "ROOT": warehouse.root,
        "FOLDER": str(tmp_path / "folder"),
    }

    def run_command(command_line):
        main([placeholder_paths.get(arg, arg) for arg in shlex.split(command_line)])
        return capsys.readouterr().out

    return run_command


def test_ingest_and_copy_commands_create_tables(run, warehouse):
    assert "extracted_at" in run(
        "ingest district --source SOURCE --target ROOT --run-time 2024-12-14T07:00+07:00"
    )
    run("""copy --manifest '["part"]' --source SOURCE --target ROOT""")
    run("staged-copy district --source SOURCE --target ROOT --stages FOLDER")
    assert all(
        map(warehouse.holds, ["bronze.district", "bronze.part", "silver.district"])
    )


def test_refresh_and_incremental_commands_load_tables(run, warehouse):
    assert "market_datamart" in run(
        "refresh-market --source SOURCE --target ROOT --stages FOLDER --stage-format csv"
    )
    assert "australian_property" in run(
        "refresh-public --source SOURCE --target ROOT --stages FOLDER"
    )
    run("upsert-pois data_services --source SOURCE --warehouse ROOT")
    run("update-mart data_services --source SOURCE --warehouse ROOT")
    assert warehouse.holds(CURRENT_POIS_TABLE) and warehouse.holds(CURRENT_MART_TABLE)


def test_command_fails_when_table_load_fails(run):
    with pytest.raises(ExceptionGroup, match="district"):
        run(
            """refresh-market --source SOURCE --target ROOT --stages FOLDER --manifest '["district"]'"""
        )


def test_backfill_reports_processed_dates(run):
    output = run(
        "backfill --source SOURCE --warehouse ROOT --first-day 2024-05-01 --last-day 2024-05-31"
    )
    assert "2024-05-" in output and "2024-06-" not in output


def test_follow_command_ingests_stream(run, source, warehouse, tmp_path):
    source.read("australian_property").write.parquet(str(tmp_path / "folder"))
    run("follow listings --inbox FOLDER --warehouse ROOT")
    assert warehouse.read(LISTING_STATE_TABLE).count() > 0


def test_sql_results_can_be_stored_and_old_versions_listed(run, warehouse):
    for value in (1, 2):
        run(
            f"sql source 'SELECT DISTINCT {value} AS n FROM district' --source SOURCE --target ROOT --into gold.n"
        )
    assert collect_sorted(warehouse.read("gold.n")) == [(2,)]
    assert (
        run("superseded gold.n --warehouse ROOT")
        == f"{warehouse.folder('gold.n')}/v1\n"
    )


def test_query_command_writes_full_result(spark, run, source, tmp_path):
    assert "price_low" in run(
        "query property_price_ranges --source SOURCE --output FOLDER"
    )
    assert (
        spark.read.parquet(str(tmp_path / "folder")).count()
        == source.read("australian_property").count()
    )
