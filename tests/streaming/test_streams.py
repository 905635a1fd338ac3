import itertools
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martflow.plans.market.loads import CLEANED_CENSUS_TABLE, MART_TABLE
from martflow.streaming import bronze, feeds, listings, market
from tests.helpers import make_df, collect_sorted, make_source_table

SCHEMAS = {
    "favorite_place": feeds.PLACES_SCHEMA,
    "data_services": feeds.POIS_SCHEMA,
    "australian_property": feeds.LISTINGS_SCHEMA,
}


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a factory for functions that write one file per batch, then run the job on all available input."""
    input_dir = tmp_path / "inbox"
    file_ids = itertools.count()
    input_dir.mkdir()

    def make_ingest(table, job):
        def ingest(*batches):
            for rows in batches:
                pq.write_table(
                    make_source_table(table, rows),
                    input_dir / f"{next(file_ids)}.parquet",
                )
            job(
                feeds.read_parquet_stream(
                    spark, str(input_dir), SCHEMAS[table], files_per_batch=1
                ),
                warehouse,
            ).awaitTermination()

        return ingest

    return make_ingest


def fail_before_checkpoint_commit(warehouse, monkeypatch, method_name, ingest, rows):
    """Write a micro-batch to the warehouse, then fail before Spark commits it to the checkpoint."""
    original_write = getattr(warehouse, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cluster lost"
    ):
        patch.setattr(warehouse, method_name, write_then_fail)
        ingest(rows)


@pytest.mark.parametrize("table", SCHEMAS)
def test_declared_schemas_match_source_tables(spark, source, table):
    assert make_df(spark, SCHEMAS[table]).dtypes == source.read(table).dtypes


def test_raw_rows_are_ingested_exactly_once_with_batch_timestamp(warehouse, feed):
    ingest = feed("favorite_place", bronze.land_in_bronze)
    ingest([{"place_id": 1, "title": "N/A"}] * 2, [{"place_id": 2}])
    assert warehouse.read("bronze.favorite_place").count() == 3
    ingest()
    # An orphan file from a failed task is not in the sink's metadata log, so readers must ignore it.
    orphan_path = f"{warehouse.folder('bronze.favorite_place').removeprefix('file:')}/appended/orphan.parquet"
    pq.write_table(make_source_table("favorite_place", [{"place_id": 99}]), orphan_path)
    ingest([{"place_id": 3}])

    bronze_df = warehouse.read("bronze.favorite_place")
    assert collect_sorted(bronze_df, "place_id", "title") == [
        (1, "N/A"),
        (1, "N/A"),
        (2, None),
        (3, None),
    ]
    assert (
        len(
            set(collect_sorted(bronze_df.dropna(subset="extracted_at"), "extracted_at"))
        )
        == 3
    )


def test_mart_counts_each_outlet_row_once_after_batch_replay(
    spark, warehouse, feed, monkeypatch
):
    def make_outlet(district):
        return {
            "poi_id": 1,
            "poi_name": "Toko",
            "tags": "Retail",
            "source": "",
            "address": "x",
            "district": district,
        }

    warehouse.replace(
        make_df(spark, "Kecamatan string, Total_SES_A long", ("GUBENG", 10)),
        CLEANED_CENSUS_TABLE,
    )
    ingest = feed("data_services", market.follow_outlets)
    ingest([make_outlet("Gubeng")])
    assert collect_sorted(warehouse.read(MART_TABLE)) == [("GUBENG", 10, 1)]

    fail_before_checkpoint_commit(
        warehouse,
        monkeypatch,
        "replace",
        ingest,
        [make_outlet("Gubeng"), make_outlet("N/A")],
    )
    ingest([make_outlet("gubeng")])
    assert collect_sorted(warehouse.read(MART_TABLE)) == [
        (None, 0, 1),
        ("GUBENG", 10, 1),
        ("GUBENG", 10, 2),
    ]


def test_late_search_hit_updates_its_daily_total_without_rewriting_files(
    warehouse, feed, monkeypatch
):
    def make_search_hit(month):
        base_row = {
            "place_id": 1,
            "categories_0": "Cafe",
            "total_popular_time": 1000,
            "searchString": "restoran Surabaya",
        }
        return {"scrapedAt": month and datetime(2024, month, 1, 23, 59), **base_row}

    ingest = feed("favorite_place", market.follow_places)
    ingest([make_search_hit(1), make_search_hit(12), make_search_hit(None)])
    files_before = set(warehouse.read(market.DAILY_POPULARITY_TABLE).inputFiles())
    fail_before_checkpoint_commit(
        warehouse,
        monkeypatch,
        "replace_partitions",
        ingest,
        [make_search_hit(1), make_search_hit(1)],
    )
    ingest()

    totals_df = market.daily_popularity_table(warehouse).read()
    assert collect_sorted(totals_df) == [
        (date(2024, 1, 1), "Cafe", 3, 3000),
        (date(2024, 12, 1), "Cafe", 1, 1000),
    ]
    assert files_before < set(totals_df.inputFiles())


def test_listing_state_handles_late_rows_and_batch_replay(warehouse, feed, monkeypatch):
    def make_listing(listing_id, day, price):
        return {
            "listing_id": listing_id,
            "RunDate": f"2024-03-{day:02} 00:00:00",
            "price": price,
        }

    ingest = feed("australian_property", listings.follow_listings)
    ingest(
        [
            make_listing(1, 10, "$400"),
            make_listing(1, 10, "$450"),
            make_listing(1, 20, "UNDER OFFER"),
            make_listing(2, 5, None),
            make_listing(3, 32, "$1"),
        ]
    )
    late_rows = [
        make_listing(1, 2, "$300"),
        make_listing(1, 2, "$500"),
        make_listing(1, 1, ""),
    ]
    fail_before_checkpoint_commit(
        warehouse, monkeypatch, "replace_partitions", ingest, late_rows
    )
    ingest()

    assert collect_sorted(listings.read_listing_state(warehouse)) == [
        (1, datetime(2024, 3, 1), datetime(2024, 3, 20), 500, 450, True),
        (2, datetime(2024, 3, 5), datetime(2024, 3, 5), None, None, False),
    ]


def test_query_with_processing_time_trigger_stays_active(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = bronze.land_in_bronze(
        feeds.read_parquet_stream(spark, str(input_dir), feeds.PLACES_SCHEMA),
        warehouse,
        every="100 milliseconds",
    )
    try:
        make_df(spark, "place_id long", (1,)).write.mode("append").parquet(
            str(input_dir)
        )
        query.processAllAvailable()
        assert query.isActive and warehouse.read("bronze.favorite_place").count() == 1
    finally:
        query.stop()
