import bisect
from datetime import date

import pytest

from martflow.operators.projection import MissingColumnsError
from martflow.plans.public_data import (
    accidents,
    areas,
    cleaning,
    listings,
    loads,
    queries,
)
from tests.helpers import data_dir, collect_sorted, run_in_duckdb, make_source_df


@pytest.fixture
def sightings(spark):
    """Return a factory that builds listings from (id, scrape time, price) tuples."""
    columns = ("listing_id", "RunDate", "price")
    return lambda *rows: make_source_df(
        spark, "australian_property", *(dict(zip(columns, row)) for row in rows)
    )


def test_clean_accidents_accepts_database_column_names(source):
    victims_df = source.read("australian_accident")
    spaced_names_df = victims_df.toDF(
        *(column.replace("_", " ") for column in victims_df.columns)
    )
    assert (
        cleaning.clean_accidents(spaced_names_df).schema
        == cleaning.clean_accidents(victims_df).schema
    )
    with pytest.raises(MissingColumnsError, match="SA4_Name_2016"):
        cleaning.clean_accidents(victims_df.drop("SA4_Name_2016"))


def test_unparseable_scrape_time_fails_load_and_preserves_table(warehouse, sightings):
    valid_row = (1, "2024-01-05 08:00:00", "$450,000")
    loads.load_with_timestamp(
        cleaning.clean_property(sightings(valid_row)), warehouse, "listings"
    )
    with pytest.raises(Exception, match="unreadable time"):
        loads.load_with_timestamp(
            cleaning.clean_property(sightings(valid_row, (2, "last week", "$1"))),
            warehouse,
            "listings",
        )
    assert collect_sorted(warehouse.read("silver.listings"), "listing_id", "price") == [
        (1, 450_000)
    ]


def test_backfill_overwrites_only_partitions_in_date_range(warehouse, sightings):
    def make_daily_listings(price, *days):
        return sightings(*((day, f"2024-03-{day:02} 23:59:59", price) for day in days))

    loads.backfill_listings(make_daily_listings("$1", 1, 2, 3, 5), warehouse)
    daily_df = loads.backfill_listings(
        make_daily_listings("$2", 1, 2, 2, 4, 5, 32),
        warehouse,
        date(2024, 3, 2),
        date(2024, 3, 4),
    )
    prices = [
        (run_date.day, price)
        for run_date, price in collect_sorted(daily_df, "run_date", "price")
    ]
    assert prices == [(1, 1), (2, 2), (2, 2), (4, 2), (5, 1)]


def test_quarantining_undated_listings_is_idempotent(warehouse, sightings):
    listings_df = sightings(
        (1, "2024-03-01 00:00:00", "$1"),
        (2, "2024-02-30 00:00:00", "$1"),
        (3, None, "$1"),
    )
    for _ in range(2):
        assert collect_sorted(
            loads.quarantine_undated(listings_df, warehouse), "listing_id"
        ) == [(2,), (3,)]
        assert collect_sorted(
            loads.backfill_listings(listings_df, warehouse), "listing_id"
        ) == [(1,)]


def test_snapshot_changes_compares_sets_of_raw_price_strings(sightings):
    previous = "2024-01-05 08:00:00"
    current = "2024-01-19 09:00:00"
    listings_df = sightings(
        (1, previous, "$1"),
        (1, previous, None),
        (1, current, None),
        (1, current, "$1"),
        (1, current, "$1"),
        (2, previous, "$1"),
        (2, current, "$1"),
        (2, current, "$1 "),
        (3, previous, None),
        (4, current, None),
        (5, "2024-01-12", "$1"),
    )
    assert collect_sorted(listings.snapshot_changes(listings_df)) == [
        (date(2024, 1, 19), date(2024, 1, 5), 1, 1, 1, 1)
    ]


def test_monthly_trend_fills_missing_months(spark):
    months = [(1900, 1), (2100, 12), (2101, 1), (2000, 13)]
    victims = (
        {"Crash_ID": 1, "Year": year, "Month": month, accidents.AREA: "x"}
        for year, month in months
    )
    series = collect_sorted(
        accidents.monthly_trend(make_source_df(spark, "australian_accident", *victims))
    )
    assert len(series) == len({month for _, month, *_ in series}) == 201 * 12
    assert [series[index][2:] for index in (0, 11, 12, -1)] == [
        (1, 1, None),
        (0, 1, None),
        (0, 0, 1),
        (1, 1, 0),
    ]


def test_population_growth_uses_revisions_and_keeps_missing_values_null(spark):
    raw_counts = [
        (2020, "50"),
        (2021, "1,100.9"),
        (2022, "-"),
        (2023, "7"),
        (2025, "9"),
        (2020, "1,000"),
    ]
    raw_counts += [(2021, "closing note")] * 6
    rows = (
        {"row_id": row_id, "Code": "A", "Year": year, "Persons_no": text}
        for row_id, (year, text) in enumerate(raw_counts)
    )
    growth_df = areas.population_growth(
        make_source_df(spark, "australian_population", *rows)
    )
    assert collect_sorted(growth_df, "year", "persons", "change", "growth") == [
        (2020, 1000, None, None),
        (2021, 1100, 100, 0.1),
        (2022, None, None, None),
        (2023, 7, None, None),
        (2025, 9, None, None),
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark):
    groups = run_in_duckdb(
        data_dir("sf0.1"),
        """SELECT state, property_type, list(amount ORDER BY amount) AS amounts
           FROM sightings WHERE amount IS NOT NULL GROUP BY ALL""",
        with_terms=True,
    ).to_pylist()
    estimates = {
        row[:2]: row
        for row in queries.approx_price_quantiles(
            spark, str(data_dir("sf0.1"))
        ).collect()
    }
    assert len(estimates) == len(groups)
    for group in groups:
        row, amounts = (
            estimates[group["state"], group["property_type"]],
            group["amounts"],
        )
        assert row.sightings == len(amounts)
        for column, quantile in listings.ESTIMATED_QUANTILES.items():
            min_rank = bisect.bisect_left(amounts, row[column]) + 1
            max_rank = bisect.bisect_right(amounts, row[column])
            tolerance = 0.005 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
