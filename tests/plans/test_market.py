import pytest
from pyspark.sql import functions as F

from martflow.plans.market import census, mart, outlets, queries
from tests.helpers import (
    data_dir,
    make_df,
    get_physical_plan,
    collect_sorted,
    run_in_duckdb,
)


@pytest.fixture
def cleaned(spark):
    ses_df = make_df(
        spark,
        "Kecamatan string, Total_SES_A long",
        ("GUBENG", 10),
        ("GUBENG", 5),
        ("Tandes", 7),
    )
    outlet_rows = [
        ("Gubeng", "a"),
        ("Gubeng", "b"),
        ("GUBENG", "c"),
        ("Tandes", "d"),
        ("Rungkut", None),
        (None, "e"),
    ]
    return ses_df, make_df(spark, "district string, poi_name string", *outlet_rows)


def test_class_a_total_is_repeated_for_each_district_case_variant(cleaned):
    assert collect_sorted(mart.market_datamart(*cleaned)) == [
        (None, 0, 1),
        ("GUBENG", 15, 1),
        ("GUBENG", 15, 2),
        ("RUNGKUT", 0, 0),
        ("TANDES", 0, 1),
        ("Tandes", 7, 0),
    ]


def test_merge_case_returns_one_row_per_district(cleaned):
    merged_df = mart.market_datamart(*cleaned, merge_case=True)
    assert collect_sorted(merged_df) == [
        (None, 0, 1),
        ("GUBENG", 15, 3),
        ("RUNGKUT", 0, 0),
        ("TANDES", 7, 1),
    ]


@pytest.mark.parametrize(
    "query, name, descending, nulls_first",
    [
        (queries.market_datamart, "kecamatan", False, False),
        (queries.market_datamart_merged_case, "kecamatan", False, False),
        (queries.category_popularity, "total_popular_time", True, False),
        (queries.ses_by_district, "Total_SES_A", True, False),
        (queries.census_projection, "Jumlah_SES_A", True, True),
    ],
)
def test_reports_have_expected_sort_order(
    spark, source, query, name, descending, nulls_first
):
    values = [row[name] for row in query(spark, source.path).collect()]
    non_nulls = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    nulls = [None] * values.count(None)
    assert values == (nulls + non_nulls if nulls_first else non_nulls + nulls)


def test_mart_pushes_down_filters_and_prunes_columns(source):
    ses_df = census.ses_by_district(census.readable_census(source.read("demografi")))
    plan = get_physical_plan(
        mart.market_datamart(ses_df, outlets.retail_pois(source.read("data_services")))
    )
    assert "StringContains(tags,Retail)" in plan and "IsNotNull(source)" in plan
    assert "WKT" not in plan and "latitude" not in plan


@pytest.fixture
def hits(spark):
    """Return search hits with the operational database's column names."""
    rows = [
        ("Cafe", 1000, "restoran Surabaya"),
        ("Cafe", 2000, "perbelanjaan Surabaya"),
        ("N/A", 4000, "restoran Surabaya"),
        ("Cafe", 999, "restoran Surabaya"),
        ("Cafe", None, "restoran Surabaya"),
        ("Cafe", 8000, "restoran Surabaya "),
        ("Cafe", 8000, "Restoran Surabaya"),
        ("Cafe", 8000, "it's 100%"),
        ("Cafe", 8000, "it's 100 shops"),
    ]
    return make_df(
        spark,
        "`categories/0` string, `total popular time` long, searchString string",
        *rows,
    )


def test_outlet_estimates_are_within_five_percent(spark):
    exact_counts = run_in_duckdb(
        data_dir("sf0.1"),
        """SELECT upper(trim(province, ' ')) AS name, count(*) AS n, count(DISTINCT poi_id) AS ids
           FROM retail WHERE province NOT IN (FROM tokens) GROUP BY ROLLUP (name)""",
        with_terms=True,
    ).to_pylist()
    estimates = {
        row.province: row
        for row in queries.approx_outlet_counts(spark, str(data_dir("sf0.1"))).collect()
    }
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        row = estimates[expected["name"]]
        assert (row.level, row.retail_rows) == (
            "all" if row.province is None else "province",
            expected["n"],
        )
        assert row.approx_outlets == pytest.approx(expected["ids"], rel=0.05, abs=2)


def test_outlet_counts_include_grand_total_for_empty_input(source):
    assert collect_sorted(
        outlets.approx_outlet_counts(source.read("data_services").limit(0))
    ) == [("all", None, 0, 0)]


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    row_count, bucket = 400_000, F.col("id") % 10_000
    name = (
        F.when(bucket < 20, " just enough")
        .when(bucket < 29, "too few")
        .when(bucket < 3029, "Big")
        .otherwise(F.hex("id"))
    )
    pois_df = spark.range(row_count, numPartitions=30).select(
        name.alias("poi_name"),
        *(F.lit("Retail").alias(column) for column in ("source", "tags", "address")),
    )
    counts_by_name = dict(outlets.frequent_outlet_names(pois_df).collect())
    assert counts_by_name == pytest.approx(
        {"JUST ENOUGH": 0.002 * row_count, "BIG": 0.3 * row_count},
        abs=0.00025 * row_count,
    )
