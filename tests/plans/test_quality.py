import pytest

from martflow.plans.quality import census, integrity, prices, queries
from martflow.plans.quality.addresses import standardize_addresses
from tests.helpers import data_dir, make_df, collect_sorted, make_source_df


def test_each_census_record_is_either_accepted_or_quarantined(source, warehouse):
    census_df = source.read("demografi")
    violations_df = census.validate_census(census_df, warehouse)
    rejected_df = warehouse.read("quarantine.demografi")
    accepted_df = warehouse.read("silver.demografi_accepted")
    assert collect_sorted(
        rejected_df.drop("reason").unionByName(accepted_df)
    ) == collect_sorted(census_df)
    assert (
        collect_sorted(rejected_df, "objectid")
        == sorted(set(collect_sorted(violations_df, "objectid")))
        != []
    )


def test_extreme_counts_are_flagged_without_overflow_errors(spark):
    count_columns = [
        census.POPULATION,
        census.CLASS_A,
        census.CLASS_A1,
        census.CLASS_A2,
        census.CLASS_B,
    ]
    duplicate_rows = (
        {"objectid": object_id, **dict.fromkeys(count_columns, 2**63 - 1)}
        for object_id in (2, 1)
    )
    flagged_df = census.with_rule_violations(
        make_source_df(spark, "demografi", *duplicate_rows)
    )
    violations = "missing_place,class_a_split,exceeds_population"
    assert collect_sorted(flagged_df, "objectid", "reason") == [
        (1, violations),
        (2, f"{violations},repeated_village"),
    ]


def test_quarantines_raw_invalid_listings_and_cleans_valid_ones(spark, warehouse):
    valid_date = "2024-01-05 08:00:00"
    cases = [
        ("last week", None),
        (None, "$1"),
        (valid_date, "Contact agent"),
        (valid_date, "$1.2m"),
        (valid_date, "Over $480,000"),
    ]
    rows = (
        {"listing_id": listing_id, "RunDate": run_date, "price": price}
        for listing_id, (run_date, price) in enumerate(cases)
    )
    listings_df = make_source_df(spark, "australian_property", *rows)

    rejected_df = prices.load_valid_listings(listings_df, warehouse)
    assert rejected_df.columns == [*listings_df.columns, "reason"]
    reasons = [
        reason for _, reason in collect_sorted(rejected_df, "listing_id", "reason")
    ]
    assert reasons == ["bad_run_date", "bad_run_date", "no_price", "distorted_price"]
    assert collect_sorted(
        warehouse.read("silver.australian_property_accepted"), "listing_id", "price"
    ) == [(4, 480_000)]


def test_referential_integrity_reports_first_violation_per_row(spark):
    orders_df, line_items_df = integrity.check_referential_integrity(
        make_df(spark, "o_orderkey long, o_custkey long", (1, 10), (2, 99), (3, None)),
        make_df(
            spark,
            "l_orderkey long, l_partkey long",
            (1, 7),
            (1, 7),
            (1, 8),
            (1, None),
            (2, 8),
            (3, 7),
            (4, 8),
        ),
        make_df(spark, "c_custkey long", (10,)),
        make_df(spark, "p_partkey long", (7,)),
    )
    assert collect_sorted(orders_df) == [
        (1, 10, None),
        (2, 99, "no_customer"),
        (3, None, "no_customer"),
    ]
    expected_reasons = [
        "no_part",
        None,
        None,
        "no_part",
        "rejected_order",
        "rejected_order",
        "no_order",
    ]
    assert [reason for *_, reason in collect_sorted(line_items_df)] == expected_reasons


@pytest.fixture
def standardized(spark):
    """Return a function that maps addresses to their standardized rows. All test addresses are synthetic."""

    def standardize(*addresses):
        rows = standardize_addresses(
            make_df(spark, "address string", *zip(addresses))
        ).collect()
        return {row.address: row for row in rows}

    return standardize


def test_spelling_variants_standardize_to_same_address(standardized):
    rows = standardized(
        "Jl. Mawar Raya No. 5",
        "  jalan MAWAR  raya nomor 05 ",
        "JLN.Mawar Raya, no:5",
        "Jl Mawar Raya 5",
        "Jl. Mawar Raya No. 5\nPintu samping",
        "Dekat pasar, Jl. Mawar Raya No.5 belok kiri",
    )
    for row in rows.values():
        assert (row.standard_address, row.address_status) == (
            "Jalan Mawar Raya No. 5",
            "complete",
        )


def test_standardization_parses_address_components_and_is_idempotent(standardized):
    expected = {
        'Ruko "Biru", Jl. Mawar No. 12a, blk c3\r\nLt. dasar': "Ruko Biru, Jalan Mawar No. 12A, Blok C3, Lantai Dasar",
        "Jl. Mawar No. 7-9, RT 03/RW 07 Kav. 4\\5\\": "Jalan Mawar No. 7-9, Kavling 4/5, RT 3/RW 7",
        "Jl. 17 Agustus 8, rt.1/2": "Jalan 17 Agustus No. 8, RT 1/RW 2",
        "Jl. Nomi Blok A No. 3 Unit 2": "Jalan Nomi No. 3, Blok A, Unit 2",
        "Jl. Pintu Air No. 1": "Jalan Pintu Air No. 1",
        "Jl. Kalimantan 2 No. 5": "Jalan Kalimantan 2 No. 5",
        "Jl. Raya Bogor Km 30": "Jalan Raya Bogor Km 30",
        "Jl.Raya Bogor kilometer 12,5 nmr 4": "Jalan Raya Bogor Km 12.5 No. 4",
        "Jl. Raya Pagar Alam No. 5": "Jalan Raya Pagar Alam No. 5",
        "Jl. Kertajaya Gg. V No. 12": "Jalan Kertajaya Gang V No. 12",
        "Jl. Mawar RT 03/RW 07 No. 5": "Jalan Mawar No. 5, RT 3/RW 7",
        "Jl. Belakang Pasar No. 16-c": "Jalan Belakang Pasar No. 16C",
        "gg. melati iii": "Gang Melati III",
    }
    expected |= {
        standard_address: standard_address for standard_address in expected.values()
    }
    rows = standardized(*expected)
    assert {address: row.standard_address for address, row in rows.items()} == expected
    assert {row.remarks for row in rows.values()} == {None}


def test_placeholders_and_directions_are_not_parsed_as_addresses(standardized):
    expected = {
        None: "missing",
        **dict.fromkeys(
            ["", " ", "-", " N/A", "none", "1.#QNAN", "Tidak ada", "0"], "stand_in"
        ),
        **dict.fromkeys(
            ["jalan lurus, belok kiri", "gang belakang pasar", "masuk gang biru"],
            "directions",
        ),
        **dict.fromkeys(
            [
                "Jl. -",
                "Jl. N/A",
                "Jl. tidak ada",
                "Jalan Belum Ada No. 1",
                "Jl. - No. -",
            ],
            "stand_in",
        ),
        **dict.fromkeys(
            ["masuk jalan kecil 50 belok kiri", "jalan ke arah pasar, belok kiri"],
            "directions",
        ),
        "Jl. Raya Bogor Km 30": "street_only",
        "Pasar Baru": "unrecognized",
        "Jl. Mawar dekat pasar": "street_only",
        "Jl. Mawar sebelah rumah no. 5": "street_only",
    }
    rows = standardized(*expected)
    assert {address: row.address_status for address, row in rows.items()} == expected
    assert {row.standard_address for row in rows.values()} == {
        None,
        "Jalan Mawar",
        "Jalan Raya Bogor Km 30",
    }


def test_long_directions_are_preserved_in_remarks(standardized):
    directions = " ".join(["belok kiri, masuk gang biru"] * 2000)
    for row in standardized(
        f"Jl. Mawar No. 5 {directions}", f"{directions}, Jl. Mawar No. 5"
    ).values():
        assert (row.standard_address, row.remarks) == ("Jalan Mawar No. 5", directions)


def test_every_source_address_with_a_street_is_complete(spark):
    rows = queries.poi_address_standardization(spark, str(data_dir("sf0.01"))).collect()
    for row in rows:
        assert (row.address_status == "complete") == (" No. " in (row.address or ""))
        if row.address_status == "complete":
            assert (
                f"{row.street.removeprefix('Jalan ')} No. {row.house_number}"
                in row.address
            )
    assert {row.address_status for row in rows} == {"complete", "stand_in", "missing"}


def test_submitted_addresses_resolve_to_one_street_and_number_per_outlet(spark):
    submissions_df = standardize_addresses(
        spark.read.parquet(str(data_dir("sf0.01") / "poi_submissions.parquet"))
    )
    parsed_addresses = {
        row
        for row in collect_sorted(submissions_df, "poi_id", "street", "house_number")
        if row[1]
    }
    assert (
        len(parsed_addresses) == len({poi_id for poi_id, _, _ in parsed_addresses}) > 0
    )
