from martflow.functions import prices
from tests.helpers import assert_maps


def test_plain_amount_accepts_only_dollar_sign_commas_and_up_to_twelve_digits(spark):
    invalid_prices = [
        None,
        "",
        "$",
        "$,",
        "450000",
        " $450,000",
        "$450,000\n",
        "$450,000.00",
        "$1m",
        "$1,000,000,000,000",
    ]
    valid_prices = {
        "$450,000": 450000,
        "$0": 0,
        "$,4,,5,": 45,
        "$999,999,999,999": 999_999_999_999,
    }
    assert_maps(
        spark, prices.plain_amount, valid_prices | dict.fromkeys(invalid_prices)
    )


def test_quoted_amounts_are_exact_and_skip_dates(spark):
    expected = {
        "$1.2m": [1_200_000],
        "$500K-$530K": [500_000, 530_000],
        "$520 per week": [520],
        "450000": [450_000],
        "Guide $565,000 – $665,000, auction 28/12/2024 11:00": [565_000, 665_000],
        "$2.5 or $2.4999999999 or $1.0000005M": [3, 2, 1_000_001],
        "$7. Call": [7],
        f"${2**63 - 1} ${2**63} $9,999,999,999,999m ${'9' * 50}": [
            2**63 - 1,
            None,
            None,
            None,
        ],
        "x" * 50_000 + " $9k": [9_000],
        "Auction 12/11": [],
        "$ 5": [],
        None: None,
    }
    assert_maps(spark, prices.quoted_amounts, expected)


def test_stripping_non_digits_distorts_ranges_decimals_and_suffixes(spark):
    distorted = [
        "$1.2m",
        "$650k",
        "$650K",
        "$500,000 - $550,000",
        "$450,000.00",
        "1" * 19,
        "$5\n6",
    ]
    undistorted = ["Offers over $480,000", "450000", "$520 per week", "1" * 18, "$5 m"]
    assert_maps(
        spark,
        prices.is_distorted_by_stripping,
        dict.fromkeys(distorted, True) | dict.fromkeys(undistorted, False),
    )
    assert_maps(
        spark, prices.has_digit, {"$1": True, "Contact agent": False, None: False}
    )
