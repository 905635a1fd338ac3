from datetime import datetime

import pytest

from martflow.functions.times import real_time, to_timestamp
from tests.helpers import assert_maps, evaluate

SAMPLE_TIMESTAMP = datetime(2022, 5, 27, 15, 54, 5)


def test_to_timestamp_parses_iso_strings_and_preserves_null(spark):
    expected = {
        "2022-05-27 15:54:05": SAMPLE_TIMESTAMP,
        "2022-05-27T15:54:05": SAMPLE_TIMESTAMP,
        "2022-05-27": datetime(2022, 5, 27),
    }
    assert_maps(spark, to_timestamp, expected | {None: None})


def test_to_timestamp_accepts_custom_format(spark):
    assert_maps(
        spark,
        lambda col: to_timestamp(col, "dd/MM/yyyy HH:mm:ss"),
        {"27/05/2022 15:54:05": SAMPLE_TIMESTAMP},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_timestamp_raises_on_invalid_input_regardless_of_ansi_mode(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="unreadable time: 'junk'"):
        evaluate(spark, to_timestamp, ["junk"])


def test_real_time_requires_exact_format_and_valid_datetime(spark):
    invalid_values = [
        None,
        "",
        "2023-02-29 00:00:00",
        "2024-13-01 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2024-1-1 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01",
        "2024-01-01 00:00:00\n",
    ]
    assert_maps(
        spark,
        real_time,
        {"2024-02-29 00:00:00": datetime(2024, 2, 29)} | dict.fromkeys(invalid_values),
    )


def test_real_time_accepts_timestamp_in_session_time_zone_dst_gap(spark, configure):
    configure("spark.sql.session.timeZone", "Australia/Sydney")
    assert_maps(spark, real_time, {"2024-10-06 02:30:00": datetime(2024, 10, 6, 2, 30)})
