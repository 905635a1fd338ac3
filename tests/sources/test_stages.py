import csv
import itertools
import math
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martflow.functions.text import MISSING_TOKENS
from martflow.sources import StageArea, read_stage, write_stage
from tests.helpers import make_df, collect_sorted

# Synthetic test data: characters that CSV writers and readers often mishandle.
EDGE_CASE_FRAGMENTS = [
    "a",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "#",
    "'",
    "é🛒",
    "\ufeff",
    "\0",
]


@pytest.fixture
def csv_stages(spark, tmp_path):
    return StageArea(spark, str(tmp_path), "csv")


def test_csv_round_trip_preserves_text(spark, csv_stages):
    texts = [
        "".join(fragments)
        for length in (1, 2, 3)
        for fragments in itertools.product(EDGE_CASE_FRAGMENTS, repeat=length)
    ]
    rows = [
        (text, index, text) for index, text in enumerate([*texts, "long\n" * 100_000])
    ]
    df = make_df(spark, "first string, number int, last string", *rows)
    assert collect_sorted(csv_stages.pass_through(df, "texts", "extracted")) == sorted(
        rows
    )


def test_csv_round_trip_preserves_numeric_and_temporal_values(
    spark, csv_stages, configure
):
    configure("spark.sql.session.timeZone", "Australia/Sydney")
    dst_gap_ts = datetime(2024, 10, 6, 2, 30, 0, 123456)
    dst_overlap_ts = datetime(2024, 4, 6, 15, 30, 0, 1, tzinfo=UTC)
    df = make_df(
        spark,
        "whole long, real double, local timestamp_ntz, instant timestamp, day date",
        (
            2**63 - 1,
            0.1 + 0.2,
            dst_gap_ts,
            datetime(1890, 1, 1, tzinfo=UTC),
            date(1, 1, 1),
        ),
        (-(2**63), 5e-324, datetime(1, 1, 1), dst_overlap_ts, None),
        (None, -math.inf, None, None, None),
    )
    assert collect_sorted(
        csv_stages.pass_through(df, "values", "extracted")
    ) == collect_sorted(df)


def test_missing_tokens_are_read_as_null_without_dropping_rows(spark, csv_stages):
    df = make_df(spark, "only string", (None,), *zip(MISSING_TOKENS))
    assert (
        collect_sorted(csv_stages.pass_through(df, "tokens", "extracted"))
        == [(None,)] * 20
    )


def test_staged_csv_is_readable_by_standard_parser(spark, csv_stages):
    df = make_df(spark, "a string, b string", ('say "hi",\nthere', "c:\\")).toDF(
        "Kab/Kota", "total, time"
    )
    (csv_path,) = Path(csv_stages.write(df, "exchange", "extracted").folder).glob(
        "*.csv"
    )
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["Kab/Kota", "total, time"],
            ['say "hi",\nthere', "c:\\"],
        ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_externally_written_csv(spark, tmp_path, line_end):
    (tmp_path / "drop.csv").write_bytes(
        line_end.join(["id,name", '007,"a,b"', "8,NA", ""]).encode()
    )
    assert collect_sorted(read_stage(spark, str(tmp_path), "csv"), "id", "name") == [
        ("007", "a,b"),
        ("8", None),
    ]
    assert collect_sorted(read_stage(spark, str(tmp_path), "csv", infer=True)) == [
        (7, "a,b"),
        (8, None),
    ]


def test_read_fails_on_header_schema_mismatch(spark, csv_stages):
    df = make_df(spark, "a string, b string", ("x", "y"))
    csv_stages.write(df, "swapped", "extracted")
    with pytest.raises(Exception, match="header does not conform"):
        csv_stages.read("swapped", "extracted", df.select("b", "a").schema).collect()


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_stage_overwrite_is_atomic(spark, tmp_path, fmt):
    path, df = str(tmp_path), spark.range(4)

    def read_staged():
        return read_stage(spark, path, fmt, df.schema)

    assert write_stage(df, path, fmt).row_count == 4
    assert write_stage(read_staged().filter("id < 2"), path, fmt).row_count == 2
    with pytest.raises(Exception, match="broken"):
        write_stage(
            df.filter(F.assert_true(F.col("id") < 3, "broken").isNull()), path, fmt
        )
    assert collect_sorted(read_staged()) == [(0,), (1,)]
    assert (
        write_stage(df.filter("id < 0"), path, fmt).row_count
        == read_staged().count()
        == 0
    )


def test_partially_written_stage_is_not_readable(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "v1"))
    with pytest.raises(FileNotFoundError):
        read_stage(spark, str(tmp_path))


def test_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="json"):
        write_stage(spark.range(1), str(tmp_path), "json")
