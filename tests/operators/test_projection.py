from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from martflow.operators import projection
from martflow.operators.dispatch import UnknownTableError, apply_transform
from tests.helpers import make_df, collect_sorted

JAKARTA_MORNING = datetime(2024, 12, 14, 7, tzinfo=timezone(timedelta(hours=7)))


@pytest.fixture
def people(spark):
    return make_df(
        spark,
        "id int, `Road User` string, Geometry string",
        (1, "Cyclist", "POINT (0 0)"),
    )


def test_project_selects_orders_and_renames(people):
    assert projection.project(
        people, {"Road User": "Kab/Kota", "id": "No."}
    ).columns == ["Kab/Kota", "No."]


def test_rename_preserves_other_columns_and_raises_on_missing_columns(people):
    assert projection.rename(people, {"id": "number"}).columns == [
        "number",
        "Road User",
        "Geometry",
    ]
    with pytest.raises(projection.MissingColumnsError):
        projection.rename(people, {"absent": "other"})


def test_strict_drop_requires_exact_column_name(people):
    assert projection.drop_columns(people, ["Geometry"]).columns == ["id", "Road User"]
    assert (
        projection.drop_columns(people, ["absent"], strict=False).columns
        == people.columns
    )
    with pytest.raises(projection.MissingColumnsError, match="geometry"):
        projection.drop_columns(people, ["geometry"])


def test_normalize_column_names_replaces_spaces_with_underscores(people):
    assert projection.normalize_column_names(people).columns == [
        "id",
        "Road_User",
        "Geometry",
    ]


def test_extracted_at_is_independent_of_session_timezone(people, configure):
    configure("spark.sql.session.timeZone", "America/Lima")
    assert (
        projection.add_extracted_at(people, JAKARTA_MORNING, as_text=True)
        .first()
        .extracted_at
        == "2024-12-14 07:00:00"
    )
    for extracted_at in (JAKARTA_MORNING, datetime(2024, 12, 14)):
        seconds = (
            projection.add_extracted_at(people, extracted_at)
            .select(F.unix_seconds("extracted_at"))
            .first()[0]
        )
        assert seconds == datetime(2024, 12, 14, tzinfo=UTC).timestamp()


def test_extracted_at_defaults_to_current_time(people):
    seconds = (
        projection.add_extracted_at(people)
        .select(F.unix_seconds("extracted_at"))
        .first()[0]
    )
    assert abs(seconds - datetime.now(UTC).timestamp()) < 60


def test_missing_to_null_covers_tokens_and_nan(spark):
    df = make_df(
        spark,
        "id int, name string, size double",
        (1, "N/A", float("nan")),
        (2, " ", 0.5),
    )
    assert collect_sorted(projection.missing_to_null(df)) == [
        (1, None, None),
        (2, " ", 0.5),
    ]


def test_digits_to_integer_preserves_sign_of_numeric_values(spark):
    df = make_df(spark, "speed double", (100.0,), (-9.5,), (None,), (1e10,))
    assert collect_sorted(projection.digits_to_integer(df, "speed")) == [
        (-9,),
        (0,),
        (100,),
        (10**10,),
    ]


@pytest.mark.parametrize(
    "count, share",
    [("Persons (no.)", "Working age (%)"), ("Persons_no", "Working_age_pct")],
)
def test_coerce_by_name_casts_columns_by_unit_marker(spark, count, share):
    raw_df = make_df(
        spark,
        "row_id long, Code string, Label string, Year long, a string, b string",
        (1, "10001", "Sydney", 2020, "1,250.7", "1,000.25"),
        (2, "-", None, None, "-", "np"),
    ).toDF("row_id", "Code", "Label", "Year", count, share)

    numeric_df = projection.coerce_by_name(raw_df, skip=["row_id"])
    assert [dtype for _, dtype in numeric_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "double",
        "bigint",
        "double",
    ]
    assert collect_sorted(numeric_df) == [
        (1, 10001.0, 0.0, 2020.0, 1250, 1000.25),
        (2, 0.0, 0.0, 0.0, 0, 0.0),
    ]

    labelled_df = projection.coerce_by_name(raw_df, keep_labels=True)
    assert collect_sorted(labelled_df) == [
        (1, "10001", "Sydney", 2020, 1250, 1000.25),
        (2, "0", None, None, 0, 0.0),
    ]


def test_unknown_table_passes_through_or_raises_as_configured(people):
    registry = {"known": lambda df: df.select("id")}
    assert apply_transform(people, "known", registry, on_unknown="fail").columns == [
        "id"
    ]
    assert apply_transform(people, "other", registry, on_unknown="pass") is people
    with pytest.raises(UnknownTableError, match="other"):
        apply_transform(people, "other", registry, on_unknown="fail")
