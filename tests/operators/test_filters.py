import pytest

from martflow.operators import filters
from tests.helpers import make_df, get_physical_plan, collect_sorted


def collect_values(df):
    return [value for (value,) in collect_sorted(df)]


@pytest.fixture
def texts(spark):
    values = ["Retail", "Non-Retail", "retail", "Retail ", "", "N/A", None]
    return make_df(spark, "text string", *((value,) for value in values))


def test_filter_at_least_threshold_is_inclusive(spark):
    assert collect_values(
        filters.filter_at_least(
            make_df(spark, "n long", (999,), (1000,), (None,)), "n", 1000
        )
    ) == [1000]


def test_text_filters_are_case_and_whitespace_sensitive(texts):
    assert collect_values(filters.filter_in(texts, "text", ["Retail", "other"])) == [
        "Retail"
    ]
    assert collect_values(filters.filter_contains(texts, "text", "Retail")) == [
        "Non-Retail",
        "Retail",
        "Retail ",
    ]


def test_missing_value_markers_are_kept_by_not_null_and_dropped_by_not_missing(texts):
    assert len(collect_values(filters.filter_not_null(texts, "text"))) == 6
    assert collect_values(filters.filter_not_missing(texts, "text")) == [
        "Non-Retail",
        "Retail",
        "Retail ",
        "retail",
    ]


def test_drop_incomplete_handles_dots_in_column_names(spark):
    df = make_df(
        spark,
        "a string, b double",
        ("", 1.0),
        (None, 1.0),
        ("x", None),
        ("x", float("nan")),
    )
    assert collect_sorted(filters.drop_incomplete(df.toDF("A (no.)", "b"))) == [
        ("", 1.0)
    ]


@pytest.mark.parametrize(
    "rows, n, left",
    [(8, 6, [0, 10]), (6, 6, []), (2, 6, []), (0, 6, []), (2, 0, [0, 10])],
)
def test_drop_last_uses_order_column(spark, rows, n, left):
    df = make_df(spark, "row_id long", *((10 * i,) for i in reversed(range(rows))))
    assert collect_values(filters.drop_last(df, n, "row_id")) == left


def test_drop_last_avoids_global_sort(source):
    plan = get_physical_plan(
        filters.drop_last(source.read("australian_population"), 6, "row_id")
    )
    assert (
        "TakeOrderedAndProject" in plan
        and "Window" not in plan
        and "rangepartitioning" not in plan
    )
