import pytest

from martflow.sources import SqlEndpoints, materialize, read_statement
from tests.helpers import collect_sorted


@pytest.mark.parametrize(
    "text, statement",
    [
        ("SELECT 1", "SELECT 1"),
        ("\nSELECT 1 ;;\n", "SELECT 1"),
        ("SELECT 1; -- done\n-- that's all\n", "SELECT 1"),
        ("SELECT ';'", "SELECT ';'"),
        ("SELECT '; --'", "SELECT '; --'"),
        ("SELECT * FROM layer.sql", "SELECT * FROM layer.sql"),
    ],
)
def test_strips_only_trailing_semicolons(text, statement):
    assert read_statement(text) == statement


def test_rejects_empty_statement():
    with pytest.raises(ValueError):
        read_statement(" ; ")


def test_inline_sql_and_sql_file_return_same_rows(source, tmp_path):
    sql = "WITH named AS (SELECT name FROM District) SELECT count(*) FROM named -- all of them"
    sql_path = tmp_path / "count.sql"
    sql_path.write_text(f"{sql}\n;\n")
    endpoints = SqlEndpoints(source=source)
    for statement in (sql, sql_path, str(sql_path)):
        assert collect_sorted(endpoints.run("source", statement)) == [
            (source.read("district").count(),)
        ]
    with pytest.raises(LookupError, match="warehouse"):
        endpoints.run("warehouse", sql)


def test_unqualified_names_resolve_in_given_schema_without_modifying_session(
    spark, warehouse
):
    warehouse.replace(spark.range(3), "silver.shadowed")
    spark.range(100).createOrReplaceTempView("shadowed")
    assert collect_sorted(
        materialize(
            warehouse, "SELECT count(*) AS n FROM shadowed", "gold.counted", "silver"
        )
    ) == [(3,)]
    assert (
        spark.table("shadowed").count() == 100
        and spark.catalog.currentDatabase() == "default"
    )
