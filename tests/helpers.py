"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.inline import inline_table
from martflow.plans.expected import with_shared_ctes

# Degrees of arc per metre along a great circle.
DEGREES_PER_METRE = 1 / 111_195


def data_dir(scale: str) -> Path:
    """Return the directory containing the source tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and row tuples."""
    return inline_table(spark, rows, schema)


def make_source_table(name: str, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    """Create an Arrow table with the named source table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(
        list(rows),
        pq.read_schema(data_dir("sf0.001") / f"{name}.parquet").remove_metadata(),
    )


def make_source_df(
    spark: SparkSession, name: str, *rows: Mapping[str, object]
) -> DataFrame:
    """Return the result of ``make_source_table`` as a DataFrame."""
    table = make_source_table(name, rows)
    return spark.createDataFrame(
        table, spark.read.parquet(str(data_dir("sf0.001") / f"{name}.parquet")).schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only the given columns."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Float columns only break ties, so that rounding cannot change the order."""

    def sort_key(value: object) -> tuple:
        return (0,) if value is None else (2,) if value != value else (1, value)

    rows = list(rows)
    is_float = [
        any(isinstance(value, float) for value in values) for values in zip(*rows)
    ]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def run_in_duckdb(
    directory: Path, statement: str, with_terms: bool = False
) -> pa.Table:
    """Run SQL in DuckDB over a directory's Parquet tables, including the shared CTEs if ``with_terms`` is set."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in directory.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(
            connection.sql(with_shared_ctes(statement) if with_terms else statement)
        )


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert (found.schema.names, found.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, expected {expected.num_rows}"
    found_rows, expected_rows = (
        sort_rows(zip(*table.to_pydict().values())) for table in (found, expected)
    )
    for found_row, expected_row in zip(found_rows, expected_rows):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} should be {expected_row}"


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    dtype: str = "string",
) -> list:
    """Apply a column function to each value, evaluating it in Spark tasks as for a real table."""
    indexed_df = make_df(
        spark, f"position int, value {dtype}", *enumerate(values)
    ).repartition(1)
    return [
        result
        for _, result in sorted(
            indexed_df.select("position", function(F.col("value"))).collect()
        )
    ]


def assert_maps(
    spark: SparkSession, function: Callable[[Column], Column], expected: Mapping
) -> None:
    """Assert that the column function maps each key of ``expected`` to its value."""
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def haversine_metres(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    """Return the haversine great-circle distance in metres between two (latitude, longitude) points."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1.0, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def reference_connected_components(
    edges: Iterable[tuple[int, int]],
) -> set[frozenset[int]]:
    """Compute the connected components of a small graph in memory."""
    component_by_node: dict[int, set[int]] = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in component_by_node.values()}.values()
    }


def square_ring(west: float, south: float, side: float) -> str:
    """Return the WKT ring of a square with the given south-west corner and side length."""
    corners = [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
        (west, south),
    ]
    return "(" + ", ".join(f"{x:.6f} {y:.6f}" for x, y in corners) + ")"
