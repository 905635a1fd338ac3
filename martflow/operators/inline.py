"""Create small DataFrames from rows on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)
