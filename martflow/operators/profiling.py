"""Exact column-level statistics, computed in a single scan of each table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from martflow.functions.names import column
from martflow.functions.text import is_missing_token
from martflow.operators.aggregation import union_by_name
from martflow.operators.inline import inline_table

_VALUE_FIELD_TYPES = {"text": "string", "whole": "long", "real": "double"}
_COLUMN_METADATA_SCHEMA = (
    "number int, table_name string, column_name string, is_text boolean"
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, missing-token and distinct counts, plus the maximum string length in bytes, for each column.

    Values are pre-aggregated before the shuffle to avoid skew: a frequent value produces one row per task, and rare
    values are distributed across all tasks. NaN counts as one distinct value, and 0.0 equals -0.0.
    """
    column_metadata, cell_dfs = [], []
    for table, df in tables.items():
        indexed_fields = list(enumerate(df.schema, start=len(column_metadata)))
        column_metadata += [
            (index, table, field.name, isinstance(field.dataType, StringType))
            for index, field in indexed_fields
        ]
        cell_dfs.append(
            df.select(
                F.inline(
                    F.array(
                        *(
                            _to_cell_struct(index, field)
                            for index, field in indexed_fields
                        )
                    )
                )
            )
        )

    value_counts_df = (
        union_by_name(cell_dfs)
        .groupBy("number", *_VALUE_FIELD_TYPES)
        .agg(F.count(F.lit(1)).alias("cells"))
    )
    is_null = F.col("text").isNull() & F.col("whole").isNull() & F.col("real").isNull()
    stats_df = value_counts_df.groupBy("number").agg(
        F.sum("cells").alias("row_count"),
        F.sum(F.when(is_null, F.col("cells"))).alias("null_count"),
        F.sum(F.when(is_missing_token("text"), F.col("cells"))).alias("token_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.octet_length("text")).cast("long").alias("max_bytes"),
    )

    metadata_df = inline_table(
        stats_df.sparkSession, column_metadata, _COLUMN_METADATA_SCHEMA
    )
    count_columns = ("row_count", "null_count", "token_count", "distinct_count")
    return metadata_df.join(stats_df, "number", "left").select(
        "table_name",
        "column_name",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_columns),
        F.when(F.col("is_text"), F.col("max_bytes")).alias("max_bytes"),
    )


def _to_cell_struct(column_index: int, field: StructField) -> Column:
    """Build a struct of the column index and value, using the value field that keeps distinct values distinct."""
    value = column(field.name)
    if isinstance(field.dataType, IntegralType):
        field_values = {"whole": value}
    elif isinstance(field.dataType, TimestampType):
        field_values = {"whole": F.unix_micros(value)}
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        field_values = {"real": value}
    elif isinstance(field.dataType, BinaryType):
        field_values = {"text": F.concat(F.lit("0x"), F.hex(value))}
    else:
        field_values = {"text": value}
    value_fields = (
        field_values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in _VALUE_FIELD_TYPES.items()
    )
    return F.struct(F.lit(column_index).alias("number"), *value_fields)
