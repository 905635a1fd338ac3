"""Type inference for string columns, such as staged CSV data without a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.names import column
from martflow.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN

# Maps inferred types to Spark types, ordered from narrowest to widest.
SPARK_TYPES = {"integer": "long", "float": "double", "text": "string"}
_INTEGER, _FLOAT, _TEXT = range(len(SPARK_TYPES))


def infer_types(df: DataFrame) -> DataFrame:
    """Return one row per column with its narrowest valid ``inferred_type``, ``row_count`` and ``missing_count``.

    ``df`` has string columns, with null for missing values. All values are scanned in one pass, so a single
    nonconforming value widens the type. Spaces around numbers are ignored, and a column with no values is ``float``.
    """
    type_names = F.array(*map(F.lit, SPARK_TYPES))
    row_count = F.count(F.lit(1))
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            type_names[
                F.coalesce(F.max(_narrowest_type(column(name))), F.lit(_FLOAT))
            ].alias("inferred_type"),
            row_count.alias("row_count"),
            (row_count - F.count(column(name))).alias("missing_count"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each column to the type inferred by ``infer_types``."""
    inferred_types = {
        row.column_name: row.inferred_type for row in infer_types(df).collect()
    }
    return df.select(
        *(
            column(name).cast(SPARK_TYPES[inferred_types[name]]).alias(name)
            for name in df.columns
        )
    )


def _narrowest_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), None)
        .when(~value.rlike(rf"^ *+{DECIMAL_PATTERN} *+\z"), _TEXT)
        .when(
            value.rlike(rf"^ *+{INTEGER_PATTERN} *+\z")
            & value.try_cast("long").isNotNull(),
            _INTEGER,
        )
        .otherwise(_FLOAT)
    )
