"""Report how lenient type coercion affects the values in the population sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martflow.functions.names import column
from martflow.functions.numbers import has_fraction, is_number
from martflow.functions.text import strip_commas
from martflow.operators.projection import is_count_column
from martflow.plans.public_data.cleaning import drop_footer_rows


def coercion_report(sheet: DataFrame) -> DataFrame:
    """Count cells per string column: null, dash and unparseable (all coerced to 0), numeric, and truncated counts.

    All columns are aggregated in a single pass, without shuffling the input rows.
    """

    def count_cells(name: str) -> Column:
        raw_value = column(name)
        cleaned_value = strip_commas(name)
        dash_count = F.count_if(raw_value == "-")
        numeric_count = F.count_if(is_number(cleaned_value))
        is_truncated = (
            has_fraction(cleaned_value) if is_count_column(name) else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(raw_value.isNull()).alias("null_cells"),
            dash_count.alias("dash_cells"),
            numeric_count.alias("number_cells"),
            (F.count(raw_value) - dash_count - numeric_count).alias("junk_cells"),
            F.count_if(is_truncated).alias("truncated_cells"),
        )

    string_columns = [
        field.name for field in sheet.schema if isinstance(field.dataType, StringType)
    ]
    return (
        drop_footer_rows(sheet)
        .agg(F.array(*map(count_cells, string_columns)).alias("all"))
        .select(F.inline("all"))
    )
