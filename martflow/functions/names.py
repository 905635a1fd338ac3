"""Helpers for referencing columns whose names contain dots, spaces, slashes or backticks."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a single Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: Column | str) -> Column:
    """Return the named top-level column, treating dots as literal characters rather than struct field access."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Resolve ``name`` to the matching column name in ``df``.

    File exports use ``_`` where the operational database has a space or a slash, so ``total_popular_time`` and
    ``total popular time`` refer to the same column.
    """
    if name in df.columns:
        return name
    return next(
        (col_name for col_name in df.columns if re.sub("[ /]", "_", col_name) == name),
        name,
    )
