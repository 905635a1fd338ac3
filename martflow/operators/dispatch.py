"""Dispatch transforms by table name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], DataFrame]


class UnknownTableError(LookupError):
    """Raised when a manifest references a table with no registered transform."""


def apply_transform(
    df: DataFrame,
    table: str,
    registry: Mapping[str, Transform],
    on_unknown: Literal["pass", "fail"],
) -> DataFrame:
    """Apply the transform registered for ``table``. Unknown tables pass through or raise, per ``on_unknown``."""
    if table in registry:
        return df.transform(registry[table])
    if on_unknown == "pass":
        return df
    raise UnknownTableError(
        f"there is no transform for table {table!r}; known tables are {sorted(registry)}"
    )
