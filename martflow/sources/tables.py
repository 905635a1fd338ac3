"""Protocols for the sources that jobs read from and the targets they write to."""

from __future__ import annotations

import re
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


class Source(Protocol):
    """The read interface of a database, folder or warehouse."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        """Read the full table with its source schema."""

    def query(self, statement: str, schema: str | None = None) -> DataFrame:
        """Run a ``SELECT``. If ``schema`` is given, unqualified table names resolve against it."""


class Target(Source, Protocol):
    """A writable database or warehouse."""

    def ensure_schema(self, schema: str) -> None:
        """Create the schema if it does not exist."""

    def holds(self, table: str) -> bool:
        """Return whether ``schema.table`` exists in this target."""

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite the data and columns of ``schema.table`` with ``df`` and read it back.

        The schema is created if it does not exist. A failed load leaves the existing table intact.
        """


def validate_table_name(name: str) -> str:
    """Validate and return a plain ``table`` or ``schema.table`` name. Names are interpolated into SQL and paths."""
    if not isinstance(name, str) or not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"not a table name: {name!r}")
    return name


def split_table_name(table: str) -> tuple[str, str]:
    """Split ``schema.table`` into its schema and table name."""
    schema, _, name = validate_table_name(table).rpartition(".")
    if not schema:
        raise ValueError(f"a target table is named schema.table, not {table!r}")
    return schema, name


def unqualified_name(table: str) -> str:
    """Return the table name without its schema qualifier."""
    return validate_table_name(table).rpartition(".")[2]
