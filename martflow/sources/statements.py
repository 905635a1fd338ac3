"""Load and run SQL statements, given inline or in ``.sql`` files.

A statement must use the dialect of the endpoint it runs on. Databases quote identifiers with ``"double quotes"``;
folder sources and the catalog warehouse run Spark SQL, which uses backticks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from martflow.functions.names import quoted
from martflow.sources.database import Database
from martflow.sources.tables import Source, Target

Statement = str | os.PathLike

_SQL_FILE_PATTERN = re.compile(r"\S+\.sql")
_TRAILING_SEMICOLON_PATTERN = re.compile(
    r";(?:[\s;]|--[^\n']*$|^--.*$)*+\Z", re.MULTILINE
)


class StatementError(RuntimeError):
    """Raised when a database fails to execute a statement."""


def read_statement(statement: Statement) -> str:
    """Return the SQL text of a statement without its trailing semicolon.

    A path object, or a whitespace-free string ending in ``.sql``, is read as a file. Any other string is inline SQL.
    """
    if isinstance(statement, os.PathLike) or _SQL_FILE_PATTERN.fullmatch(statement):
        statement = Path(statement).read_text(encoding="utf-8-sig")
    sql = _TRAILING_SEMICOLON_PATTERN.sub("", statement).strip()
    if not sql:
        raise ValueError("the SQL statement is empty")
    return sql


def bind_tables(query: str, relations: Mapping[str, str]) -> str:
    """Wrap a Spark SQL query in CTEs that bind each referenced name in ``relations`` to its relation.

    CTEs are scoped to this statement, whereas temporary views or changing the current schema would affect the whole
    session.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    ctes = [
        f"{quoted(name)} AS (SELECT * FROM {relation})"
        for name, relation in relations.items()
        if name.lower() in tokens
    ]
    return f"WITH {', '.join(ctes)} (\n{query}\n)" if ctes else query


class SqlEndpoints:
    """A registry of named SQL endpoints, e.g. ``SqlEndpoints(source=database, warehouse=warehouse)``."""

    def __init__(self, **endpoints: Source) -> None:
        self._endpoints = endpoints

    def run(
        self, endpoint: str, statement: Statement, schema: str | None = None
    ) -> DataFrame:
        """Run a ``SELECT``, given inline or as a file, on the named endpoint and return the result."""
        return self._named(endpoint).query(read_statement(statement), schema)

    def execute(self, endpoint: str, statement: Statement) -> None:
        """Execute and commit a statement that returns no rows, given inline or as a file, on the named database.

        If the database rejects it, nothing is changed and ``StatementError`` is raised.
        """
        database = self._named(endpoint)
        if not isinstance(database, Database):
            raise TypeError(
                f"only a database runs statements that return no rows, and {endpoint!r} is none"
            )
        try:
            database.execute(read_statement(statement))
        except Py4JJavaError as exc:
            raise StatementError(exc.java_exception.getMessage()) from None

    def _named(self, endpoint: str) -> Source:
        if endpoint not in self._endpoints:
            raise LookupError(
                f"no endpoint is named {endpoint!r}; choose from {sorted(self._endpoints)}"
            )
        return self._endpoints[endpoint]


def materialize(
    target: Target, statement: Statement, table: str, schema: str | None = None
) -> DataFrame:
    """Run a query on ``target``, overwrite ``table`` with the result and read it back.

    If ``schema`` is given, unqualified table names in the statement resolve against it.
    """
    return target.replace(target.query(read_statement(statement), schema), table)
