"""A source backed by a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martflow import files
from martflow.functions.names import quoted
from martflow.sources.statements import bind_tables
from martflow.sources.tables import validate_table_name

_SUFFIX = ".parquet"


@dataclass(frozen=True)
class ParquetFolder:
    """Resolves table ``name`` to the file or folder ``<path>/name.parquet``, and ``schema.name`` under ``<path>/schema``."""

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        """Read the full table using its stored schema."""
        return self.spark.read.parquet(
            f"{self.path}/{validate_table_name(table).replace('.', '/')}{_SUFFIX}"
        )

    def query(self, statement: str, schema: str | None = None) -> DataFrame:
        """Run a Spark SQL ``SELECT`` that references the tables in the folder, or in ``schema``, by unqualified name."""
        folder = (
            f"{self.path}/{validate_table_name(schema)}" if schema else str(self.path)
        )
        tables = {
            entry.removesuffix(_SUFFIX): f"parquet.{quoted(f'{folder}/{entry}')}"
            for entry in files.list_names(self.spark, folder)
            if entry.endswith(_SUFFIX)
        }
        return self.spark.sql(bind_tables(statement, tables))
