"""Readers and writers for databases, Parquet folders, the catalog warehouse, stages and manifests."""

from martflow.sources.folder import ParquetFolder
from martflow.sources.keyed import KeyedTable
from martflow.sources.stages import StageArea, read_stage, write_stage
from martflow.sources.statements import (
    SqlEndpoints,
    StatementError,
    materialize,
    read_statement,
)
from martflow.sources.tables import Source, Target
from martflow.sources.warehouse import Warehouse

__all__ = [
    "KeyedTable",
    "ParquetFolder",
    "Source",
    "SqlEndpoints",
    "StageArea",
    "StatementError",
    "Target",
    "Warehouse",
    "materialize",
    "read_stage",
    "read_statement",
    "write_stage",
]
