"""Staging files that hold a table's rows between two steps of a load.

Parquet is the default and preserves types. CSV is for exchanging data with other tools; it cannot distinguish null
from an empty string or ``N/A``, so all missing-value tokens are read back as null.

Overwriting a stage writes a new version, which readers switch to once it is complete. A failed write therefore leaves
the previous version intact, and a stage can be rebuilt from its own data.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow import files
from martflow.operators.inference import cast_to_inferred_types
from martflow.operators.projection import missing_to_null
from martflow.scratch import new_scratch_path
from martflow.sources.tables import validate_table_name

StageFormat = Literal["parquet", "csv"]

# RFC 4180 quoting: a quote is escaped by doubling it, and no other character has a special meaning inside quotes.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "quoteAll": True,
    # Spark's default formats truncate to milliseconds. The reader parses these formats without extra options.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable, so cap the file size to preserve read parallelism.
    "maxRecordsPerFile": 500_000,
}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

_COMPLETION_MARKER = "_complete.json"


class WrittenStage(NamedTuple):
    """The output folder and row count of a stage write."""

    folder: str
    row_count: int


def write_stage(df: DataFrame, path: str, fmt: StageFormat = "parquet") -> WrittenStage:
    """Overwrite the stage at ``path`` with ``df``."""
    _validate_format(fmt)
    folder = files.next_version_path(df.sparkSession, path)
    observation = Observation()
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write
    writer.options(**(_CSV_WRITE_OPTIONS if fmt == "csv" else {})).save(folder, fmt)
    files.write_json(df.sparkSession, f"{folder}/{_COMPLETION_MARKER}", observation.get)
    return WrittenStage(folder, observation.get["rows"])


def resolve_stage_path(spark: SparkSession, path: str) -> str:
    """Return the path of the stage's latest complete version, or ``path`` itself if it is unversioned."""
    versions = files.list_versions(spark, path)
    complete_versions = (
        folder
        for folder in reversed(versions)
        if files.exists(spark, f"{folder}/{_COMPLETION_MARKER}")
    )
    folder = next(complete_versions, None) if versions else str(path)
    if folder is None:
        raise FileNotFoundError(f"no write of the stage {path} has finished")
    return folder


def read_stage(
    spark: SparkSession,
    path: str,
    fmt: StageFormat = "parquet",
    schema: StructType | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read a stage, or files written by another tool.

    Without ``schema``, CSV column names come from the header and all columns are strings, unless ``infer`` enables
    type inference. With a schema, a mismatched header or a malformed value fails the job.
    """
    _validate_format(fmt)
    folder = resolve_stage_path(spark, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(folder)
    if files.exists(spark, f"{folder}/{_COMPLETION_MARKER}"):
        # Auto-detection may pick up the line separator from inside a value and then rewrite other line breaks.
        reader = reader.option("lineSep", _CSV_WRITE_OPTIONS["lineSep"])
    df = missing_to_null(reader.options(**_CSV_READ_OPTIONS).csv(folder))
    return cast_to_inferred_types(df) if infer and schema is None else df


def _validate_format(fmt: str) -> None:
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"a stage is parquet or csv, not {fmt!r}")


@dataclass(frozen=True)
class StageArea:
    """The staging area for one load, laid out as ``<root>/<table>/<stage>``."""

    spark: SparkSession
    root: str
    fmt: StageFormat = "parquet"

    @classmethod
    def fresh(cls, spark: SparkSession, fmt: StageFormat = "parquet") -> StageArea:
        """Create an empty staging area in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "stages"), fmt)

    def path(self, table: str, stage: str) -> str:
        """Return the path of a stage."""
        return f"{self.root}/{validate_table_name(table)}/{stage}"

    def write(self, df: DataFrame, table: str, stage: str) -> WrittenStage:
        """Overwrite a stage with ``df``."""
        return write_stage(df, self.path(table, stage), self.fmt)

    def read(
        self, table: str, stage: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a stage."""
        return read_stage(self.spark, self.path(table, stage), self.fmt, schema)

    def pass_through(self, df: DataFrame, table: str, stage: str) -> DataFrame:
        """Overwrite a stage with ``df`` and read it back with the same schema."""
        self.write(df, table, stage)
        return self.read(table, stage, df.schema)
