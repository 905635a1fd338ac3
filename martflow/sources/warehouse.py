"""A warehouse of Parquet tables in Spark's catalog."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martflow import files
from martflow.functions.names import quoted
from martflow.scratch import new_scratch_path, is_scratch_path
from martflow.sources.statements import bind_tables
from martflow.sources.tables import validate_table_name, split_table_name

# Number of versions retained for in-flight readers when a job loads the same table repeatedly.
RETAINED_VERSIONS = 3

# Views have no location, so this table property identifies the warehouse that owns them.
_VIEW_FOLDER_PROPERTY = "martflow.folder"
_QUALIFIED_NAME_PATTERN = re.compile(
    r"\b(?=([A-Za-z_]\w*)`?\s*\.\s*`?([A-Za-z_]\w*))", re.ASCII
)


class Warehouse:
    """Catalog tables such as ``silver.district`` whose files lie under ``root``.

    A load writes a new version folder, and the catalog is pointed at it only once it is complete. So a failed load
    changes nothing, running readers finish undisturbed, and a table can be rebuilt from its own rows. Files of earlier
    runs are never deleted; ``superseded`` lists them for a retention job. A table takes one load at a time.

    Warehouses that share a catalog stay apart: none reads another's table, and only a trial's name can be taken over.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root).rstrip("/")
        self._own_folders: dict[str, dict[str, str]] = defaultdict(dict)
        self._outdated_folders: dict[str, list[list[str]]] = defaultdict(list)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse in the cluster's shared folder.

        It never takes over a persistent warehouse's tables.
        """
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def folder(self, table: str) -> str:
        """Return the root folder for all of a table's files."""
        return "/".join([self.root, *split_table_name(table.lower())])

    def ensure_schema(self, schema: str) -> None:
        """Create the schema if it does not exist."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {validate_table_name(schema)} LOCATION :folder"
        self.spark.sql(statement, {"folder": f"{self.root}/{schema.lower()}"})

    def holds(self, table: str) -> bool:
        """Return whether the table exists in this warehouse, ignoring catalog entries located outside ``root``."""
        return _get_location(self._entry(table)).startswith(self.folder(table) + "/")

    def is_new(self, table: str) -> bool:
        """Return whether an incremental load needs to create the table.

        Committed files without a catalog entry mean the metadata was lost, as happens to the in-memory catalog between
        sessions. Recreating the table would silently lose those rows, so this raises ``LookupError``.
        """
        if self.holds(table):
            return False
        for version_path in reversed(
            files.list_versions(self.spark, self.folder(table))
        ):
            if files.exists(self.spark, f"{version_path}/_SUCCESS"):
                raise LookupError(
                    f"the catalog does not know {table}, although {version_path} holds rows of it"
                )
        return True

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table, pinned to its current files and unaffected by later loads."""
        metadata = self._own_entry(table)
        df = self.spark.table(table)
        if not metadata.get("partition_columns"):
            return df
        read_options = {
            "basePath": self.folder(table),
            "ignoreInvalidPartitionPaths": True,
        }
        reader = self.spark.read.schema(df.schema).options(**read_options)
        folders = _get_input_folders(df)
        return reader.parquet(*folders) if folders else df.limit(0)

    def partitions(self, table: str) -> dict[str, str]:
        """Return a mapping from partition value to partition folder."""
        folders = (
            _get_input_folders(self.spark.table(table))
            if self._own_entry(table).get("partition_columns")
            else []
        )
        return {
            _parse_partition_value(folder.rpartition("/")[2]): folder
            for folder in folders
        }

    def query(self, statement: str, schema: str | None = None) -> DataFrame:
        """Run Spark SQL on this warehouse's tables. If ``schema`` is given, unqualified names resolve against it."""
        if schema is not None:
            catalog_tables = (
                self.spark.sql(f"SHOW TABLES IN {validate_table_name(schema)}")
                .filter("NOT isTemporary")
                .collect()
            )
            referenced_names = [
                row.tableName
                for row in catalog_tables
                if row.tableName in re.findall(r"\w+", statement.lower())
            ]
            relations = {
                name: f"{schema}.{quoted(name)}"
                for name in referenced_names
                if self.holds(f"{schema}.{name}")
            }
            statement = bind_tables(statement, relations)
        for qualifier, name in set(_QUALIFIED_NAME_PATTERN.findall(statement)):
            if self.spark.catalog.databaseExists(qualifier) and self._entry(
                f"{qualifier}.{name}"
            ):
                self._own_entry(f"{qualifier}.{name}")
        return self.spark.sql(statement)

    def replace(
        self, df: DataFrame, table: str, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the data and columns of ``schema.table`` with ``df`` and read it back."""
        metadata = self._replaceable_entry(table)
        if (
            metadata.get("partition_columns") == [partition_by]
            and self.holds(table)
            and self._has_columns(table, df)
        ):
            return self.replace_partitions(
                df, table, partition_by, covers=lambda value: True
            )
        version_path, written_partitions = self._write(df, table, partition_by)
        self._point(table, metadata, version_path, df.schema, partition_by)
        self._keep_recent(
            table,
            version_path,
            written_partitions,
            retired=set(self._own_folders[table.lower()]),
        )
        return self.read(table)

    def replace_partitions(
        self,
        df: DataFrame,
        table: str,
        partition_by: str,
        covers: Callable[[str], bool] = lambda value: False,
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and return the full table.

        Other partitions are kept, unless ``covers`` returns true for their value, in which case they are dropped. The
        table stays available throughout. Readers see it change one partition at a time, and drops happen only after
        all new partitions are registered.
        """
        if self.is_new(table):
            return self.replace(df, table, partition_by)
        if not self._has_columns(table, df):
            raise ValueError(
                f"{table} has the columns {self.spark.table(table).dtypes}, not {df.dtypes}"
            )

        version_path, written_partitions = self._write(df, table, partition_by)
        existing_partitions = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        partitions_to_drop = {
            name
            for name in existing_partitions - written_partitions
            if covers(_parse_partition_value(name))
        }
        partition_spec = f"PARTITION ({quoted(partition_by)} = :value)"
        partitions_by_clause = {
            f"ADD {partition_spec} LOCATION :folder": written_partitions
            - existing_partitions,
            f"{partition_spec} SET LOCATION :folder": written_partitions
            & existing_partitions,
            f"DROP {partition_spec}": partitions_to_drop,
        }
        for clause, names in partitions_by_clause.items():
            for name in sorted(names):
                params = {
                    "value": _parse_partition_value(name),
                    "folder": f"{version_path}/{name}",
                }
                self.spark.sql(f"ALTER TABLE {table} {clause}", params)
        self._keep_recent(table, version_path, written_partitions, partitions_to_drop)
        return self.read(table)

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace the view ``schema.name`` in this warehouse."""
        self._refuse_foreign(name, self._entry(name))
        escaped_folder = f"{self.folder(name)}/".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_VIEW_FOLDER_PROPERTY}' = '{escaped_folder}') AS {query}"
        )

    def register(self, table: str, location: str, table_schema: StructType) -> None:
        """Register ``table`` as an external table over Parquet files from another writer, such as a stream."""
        self._point(table, self._replaceable_entry(table), location, table_schema, None)

    def superseded(self, table: str) -> list[str]:
        """Return the version folders that the table no longer references, oldest first."""
        if not self.holds(table):
            return []
        active_folder_names = {
            part
            for file in self.read(table).inputFiles()
            for part in file.split("/")[-3:-1]
        }
        # Skip the latest version, which may belong to a load in progress.
        previous_versions = files.list_versions(self.spark, self.folder(table))[:-1]
        return [
            path
            for path in previous_versions
            if path.rpartition("/")[2] not in active_folder_names
        ]

    def _write(
        self, df: DataFrame, table: str, partition_by: str | None
    ) -> tuple[str, set[str]]:
        """Write the table's next version. Return its path and partition folder names (``{""}`` if unpartitioned)."""
        version_path = files.next_version_path(self.spark, self.folder(table))
        df.write.parquet(version_path, partitionBy=partition_by)
        if partition_by is None:
            return version_path, {""}
        return version_path, {
            name for name in files.list_names(self.spark, version_path) if "=" in name
        }

    def _keep_recent(
        self,
        table: str,
        version_path: str,
        written_partitions: set[str],
        retired: set[str],
    ) -> None:
        """Delete superseded folders this instance wrote once past retention, so a stream does not fill the disk."""
        owned_folders = self._own_folders[table.lower()]
        outdated_folders = self._outdated_folders[table.lower()]
        if replaced_folders := [
            owned_folders.pop(name)
            for name in (written_partitions | retired) & owned_folders.keys()
        ]:
            outdated_folders.append(replaced_folders)
        owned_folders.update(
            {name: f"{version_path}/{name}" for name in written_partitions}
        )
        if len(outdated_folders) >= RETAINED_VERSIONS:
            for folder in outdated_folders.pop(0):
                file_system, location = files.get_fs_and_path(self.spark, folder)
                file_system.delete(location, True)

    def _has_columns(self, table: str, df: DataFrame) -> bool:
        return sorted(self.spark.table(table).dtypes) == sorted(df.dtypes)

    def _point(
        self,
        table: str,
        metadata: dict,
        location: str,
        table_schema: StructType,
        partition_by: str | None,
    ) -> None:
        """Create or update the table's catalog entry to point at ``location``.

        For an unpartitioned table with an unchanged schema, this is a single statement. Other updates create a staging
        table first, so the existing table is still intact if the catalog rejects the new definition.
        """
        is_unpartitioned = not (partition_by or metadata.get("partition_columns"))
        if not metadata:
            self._create(table, location, table_schema, partition_by)
        elif (
            is_unpartitioned
            and self.spark.table(table).schema == table_schema.toNullable()
        ):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION :folder", {"folder": location}
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {_staging_table_name(table)}")
            self._create(
                _staging_table_name(table), location, table_schema, partition_by
            )
            self.spark.sql(f"DROP TABLE {table}")
            self.spark.sql(
                f"ALTER TABLE {_staging_table_name(table)} RENAME TO {table}"
            )

    def _create(
        self,
        table: str,
        location: str,
        table_schema: StructType,
        partition_by: str | None,
    ) -> None:
        self.ensure_schema(split_table_name(table)[0])
        partition_clause = (
            f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
        )
        statement = f"CREATE TABLE {table} ({table_schema.toNullable().toDDL()}) USING parquet {partition_clause} LOCATION :folder"
        self.spark.sql(statement, {"folder": location})
        if partition_by:
            self.spark.catalog.recoverPartitions(table)

    def _replaceable_entry(self, table: str) -> dict:
        metadata = self._entry(table)
        if metadata and metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"{table} is a view or a managed table, which would be lost for good; drop it first"
            )
        self._refuse_foreign(table, metadata)
        return metadata

    def _refuse_foreign(self, table: str, metadata: dict) -> None:
        location = _get_location(metadata)
        if (
            metadata
            and not is_scratch_path(location)
            and not location.startswith(self.folder(table) + "/")
        ):
            raise ValueError(
                f"{table} belongs to another lasting warehouse ({location}); give each its own catalog"
            )

    def _own_entry(self, table: str) -> dict:
        metadata = self._entry(table)
        if not _get_location(metadata).startswith(self.folder(table) + "/"):
            raise LookupError(f"the warehouse at {self.root} does not hold {table}")
        return metadata

    def _entry(self, table: str) -> dict:
        """Return the table's catalog metadata, or ``{}`` if absent. Complete any interrupted staging swap first."""
        if not self.spark.catalog.tableExists(validate_table_name(table)):
            if not self.spark.catalog.tableExists(_staging_table_name(table)):
                return {}
            self.spark.sql(
                f"ALTER TABLE {_staging_table_name(table)} RENAME TO {table}"
            )
        (description,) = self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()
        return json.loads(description[0])


def _get_location(metadata: dict) -> str:
    return metadata.get("location") or metadata.get("table_properties", {}).get(
        _VIEW_FOLDER_PROPERTY, ""
    )


def _get_input_folders(df: DataFrame) -> list[str]:
    return sorted({unquote(file).rpartition("/")[0] for file in df.inputFiles()})


def _staging_table_name(table: str) -> str:
    return f"{table}__incoming"


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])
