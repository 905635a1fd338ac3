"""Command-line interface for running jobs from a scheduler or shell.

A source is a directory of Parquet tables, and a target is the root directory of a warehouse in the Spark catalog.
Either can be a database instead: "env:NAME" reads the connection settings from the NAME_URL, NAME_USER and
NAME_PASSWORD environment variables, which keeps secrets off the command line.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martflow.operators.audit import audit_counts
from martflow.plans.catalogue import discover_queries
from martflow.plans.ingest import loads as ingest_loads
from martflow.plans.market import incremental
from martflow.plans.market import loads as market_loads
from martflow.plans.public_data import loads as public_loads
from martflow.plans.quality import integrity
from martflow.plans.refresh import outcome_report, raise_failures
from martflow.session import build_session
from martflow.sources import (
    Connection,
    Database,
    ParquetFolder,
    Source,
    SqlEndpoints,
    StageArea,
    Target,
    Warehouse,
)
from martflow.streaming import bronze, feeds, listings, market

Arguments = argparse.Namespace

DATABASE_PREFIX = "env:"


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load tables into the raw layer, adding a load timestamp and dropping geometry columns."""
    manifest = args.manifest or args.tables
    return ingest_loads.ingest_all(
        _resolve_source(spark, args),
        manifest,
        _resolve_target(spark, args),
        args.run_time,
    )


def copy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy tables into the raw layer unchanged."""
    return ingest_loads.copy_tables(
        _resolve_source(spark, args),
        args.manifest or args.tables,
        _resolve_target(spark, args),
    )


def staged_copy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a table into the cleaned layer through a Parquet staging area, dropping geometry columns."""
    staging_area = StageArea(spark, args.stages)
    return ingest_loads.staged_copy(
        _resolve_source(spark, args),
        args.table,
        staging_area,
        _resolve_target(spark, args),
    )


def refresh_public(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract, clean and load the public tables."""
    job_args = (
        _resolve_source(spark, args),
        _resolve_target(spark, args),
        StageArea(spark, args.stages, args.stage_format),
    )
    manifest = args.manifest or public_loads.PUBLIC_MANIFEST
    return public_loads.refresh_public_data(
        *job_args, manifest, args.run_time, args.run_id
    )


def refresh_market(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the cleaned market tables and rebuild the mart."""
    job_args = (
        _resolve_source(spark, args),
        _resolve_target(spark, args),
        StageArea(spark, args.stages, args.stage_format),
    )
    outcomes = market_loads.refresh_market(
        *job_args, args.manifest or market_loads.MARKET_MANIFEST, args.run_id
    )
    raise_failures(outcomes)
    return outcome_report(spark, outcomes)


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill property listings for a date range."""
    listings_df = _resolve_source(spark, args).read("australian_property")
    warehouse = Warehouse(spark, args.warehouse)
    public_loads.quarantine_undated(listings_df, warehouse)
    daily_df = public_loads.backfill_listings(
        listings_df, warehouse, args.first_day, args.last_day, args.run_time
    )
    return public_loads.daily_counts(
        daily_df.filter(daily_df.run_date.between(args.first_day, args.last_day))
    )


def upsert_pois(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a batch into the current points of interest table."""
    current_df = incremental.upsert_pois(
        Warehouse(spark, args.warehouse), _resolve_source(spark, args).read(args.table)
    )
    return audit_counts({incremental.CURRENT_POIS_TABLE: current_df})


def update_mart(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update the current mart with a batch of points of interest."""
    return incremental.update_mart(
        Warehouse(spark, args.warehouse), _resolve_source(spark, args).read(args.table)
    )


def follow(spark: SparkSession, args: Arguments) -> None:
    """Stream incoming files into a warehouse table."""
    schema, start_stream = STREAMS[args.feed]
    stream_df = feeds.read_parquet_stream(
        spark, args.inbox, schema, args.files_per_batch
    )
    start_stream(
        stream_df, Warehouse(spark, args.warehouse), every=args.every
    ).awaitTermination()


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SELECT, inline or from a .sql file, on the source or the warehouse."""
    endpoints = SqlEndpoints(
        source=_resolve_source(spark, args), warehouse=_resolve_target(spark, args)
    )
    result_df = endpoints.run(args.endpoint, args.statement, args.schema)
    return (
        _resolve_target(spark, args).replace(result_df, args.into)
        if args.into
        else result_df
    )


def execute(spark: SparkSession, args: Arguments) -> None:
    """Execute non-query statements, inline or from .sql files, on a database, stopping at the first failure."""
    endpoints = SqlEndpoints(target=_resolve_target(spark, args))
    for statement in args.statements:
        endpoints.execute("target", statement)


def check_integrity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load orders and line items, quarantining rows that violate referential integrity."""
    return integrity.load_consistent_orders(
        _resolve_source(spark, args), _resolve_target(spark, args)
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    result_df = discover_queries()[args.name](spark, args.source)
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return spark.read.parquet(args.output)


def superseded(spark: SparkSession, args: Arguments) -> None:
    """List the directories of a warehouse table that a retention job may delete."""
    for folder in Warehouse(spark, args.warehouse).superseded(args.table):
        print(folder)


STREAMS = {
    "raw-places": (feeds.PLACES_SCHEMA, bronze.land_in_bronze),
    "outlets": (feeds.POIS_SCHEMA, market.follow_outlets),
    "places": (feeds.PLACES_SCHEMA, market.follow_places),
    "listings": (feeds.LISTINGS_SCHEMA, listings.follow_listings),
}

_OPTIONS = {
    "table": {"help": "name of the table"},
    "tables": {"nargs": "*", "help": "names of the tables, unless a manifest is given"},
    "feed": {"choices": list(STREAMS)},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "endpoint": {"choices": ["source", "warehouse"]},
    "statement": {"help": "a SELECT, or the path of a .sql file"},
    "statements": {
        "nargs": "+",
        "help": "each a statement, or the path of a .sql file",
    },
    "--source": {
        "required": True,
        "help": "folder of Parquet tables, or env:NAME for a database",
    },
    "--target": {
        "required": True,
        "help": "root folder of the warehouse, or env:NAME for a database",
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--readers": {
        "type": int,
        "default": 4,
        "help": "connections that share a database scan",
    },
    "--writers": {
        "type": int,
        "default": 4,
        "help": "connections that share a database load",
    },
    "--batch-size": {
        "type": int,
        "default": 1000,
        "help": "rows per database fetch or insert",
    },
    "--column-types": {
        "type": json.loads,
        "help": 'types per table of a database: {"pois": "address VARCHAR(5000)"}',
    },
    "--manifest": {"help": "YAML or JSON file with the table names, or JSON text"},
    "--stages": {
        "required": True,
        "help": "folder for the stages, on storage that all executors share",
    },
    "--stage-format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "--run-id": {"help": "give the id of a stopped run again to resume it"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "time to stamp rows with; the present by default",
    },
    "--first-day": {"type": date.fromisoformat, "required": True},
    "--last-day": {"type": date.fromisoformat, "required": True},
    "--inbox": {"required": True, "help": "folder in which the Parquet files arrive"},
    "--every": {
        "help": 'keep running at this interval, such as "5 minutes"; by default stop when caught up'
    },
    "--files-per-batch": {"type": int},
    "--schema": {"help": "the schema that unqualified table names mean"},
    "--into": {"help": "schema.table of the target to replace with the result"},
    "--output": {"help": "new folder to write the whole result to, as Parquet"},
}
_COPY_OPTIONS = (
    "--source",
    "--target",
    "--readers",
    "--writers",
    "--batch-size",
    "--column-types",
)
_REFRESH_OPTIONS = (
    *_COPY_OPTIONS,
    "--manifest",
    "--stages",
    "--stage-format",
    "--run-id",
)
_COMMANDS: dict[
    Callable[[SparkSession, Arguments], DataFrame | None], Sequence[str]
] = {
    ingest: ("tables", *_COPY_OPTIONS, "--manifest", "--run-time"),
    copy: ("tables", *_COPY_OPTIONS, "--manifest"),
    staged_copy: ("table", *_COPY_OPTIONS, "--stages"),
    refresh_public: (*_REFRESH_OPTIONS, "--run-time"),
    refresh_market: _REFRESH_OPTIONS,
    backfill: (
        "--source",
        "--warehouse",
        "--readers",
        "--first-day",
        "--last-day",
        "--run-time",
    ),
    upsert_pois: ("table", "--source", "--warehouse", "--readers"),
    update_mart: ("table", "--source", "--warehouse", "--readers"),
    follow: ("feed", "--inbox", "--warehouse", "--every", "--files-per-batch"),
    sql: ("endpoint", "statement", *_COPY_OPTIONS, "--schema", "--into"),
    execute: ("statements", "--target"),
    check_integrity: _COPY_OPTIONS,
    query: ("name", "--source", "--output"),
    superseded: ("table", "--warehouse"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments, storing the function to run in ``command``."""
    parser = argparse.ArgumentParser(prog="martflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martflow").setLevel(logging.INFO)
    # Loads need a persistent catalog. Predefined queries are exploratory and must not modify it.
    catalog = "in-memory" if args.command is query else "hive"
    result_df = args.command(
        build_session(settings={"spark.sql.catalogImplementation": catalog}), args
    )
    if result_df is not None:
        result_df.show(truncate=100)


def _resolve_source(spark: SparkSession, args: Arguments) -> Source:
    return _resolve_database(spark, args.source, args) or ParquetFolder(
        spark, args.source
    )


def _resolve_target(spark: SparkSession, args: Arguments) -> Target:
    return _resolve_database(spark, args.target, args) or Warehouse(spark, args.target)


def _resolve_database(
    spark: SparkSession, location: str, args: Arguments
) -> Database | None:
    if not location.startswith(DATABASE_PREFIX):
        return None
    option_names = ("readers", "writers", "batch_size", "column_types")
    options = {
        name: value for name, value in vars(args).items() if name in option_names
    }
    return Database(
        spark,
        Connection.from_environment(location.removeprefix(DATABASE_PREFIX)),
        **options,
    )
