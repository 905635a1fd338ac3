"""Shared fixtures, including a session-scoped local Spark session and empty load targets."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from martflow.session import build_session
from martflow.sources import ParquetFolder, Warehouse
from tests.helpers import data_dir, get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folder = tmp_path_factory.mktemp("session")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(folder / "managed"),
    }
    # Allow two attempts per task so that tests can inject a task failure.
    session = build_session("martflow-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(folder / "derby.log")
    )
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins so that small tables exercise the large-table code paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def written_plans(
    monkeypatch: pytest.MonkeyPatch, configure: Callable[[str, str], None]
) -> list[str]:
    """Capture the physical plans of all tables, stages and intermediate results that a test writes as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    configure("spark.sql.maxMetadataStringLength", "1000")
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def source(spark: SparkSession) -> ParquetFolder:
    return ParquetFolder(spark, str(data_dir("sf0.001")))


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.fresh(spark)
