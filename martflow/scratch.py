"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martflow import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_materialized_in_step: ContextVar[list[str]] = ContextVar("settled_in_step")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. An application's paths share a parent directory, so they expire together."""
    return f"{get_scratch_root(spark)}/martflow-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def is_scratch_path(path: str) -> bool:
    """Return whether the path is at or under a ``new_scratch_path`` from this or an earlier application."""
    return re.search(r"/martflow-[^/]+/[a-z]+-[0-9a-f]{32}(?:/|$)", path) is not None


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet at a new scratch path that is kept until the application exits.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the result has accurate size
    statistics, so Spark broadcasts it exactly when it is small, and downstream reads benefit from column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "settled")
    df.write.parquet(path)
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _materialized_in_step.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, object]:
    """Materialize ``df`` with ``settle`` and also return a metric observed during the write (default: row count)."""
    observation = Observation()
    metric = F.count(F.lit(1)) if metric is None else metric
    return (
        settle(df.observe(observation, metric.alias("measure"))),
        observation.get["measure"],
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up the shuffle files of each ``settle`` call in the block as soon as its result is written.

    A multi-step job then needs only enough local disk for its largest step, rather than for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settled_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and leave nothing else on disk.

    Shuffle files are cleaned up as it runs, and its materialized intermediate tables are deleted when it completes.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark, intermediate_paths = df.sparkSession, []
        with releasing_shuffles(spark):
            token = _materialized_in_step.set(intermediate_paths)
            try:
                result = step(df, *args, **kwargs)
            finally:
                _materialized_in_step.reset(token)
            result = settle(result)
        for path in intermediate_paths:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
        return result

    return wrapper
