"""Utilities for running NumPy code on a DataFrame in Arrow batches of about 1 MB."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from importlib.util import find_spec
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import martflow
from martflow import files
from martflow.scratch import new_scratch_path

Columns = Mapping[str, object]

# Kernels need about 30 bytes of working memory per byte of input.
BATCH_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each batch. It must return the columns in the DDL ``schema``, with any number of rows."""
    return map_tasks(df, lambda batches: map(kernel, batches), schema)


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` iterates over a task's batches and can keep state between them."""
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in arrow_schema],
                arrow_schema,
            )
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def filter_batches(
    df: DataFrame, column: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorized ``predicate`` on ``column``. Only that column is sent from the JVM to Python."""
    _prepare_workers(df.sparkSession)
    return df.where(
        F.arrow_udf(lambda values: pa.array(predicate(values)), "boolean")(column)
    )


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if it is unset, and ship this library to the executors if needed."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


@lru_cache(maxsize=1)
def _ship_library(spark: SparkSession) -> None:
    def check_installed(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"found": [find_spec("martflow") is not None]})

    if (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_installed, "found boolean")
        .first()
        .found
    ):
        return
    package_dir = Path(martflow.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/martflow.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and row offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a numeric array column."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and row offsets. Inverse of ``flatten_values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def count_by_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row of a flattened mask."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Convert ``[start, stop)`` ranges to a boolean mask of length ``size``. Ranges may overlap or be unsorted."""
    starts, stops = np.sort(starts), np.sort(stops)
    stops[:-1] = np.minimum(stops[:-1], starts[1:])
    edges = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [size]]
    ).astype(np.int64)
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def passthrough_columns(
    batch: pa.RecordBatch, names: Iterable[str], rows: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Select input columns to include in a kernel's output, optionally taking only the given row indices."""
    return {
        name: batch[name] if rows is None else batch[name].take(rows) for name in names
    }
