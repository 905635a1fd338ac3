"""Helpers for paths, versioned directories and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_VERSION_PATTERN = re.compile(r"v([0-9]+)")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_versions(spark: SparkSession, directory: str) -> list[str]:
    """List the existing version paths (``<directory>/v1``, ``<directory>/v2``, ...), oldest first."""
    return [
        f"{directory}/v{version}" for version in _list_version_numbers(spark, directory)
    ]


def next_version_path(spark: SparkSession, directory: str) -> str:
    """Return the next unused version path after those in ``list_versions``."""
    return f"{directory}/v{max(_list_version_numbers(spark, directory), default=0) + 1}"


def _list_version_numbers(spark: SparkSession, directory: str) -> list[int]:
    return sorted(
        int(match[1])
        for match in map(_VERSION_PATTERN.fullmatch, list_names(spark, directory))
        if match
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Create or overwrite a JSON file."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON file, returning None if it is missing or malformed (e.g. after an interrupted write)."""
    try:
        return json.loads(read_bytes(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None
