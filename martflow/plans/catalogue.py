"""Registry of the queries that run over a folder of Parquet tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martflow.plans.ingest import queries as ingest
from martflow.plans.market import queries as market
from martflow.plans.models import queries as models
from martflow.plans.public_data import queries as public_data
from martflow.plans.quality import queries as quality
from martflow.plans.spatial import queries as spatial


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (ingest, market, public_data, quality, spatial, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
