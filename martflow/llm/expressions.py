"""Helpers for building large column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it.

    Spark does not eliminate common subexpressions inside higher-order function lambdas, so it would otherwise
    recompute them for every array element.
    """
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
