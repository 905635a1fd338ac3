"""Arithmetic over a fixed list of numeric columns, written out so that it stays in generated code."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column


def total(terms: Iterable[Column]) -> Column:
    """The sum of the terms; null if any is null."""
    return reduce(operator.add, terms)


def squared_norm(parts: Iterable[Column]) -> Column:
    """The squared Euclidean length of a vector given part by part."""
    return total(part * part for part in parts)
