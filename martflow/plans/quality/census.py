"""Validation of village census records before they are loaded into the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import is_present
from martflow.plans.market.census import (
    CLASS_A,
    CLASS_A1,
    CLASS_A2,
    CLASS_B,
    DISTRICT,
    GEOMETRY,
    POPULATION,
    PROVINCE,
    REGENCY,
)
from martflow.plans.quality.quarantine import REASON_COLUMN, load_or_quarantine
from martflow.scratch import settle
from martflow.sources import Target


def find_duplicate_records(census: DataFrame) -> DataFrame:
    """Return the ``objectid`` of each record that matches a record with a smaller id on all other columns.

    Partial aggregation reduces duplicates to their minimum id within each task, and an anti join on id finds the rest,
    so heavily duplicated records cause no skew. Geometries are hashed with SHA-256 before the shuffle.
    """
    dedup_keys = [
        F.sha2(name, 256) if name == GEOMETRY else F.col(name)
        for name in census.columns
        if name != "objectid"
    ]
    min_ids_df = (
        census.groupBy(*dedup_keys)
        .agg(F.min("objectid").alias("objectid"))
        .select("objectid")
    )
    return census.select("objectid").join(min_ids_df, "objectid", "left_anti")


def with_rule_violations(census: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the comma-separated names of violated rules, or null for valid records."""

    def add_as_decimal(left_col: str, right_col: str) -> Column:
        return F.col(left_col).cast("decimal(20,0)") + F.col(right_col)

    population = F.col(POPULATION)
    class_a = F.col(CLASS_A)
    rules = {
        "missing_place": ~is_present(PROVINCE, REGENCY, DISTRICT),
        "null_count": population.isNull() | class_a.isNull(),
        "negative_count": (population < 0) | (class_a < 0),
        "class_a_split": add_as_decimal(CLASS_A1, CLASS_A2) != class_a,
        "exceeds_population": add_as_decimal(CLASS_A, CLASS_B) > population,
        "repeated_village": F.col("_repeated"),
    }
    violations = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    duplicates_df = settle(find_duplicate_records(census)).withColumn(
        "_repeated", F.lit(True)
    )
    return census.join(duplicates_df, "objectid", "left").select(
        *census.columns, F.nullif(violations, F.lit("")).alias(REASON_COLUMN)
    )


def validate_census(census: DataFrame, target: Target) -> DataFrame:
    """Load valid records, quarantine the rest, and return one ``(objectid, rule)`` row per violation."""
    rejected_df = load_or_quarantine(with_rule_violations(census), target, "demografi")
    return rejected_df.select(
        "objectid", F.explode(F.split(REASON_COLUMN, ",")).alias("rule")
    )
