"""Village-level customer segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.vectors import total
from martflow.operators.clustering import MAX_ITERATIONS, k_means
from martflow.plans.market.census import OCCUPATIONS, POPULATION
from martflow.scratch import settle


def occupation_shares(census: DataFrame) -> DataFrame:
    """Compute each occupation's share of the population for records with complete, valid counts."""
    population = F.col(POPULATION)
    occupation_total = total(F.col(name).cast("decimal(20,0)") for name in OCCUPATIONS)
    valid_df = census.filter(
        (population > 0)
        & (F.least(*OCCUPATIONS) >= 0)
        & (occupation_total <= population)
    )
    return valid_df.select(
        "objectid", *((F.col(name) / population).alias(name) for name in OCCUPATIONS)
    )


def village_segments(
    census: DataFrame, num_segments: int = 5, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Cluster villages by occupation mix and return each one's ``segment`` and squared distance to its centroid."""
    clustered_df = k_means(
        settle(occupation_shares(census)),
        OCCUPATIONS,
        num_segments,
        max_iterations=max_iterations,
    )
    return clustered_df.select(
        "objectid", F.col("cluster").alias("segment"), "squared_distance"
    )
