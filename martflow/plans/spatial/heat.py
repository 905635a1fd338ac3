"""Grid aggregates for a footfall heat map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.sphere import is_valid_position
from martflow.plans.market.places import busy_hits

# A hundredth of a degree is about 1.1 km.
CELLS_PER_DEGREE = 100


def heat_grid(places: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Return the busy place count, total peak popularity and 3x3 neighbourhood popularity per non-empty grid cell.

    Each cell's total is exploded to its eight neighbours, which replaces a range join with one extra aggregation.
    """
    cells = (
        busy_hits(places)
        .filter(is_valid_position("location_lat", "location_lng"))
        .groupBy(
            F.floor(F.col("location_lat") * cells_per_degree).alias("y"),
            F.floor(F.col("location_lng") * cells_per_degree).alias("x"),
            "place_id",
        )
        .agg(F.max("popularity").alias("peak"))
        .groupBy("y", "x")
        .agg(F.count(F.lit(1)).alias("places"), F.sum("peak").alias("popularity"))
    )
    is_centre_cell = (F.col("north") == 0) & (F.col("east") == 0)
    return (
        cells.withColumn("north", F.explode(F.lit([-1, 0, 1])))
        .withColumn("east", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            (F.col("y") + F.col("north")).alias("cell_y"),
            (F.col("x") + F.col("east")).alias("cell_x"),
        )
        .agg(
            F.max(F.when(is_centre_cell, F.col("places"))).alias("places"),
            F.max(F.when(is_centre_cell, F.col("popularity"))).alias("popularity"),
            F.sum("popularity").alias("area_popularity"),
        )
        .filter(F.col("places").isNotNull())
    )
