"""WKT polygon operators: parsing, bounding box centres and point-in-polygon joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.shapes import (
    bounding_box,
    get_edges,
    is_well_formed,
    parse_shape,
    contains_point,
    get_vertices,
)
from martflow.operators.joins import salted_join
from martflow.operators.sizing import spread_if_small
from martflow.scratch import materialize_with_metric

# Each polygon is indexed in the finest grid where it spans at most this many cells per axis. Cell sizes in degrees are
# powers of four, the finest about 27 m, so there are at most ten grid levels.
CELLS_ACROSS = 8
FINEST_GRID = -6


def parse_polygons(
    df: DataFrame, wkt_column: str, keep_unreadable: bool = False
) -> DataFrame:
    """Replace ``wkt_column`` with a parsed ``shape``, keeping only well-formed, non-empty polygons and multipolygons.

    If ``keep_unreadable`` is set, all other rows are kept with a null shape.
    """
    # A filter on the parsed column would be pushed down and repeat the parse; explode parses and filters in one step.
    valid_shapes = F.filter(F.array(parse_shape(wkt_column)), is_well_formed)
    return df.withColumn(
        "shape",
        F.explode_outer(valid_shapes) if keep_unreadable else F.explode(valid_shapes),
    ).drop(wkt_column)


def with_centres(
    df: DataFrame, wkt_column: str, keep_unreadable: bool = False
) -> DataFrame:
    """Replace ``wkt_column`` with the ``latitude`` and ``longitude`` of its bounding box centre.

    Rows are filtered as in ``parse_polygons``.
    """
    passthrough_columns = [name for name in df.columns if name != wkt_column]
    return (
        parse_polygons(df, wkt_column, keep_unreadable)
        .select(*passthrough_columns, *bounding_box(get_vertices("shape")))
        .select(
            *passthrough_columns,
            ((F.col("south") + F.col("north")) / 2).alias("latitude"),
            ((F.col("west") + F.col("east")) / 2).alias("longitude"),
        )
    )


def join_containing_area(
    df: DataFrame,
    areas: DataFrame,
    wkt_column: str,
    labels: Sequence[str],
    has_location: Column,
) -> DataFrame:
    """Left join the ``labels`` of the area that contains each row's ``latitude`` and ``longitude``.

    Only rows where ``has_location`` is true are matched. If areas overlap, the smallest labels are used. Each row is
    tested only against the polygons in its grid cell, and only against edges that a ray from that cell can cross.
    Polygons are indexed at a grid resolution suited to their size, which limits both replication and polygons per
    cell. Input columns are carried through the join to avoid a second one.
    """
    cell_keys = ["side", "column", "row"]
    distinct_polygons = areas.groupBy(wkt_column).agg(
        F.min(F.struct(*labels)).alias("area")
    )
    rank_in_cell = F.row_number().over(Window.partitionBy(*cell_keys).orderBy("area"))
    tiles = _tile_polygons(spread_if_small(distinct_polygons), wkt_column).withColumn(
        "in_cell", rank_in_cell
    )
    tiles, cell_sizes = materialize_with_metric(tiles, F.collect_set("side"))

    x, y = F.col("longitude"), F.col("latitude")
    probes = df.select(
        F.struct("*").alias("carried"),
        # Duplicate rows are grouped and re-expanded per input partition, so no single task receives all of them.
        F.spark_partition_id().alias("origin"),
        *(
            F.when(has_location, F.col(name)).alias(name)
            for name in ("latitude", "longitude")
        ),
        F.posexplode(F.lit(list(cell_sizes) or [1.0])).alias("grid", "side"),
    ).withColumns(
        {
            "column": F.coalesce(_cell_index(x), F.xxhash64("carried", "origin")),
            "row": _cell_index(y),
        }
    )
    in_bbox = x.between(F.col("west"), F.col("east")) & y.between(
        F.col("south"), F.col("north")
    )
    area = F.min(F.when(in_bbox & contains_point("edges", x, y), F.col("area")))
    input_row_count = F.count_if(
        (F.col("grid") == 0) & (F.coalesce("in_cell", F.lit(1)) == 1)
    )
    return (
        salted_join(probes, tiles, cell_keys, spread_by=["carried"], how="left")
        .groupBy("origin", "carried")
        .agg(area.alias("area"), input_row_count.alias("copies"))
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .select("carried.*", "area.*")
    )


def _tile_polygons(polygons: DataFrame, wkt_column: str) -> DataFrame:
    """Return one row per polygon and grid cell in its bounding box, with the edges needed for ray casting from that cell."""
    west, east, south, north, cell_size = map(
        F.col, ("west", "east", "south", "north", "side")
    )
    min_cell_size = F.greatest(east - west, north - south) / CELLS_ACROSS

    def intersects_row(edge: Column) -> Column:
        return F.col("row").between(
            _cell_index(F.least(edge["y1"], edge["y2"])),
            _cell_index(F.greatest(edge["y1"], edge["y2"])),
        )

    def reaches_column(edge: Column) -> Column:
        return _cell_index(F.greatest(edge["x1"], edge["x2"])) >= F.col("column")

    return (
        parse_polygons(polygons, wkt_column)
        .select("area", F.explode("shape").alias("polygon"))
        .select(
            "area",
            get_edges("polygon").alias("edges"),
            *bounding_box(F.flatten("polygon")),
        )
        .filter((west <= 180) & (east >= -180) & (south <= 90) & (north >= -90))
        .withColumns(
            {
                "west": F.greatest(west, F.lit(-180.0)),
                "east": F.least(east, F.lit(180.0)),
                "south": F.greatest(south, F.lit(-90.0)),
                "north": F.least(north, F.lit(90.0)),
            }
        )
        .withColumn(
            "side",
            F.pow(
                F.lit(4.0),
                F.greatest(F.ceil(F.log(4.0, min_cell_size)), F.lit(FINEST_GRID)),
            ),
        )
        .withColumn(
            "row", F.explode(F.sequence(_cell_index(south), _cell_index(north)))
        )
        .withColumn("edges", F.filter("edges", intersects_row))
        .withColumn(
            "column", F.explode(F.sequence(_cell_index(west), _cell_index(east)))
        )
        .withColumn("edges", F.filter("edges", reaches_column))
    )


def _cell_index(degrees: Column) -> Column:
    return F.floor(degrees / F.col("side"))
