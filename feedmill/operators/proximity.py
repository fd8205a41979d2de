"""Find geographic points within a given distance of each other, without a cross join.

Points are indexed in a 3D grid, which has no discontinuity at the date line or the poles. Cells are
small enough that any two points in one cell are within the distance, so only links between cells are
needed, and one link per cell pair is sufficient. The Earth's surface area bounds the number of cells.
"""

import math
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    explode,
    expr,
    floor,
    radians,
    sin,
    struct,
)

from feedmill.operators.frames import union_all
from feedmill.scratch import Scratch

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# The distance threshold in cell widths: just above a cell's diagonal and less than two cells.
_RADIUS_IN_CELLS = 1.75
_CELL_BITS = 21
_SPLIT_FACTOR = 4
# Boxes are less than a micrometre wide at this level, so each distinct point gets its own box.
_FINEST_LEVEL = 20


def with_cells(locations: DataFrame, distance_km: float) -> DataFrame:
    """Add grid coordinates and a ``cell`` id to locations with finite ``latitude`` and ``longitude``."""
    radius = _RADIUS_IN_CELLS / (
        2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    if not 0 < radius < 2 ** (_CELL_BITS - 2):
        raise ValueError(f"{distance_km} km is too short a distance for the grid")
    latitude = radians("latitude")
    longitude = radians("longitude")
    coordinates = {
        "x": radius * cos(latitude) * cos(longitude),
        "y": radius * cos(latitude) * sin(longitude),
        "z": radius * sin(latitude),
    }
    return locations.withColumns(coordinates).withColumn(
        "cell", _cell_id(floor(axis) for axis in _AXES)
    )


def find_linked_cells(points: DataFrame, scratch: Scratch) -> DataFrame:
    """Return exactly the cell pairs (``left``, ``right``) that have a pair of points within the distance.

    Two groups of points are linked if their sample points are within the distance, and pruned if their
    bounding boxes are not. The few unresolved pairs are subdivided and compared again, so dense cells
    are only processed as aggregates. ``points`` comes from ``with_cells`` and should be materialized.
    """
    cells = _compute_bounding_boxes(points, level=0)
    offsets = [
        _cell_id(delta)
        for delta in product(range(-2, 3), repeat=3)
        if delta > (0, 0, 0)
    ]
    cell_offsets = cells.select(
        col("box").alias("a"), explode(expr(f"array{tuple(offsets)}")).alias("offset")
    )
    pairs = cell_offsets.join(
        cells.toDF("b"), col("a.cell") + col("offset") == col("b.cell")
    )

    links = []
    for level in count(1):
        evaluated_pairs = scratch.keep(_evaluate_box_pairs(pairs))
        links.append(evaluated_pairs.filter("linked").select("left", "right"))
        unresolved_pairs = evaluated_pairs.join(
            links[-1], ["left", "right"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return union_all(links)
        boxes = _compute_bounding_boxes(points, level)
        pairs = unresolved_pairs.join(
            boxes.toDF("a"), col("a.parent") == col("left_box")
        ).join(boxes.toDF("b"), col("b.parent") == col("right_box"))


def _cell_id(indices):
    """Encode three grid indices as one id. The encoding is linear, so each neighbour offset is a constant."""
    return sum(index * 2 ** (_CELL_BITS * axis) for axis, index in enumerate(indices))


def _compute_bounding_boxes(points: DataFrame, level: int) -> DataFrame:
    def get_box_index(depth: int) -> Column:
        if depth >= _FINEST_LEVEL:
            return array(*_AXES)
        return array(
            *(floor(col(axis) * float(_SPLIT_FACTOR**depth)) for axis in _AXES)
        )

    bounds_df = points.groupBy(
        "cell",
        get_box_index(level - 1).alias("parent"),
        get_box_index(level).alias("index"),
    ).agg(
        F.min(struct(*_AXES)).alias("sample"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )
    return bounds_df.select(struct("*").alias("box"))


def _evaluate_box_pairs(pairs: DataFrame) -> DataFrame:
    def is_within_radius(diff_template: str) -> Column:
        squared_distance_sql = " + ".join(
            f"pow({diff_template.format(axis)}, 2)" for axis in _AXES
        )
        return expr(squared_distance_sql) <= _RADIUS_IN_CELLS**2

    return pairs.filter(
        is_within_radius("greatest(a.low.{0} - b.high.{0}, b.low.{0} - a.high.{0}, 0)")
    ).select(
        col("a.cell").alias("left"),
        col("b.cell").alias("right"),
        col("a.index").alias("left_box"),
        col("b.index").alias("right_box"),
        is_within_radius("a.sample.{0} - b.sample.{0}").alias("linked"),
    )
