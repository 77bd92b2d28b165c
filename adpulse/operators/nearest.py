"""The nearest of many known points for every place, exactly and without comparing all pairs.

Points on the globe are taken as points of the unit sphere in space, where the
nearest by straight line is also the nearest along the surface and neither the
poles nor the date line are special. Space is cut into boxes, each step into
eight times finer ones. The places of a box search together: starting from the
whole globe, they step down into those boxes of known points that may hold the
nearest one for some place in their own box. What is searched thus grows with
the boxes that places occupy, not with the number of places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import bounded_broadcast, stored_table

EARTH_RADIUS_M = 6_371_000.0

# Boxes of level n are 2 ** (1 - n) wide; at level 13 that is about 1.6 km and at level 15 about 400 m.
PLACE_LEVEL = 13
STEP = 3
POINT_LEVEL = 15

_BITS = 20
# Allows for rounding, so that points at equal distances all stay in the search.
_ROUNDING = 1e-9


def great_circle_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Metres between two points given in degrees, on a sphere (haversine formula)."""
    half_lat = F.sin(F.radians(lat_b - lat_a) / 2)
    half_lon = F.sin(F.radians(lon_b - lon_a) / 2)
    part = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return F.asin(F.sqrt(F.least(part, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def _in_space(lon: Column, lat: Column) -> Column:
    lon, lat = F.radians(lon), F.radians(lat)
    return F.struct(
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )


def _box(point: Column, level: int) -> Column:
    """The number of the box that holds a point."""
    number = F.lit(0).cast("long")
    for axis in "xyz":
        along = F.floor((point[axis] + 1) * (2.0**level / 2))
        number = F.shiftleft(number, _BITS) + F.least(along, F.lit(2**level - 1)).cast("long")
    return number


def _middle(box: Column, level: int) -> Column:
    def along(shift: int) -> Column:
        return (F.shiftright(box, shift).bitwiseAND(F.lit(2**_BITS - 1)) + 0.5) * 2.0 ** (1 - level) - 1

    return F.struct(along(2 * _BITS).alias("x"), along(_BITS).alias("y"), along(0).alias("z"))


def _radius(level: int) -> float:
    """From the middle of a box to its corners."""
    return math.sqrt(3) * 2.0**-level


def _apart(a: Column, b: Column) -> Column:
    return F.sqrt(sum(((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in "xyz"), F.lit(0.0)))


def _next_boxes(level: int, reach: float) -> Column:
    """``(bound, at)`` for those of a box's ``parts`` that may hold the nearest point."""
    middle, parts = F.col("middle"), F.col("parts")
    nearest = F.array_min(F.transform(parts, lambda part: _apart(middle, part["point"]) + reach))

    def kept(bound: Column) -> Column:
        def near(part: Column) -> Column:
            return _apart(middle, _middle(part["inner"], level)) - _radius(level) - reach <= bound

        return F.transform(F.filter(parts, near), lambda part: F.struct(bound.alias("bound"), part["inner"].alias("at")))

    # The bound enters as an argument, so that it is computed once a row and not once a part.
    return F.flatten(F.transform(F.array(F.least("bound", nearest)), kept))


def _candidates(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """``(box, name, point_lon, point_lat)``: for each box of places, every point that may be the nearest to one.

    ``bound`` is a distance within which each place of the box has a point.
    """
    reach = _radius(PLACE_LEVEL) + _ROUNDING
    search = boxes.select(
        "box", _middle(F.col("box"), PLACE_LEVEL).alias("middle"), F.lit(4.0).alias("bound"), F.lit(0).cast("long").alias("at")
    )
    for level in range(STEP, POINT_LEVEL + 1, STEP):
        at, inner = _box(F.col("point"), level - STEP), _box(F.col("point"), level)
        found = points.groupBy(at.alias("at"), inner.alias("inner")).agg(F.min("point").alias("point"))
        parts = found.groupBy("at").agg(F.collect_list(F.struct("inner", "point")).alias("parts"))
        search = search.join(bounded_broadcast(parts), "at").select("box", "middle", F.inline(_next_boxes(level, reach)))
    placed = points.withColumn("at", _box(F.col("point"), POINT_LEVEL))
    hopeful = search.join(placed, "at").where(_apart(F.col("middle"), F.col("point")) - reach <= F.col("bound"))
    return hopeful.select("box", "name", "point_lon", "point_lat")


def nearest_points(places: DataFrame, points: DataFrame) -> DataFrame:
    """``places`` with the ``name`` of the nearest of ``points`` and ``distance_m``, the metres to it.

    ``places`` has distinct ``lon`` and ``lat`` in degrees, and any other columns;
    ``points`` has ``name``, ``lon`` and ``lat``. Of points at the same distance the
    smallest name wins. Without any points both values are NULL.
    """
    known, _ = stored_table(
        points.select("name", F.col("lon").alias("point_lon"), F.col("lat").alias("point_lat"))
        .distinct()
        .withColumn("point", _in_space(F.col("point_lon"), F.col("point_lat"))),
        "nearest",
    )
    boxed, _ = stored_table(
        places.withColumn("box", _box(_in_space(F.col("lon"), F.col("lat")), PLACE_LEVEL)), "nearest"
    )
    candidates, _ = stored_table(_candidates(boxed.select("box").distinct(), known), "nearest")
    distance = great_circle_m(F.col("lon"), F.col("lat"), F.col("point_lon"), F.col("point_lat"))
    known_distance = F.when(F.col("name").isNotNull(), distance).alias("distance_m")
    pairs = boxed.join(bounded_broadcast(candidates), "box", "left")
    best = pairs.groupBy(*places.columns).agg(F.min(F.struct(known_distance, "name")).alias("best"))
    return best.select(*places.columns, "best.name", "best.distance_m")
