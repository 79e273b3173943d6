"""Points of outlines, and nearest neighbours on the sphere without comparing all pairs.

Places become points on the unit sphere, where the straight distance grows with
the great-circle distance and neither poles nor the date line are special.  The
space around them is cut into cubes.  A place looks for neighbours in its own
cube and the 26 around it, and has found them when enough of them are nearer
than a cube is wide.  Places still looking go on with cubes twice as wide, so
towns are settled among close neighbours while remote places search further.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelskill.storage import checkpointed

# Cubes along the sphere's width, from one to the finest there are.
FINENESS = [2**n for n in range(21)]
# At most this much of the distance is lost to rounding.
ROUNDING = 1e-12


def polygon_centroid(wkt: Column | str) -> Column:
    """(x, y) of the centroid of a WKT polygon's or multipolygon's area, holes left out; NULL without area.

    Corners are taken relative to the first one, as areas of small outlines far
    from the origin would drown in rounding.
    """
    wkt = F.col(wkt) if isinstance(wkt, str) else wkt
    # A ring that opens a polygon has a second bracket before it; the others are holes.
    texts = F.regexp_extract_all(wkt, F.lit(r"(\(?\s*\([^()]+)\)"), F.lit(1))
    number = F.regexp_extract_all(wkt, F.lit(r"([^\s(),]+\s+[^\s(),]+)"), F.lit(1))
    origin = F.split(F.element_at(number, 1), r"\s+")

    def corner(text: Column) -> Column:
        part = F.split(F.trim(text), r"\s+")
        return F.struct((part[0].cast("double") - origin[0].cast("double")).alias("x"),
                        (part[1].cast("double") - origin[1].cast("double")).alias("y"))

    def ring(text: Column) -> Column:
        corners = F.transform(F.split(F.regexp_replace(text, r"[(]", ""), ","), corner)
        return F.struct(F.when(text.rlike(r"^\(\s*\("), 1.0).otherwise(-1.0).alias("sign"), _area_sums(corners).alias("sums"))

    def total(rings: Column, name: str) -> Column:
        # The direction in which a ring is drawn doesn't matter.
        return F.aggregate(rings, F.lit(0.0), lambda s, r: s + r["sign"] * F.signum(r["sums"]["area"]) * r["sums"][name])

    def centre(rings: Column) -> Column:
        area = total(rings, "area")
        return F.when(area > 0, F.struct(
            (origin[0].cast("double") + total(rings, "x") / (3 * area)).alias("x"),
            (origin[1].cast("double") + total(rings, "y") / (3 * area)).alias("y")))

    return F.transform(F.array(F.transform(texts, ring)), centre)[0]


def _area_sums(corners: Column) -> Column:
    """Twice the signed area of a ring, and the sums that give its centroid."""
    start = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"), F.element_at(corners, -1).alias("last"))

    def add(sums: Column, c: Column) -> Column:
        last = sums["last"]
        cross = last["x"] * c["y"] - c["x"] * last["y"]
        return F.struct((sums["area"] + cross).alias("area"), (sums["x"] + (last["x"] + c["x"]) * cross).alias("x"),
                        (sums["y"] + (last["y"] + c["y"]) * cross).alias("y"), c.alias("last"))

    return F.aggregate(corners, start, add)


def _on_sphere(longitude: Column | str, latitude: Column | str) -> list[Column]:
    lon, lat = F.radians(longitude), F.radians(latitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _cube(size: float, *steps: Column) -> Column:
    return F.struct(*[(F.floor(F.col(axis) / size) + step).alias(axis) for axis, step in zip("xyz", steps or [F.lit(0)] * 3)])


def _first_cubes(candidates: DataFrame, k: int) -> int:
    """The finest cubes of which those in use still hold ``k`` / 2 places on average.

    Places may crowd in a small part of the sphere, so their number alone
    doesn't tell how many share a cube.
    """
    used = [F.approx_count_distinct(F.xxhash64(_cube(2.0 / cubes))) for cubes in FINENESS]
    count, *used = candidates.agg(F.count("*"), *used).first()
    return max((cubes for cubes, n in zip(FINENESS, used) if 2 * count >= k * n), default=1)


def nearest_places(places: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` nearest other places (all, if fewer) of each: ``key``, neighbour, rank.

    ``places`` has a unique ``key``, longitude and latitude in degrees.  Equal
    distances go by the neighbour's key.
    """
    points = checkpointed(places.select(F.col(key).alias("key"), *_on_sphere("longitude", "latitude")))
    # Of many places at one point only the first few can be anyone's neighbours.
    at_point = Window.partitionBy("x", "y", "z").orderBy("key")
    candidates = checkpointed(points.withColumn("_n", F.row_number().over(at_point)).where(F.col("_n") <= k + 1).drop("_n"))
    # A cube as wide as the sphere is the last: all places are within reach of it.
    size, looking, found = 2.0 / _first_cubes(candidates, k), points, None
    nearest = Window.partitionBy("key").orderBy("distance", "neighbour")
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    while True:
        around = looking
        for axis in "xyz":
            around = around.withColumn(f"_{axis}", F.explode(steps))
        around = around.withColumn("cube", _cube(size, F.col("_x"), F.col("_y"), F.col("_z")))
        there = candidates.select(F.col("key").alias("neighbour"), *[F.col(a).alias(f"n{a}") for a in "xyz"], _cube(size).alias("cube"))
        distance = sum(((F.col(a) - F.col(f"n{a}")) ** 2 for a in "xyz"), F.lit(0.0))
        near = around.join(there, "cube").where("key <> neighbour").select("key", "neighbour", distance.alias("distance"))
        last = size >= 2.0
        if not last:
            near = near.where(F.col("distance") < (size * (1 - ROUNDING)) ** 2)
        ranked = checkpointed(near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k))
        settled = ranked if last else ranked.join(ranked.where(F.col("rank") == k).select("key"), "key", "left_semi")
        found = settled if found is None else found.union(settled)
        if last:
            break
        looking = checkpointed(looking.join(settled.where(F.col("rank") == 1).select("key"), "key", "left_anti"))
        if looking.isEmpty():
            break
        size *= 2
    return found.select(F.col("key").alias(key), "neighbour", "rank")


def great_circle_degrees(longitude: float, latitude: float, other_longitude: float, other_latitude: float) -> float:
    """Angle between two places, for checks on single pairs."""
    a, b = math.radians(latitude), math.radians(other_latitude)
    half = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(longitude - other_longitude) / 2) ** 2
    return math.degrees(2 * math.asin(math.sqrt(half)))
