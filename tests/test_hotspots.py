"""Centroids, nearest neighbours on the sphere and the local association of skill, against plain Python."""

from __future__ import annotations

import math
import random

import pytest

from panelskill.operators.sphere import _first_cubes, great_circle_degrees, nearest_places, polygon_centroid
from panelskill.plans import hotspots, skill
from panelskill.sources import tables


@pytest.mark.parametrize("wkt, centre", [
    ("POLYGON((105 10, 107 10, 107 12, 105 12, 105 10))", (106, 11)),
    ("POLYGON((105 10, 105 12, 107 12, 107 10, 105 10))", (106, 11)),
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (0 0, 2 0, 2 4, 0 4, 0 0))", (3, 2)),
    ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((3 0, 3 1, 4 1, 4 0, 3 0)))", (2, 0.5)),
    ("POLYGON((1 1, 2 2, 3 3, 1 1))", None),
    ("POLYGON((1 1, 1 1, 1 1))", None),
    (None, None),
])
def test_centroid_of_the_area(spark, wkt, centre):
    found = spark.createDataFrame([(wkt,)], "g string").select(polygon_centroid("g").alias("c")).first()["c"]
    assert (found and tuple(found)) == (centre and pytest.approx(centre, abs=1e-9))


def brute_neighbours(places, k):
    found = {}
    for key, lon, lat in places:
        others = sorted((great_circle_degrees(lon, lat, x, y), other) for other, x, y in places if other != key)
        found[key] = others[:k]
    return found


@pytest.mark.parametrize("kind", ["towns", "globe", "few", "one", "same"])
def test_nearest_places_equal_brute_force(spark, kind):
    rng = random.Random(kind)
    if kind == "towns":  # two dense towns, a far-off place, and some sharing a point
        places = [(f"p{i}", 105 + rng.gauss(0, 0.01) + 9 * (i % 2), 10 + rng.gauss(0, 0.01)) for i in range(160)]
        places += [("far", -60.0, -75.0)] + [(f"s{i}", 105.0, 10.0) for i in range(9)]
    elif kind == "globe":
        places = [(f"p{i}", rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1)))) for i in range(300)]
        places += [("pole", 12.0, 90.0), ("east", 180.0, 0.0), ("west", -179.9, 0.0)]
    else:
        places = [(f"p{i}", 1.0 if kind == "same" else float(i), 2.0) for i in range({"few": 4, "one": 1, "same": 30}[kind])]
    table = spark.createDataFrame(places, "name string, longitude double, latitude double")
    found = {key: [] for key, *_ in places}
    for row in sorted(nearest_places(table, "name", 5).collect(), key=lambda r: (r["name"], r["rank"])):
        found[row["name"]].append(row["neighbour"])
    at = {key: (lon, lat) for key, lon, lat in places}
    for key, expected in brute_neighbours(places, 5).items():
        distances = [great_circle_degrees(*at[key], *at[other]) for other in found[key]]
        assert distances == pytest.approx([distance for distance, _ in expected], abs=1e-9), key
        if kind == "same":
            assert found[key] == [other for _, other in expected]


def test_skill_hotspots_equal_plain_python(spark, odd):
    found = {r["fcode_map"]: r for r in hotspots.skill_hotspots(spark, odd).collect()}
    scores = {}
    for row in skill.stored_skill(spark, odd).where("cor_obs_pred is not null").collect():
        scores.setdefault(row["fcode"].replace("CA_MAU", "CAM_MAU"), []).append(row["cor_obs_pred"])
    points = {r["fcode_map"]: (r["longitude"], r["latitude"]) for r in hotspots.outline_points(tables.load_boundaries(spark, odd)).collect()}
    scores = {key: sum(s) / len(s) for key, s in scores.items() if key in points}
    assert set(found) == set(scores) and len(scores) > 5
    mean = sum(scores.values()) / len(scores)
    deviation = math.sqrt(sum((s - mean) ** 2 for s in scores.values()) / len(scores))
    near = brute_neighbours([(key, *points[key]) for key in scores], 5)
    for key, score in scores.items():
        neighbour_mean = sum(scores[other] for _, other in near[key]) / len(near[key])
        assert found[key]["cor_obs_pred"] == pytest.approx(score)
        assert found[key]["neighbour_mean"] == pytest.approx(neighbour_mean)
        assert found[key]["local_moran"] == pytest.approx((score - mean) * (neighbour_mean - mean) / deviation**2)


def test_no_association_without_neighbours_or_differences(spark):
    schema = "name string, longitude double, latitude double, score double"
    alone = hotspots.local_association(spark.createDataFrame([("a", 1.0, 2.0, 0.3)], schema), "name", "score").first()
    assert (alone["neighbour_mean"], alone["local_moran"]) == (None, None)
    rows = [(f"p{i}", float(i), 2.0, 0.1) for i in range(9)]
    for row in hotspots.local_association(spark.createDataFrame(rows, schema), "name", "score").collect():
        assert row["neighbour_mean"] == pytest.approx(0.1) and row["local_moran"] is None


def test_crowded_places_are_told_apart_by_finer_cubes(spark):
    def first(width):
        points = spark.range(4000).selectExpr("1D x", f"{width} * (id % 63) / 63 y", f"{width} * (id DIV 63) / 63 z")
        return _first_cubes(points, 5)

    # The same places on a hundredth of the width: no more of them may share a cube.
    assert first(0.01) >= 64 * first(1.0) / 2 and first(0.01) > 1000
