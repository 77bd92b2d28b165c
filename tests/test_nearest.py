"""The nearest point found through boxes is that of a search over all points."""

from __future__ import annotations

import json
import math
import random

from adpulse.operators import geo
from adpulse.operators.nearest import nearest_points
from tests.rows import ad_rows


def _metres(a, b) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = ([math.radians(v) for v in p] for p in (a, b))
    part = math.sin((lat_b - lat_a) / 2) ** 2
    part += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(part)))


def _check(spark, places, points):
    found = nearest_points(
        spark.createDataFrame([(*p, i) for i, p in enumerate(places)], "lon double, lat double, n int"),
        spark.createDataFrame(points, "name string, lon double, lat double"),
    ).collect()
    assert sorted(r["n"] for r in found) == list(range(len(places)))
    for row in found:
        place = (row["lon"], row["lat"])
        least = min(_metres(place, p[1:]) for p in points)
        assert math.isclose(row["distance_m"], least, rel_tol=1e-9, abs_tol=1e-3)
        assert any(p[0] == row["name"] and _metres(place, p[1:]) <= least + 1e-3 for p in points)


def test_matches_a_search_over_all_points(spark):
    rng = random.Random(5)
    # A dense town, scattered villages, and places in, near and far from both.
    town = [(f"t{i}", 116.4 + rng.gauss(0, 0.05), 39.9 + rng.gauss(0, 0.05)) for i in range(300)]
    villages = [(f"v{i}", rng.uniform(73, 135), rng.uniform(3, 54)) for i in range(40)]
    near = [(116.4 + rng.gauss(0, 0.1), 39.9 + rng.gauss(0, 0.1)) for _ in range(200)]
    far = [(rng.uniform(73, 135), rng.uniform(3, 54)) for _ in range(200)]
    _check(spark, near + far + [town[0][1:]], town + villages)


def test_date_line_poles_and_a_single_point(spark):
    places = [(179.99, 10.0), (-179.99, 10.0), (0.0, 0.0), (12.0, 90.0), (100.0, -89.9), (0.0, 10.0)]
    _check(spark, places, [("east", -179.9, 10.0), ("zero", 0.0, 0.0), ("north", -60.0, 89.5), ("south", 20.0, -90.0)])
    _check(spark, places, [("only", 180.0, -10.0)])


def test_equal_distances_go_to_the_smallest_name(spark):
    places = spark.createDataFrame([(100.0, 30.0)], "lon double, lat double")
    points = spark.createDataFrame([("b", 100.0, 31.0), ("a", 100.0, 31.0), ("Z", 100.0, 32.0)], "name string, lon double, lat double")
    assert [r["name"] for r in nearest_points(places, points).collect()] == ["a"]


def test_areas_come_from_usable_responses(spark):
    log = ad_rows(spark, *[{"long": lon, "lat": "30"} for lon in ("100", " 100.0", "110", "10", "x")])
    # Made-up geocoder answers; only 东 and 西 state a usable name and location.
    areas = [
        {"name": "东", "location": "111.0,30.0"}, {"name": "西", "location": "99,30"}, {"name": "", "location": "100,30"},
        {"name": "甲", "location": "100"}, {"name": "乙", "location": [100, 30]}, {"name": 5, "location": "100,30"},
        {"name": "丙", "location": "100,30,5"}, {"name": "丁"}, [],
    ]
    body = {"status": "1", "regeocode": {"addressComponent": {"businessAreas": areas}}}
    unusable = {"status": "0", "regeocode": {"addressComponent": {"businessAreas": [{"name": "戊", "location": "100,30"}]}}}
    rows = [(i, 100.0, 30.0, json.dumps(b)) for i, b in enumerate([body, body, unusable])]
    responses = spark.createDataFrame(rows, "resp_id bigint, lon double, lat double, body string")
    found = {(r["lon"], r["n_events"], r["area"]) for r in geo.nearest_areas(log, responses).collect()}
    assert found == {(100.0, 2, "西"), (110.0, 1, "东")}
    none = geo.nearest_areas(log, responses.where("resp_id = 2")).collect()
    assert {(r["n_events"], r["area"], r["distance_m"]) for r in none} == {(2, None, None), (1, None, None)}
