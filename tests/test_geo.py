"""Geohash cells, the business-area cache and geocoder documents on built rows."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.functions.geohash import GEOHASH_ALPHABET, geohash
from adpulse.operators import geo
from tests.rows import ad_rows


def bisect_geohash(lon: float, lat: float, precision: int = 8) -> str:
    """Textbook geohash: alternate bisection, longitude first, upper half on ties."""
    lo = [-180.0, 180.0]
    la = [-90.0, 90.0]
    bits = []
    for i in range(precision * 5):
        rng, v = (lo, lon) if i % 2 == 0 else (la, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
    return "".join(
        GEOHASH_ALPHABET[int("".join(map(str, bits[k : k + 5])), 2)] for k in range(0, len(bits), 5)
    )


def _cells(spark, points):
    df = spark.createDataFrame(points, "lon double, lat double")
    return [r.g for r in df.select(geohash(F.col("lon"), F.col("lat")).alias("g")).collect()]


def test_known_cell_and_tie_points(spark):
    # A documented example, points exactly on cell edges, and the area's corners.
    points = [(116.310003, 39.991957), (73.125, 3.515625), (135.0, 54.0), (73.0, 3.0), (104.0625, 30.0)]
    got = _cells(spark, points)
    assert got[0] == "wx4ew8q6"
    assert got == [bisect_geohash(lon, lat) for lon, lat in points]


def test_nearest_numbers_around_cell_edges(spark):
    """The doubles just below, on and just above edges of cells of all sizes."""
    points = []
    for i in range(60):
        lon = -180 + 360 * ((i * 17377 + 813) % (1 << 20)) / (1 << 20)
        lat = -90 + 180 * ((i * 29531 + 421) % (1 << 20)) / (1 << 20)
        for toward in (-math.inf, 0.0, math.inf):
            points.append((math.nextafter(lon, toward) if toward else lon, math.nextafter(lat, toward) if toward else lat))
    points.append((math.nextafter(112.5, 0), 30.0))
    assert _cells(spark, points) == [bisect_geohash(lon, lat) for lon, lat in points]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.integers(73_000_000, 135_000_000).map(lambda v: v / 1e6),
            st.integers(3_000_000, 54_000_000).map(lambda v: v / 1e6),
        ),
        min_size=1,
        max_size=80,
    )
)
def test_matches_bisection(spark, points):
    assert _cells(spark, points) == [bisect_geohash(lon, lat) for lon, lat in points]


def test_cells_of_log_rows(spark):
    rows = [
        {"long": "116.310003", "lat": "39.991957"},
        {"long": " 116.310003 ", "lat": "39.991957\t"},  # spaces around numbers are allowed
        {"long": "", "lat": "39.99"},
        {"long": "null", "lat": "null"},
        {"long": "0", "lat": "0"},
        {"long": "72.999999", "lat": "30"},
        {"long": "135", "lat": "54"},
        {"long": "1e2", "lat": "30"},
        {"long": "116.310003", "lat": "39.991957"},
    ]
    got = {r.geohash: r.n_events for r in geo.cell_counts(ad_rows(spark, *rows)).collect()}
    assert got == {
        "wx4ew8q6": 3,
        None: 4,
        bisect_geohash(135.0, 54.0): 1,
        bisect_geohash(100.0, 30.0): 1,
    }


def test_cache_lookup_and_misses(spark):
    a, b, c = bisect_geohash(116.31, 39.99), bisect_geohash(121.47, 31.23), bisect_geohash(113.26, 23.13)
    log = ad_rows(
        spark,
        {"long": "116.31", "lat": "39.99"},
        {"long": "116.31", "lat": "39.99"},
        {"long": "121.47", "lat": "31.23"},
        {"long": "113.26", "lat": "23.13"},
        {"long": "", "lat": ""},
    )
    cache = spark.createDataFrame([(a, "东区,,西区"), (b, "")], "geohash string, areas string")
    lookup = {(r.geohash, r.area): r.n_events for r in geo.business_area_lookup(log, cache).collect()}
    assert lookup == {(a, "东区"): 2, (a, "西区"): 2}
    misses = {r.geohash: r.n_events for r in geo.cache_misses(log, cache).collect()}
    assert misses == {b: 1, c: 1}


def _responses(spark, docs):
    rows = [(i, lon, lat, body if isinstance(body, str) else json.dumps(body)) for i, (lon, lat, body) in enumerate(docs)]
    return spark.createDataFrame(rows, "resp_id bigint, lon double, lat double, body string")


def _doc(status, areas=None, pois=None, regeocode=True):
    reg = {"addressComponent": {"businessAreas": areas or []}, "pois": pois or []} if regeocode else {}
    return {"status": status, "regeocode": reg}


def test_usable_responses_and_area_names(spark):
    # Made-up geocoder documents covering the usability rules.
    docs = [
        (116.3, 39.9, _doc("1", [{"name": "甲,乙"}, [], {"name": 5}, {"name": "甲"}])),
        (116.3, 39.9, _doc(1, [{"name": "丙"}])),
        (116.3, 39.9, _doc("01", [{"name": "丁"}])),
        (116.3, 39.9, _doc("0", [{"name": "戊"}])),
        (116.3, 39.9, _doc(0, [{"name": "戊"}])),
        (116.3, 39.9, _doc("x1", [{"name": "戊"}])),
        (116.3, 39.9, _doc("1", [{"name": "戊"}], regeocode=False)),
        (116.3, 39.9, '{"status": "1", "regeocode": '),
    ]
    got = {(r.resp_id, r.area): r.n for r in geo.response_areas(_responses(spark, docs)).collect()}
    assert got == {(0, "甲"): 2, (0, "乙"): 1, (1, "丙"): 1, (2, "丁"): 1}


def test_poi_counts(spark):
    pois = [
        {"type": "a;b;", "businessarea": "北区"},
        {"type": "a", "businessarea": []},
        {"type": "", "businessarea": "北区"},
        {"type": ";", "businessarea": 7},
        {"businessarea": ["x"]},
        "not an object",
    ]
    docs = [(116.3, 39.9, _doc("1", pois=pois)), (116.3, 39.9, _doc("0", pois=pois))]
    responses = _responses(spark, docs)
    types = {r.tag: r.n for r in geo.poi_type_counts(responses).collect()}
    assert types == {"Ta": 2, "Tb": 1, "T": 1}
    areas = {r.businessarea: r.n for r in geo.poi_area_counts(responses).collect()}
    assert areas == {"北区": 2, "[]": 1}


def test_refresh_prefers_smallest_point_and_keeps_filled_entries(spark):
    cell = bisect_geohash(116.310003, 39.991957)
    kept_cell = bisect_geohash(121.47, 31.23)
    log = ad_rows(
        spark, {"long": "116.310003", "lat": "39.991957"}, {"long": "121.47", "lat": "31.23"}
    )
    cache = spark.createDataFrame([(cell, ""), (kept_cell, "旧区")], "geohash string, areas string")
    docs = [
        (116.310004, 39.991957, _doc("1", [{"name": "后"}])),
        (116.310003, 39.991957, _doc("1", [{"name": "先"}, {"name": "次"}])),
        (116.310003, 39.991957, _doc("1", [{"name": "再"}])),
        (116.310002, 39.991957, _doc("1", [])),
        (121.47, 31.23, _doc("1", [{"name": "新区"}])),
    ]
    got = {r.geohash: r.areas for r in geo.refresh_cache(log, cache, _responses(spark, docs)).collect()}
    assert got == {cell: "先,次", kept_cell: "旧区"}
