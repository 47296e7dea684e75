"""Zone parsing, areas, priority and point-in-zone labels, on a map built here.

The zones are made up for the test: a square with a square hole, a larger
square of a lower borough code overlapping it, and a triangle.
"""

from __future__ import annotations

import json

import pytest

from tessera.operators import geometry as geo
from tessera.plans.trip_zones import TripJob, zone_priority_table
from tessera.sources import geojson


def feature(pos, code, name, geometry, fid=None, extra=None):
    f = {"type": "Feature", "properties": {"boroughCode": code, "borough": name, **(extra or {})},
         "geometry": geometry}
    if fid is not None:
        f["id"] = fid
    return (pos, json.dumps(f))


SQUARE_WITH_HOLE = {"type": "Polygon", "coordinates": [
    [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]}
BIG = {"type": "MultiPolygon", "coordinates": [[[[-1, -1], [10, -1], [10, 10], [-1, 10], [-1, -1]]],
                                               [[[20, 20], [21, 20], [21, 21], [20, 20]]]]}
TRIANGLE = {"type": "Polygon", "coordinates": [[[5, 5], [8, 5], [5, 8], [5, 5]]]}


@pytest.fixture(scope="module")
def zones(spark):
    rows = [feature(0, 2, "Holey", SQUARE_WITH_HOLE, fid=7, extra={"revision": 3, "note": None}),
            feature(1, 1, "Big", BIG, fid="zn-1"),
            feature(2, 1, "Tri", TRIANGLE)]
    return spark.createDataFrame(rows, "pos INT, feature STRING")


def test_scan_and_properties(zones):
    scanned = {r.pos: r for r in geojson.scan_features(zones).collect()}
    assert scanned[0].id_json == "7" and scanned[1].id_json == '"zn-1"' and scanned[2].id_json is None
    assert scanned[0].property_keys == ["borough", "boroughCode", "note", "revision"]
    assert scanned[0].vertex_count == 10 and scanned[1].vertex_count == 9
    props = {r.pos: r for r in geojson.zone_properties(geojson.scan_features(zones)).collect()}
    assert props[0].revision == 3 and props[1].revision is None and props[1].borough_code == 1


def test_missing_property_fails(spark):
    bad = spark.createDataFrame([(0, json.dumps({"type": "Feature", "properties": {"borough": "x"},
                                                 "geometry": TRIANGLE}))], "pos INT, feature STRING")
    with pytest.raises(Exception, match="boroughCode"):
        geojson.zone_properties(geojson.scan_features(bad)).collect()


def test_areas_and_priority(zones):
    ranked = {r.pos: r for r in zone_priority_table(zones).collect()}
    assert ranked[0].area == pytest.approx(15.0)
    assert ranked[1].area == pytest.approx(121.5)
    assert ranked[2].area == pytest.approx(4.5)
    assert [ranked[p].rank for p in (2, 1, 0)] == [1, 2, 3]
    largest = {r.pos: r.rank for r in zone_priority_table(zones, largest_first=True).collect()}
    assert [largest[p] for p in (1, 2, 0)] == [1, 2, 3]


def brute_contains(parts, x, y):
    """Plain ray casting: strictly inside some part, on no edge of the zone."""
    def on_seg(a, b):
        cross = (b[0] - a[0]) * (y - a[1]) - (x - a[0]) * (b[1] - a[1])
        return cross == 0 and min(a[0], b[0]) <= x <= max(a[0], b[0]) and min(a[1], b[1]) <= y <= max(a[1], b[1])
    inside_any = False
    for part in parts:
        odd = False
        for ring in part:
            for a, b in zip(ring, ring[1:] + ring[:1]):
                if on_seg(a, b):
                    return False
                if (a[1] > y) != (b[1] > y) and x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]):
                    odd = not odd
        inside_any = inside_any or odd
    return inside_any


def test_point_labels_match_brute_force(spark, zones):
    points = [(0.5, 0.5), (1.5, 1.5), (1.0, 1.5), (4.0, 2.0), (6.0, 6.0), (5.0, 5.0), (9.0, 9.0),
              (0.0, 0.0), (20.5, 20.2), (50.0, 50.0), (3.0, 3.0), (-1.0, 5.0), (6.5, 6.5), (2.0, 2.0)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)],
                               "i INT, dropoff_x DOUBLE, dropoff_y DOUBLE")
    ranked = sorted(zone_priority_table(zones).collect(), key=lambda r: r.rank)
    index = geo.ZoneIndex(zone_priority_table(zones), n_strips=3)
    got = {r.i: r.borough for r in index.label(df, "dropoff_x", "dropoff_y", "borough").collect()}
    for i, (x, y) in enumerate(points):
        want = "NA"
        if (x, y) != (0.0, 0.0):
            for z in ranked:
                if brute_contains([[list(map(list, ring)) for ring in p] for p in z.parts], x, y):
                    want = z.borough
                    break
        assert got[i] == want, (x, y)
    assert got[1] == "Big" and got[4] == "Tri" and got[5] == "Big"


def test_labels_on_the_real_map_match_brute_force(spark, small_dir):
    job = TripJob.from_tables(spark, small_dir)
    ranked = sorted(job.zones.collect(), key=lambda r: r.rank)
    sample = job.labelled.orderBy("pickup_ms", "dropoff_x", "dropoff_y").limit(400).collect()
    for r in sample:
        want = "NA"
        if (r.dropoff_x, r.dropoff_y) != (0.0, 0.0):
            for z in ranked:
                if brute_contains([[list(map(list, ring)) for ring in p] for p in z.parts], r.dropoff_x, r.dropoff_y):
                    want = z.borough
                    break
        assert r.borough == want
