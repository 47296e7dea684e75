"""GeoJSON written back and taken apart, from small made-up tables."""

from __future__ import annotations

import json

import pytest

from tessera.operators.geometry import area
from tessera.sources import geojson

SQUARE = [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]
FEATURES = [
    {"type": "Feature", "id": 7, "properties": {"boroughCode": 1, "borough": "Ä"}, "geometry": {"type": "Polygon", "coordinates": SQUARE}},
    {"type": "Feature", "id": "x", "properties": {"boroughCode": 2, "borough": "B", "note": None},
     "geometry": {"type": "MultiPolygon", "coordinates": [SQUARE, [[[5, 5], [6, 5], [6, 6.5], [5, 5]]]]}},
    {"type": "Feature", "properties": {"boroughCode": 3, "borough": "C"}, "geometry": {"type": "Polygon", "coordinates": SQUARE}}]


@pytest.fixture(scope="module")
def zones(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("zones"))
    rows = [(k, json.dumps(feature)) for k, feature in enumerate(FEATURES)]
    spark.createDataFrame(rows[::-1], "pos INT, feature STRING").write.parquet(f"{folder}/zone_features.parquet")
    return folder


def test_members_keep_their_numbers(spark):
    text = """{"type": "GeometryCollection", "geometries": [
        {"type": "Point", "coordinates": [1.50, 2.0], "note": "a \\" b"}, {"coordinates": [[1e2, -0.10],\t[3, 4]], "type": "LineString"}]}"""
    rows = [(1, text), (2, '{"type": "Point", "coordinates": [1, 2]}'), (3, None), (4, text[:60]), (5, '{"type":"GeometryCollection","geometries":[]}')]
    found = geojson.collection_members(spark.createDataFrame(rows, "shape_id long, geometry string")).orderBy("pos").collect()
    assert [tuple(r) for r in found] == [
        (1, 0, "Point", '{"type":"Point","coordinates":[1.50,2.0],"note":"a \\" b"}'),
        (1, 1, "LineString", '{"coordinates":[[1e2,-0.10],[3,4]],"type":"LineString"}')]


def test_area_of_a_small_far_away_parcel(spark):
    """A square of 2**-20 degrees at a longitude of -74: its area is exact."""
    x, y, side = -74.0, 40.75, 2.0 ** -20
    ring = [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]
    shapes = spark.createDataFrame([("Polygon", [[ring]])], "type string, parts array<array<array<array<double>>>>")
    assert shapes.select(area(shapes["type"], shapes["parts"])).first()[0] == side * side
