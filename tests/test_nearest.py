"""Nearest places: against the distances of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from tessera.operators import trips as tr
from tessera.operators.nearest import nearest_places


def plain_nearest(points, places):
    out = set()
    for x, y in points:
        distances = [(math.hypot(x - px, y - py), place) for place, px, py in places]
        least = min(distances)[0]
        place, distance = min((place, d) for d, place in distances if d - least < 1e-12)
        out.add((x, y, place, round(distance, 9)))
    return out


def compare(spark, points, places):
    found = nearest_places(spark.createDataFrame(points, "x double, y double"),
                           spark.createDataFrame(places, "place_id long, x double, y double")).collect()
    assert len(found) == len(set(points))
    assert {(r["x"], r["y"], r["place_id"], round(r["distance"], 9)) for r in found} == plain_nearest(points, places)


def test_same_as_all_pairs(spark):
    """A crowded corner, an empty middle, places on a grid (many ties), and points inside and very far outside."""
    rng = random.Random(4)
    places = [(k, rng.randrange(40) / 8, rng.randrange(40) / 8) for k in range(300)]
    places += [(k, 20 + rng.random() / 50, 20 + rng.random() / 50) for k in range(300, 500)]
    points = [(rng.randrange(400) / 16, rng.randrange(400) / 16) for _ in range(400)]
    points += [(20 + rng.random() / 50, 20 + rng.random() / 50) for _ in range(100)]
    points += [(-500.0, 3.25), (1e6, 1e6), (12.0, -9e5), (1e200, 0.5), (0.0, 0.0)]
    compare(spark, points, places)


@pytest.mark.parametrize("places", [[(3, 1.0, 1.0)], [(5, 1.0, 1.0), (4, 1.0, 1.0)], [(1, 0.0, 2.0), (2, 9.0, 2.0)]])
def test_few_places(spark, places):
    compare(spark, [(1.0, 1.0), (4.5, 2.0), (-3.0, 70.0)], places)


def test_stop_usage(spark):
    dropoffs = spark.createDataFrame([(0.0, 1.0)] * 3 + [(0.0, 5.0), (9.0, 0.0)], "x double, y double")
    stops = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 9.0, 0.0), (4, 50.0, 0.0)], "stop_id long, x double, y double")
    assert sorted(map(tuple, tr.stop_usage(dropoffs, stops).collect())) == [(1, 4, 2.0, 5.0), (2, 0, None, None), (3, 1, 0.0, 0.0), (4, 0, None, None)]
    assert tr.stop_usage(dropoffs, stops.limit(0)).collect() == []
