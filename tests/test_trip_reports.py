"""The trip jobs on a small table with known answers, side outputs included."""

from __future__ import annotations

import json

import pytest

from tessera.operators import trips as tr
from tessera.plans import trip_zones

# Invented trips: driver, pickup, drop-off, then pickup and drop-off places. Zone "West" holds x from 0 to 4,
# "East" x from 4 to 8; both hold y from 0 to 4.
WEST, EAST, AWAY = ("1.5", "1.5"), ("5.5", "1.5"), ("90.5", "1.5")
TRIPS = [
    ("a", "2021-03-01 10:00:00", "2021-03-01 10:30:00", WEST, EAST),
    ("a", "2021-03-01 10:50:00", "2021-03-01 11:10:00", EAST, WEST),
    ("a", "2021-03-01 11:05:00", "2021-03-01 11:20:00", WEST, WEST),
    ("a", "2021-03-01 18:00:00", "2021-03-01 18:00:00", WEST, AWAY),
    ("b", "0-1-1 0:0:0", "0-1-1 0:20:0", WEST, EAST),
    ("b", "292278993-1-1 0:0:0", "292278993-1-1 0:10:0", EAST, EAST),
    ("b", "0-1-1 0:0:0", "292278993-1-1 0:0:0", WEST, EAST),
    ("b", "292278993-1-1 0:0:0", "0-1-1 0:0:0", WEST, EAST),
    ("c", "2021-03-01 09:00:00", "2021-03-01 09:10:00", WEST, ("0", "1.5")),
    ("c", "2021-03-01 09:00:00", "soon", WEST, EAST),
    ("c", "2021-03-01 09:00:00", "2021-03-01 09:10:00", WEST, ("abc", "1.5")),
]


def square(pos, code, name, x):
    ring = [[x, 0], [x + 4, 0], [x + 4, 4], [x, 4], [x, 0]]
    return pos, json.dumps({"type": "Feature", "properties": {"boroughCode": code, "borough": name},
                            "geometry": {"type": "Polygon", "coordinates": [ring]}})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [("m", driver, "v", "1", None, start, end, "1", None, None, *near, *far) for driver, start, end, near, far in TRIPS]
    spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in tr.RAW_COLUMNS)).write.parquet(f"{folder}/taxi_trips.parquet")
    spark.createDataFrame([square(0, 1, "West", 0), square(1, 2, "East", 4)], "pos INT, feature STRING").write.parquet(
        f"{folder}/zone_features.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_zone_report_with_far_off_dates(spark, tables, tmp_path):
    report = trip_zones.trip_zone_report(spark, tables, str(tmp_path))
    # Next trips: after East 20 minutes and 10 minutes, after West 15 minutes and 0.
    assert report.columns == ["borough", "avg_seconds", "stddev_seconds"]
    assert [(r[0], r[1], round(r[2], 6)) for r in report.collect()] == [
        ("West", 450.0, round(450 * 2 ** 0.5, 6)), ("East", 900.0, round(300 * 2 ** 0.5, 6))]

    def side(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    assert rows(side("quarantine").select("dropoff_datetime", "errors")) == [
        ("2021-03-01 09:10:00", ["dropoff_longitude"]), ("soon", ["dropoff_datetime"])]
    assert rows(side("parse_outcome_counts")) == [(False, 2), (True, 9)]
    assert rows(side("zone_counts")) == [("East", 3), ("NA", 2), ("West", 2)]
    assert rows(side("zone_counts_clean")) == [("East", 3), ("NA", 1), ("West", 2)]
    assert rows(side("next_trip_hours_histogram")) == [(0, 4)]


def test_idle_report_with_far_off_dates(spark, tables, tmp_path):
    found = {r["borough"]: r for r in trip_zones.idle_time_report(spark, tables, str(tmp_path)).collect()}
    far = (292278993 * 146097 // 400) * 86400
    assert found["West"]["avg_seconds"] == 24_000 and found["West"]["stddev_seconds"] is None
    assert abs(found["East"]["avg_seconds"] * 2 / far - 1) < 1e-6 and set(found) == {"West", "East"}
    assert rows(spark.read.parquet(f"{tmp_path}/trip_hours_histogram").where("hours between -9 and 9")) == [(0, 7)]
    assert rows(spark.read.parquet(f"{tmp_path}/zone_counts_clean")) == [("East", 3), ("NA", 1), ("West", 2)]


def test_hours_of_far_off_dates(spark, tables):
    hours = [r["hours"] for r in trip_zones.trip_hours_histogram(spark, tables).collect()]
    assert hours == sorted(hours) and hours[0] == -hours[-1] and hours[-1] * 3_600_000 > 2 ** 63 - 1 - 3_600_000 * 24 * 1000 * 366
    assert rows(trip_zones.hours_sql_function(spark, tables)) == [(0, 7)]
    assert trip_zones.trip_duration_filter(spark, tables).count() == 7


def test_zone_labels_and_flows(spark, tables):
    assert rows(trip_zones.zone_counts(spark, tables)) == [("East", 3), ("NA", 2), ("West", 2)]
    assert [tuple(r) for r in trip_zones.zone_counts_clean(spark, tables).collect()] == [("NA", 1), ("West", 2), ("East", 3)]
    assert rows(trip_zones.zone_flow_counts(spark, tables)) == [
        ("East", "East", 1), ("East", "West", 1), ("West", "East", 2), ("West", "NA", 1), ("West", "West", 1)]
    assert trip_zones.zone_lookup(spark, tables).columns == [
        "license", "pickup_ms", "dropoff_ms", "dropoff_x", "dropoff_y", "borough"]
    assert rows(trip_zones.next_trip_durations(spark, tables)) == [
        ("East", 1_200_000), ("East", 600_000), ("West", 0), ("West", 900_000)]
    assert rows(trip_zones.next_trip_hours_histogram(spark, tables)) == [(0, 4)]
    gaps = rows(trip_zones.idle_gaps(spark, tables))
    assert gaps[:3] == [("a", "East", 1200), ("a", "West", -300), ("a", "West", 24_000)] and len(gaps) == 4


def test_shift_and_balance_reports(spark, tables, tmp_path):
    march = 1_614_592_800_000  # 2021-03-01 10:00
    shifts = rows(trip_zones.driver_utilization_report(spark, tables, out_dir=str(tmp_path)).where("license = 'a'"))
    assert shifts == [("a", march, march + 80 * 60_000, 3, 60 * 60_000, 0.75), ("a", march + 480 * 60_000, march + 480 * 60_000, 1, 0, None)]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 2
    balance = trip_zones.zone_hourly_balance(spark, tables, str(tmp_path))
    hour = 3_600_000
    assert rows(balance.where(f"hour_ms between {march} and {march + 10 * hour}")) == [
        ("East", march, 1, 1, 0, 1), ("NA", march + 8 * hour, 0, 1, 1, 1), ("West", march, 1, 0, -1, -2),
        ("West", march + hour, 1, 2, 1, -1), ("West", march + 8 * hour, 1, 0, -1, -2)]
