"""Trip parsing, quarantine, filters and the SQL view, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import trips as tr
from tessera.plans import trip_zones

RAW = ", ".join(f"{c} STRING" for c in tr.RAW_COLUMNS)


def raw_rows(spark, rows):
    """rows: (license, pickup, dropoff, px, py, dx, dy) strings; other columns filled."""
    full = [("m", lic, "v", "1", "N", pt, dt, "1", "60", "1.0", px, py, dx, dy)
            for lic, pt, dt, px, py, dx, dy in rows]
    return spark.createDataFrame(full, RAW)


def test_lenient_datetimes_and_coordinates(spark):
    df = raw_rows(spark, [
        ("a", "2021-13-02 08:15:00", "2022-01-02 08:15:00", " -73.9", "40.7", "0", "0.0"),
        ("b", "2021-02-30 11:00:00", "2021-03-02 11:00:00 EST", None, "40.7", "-73.9", "40.7"),
        ("c", "2021-3-7 9:5:0", None, "-73.9", "40.7", "-73.9", "40.7"),
    ])
    got = {r.license: r for r in tr.good_trips(tr.with_parsed(df)).collect()}
    assert got["a"].pickup_ms == got["a"].dropoff_ms == 1641111300000
    assert got["b"].pickup_ms == got["b"].dropoff_ms
    assert got["b"].pickup_x == 0.0
    assert got["a"].pickup_x == -73.9
    assert got["c"].dropoff_ms == 0
    assert got["c"].pickup_ms == 1615107900000


def test_any_year_counts_and_no_value_stops_the_job(spark):
    times = ["12021-01-01 00:00:00", "0000-13-01 00:00:00", "2021-200000-01 00:00:00", "0-1-1 0:0:0", "2000-02-29 0:0:0",
             "1970-1-1 0:0:7", "2021-03-01 2562047788016:0:0", "2021-99999999999-01 00:00:00", "99999999999999999999-1-1 0:0:0"]
    parsed = tr.with_parsed(raw_rows(spark, [("a", t, None, "1", "1", "1", "1") for t in times]))
    got = [None if r.errors else r.pickup_ms for r in parsed.collect()]
    year_1 = -62_135_596_800_000
    year_12021 = 1000 * (1_609_459_200 + 25 * 146_097 * 86_400)  # 25 cycles of 400 years after 2021
    assert got[:2] == [year_12021, year_1]
    assert got[2] is not None and got[3:6] == [year_1 - 366 * 86_400_000, 951_782_400_000, 7000]
    assert got[6:] == [None, None, None]
    bad = ["40.7d", "0x1p3", "NaN", "Infinity", ".", "1 2"]
    parsed = tr.with_parsed(raw_rows(spark, [("a", None, None, "1", "1", "1", x) for x in [*bad, "-.5", "4.", "1e2"]]))
    assert sorted(r.dropoff_y for r in tr.good_trips(parsed).collect()) == [-0.5, 4.0, 100.0]


def test_bad_rows_go_to_quarantine_with_causes(spark):
    df = raw_rows(spark, [
        ("a", "junk", "2021-03-07T09:05:00", "abc", "40,7521", " ", ""),
        ("b", "2021-03-01 00:00:00", "2021-03-01 00:10:00", "-73.9", "40.7", "-73.9", "40.7"),
        ("b", "2021-03-01 00:00:00", "2021-03-01 00:10:00", "-73.9", "40.7", "-73.9", "40.7"),
    ])
    parsed = tr.with_parsed(df)
    bad = tr.quarantined_trips(parsed).collect()
    assert len(bad) == 1
    assert bad[0].errors == ["pickup_datetime", "dropoff_datetime", "pickup_longitude",
                             "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    assert bad[0].pickup_datetime == "junk"
    assert tr.good_trips(parsed).count() == 2
    counts = {r.good: r["count"] for r in tr.outcome_counts(parsed).collect()}
    assert counts == {True: 2, False: 1}


def test_strict_parse_fails_on_a_bad_row(spark):
    df = raw_rows(spark, [("a", "N/A", "2021-03-01 00:10:00", "-73.9", "40.7", "-73.9", "40.7")])
    with pytest.raises(Exception, match="unparseable trip row"):
        tr.strict_trips(tr.with_parsed(df)).count()


def test_missing_column_fails_at_once(spark):
    df = raw_rows(spark, []).drop("dropoff_latitude")
    with pytest.raises(ValueError, match="dropoff_latitude"):
        tr.with_parsed(df)


def test_duration_bounds_truncate_toward_zero(spark):
    base = 1_600_000_000_000
    hour = 3_600_000
    rows = [(str(i), base, base + d, 1.0, 1.0, 1.0, 1.0) for i, d in enumerate(
        [-hour + 1000, -hour, 4 * hour - 1000, 4 * hour, 0])]
    trips = spark.createDataFrame(rows, "license STRING, pickup_ms BIGINT, dropoff_ms BIGINT, "
                                        "pickup_x DOUBLE, pickup_y DOUBLE, dropoff_x DOUBLE, dropoff_y DOUBLE")
    kept = sorted(r.license for r in tr.duration_filter(trips).collect())
    assert kept == ["0", "2", "4"]
    hist = {r.hours: r["count"] for r in tr.hours_histogram(trips).collect()}
    assert hist == {0: 2, -1: 1, 3: 1, 4: 1}


def test_zero_coordinates_dropped(spark):
    trips = spark.createDataFrame(
        [("a", 0, 0, 0.0, 1.0, 1.0, 1.0), ("b", 0, 0, 1.0, 1.0, 1.0, -0.0), ("c", 0, 0, 1.0, 1.0, 1.0, 1.0)],
        "license STRING, pickup_ms BIGINT, dropoff_ms BIGINT, pickup_x DOUBLE, pickup_y DOUBLE, "
        "dropoff_x DOUBLE, dropoff_y DOUBLE")
    assert [r.license for r in tr.zero_coordinate_filter(trips).collect()] == ["c"]


def test_sql_view_and_function(spark):
    trips = spark.createDataFrame([("a", 0, 3_600_000 * 2 + 5), ("b", 0, -10), ("c", 0, 3_600_000 * 5)],
                                  "license STRING, pickup_ms BIGINT, dropoff_ms BIGINT")
    trip_zones.register_trip_sql(spark, trips)
    got = {r.hours: r.trips for r in spark.sql(
        "SELECT hours(pickup_ms, dropoff_ms) AS hours, COUNT(*) AS trips FROM trips "
        "WHERE hours(pickup_ms, dropoff_ms) BETWEEN 0 AND 3 GROUP BY 1").collect()}
    assert got == {2: 1, 0: 1}
