"""Each driver's next trip and shifts, and running balances: against plain Python, with one heavy key."""

from __future__ import annotations

import random

import pytest

from tessera.operators import ordering
from tessera.operators import trips as tr
from tessera.session import cut_lineage

SCHEMA = ("license STRING, pickup_ms BIGINT, dropoff_ms BIGINT, pickup_x DOUBLE, pickup_y DOUBLE, "
          "dropoff_x DOUBLE, dropoff_y DOUBLE")


@pytest.fixture(autouse=True)
def several_ranges(spark):
    """Keep small sorted ranges apart, so that groups do cross from one to the next."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def brute_force(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    out = []
    for lic, rs in groups.items():
        rs.sort(key=lambda r: r[1:])
        for a, b in zip(rs, rs[1:]):
            out.append((lic, a[1], a[2], a[5], a[6], b[1], b[2]))
    return sorted(out, key=repr)


def make_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for lic, n in [("hot", 400), ("b", 5), ("c", 1), (None, 30)]:
        for _ in range(n):
            p = rnd.randrange(0, 10_000) * 1000
            rows.append((lic, p, p + rnd.randrange(-5, 50) * 1000, 1.0, 2.0,
                         float(rnd.randrange(3)), 4.0))
    rows += [rows[0], rows[0]]          # repeated rows stay separate trips
    rows.append(("hot", 0, 0, 1.0, 1.0, 1.0, 1.0))  # far outside the usual pickup range
    return rows


def as_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_next_trips_match_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    expected = brute_force(rows)
    assert as_sorted(tr.next_trips(df)) == expected


def test_one_driver_is_spread_over_ranges(spark, monkeypatch):
    """Half of the trips have no times and are equal; still no range holds many more rows than the others."""
    rows = make_rows(11) + [("hot", 0, 0, 1.0, 2.0, 3.0, 4.0)] * 3000 + [("hot", k, k + 1, 1.0, 2.0, 3.0, 4.0) for k in range(3000)]
    df = cut_lineage(spark.createDataFrame(rows, SCHEMA).repartition(6), "trips")
    stored = []
    monkeypatch.setattr(ordering, "cut_lineage", lambda *given: stored.append(cut_lineage(*given)) or stored[-1])
    assert as_sorted(tr.next_trips(df)) == brute_force(rows)
    sizes = [r["count"] for r in stored[0].groupBy("_range").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 0.4 * len(rows)


def plain_shifts(trips, break_ms):
    """Shifts by walking each driver's trips in order; covered time by sorting and merging intervals."""
    drivers = {}
    for t in trips:
        if t[2] >= t[1]:
            drivers.setdefault(t[0], []).append(t[1:3])
    out = []
    for driver, times in drivers.items():
        shifts = []
        for start, end in sorted(times):
            if shifts and start - max(e for _, e in shifts[-1]) <= break_ms:
                shifts[-1].append((start, end))
            else:
                shifts.append([(start, end)])
        for shift in shifts:
            low, high = shift[0][0], max(e for _, e in shift)
            busy = sum(any(s <= m < e for s, e in shift) for m in range(low, high, 500)) * 500
            out.append((driver, low, high, len(shift), busy, busy / (high - low) if high > low else None))
    return sorted(out, key=repr)


def test_shifts_match_brute_force(spark):
    """Overlapping, repeated and empty trips; one driver has most of them; times are multiples of half a second."""
    rnd = random.Random(5)
    rows = []
    for driver, n, span in [("hot", 500, 5_000), ("b", 20, 400), ("c", 1, 10), (None, 40, 900)]:
        for _ in range(n):
            start = rnd.randrange(span) * 500
            rows.append((driver, start, start + rnd.choice([-500, 0, 500, 1500, 4000]), 1.0, 1.0, 1.0, 1.0))
    rows += rows[:50]
    found = tr.driver_shifts(spark.createDataFrame(rows, SCHEMA).repartition(5), break_hours=2000 / 3_600_000)
    assert as_sorted(found) == plain_shifts(rows, 2000)


def test_running_balance_matches_brute_force(spark):
    rnd = random.Random(9)
    ends = {side: [(rnd.choice(["hot", "hot", "hot", "b", "NA"]), rnd.randrange(-90, 900) * 1_200_000) for _ in range(800)]
            for side in ("pickups", "dropoffs")}
    frames = [spark.createDataFrame(rows, "borough STRING, time_ms BIGINT") for rows in ends.values()]
    counts = {}
    for side, rows in ends.items():
        for borough, time in rows:
            counts.setdefault((borough, time // 3_600_000 * 3_600_000), {"pickups": 0, "dropoffs": 0})[side] += 1
    expected, running = [], {}
    for (borough, hour), n in sorted(counts.items()):
        balance = n["dropoffs"] - n["pickups"]
        running[borough] = running.get(borough, 0) + balance
        expected.append((borough, hour, n["pickups"], n["dropoffs"], balance, running[borough]))
    assert as_sorted(tr.hourly_balance(*frames)) == sorted(expected, key=repr)
    assert sum(running.values()) == 0


def test_gaps_and_durations(spark):
    seq = spark.createDataFrame([("a", 0, 10_500, 1.0, 1.0, 9_000, 20_000)],
                                "license STRING, pickup_ms BIGINT, dropoff_ms BIGINT, dropoff_x DOUBLE, "
                                "dropoff_y DOUBLE, next_pickup_ms BIGINT, next_dropoff_ms BIGINT")
    assert tr.idle_gaps(seq).first().seconds == -1
    assert tr.next_durations(seq).first().duration == 11_000
