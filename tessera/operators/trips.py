"""Trip log operators: parsing with a quarantine, duration and coordinate
filters, and each driver's sequence of trips.

A trip row is the seven strings the jobs read out of the trip CSV. Parsing
keeps the good rows as typed trips and the bad ones, raw and with their
causes, in a quarantine; nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.durations import whole_units_between
from tessera.functions.parsing import decimal_number, lenient_epoch_millis
from tessera.operators.nearest import nearest_places
from tessera.operators.ordering import sorted_ranges, with_next, with_running
from tessera.session import cut_lineage
from tessera.tables import require_columns

RAW_COLUMNS = ["medallion", "hack_license", "vendor_id", "rate_code", "store_and_fwd_flag",
               "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_time_in_secs",
               "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
               "dropoff_latitude"]
REQUIRED_COLUMNS = ["hack_license", "pickup_datetime", "dropoff_datetime", "pickup_longitude",
                    "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
TRIP_COLUMNS = ["license", "pickup_ms", "dropoff_ms", "pickup_x", "pickup_y",
                "dropoff_x", "dropoff_y"]

# Source column -> typed column, in the order causes are reported.
_TIME_FIELDS = [("pickup_datetime", "pickup_ms"), ("dropoff_datetime", "dropoff_ms")]
_COORD_FIELDS = [("pickup_longitude", "pickup_x"), ("pickup_latitude", "pickup_y"),
                 ("dropoff_longitude", "dropoff_x"), ("dropoff_latitude", "dropoff_y")]

MS_PER_HOUR = 3_600_000


def check_trip_columns(raw: DataFrame) -> DataFrame:
    """Fail at once when a column the trip jobs read is missing."""
    return require_columns(raw, REQUIRED_COLUMNS, "trip rows")


def with_parsed(raw: DataFrame) -> DataFrame:
    """Add the typed trip columns and ``errors`` (failing source columns) to raw rows.

    A null string parses to 0 (times) or 0.0 (coordinates) and is not an
    error; a non-null string that does not parse is.
    """
    check_trip_columns(raw)
    typed, causes = [], []
    for src, dst in _TIME_FIELDS:
        value = lenient_epoch_millis(F.col(src))
        typed.append(F.coalesce(value, F.lit(0).cast("bigint")).alias(dst))
        causes.append(F.when(F.col(src).isNotNull() & value.isNull(), F.lit(src)))
    for src, dst in _COORD_FIELDS:
        value = decimal_number(F.col(src))
        typed.append(F.coalesce(value, F.lit(0.0)).alias(dst))
        causes.append(F.when(F.col(src).isNotNull() & value.isNull(), F.lit(src)))
    # concat_ws skips nulls; splitting the joined names keeps the whole
    # expression in generated code (no per-row lambda).
    joined = F.concat_ws(",", *causes)
    errors = F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))
    return raw.select("*", F.col("hack_license").alias("license"), *typed, errors.alias("errors"))


def compact_parsed(parsed: DataFrame) -> DataFrame:
    """The parse result in the shape worth storing: typed columns, ``errors``
    and, for bad rows only, the raw row as a struct ``raw`` (null otherwise)."""
    raw = [c for c in RAW_COLUMNS if c in parsed.columns]
    bad_raw = F.when(F.size("errors") > 0, F.struct(*raw))
    return parsed.select(*TRIP_COLUMNS, "errors", bad_raw.alias("raw"))


def good_trips(parsed: DataFrame) -> DataFrame:
    """The rows of ``with_parsed`` (or ``compact_parsed``) that parsed, as typed trips."""
    return parsed.filter(F.size("errors") == 0).select(*TRIP_COLUMNS)


def quarantined_trips(parsed: DataFrame) -> DataFrame:
    """The rows that did not parse: raw columns and ``errors``."""
    bad = parsed.filter(F.size("errors") > 0)
    if "raw" in parsed.columns:
        return bad.select("raw.*", "errors")
    return bad.select(*[c for c in RAW_COLUMNS if c in parsed.columns], "errors")


def strict_trips(parsed: DataFrame) -> DataFrame:
    """Typed trips, raising an error (failing the job) on any row that did not parse.

    The check is a filter, so it runs whatever the caller later selects or counts.
    """
    first = F.col("errors")[0]
    bad_value = F.coalesce(*[F.when(first == F.lit(src), F.col(src))
                             for src, _ in _TIME_FIELDS + _COORD_FIELDS])
    message = F.concat(F.lit("unparseable trip row: "), first, F.lit(" = '"), bad_value, F.lit("'"))
    guard = F.when(F.size("errors") > 0, F.raise_error(message))
    return parsed.filter(guard.isNull()).select(*TRIP_COLUMNS)


def outcome_counts(parsed: DataFrame) -> DataFrame:
    """good (boolean) and count: rows that parsed versus rows that did not."""
    return parsed.groupBy((F.size("errors") == 0).alias("good")).count()


def whole_hours() -> Column:
    """Trip duration in whole hours, truncated toward zero."""
    return whole_units_between("pickup_ms", "dropoff_ms", MS_PER_HOUR)


def duration_filter(trips: DataFrame, min_hours: int = 0, max_hours: int = 3) -> DataFrame:
    """Keep trips whose truncated whole-hour duration lies in [min_hours, max_hours]."""
    return trips.filter(whole_hours().between(min_hours, max_hours))


def zero_coordinate_filter(trips: DataFrame) -> DataFrame:
    """Drop trips with any coordinate equal to zero (a missing coordinate parses to zero)."""
    return trips.filter((F.col("pickup_x") != 0) & (F.col("pickup_y") != 0)
                        & (F.col("dropoff_x") != 0) & (F.col("dropoff_y") != 0))


def hours_histogram(trips: DataFrame) -> DataFrame:
    """hours (truncated toward zero), count; ascending by hours."""
    return trips.groupBy(whole_hours().alias("hours")).count().orderBy("hours")


# ---------------------------------------------------------------------------
# Each driver's consecutive trips
# ---------------------------------------------------------------------------

_ORDER = ["pickup_ms", "dropoff_ms", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]


def _in_driver_order(trips: DataFrame, *carried: str) -> tuple[DataFrame, list[str]]:
    """Trips and the columns that order them: by driver and time, repeated rows told apart by a number."""
    copies = F.monotonically_increasing_id().alias("copy")
    return trips.select("license", *_ORDER, *carried, copies), ["license", *_ORDER, "copy"]


def next_trips(trips: DataFrame, *carried: str) -> DataFrame:
    """Pair every trip of a driver with that driver's next trip in pickup order.

    Trips are grouped by licence (null licences form one group) and ordered
    by pickup time, then drop-off time and coordinates. A driver with n
    trips gives n-1 rows: license, pickup_ms, dropoff_ms, dropoff_x,
    dropoff_y, next_pickup_ms, next_dropoff_ms, and this trip's columns
    ``carried``. All trips are sorted once, in ranges, so a driver with a large
    share of them is spread over many tasks.
    """
    paired = with_next(*_in_driver_order(trips, *carried), ["license", "pickup_ms", "dropoff_ms"])
    following = F.col("next")
    same_driver = following.isNotNull() & F.col("license").eqNullSafe(following["license"])
    return paired.where(same_driver).select("license", "pickup_ms", "dropoff_ms", "dropoff_x", "dropoff_y",
                                            following["pickup_ms"].alias("next_pickup_ms"),
                                            following["dropoff_ms"].alias("next_dropoff_ms"), *carried)


def driver_shifts(trips: DataFrame, break_hours: float = 3) -> DataFrame:
    """How much of each driver's shifts was spent with passengers.

    A pickup more than ``break_hours`` after the latest drop-off so far starts
    a new shift. One row per shift: license, shift_start_ms, shift_end_ms (its
    latest drop-off), trips, busy_ms (time covered by at least one trip) and
    utilization = busy_ms / length, null for a shift without length. Trips that
    end before they start are left out; null licences are one driver.
    """
    timely = trips.where("dropoff_ms >= pickup_ms")
    placed = sorted_ranges(*_in_driver_order(timely))
    seen = with_running(placed, "license", F.col("dropoff_ms"), F.max, "last_dropoff_ms", with_own=False)
    # After a trip, the clock has to pass its end plus the break; try_subtract gives null for gaps beyond BIGINT.
    gap = F.try_subtract(F.col("pickup_ms"), F.col("last_dropoff_ms"))
    starts = F.col("last_dropoff_ms").isNull() | (F.col("pickup_ms") > F.col("last_dropoff_ms")) & (
        gap.isNull() | (gap > int(break_hours * MS_PER_HOUR)))
    begun = with_running(seen.withColumn("starts", starts), "license", F.when(F.col("starts"), F.col("place")), F.max, "shift")
    not_yet_covered = F.when(F.col("starts"), F.col("pickup_ms")).otherwise(F.greatest("pickup_ms", "last_dropoff_ms"))
    shifts = begun.groupBy("license", "shift").agg(
        F.min("pickup_ms").alias("shift_start_ms"), F.max("dropoff_ms").alias("shift_end_ms"),
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.greatest(F.lit(0), F.col("dropoff_ms") - not_yet_covered)).alias("busy_ms"))
    return shifts.drop("shift").withColumn(
        "utilization", F.try_divide(F.col("busy_ms").cast("double"), F.col("shift_end_ms") - F.col("shift_start_ms")))


def hourly_balance(pickups: DataFrame, dropoffs: DataFrame) -> DataFrame:
    """Pickups, drop-offs and their running surplus per borough and hour.

    Both inputs hold borough and time_ms. One row per borough and hour in which
    anything happens: borough, hour_ms (its first millisecond), pickups,
    dropoffs, balance = dropoffs - pickups, and running_balance, the sum of the
    borough's balances up to that hour.
    """
    events = pickups.select("borough", "time_ms", F.lit(0).alias("arrived")).unionByName(
        dropoffs.select("borough", "time_ms", F.lit(1).alias("arrived")))
    hours = F.expr(f"time_ms div {MS_PER_HOUR} - if(time_ms % {MS_PER_HOUR} < 0, 1, 0)")
    counts = events.groupBy("borough", hours.alias("hour")).agg(
        F.count_if(F.col("arrived") == 0).alias("pickups"), F.sum("arrived").alias("dropoffs"))
    balanced = cut_lineage(counts.withColumn("balance", F.col("dropoffs") - F.col("pickups")), "hourly-counts")
    placed = sorted_ranges(balanced, ["borough", "hour"])
    return with_running(placed, "borough", F.col("balance"), F.sum, "running_balance").select(
        "borough", (F.col("hour") * MS_PER_HOUR).alias("hour_ms"), "pickups", "dropoffs", "balance", "running_balance")


def stop_usage(dropoffs: DataFrame, stops: DataFrame) -> DataFrame:
    """Every stop with the drop-offs nearest to it: stop_id, trips, avg_distance, max_distance.

    ``dropoffs`` has x and y, ``stops`` also stop_id. Drop-offs at the same
    place are matched once and counted each. Unused stops have 0 trips and no
    distances; of several stops at one place, only that with the smallest id is used.
    """
    places = cut_lineage(dropoffs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("trips")), "drop-off-places")
    nearest = nearest_places(places, stops, "stop_id")
    used = places.join(nearest, ["x", "y"]).groupBy("stop_id").agg(
        F.sum("trips").alias("trips"), (F.sum(F.col("distance") * F.col("trips")) / F.sum("trips")).alias("avg_distance"),
        F.max("distance").alias("max_distance"))
    return stops.select("stop_id").join(used, "stop_id", "left").fillna(0, ["trips"])


def idle_gaps(sequences: DataFrame) -> DataFrame:
    """Seconds between a drop-off and the driver's next pickup, truncated toward zero."""
    return sequences.withColumn("seconds", whole_units_between("dropoff_ms", "next_pickup_ms", 1000))


def next_durations(sequences: DataFrame) -> DataFrame:
    """Duration in milliseconds of each driver's next trip."""
    return sequences.withColumn("duration", F.col("next_dropoff_ms") - F.col("next_pickup_ms"))


def floored_hours_histogram(durations: DataFrame) -> DataFrame:
    """hours = floor(duration / 3,600,000) as real division, count; ascending."""
    return (durations.groupBy(F.floor(F.col("duration") / 1000.0 / 3600.0).cast("bigint").alias("hours"))
            .count().orderBy("hours"))


def mean_and_stddev(df: DataFrame, key: str, value: Column) -> DataFrame:
    """key, avg_seconds, stddev_seconds (sample; null for one row), ascending by mean then key."""
    return (df.groupBy(key)
            .agg(F.avg(value).alias("avg_seconds"), F.stddev_samp(value).alias("stddev_seconds"))
            .orderBy("avg_seconds", key))
