"""The trip job: trip CSV rows to typed, cleaned, zone-labelled trips and
per-borough statistics of what drivers do next.

Every public function takes ``(spark, tables_dir)``, reads ``taxi_trips``
(the trip CSV rows, all strings) and, where zones matter, ``zone_features``
(one GeoJSON Feature per row), and returns a DataFrame. ``TripJob`` wires
the stages once so the reports reuse them.

Two versions of the job exist: the main one labels a point by the smallest
zone of the lowest borough code that holds it and studies the next trip's
duration; the second one prefers the largest zone and studies the idle time
between a drop-off and the next pickup.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.durations import WHOLE_UNITS_SQL
from tessera.operators import geometry as geo
from tessera.operators import trips as tr
from tessera.session import cut_lineage, job_folder, spread_small_input
from tessera.sources import geojson
from tessera.tables import read_table


def zone_priority_table(zone_features: DataFrame, largest_first: bool = False) -> DataFrame:
    """pos, borough_code, borough, area, rank, parts: zones in labelling order.

    Ordered by borough code, then area (smallest first, or largest first for
    the second version), then position. The zone map is a small fixed table,
    so one ordered window over it is cheap.
    """
    scanned = geojson.scan_features(zone_features)
    props = geojson.zone_properties(scanned)
    zones = (scanned.select("pos", "geometry_type", "parts")
             .join(props, "pos")
             .withColumn("area", geo.area(F.col("geometry_type"), F.col("parts"))))
    area_order = F.col("area").desc() if largest_first else F.col("area").asc()
    order = Window.orderBy(F.col("borough_code").asc(), area_order, F.col("pos").asc())
    return zones.select("pos", "borough_code", "borough", "area",
                        F.row_number().over(order).cast("int").alias("rank"), "parts")


class TripJob:
    """Lazily built stages of the trip job over one trip table and one zone map."""

    def __init__(self, raw: DataFrame, zone_features: DataFrame | None = None,
                 largest_first: bool = False):
        self.raw = tr.check_trip_columns(raw)
        self.zone_features = zone_features
        self.largest_first = largest_first

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kw) -> "TripJob":
        return cls(read_table(spark, tables_dir, "taxi_trips"),
                   read_table(spark, tables_dir, "zone_features"), **kw)

    @cached_property
    def parsed(self) -> DataFrame:
        """Every row parsed once and stored: typed columns, causes, raw bad rows.

        Good trips, the quarantine and the outcome counts all read this
        table, so the raw strings are scanned and parsed a single time and a
        lost executor does not send the job back to the raw input.
        """
        return cut_lineage(tr.compact_parsed(tr.with_parsed(spread_small_input(self.raw))))

    @cached_property
    def trips(self) -> DataFrame:
        return tr.good_trips(self.parsed)

    @cached_property
    def quarantine(self) -> DataFrame:
        return tr.quarantined_trips(self.parsed)

    def keep_quarantine(self, out_dir: str) -> None:
        """Write the rows that do not parse to ``out_dir``/quarantine, replacing an earlier run's."""
        self.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")

    @cached_property
    def outcomes(self) -> DataFrame:
        return tr.outcome_counts(self.parsed)

    @cached_property
    def timely(self) -> DataFrame:
        return tr.duration_filter(self.trips)

    @cached_property
    def clean(self) -> DataFrame:
        return tr.zero_coordinate_filter(self.timely)

    @cached_property
    def zones(self) -> DataFrame:
        return zone_priority_table(self.zone_features, self.largest_first)

    @cached_property
    def index(self) -> geo.ZoneIndex:
        return geo.ZoneIndex(self.zones)

    def label(self, df: DataFrame, x: str = "dropoff_x", y: str = "dropoff_y",
              out: str = "borough") -> DataFrame:
        return self.index.label(df, x, y, out)

    @cached_property
    def labelled(self) -> DataFrame:
        """Duration-filtered trips with their drop-off borough, stored: each drop-off is looked up once."""
        return cut_lineage(self.label(self.timely), "labelled-trips")

    @cached_property
    def labelled_clean(self) -> DataFrame:
        return tr.zero_coordinate_filter(self.labelled)

    @cached_property
    def both_ends(self) -> DataFrame:
        """Clean trips with the boroughs of both their ends."""
        return self.label(self.labelled_clean, "pickup_x", "pickup_y", "pickup_borough")

    @cached_property
    def sequences(self) -> DataFrame:
        return tr.next_trips(self.clean)

    @cached_property
    def labelled_sequences(self) -> DataFrame:
        return tr.next_trips(self.labelled_clean, "borough")

    @cached_property
    def idle(self) -> DataFrame:
        return tr.idle_gaps(self.labelled_sequences).select("license", "borough", "seconds")

    @cached_property
    def next_durations(self) -> DataFrame:
        return tr.next_durations(self.labelled_sequences).select("borough", "duration")

    @cached_property
    def next_stats(self) -> DataFrame:
        seconds = F.floor(F.col("duration") / 1000).cast("bigint")
        return tr.mean_and_stddev(self.next_durations, "borough", seconds)

    @cached_property
    def idle_stats(self) -> DataFrame:
        return tr.mean_and_stddev(self.idle.filter(F.col("seconds") > 0), "borough", F.col("seconds"))


def _job(spark, tables_dir, **kw) -> TripJob:
    return TripJob.from_tables(spark, tables_dir, **kw)


def _label_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("borough").count()


def csv_trip_scan(spark, tables_dir) -> DataFrame:
    """The trip rows as read, every field a string; fails if a needed column is missing."""
    return _job(spark, tables_dir).raw


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read trip CSV files with a header, every field a string (no inference)."""
    return tr.check_trip_columns(spark.read.option("header", "true")
                                 .option("inferSchema", "false").csv(path))


def trip_parse(spark, tables_dir) -> DataFrame:
    """Typed trips of the rows that parse."""
    return _job(spark, tables_dir).trips


def trip_quarantine(spark, tables_dir) -> DataFrame:
    """Rows that do not parse, raw, with the failing source columns."""
    return _job(spark, tables_dir).quarantine


def trip_parse_strict(spark, tables_dir) -> DataFrame:
    """Typed trips; the job fails on the first row that does not parse."""
    raw = _job(spark, tables_dir).raw
    return tr.strict_trips(tr.with_parsed(spread_small_input(raw)))


def parse_outcome_counts(spark, tables_dir) -> DataFrame:
    """good, count."""
    return _job(spark, tables_dir).outcomes


def trip_duration_filter(spark, tables_dir) -> DataFrame:
    """Typed trips lasting 0 to 3 whole hours."""
    return _job(spark, tables_dir).timely


def trip_zero_coord_filter(spark, tables_dir) -> DataFrame:
    """Duration-filtered trips with no zero coordinate: the clean trips."""
    return _job(spark, tables_dir).clean


def trip_hours_histogram(spark, tables_dir) -> DataFrame:
    """hours, count over all typed trips before cleaning."""
    return tr.hours_histogram(_job(spark, tables_dir).trips)


def register_trip_sql(spark: SparkSession, trips: DataFrame, view: str = "trips") -> None:
    """Expose typed trips as a view and ``hours(pickup, dropoff)`` as a SQL function.

    The function is a SQL (not Python) function, so queries using it stay on the JVM.
    """
    trips.createOrReplaceTempView(view)
    hours = WHOLE_UNITS_SQL.format(earlier="pickup", later="dropoff", unit=tr.MS_PER_HOUR)
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION hours(pickup BIGINT, dropoff BIGINT) "
              f"RETURNS BIGINT RETURN {hours}")


def hours_sql_function(spark, tables_dir) -> DataFrame:
    """Trips per whole hour from 0 to 3, through the registered view and SQL function."""
    register_trip_sql(spark, _job(spark, tables_dir).trips)
    return spark.sql("""
        SELECT hours(pickup_ms, dropoff_ms) AS hours, COUNT(*) AS trips
        FROM trips WHERE hours(pickup_ms, dropoff_ms) BETWEEN 0 AND 3 GROUP BY 1""")


def zone_priority(spark, tables_dir, largest_first: bool = False) -> DataFrame:
    """pos, borough_code, borough, area, rank."""
    return zone_priority_table(read_table(spark, tables_dir, "zone_features"),
                               largest_first).drop("parts")


def zone_lookup(spark, tables_dir) -> DataFrame:
    """Duration-filtered trips with the borough of their drop-off point."""
    return _job(spark, tables_dir).labelled.drop("pickup_x", "pickup_y")


def zone_counts(spark, tables_dir) -> DataFrame:
    """borough, count over duration-filtered trips."""
    return _label_counts(_job(spark, tables_dir).labelled)


def zone_counts_clean(spark, tables_dir) -> DataFrame:
    """borough, count over clean trips, ascending by count then borough."""
    return _label_counts(_job(spark, tables_dir).labelled_clean).orderBy("count", "borough")


def zone_flow_counts(spark, tables_dir) -> DataFrame:
    """pickup_borough, dropoff_borough, trips over clean trips."""
    both = _job(spark, tables_dir).both_ends.withColumnRenamed("borough", "dropoff_borough")
    return both.groupBy("pickup_borough", "dropoff_borough").agg(F.count(F.lit(1)).alias("trips"))


def zone_hourly_balance(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Where free cabs gather and where they run short: drop-offs against pickups per borough and hour.

    Unparseable rows are kept under ``out_dir``/quarantine.
    """
    job = _job(spark, tables_dir)
    job.keep_quarantine(out_dir or job_folder(spark, "zone_hourly_balance"))
    both = cut_lineage(job.both_ends.select("pickup_borough", "pickup_ms", "borough", "dropoff_ms"), "both-ends")
    return tr.hourly_balance(both.select(F.col("pickup_borough").alias("borough"), F.col("pickup_ms").alias("time_ms")),
                             both.select("borough", F.col("dropoff_ms").alias("time_ms")))


def driver_utilization_report(spark, tables_dir, break_hours: float = 3, out_dir: str | None = None) -> DataFrame:
    """Each driver's shifts, and how much of them was spent with passengers.

    Unparseable rows are kept under ``out_dir``/quarantine.
    """
    job = _job(spark, tables_dir)
    job.keep_quarantine(out_dir or job_folder(spark, "driver_utilization_report"))
    return tr.driver_shifts(job.clean, break_hours)


def stop_usage_report(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """How many clean trips end nearest to each mapped stop, and how far away.

    Unparseable trip rows and geometries are kept under ``out_dir``.
    """
    out = out_dir or job_folder(spark, "stop_usage_report")
    job = _job(spark, tables_dir)
    job.keep_quarantine(out)
    loaded = cut_lineage(geojson.load_geometries(read_table(spark, tables_dir, "shapes").where("layer = 'stop'")), "stops")
    loaded.where("cause <> 'collection'").select("shape_id", "cause").write.mode("overwrite").parquet(f"{out}/geometry_quarantine")
    position = F.col("parts")[0][0][0]
    stops = loaded.where("cause is null and type = 'Point'").select(
        F.col("shape_id").alias("stop_id"), position[0].alias("x"), position[1].alias("y"))
    return tr.stop_usage(job.clean.select(F.col("dropoff_x").alias("x"), F.col("dropoff_y").alias("y")), stops)


def point_geometries(spark, tables_dir) -> DataFrame:
    """Clean trips' drop-off points as Point geometries (SRID 4326, longitude first)."""
    return _job(spark, tables_dir).clean.select(
        "license", "pickup_ms", F.lit("Point").alias("type"), F.lit(geo.SRID_WGS84).alias("srid"),
        F.col("dropoff_x").alias("x"), F.col("dropoff_y").alias("y"))


def trip_sequences(spark, tables_dir) -> DataFrame:
    """Each clean trip paired with its driver's next trip."""
    return _job(spark, tables_dir).sequences


def idle_gaps(spark, tables_dir) -> DataFrame:
    """license, borough, seconds between a drop-off and the next pickup."""
    return _job(spark, tables_dir).idle


def next_trip_durations(spark, tables_dir) -> DataFrame:
    """borough, duration (ms) of the driver's next trip."""
    return _job(spark, tables_dir).next_durations


def next_trip_hours_histogram(spark, tables_dir) -> DataFrame:
    """hours (floored), count of next-trip durations."""
    return tr.floored_hours_histogram(_job(spark, tables_dir).next_durations)


def next_trip_stats_by_zone(spark, tables_dir) -> DataFrame:
    """borough, avg_seconds, stddev_seconds of next-trip durations."""
    return _job(spark, tables_dir).next_stats


def idle_stats_by_zone(spark, tables_dir) -> DataFrame:
    """borough, avg_seconds, stddev_seconds of positive idle gaps."""
    return _job(spark, tables_dir).idle_stats


def trip_zone_report(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """The main trip job.

    Writes its side outputs (quarantine, outcome counts, zone counts before
    and after the zero-coordinate filter, next-trip hours histogram) under
    ``out_dir`` (default: under the session's checkpoint folder), replacing
    earlier runs, and returns per-borough next-trip statistics.
    """
    job = _job(spark, tables_dir)
    out = out_dir or job_folder(spark, "trip_zone_report")
    job.keep_quarantine(out)
    job.outcomes.write.mode("overwrite").parquet(f"{out}/parse_outcome_counts")
    _label_counts(job.labelled).write.mode("overwrite").parquet(f"{out}/zone_counts")
    _label_counts(job.labelled_clean).write.mode("overwrite").parquet(f"{out}/zone_counts_clean")
    tr.floored_hours_histogram(job.next_durations).write.mode("overwrite").parquet(
        f"{out}/next_trip_hours_histogram")
    return job.next_stats


def idle_time_report(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """The second trip job: largest zones first, statistics of positive idle gaps.

    Side outputs: quarantine, trip-hours histogram before cleaning and zone
    counts after cleaning, written under ``out_dir``.
    """
    job = _job(spark, tables_dir, largest_first=True)
    out = out_dir or job_folder(spark, "idle_time_report")
    job.keep_quarantine(out)
    tr.hours_histogram(job.trips).write.mode("overwrite").parquet(f"{out}/trip_hours_histogram")
    _label_counts(job.labelled_clean).write.mode("overwrite").parquet(f"{out}/zone_counts_clean")
    return job.idle_stats


def ingest_trips(raw: DataFrame, out_dir: str) -> DataFrame:
    """Load trip rows into ``out_dir/trips`` (typed) and ``out_dir/quarantine``.

    Both tables are replaced on every run. Returns the written typed table
    read back; good and bad counts go to ``out_dir/outcomes``.
    """
    parsed = TripJob(raw).parsed
    outputs = {"trips": tr.good_trips(parsed), "quarantine": tr.quarantined_trips(parsed), "outcomes": tr.outcome_counts(parsed)}
    for name, output in outputs.items():
        output.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return raw.sparkSession.read.parquet(f"{out_dir}/trips")


def trip_ingest(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Batch ingest of the trip rows; returns the typed table as written."""
    return ingest_trips(read_table(spark, tables_dir, "taxi_trips"),
                        out_dir or job_folder(spark, "trip_ingest"))


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) stating independently what the parsing and sequence
# queries return, over a view ``taxi_trips`` of the raw rows.
# ---------------------------------------------------------------------------

def _lenient_millis_sql(col: str) -> str:
    pat = "'^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)'"
    f = [f"TRY_CAST(regexp_extract({col}, {pat}, {i}) AS BIGINT)" for i in range(1, 7)]
    months = f"({f[0]} * 12 + {f[1]} - 1)"
    return (f"CASE WHEN regexp_matches({col}, {pat}) AND {months} BETWEEN 12 AND 119999 THEN "
            f"(date_diff('day', DATE '1970-01-01', make_date(CAST({months} // 12 AS BIGINT), "
            f"CAST({months} % 12 + 1 AS BIGINT), 1)) + {f[2]} - 1) * 86400000 "
            f"+ {f[3]} * 3600000 + {f[4]} * 60000 + {f[5]} * 1000 END")


_PARSED_ROWS_SQL = f"""
SELECT hack_license AS license,
       pickup_datetime IS NOT NULL AND ({_lenient_millis_sql('pickup_datetime')}) IS NULL AS bad_pt,
       dropoff_datetime IS NOT NULL AND ({_lenient_millis_sql('dropoff_datetime')}) IS NULL AS bad_dt,
       COALESCE({_lenient_millis_sql('pickup_datetime')}, 0) AS pickup_ms,
       COALESCE({_lenient_millis_sql('dropoff_datetime')}, 0) AS dropoff_ms,
       pickup_longitude IS NOT NULL AND TRY_CAST(trim(pickup_longitude) AS DOUBLE) IS NULL AS bad_px,
       pickup_latitude IS NOT NULL AND TRY_CAST(trim(pickup_latitude) AS DOUBLE) IS NULL AS bad_py,
       dropoff_longitude IS NOT NULL AND TRY_CAST(trim(dropoff_longitude) AS DOUBLE) IS NULL AS bad_dx,
       dropoff_latitude IS NOT NULL AND TRY_CAST(trim(dropoff_latitude) AS DOUBLE) IS NULL AS bad_dy,
       COALESCE(TRY_CAST(trim(pickup_longitude) AS DOUBLE), 0.0) AS pickup_x,
       COALESCE(TRY_CAST(trim(pickup_latitude) AS DOUBLE), 0.0) AS pickup_y,
       COALESCE(TRY_CAST(trim(dropoff_longitude) AS DOUBLE), 0.0) AS dropoff_x,
       COALESCE(TRY_CAST(trim(dropoff_latitude) AS DOUBLE), 0.0) AS dropoff_y
FROM taxi_trips"""

TRIP_PARSE_SQL = f"""
SELECT license, pickup_ms, dropoff_ms, pickup_x, pickup_y, dropoff_x, dropoff_y
FROM ({_PARSED_ROWS_SQL})
WHERE NOT (bad_pt OR bad_dt OR bad_px OR bad_py OR bad_dx OR bad_dy)"""

PARSE_OUTCOME_COUNTS_SQL = f"""
SELECT NOT (bad_pt OR bad_dt OR bad_px OR bad_py OR bad_dx OR bad_dy) AS good, COUNT(*) AS count
FROM ({_PARSED_ROWS_SQL}) GROUP BY 1"""

_TRUNCATED_HOURS_SQL = "CAST(trunc((dropoff_ms - pickup_ms) / 3600000.0) AS BIGINT)"

TRIP_DURATION_FILTER_SQL = f"""
SELECT * FROM ({TRIP_PARSE_SQL}) WHERE {_TRUNCATED_HOURS_SQL} BETWEEN 0 AND 3"""

CLEAN_TRIPS_SQL = f"""
SELECT * FROM ({TRIP_DURATION_FILTER_SQL})
WHERE pickup_x <> 0 AND pickup_y <> 0 AND dropoff_x <> 0 AND dropoff_y <> 0"""

TRIP_HOURS_HISTOGRAM_SQL = f"""
SELECT {_TRUNCATED_HOURS_SQL} AS hours, COUNT(*) AS count FROM ({TRIP_PARSE_SQL}) GROUP BY 1 ORDER BY 1"""

HOURS_0_TO_3_SQL = f"""
SELECT {_TRUNCATED_HOURS_SQL} AS hours, COUNT(*) AS trips FROM ({TRIP_PARSE_SQL})
WHERE {_TRUNCATED_HOURS_SQL} BETWEEN 0 AND 3 GROUP BY 1"""

TRIP_SEQUENCES_SQL = f"""
SELECT * FROM (
  SELECT license, pickup_ms, dropoff_ms, dropoff_x, dropoff_y,
         LEAD(pickup_ms) OVER w AS next_pickup_ms, LEAD(dropoff_ms) OVER w AS next_dropoff_ms,
         LEAD(1) OVER w AS has_next
  FROM ({CLEAN_TRIPS_SQL})
  WINDOW w AS (PARTITION BY license
               ORDER BY pickup_ms, dropoff_ms, pickup_x, pickup_y, dropoff_x, dropoff_y))
WHERE has_next IS NOT NULL"""

POINT_GEOMETRIES_SQL = f"""
SELECT license, pickup_ms, 'Point' AS type, 4326 AS srid, dropoff_x AS x, dropoff_y AS y
FROM ({CLEAN_TRIPS_SQL})"""
