"""Queries compared with equivalent SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tessera.plans import learning, trip_zones

CASES = [
    ("trip_parse", trip_zones.trip_parse, trip_zones.TRIP_PARSE_SQL),
    ("parse_outcome_counts", trip_zones.parse_outcome_counts, trip_zones.PARSE_OUTCOME_COUNTS_SQL),
    ("trip_duration_filter", trip_zones.trip_duration_filter, trip_zones.TRIP_DURATION_FILTER_SQL),
    ("trip_zero_coord_filter", trip_zones.trip_zero_coord_filter, trip_zones.CLEAN_TRIPS_SQL),
    ("trip_hours_histogram", trip_zones.trip_hours_histogram, trip_zones.TRIP_HOURS_HISTOGRAM_SQL),
    ("hours_sql_function", trip_zones.hours_sql_function, trip_zones.HOURS_0_TO_3_SQL),
    ("trip_sequences", trip_zones.trip_sequences, trip_zones.TRIP_SEQUENCES_SQL),
    ("point_geometries", trip_zones.point_geometries, trip_zones.POINT_GEOMETRIES_SQL),
    ("vector_table", learning.vector_table, learning.VECTOR_TABLE_SQL),
]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in ("taxi_trips", "feature_vectors"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_root, folder, name, query, sql):
    tables_dir = os.path.join(data_root, folder)
    df = query(spark, tables_dir)
    cols, expected = duck(tables_dir, sql)
    cols = [c for c in cols if c in df.columns]
    got = sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r[:len(cols)]) for r in expected), key=repr)
    assert got == want
