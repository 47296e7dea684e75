"""Streaming versions of the trip ingest and the topic counts, as (spark, tables_dir) jobs.

The input table's Parquet files are read as a stream of arriving files; the
outputs and the stream checkpoints live under the session's shared
checkpoint folder, so running a job again resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import checkpoint_root
from tessera.streaming import ingest


def _source(tables_dir: str, table: str) -> str:
    # A one-file pattern: the stream source lists files matching it as they arrive.
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]"


def _out(spark, job: str, tables_dir: str) -> str:
    # One output folder per input folder: a restart over the same input resumes it.
    key = tables_dir.rstrip("/").replace("/", "_").strip("_")
    return f"{checkpoint_root(spark)}/tessera/{job}/{key}"


def trip_ingest_stream(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Typed trips appended by the streaming ingest (bad rows go to its quarantine table)."""
    return ingest.ingest_trip_stream(spark, _source(tables_dir, "taxi_trips"),
                                     out_dir or _out(spark, "trip_ingest_stream", tables_dir))


def topic_counts_stream(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """topic, cnt kept up to date by the streaming citation job."""
    return ingest.topic_count_stream(spark, _source(tables_dir, "medline_files"),
                                     out_dir or _out(spark, "topic_counts_stream", tables_dir))
