"""Incremental loads with Structured Streaming: trip rows and running topic counts.

Both read a folder (or file pattern) of arriving Parquet files as a stream
and keep their progress in a checkpoint folder, so a stopped job restarted
on the same folders resumes where it left off: every input file is
processed once, and a batch replayed after a failure overwrites what it
wrote before instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.operators import topics as tp
from tessera.operators import trips as tr
from tessera.plans.topic_network import TopicNetwork
from tessera.session import cut_lineage


def _stream(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    schema = spark.read.parquet(source).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query; with ``available_now``, wait until it has processed what has arrived."""
    writer = writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def _in_batches(outputs: dict[str, DataFrame], out_dir: str, batch_id: int) -> None:
    """Write each output of a batch to a folder of its own, replacing it if the batch is replayed."""
    for name, output in outputs.items():
        output.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")


def start_trip_ingest(spark: SparkSession, source: str, out_dir: str, max_files: int = 64, available_now: bool = False) -> StreamingQuery:
    """Add parsed trips to ``out_dir/trips`` and bad rows to ``out_dir/quarantine`` as files arrive.

    Each micro-batch is parsed once and has its own folder in both outputs.
    Returns the query: running, or ended if ``available_now``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = cut_lineage(tr.compact_parsed(tr.with_parsed(batch)), "parsed-batch")
        _in_batches({"trips": tr.good_trips(parsed), "quarantine": tr.quarantined_trips(parsed)}, out_dir, batch_id)

    return _start(_stream(spark, source, max_files).writeStream.foreachBatch(write_batch), f"{out_dir}/_checkpoints/trips", available_now)


def ingest_trip_stream(spark: SparkSession, source: str, out_dir: str, max_files: int = 64) -> DataFrame:
    """Ingest the trip files that have arrived since the last run; returns all typed trips so far."""
    start_trip_ingest(spark, source, out_dir, max_files, available_now=True)
    return spark.read.parquet(f"{out_dir}/trips").select(*tr.TRIP_COLUMNS)


def start_topic_counts(spark: SparkSession, source: str, out_dir: str, max_files: int = 16, available_now: bool = False) -> StreamingQuery:
    """Keep major-topic counts of arriving citation files under ``out_dir``.

    Each micro-batch has its own folder with its topic counts in ``partials``
    and its malformed records in ``quarantine``; ``running_topic_counts`` sums
    the counts. Returns the query: running, or ended if ``available_now``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        net = TopicNetwork(batch)
        _in_batches({"partials": tp.topic_counts(net.occurrences), "quarantine": net.malformed}, out_dir, batch_id)

    return _start(_stream(spark, source, max_files).writeStream.foreachBatch(write_batch), f"{out_dir}/_checkpoints/topic_counts", available_now)


def topic_count_stream(spark: SparkSession, source: str, out_dir: str, max_files: int = 16) -> DataFrame:
    """Count the citation files that have arrived since the last run; returns all counts so far."""
    start_topic_counts(spark, source, out_dir, max_files, available_now=True)
    return running_topic_counts(spark, out_dir)


def running_topic_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """topic, cnt summed over every committed batch, most frequent first."""
    return (spark.read.parquet(f"{out_dir}/partials")
            .groupBy("topic").agg(F.sum("cnt").cast("bigint").alias("cnt"))
            .orderBy(F.desc("cnt"), "topic"))
