"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, tables_dir). Its result is written
as Parquet and read again as the next stage's documents, so a stage that fails
can start again from its predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, line_dedup, packing, quality, simhash, tokens
from tessera.llm.common import default_tokenizer, free_name, send_small_batches, stored_compactly
from tessera.session import cut_lineage
from tessera.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the limits of their language and source."""
    send_small_batches(spark)
    measures, kept = free_name(docs, "quality"), free_name(docs, "kept")
    measured = cut_lineage(quality.measure(docs, into=measures), "measured-documents")
    limits = cut_lineage(quality.group_limits(measured, quality=measures), "quality-limits")
    return quality.judge(measured, limits, quality=measures, into=kept).where(F.col(kept)).drop(measures, kept)


def shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; each such line stays in one document."""
    send_small_batches(spark)
    lines = free_name(docs, "lines")
    stripped = line_dedup.drop_shared_lines(docs, into=lines)
    return stripped.withColumn("text", F.when(F.col(lines)["n_dropped"] > 0, F.col(lines)["text"])
                               .otherwise(F.col("text"))).drop(lines)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    send_small_batches(spark)
    return simhash.keep_one_per_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark items."""
    send_small_batches(spark)
    return decontaminate.remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents' token ids, placed in training sequences."""
    send_small_batches(spark)
    ids = tokens.encode_documents(docs, default_tokenizer(), end_id=50256, plain_specials=True)
    return packing.pack(stored_compactly(ids, "ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
