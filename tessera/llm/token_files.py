"""Documents and their token counts in flat token files without an index.

Such a file is only ids in a row, each document ending in a separator id. The
files are cut into blocks that tasks search independently; a prefix scan over
one small row per block then tells how many documents ended before the block
and where the one that crosses into it began.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.files import shared_store
from tessera.session import cut_lineage

BLOCK_BYTES = 32 << 20
SUFFIX = ".tokens"


def write_flat_files(documents: DataFrame, folder: str, doc_id: str = "doc_id", ids: str = "ids", width: int = 2) -> DataFrame:
    """Write the little-endian unsigned 32-bit ``ids`` of all documents to flat files of ``width``-byte ids.

    One file per task in ``folder``, a shared folder. Returns the order of the
    documents, stored as ``<folder>/order``: (file, ordinal, doc_id). Ids that
    ``width`` bytes can't hold raise ValueError; null ``ids`` are none.
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(ids).alias("ids"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    store, path = shared_store(folder)
    store.create_dir(path, recursive=True)

    def write(batches):
        name, ordinal = f"{uuid.uuid4().hex}{SUFFIX}", 0  # a repeated task writes a file of its own
        target, path = shared_store(folder)
        with target.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for data in batch.column("ids").to_pylist():
                    own = np.frombuffer(data or b"", "<u4")
                    if own.max(initial=0) >> 8 * width:
                        raise ValueError(f"an id doesn't fit {width} bytes")
                    out.write(own.astype(f"<u{width}").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(batch), pa.string()), pa.array(np.arange(ordinal, ordinal + len(batch))),
                     batch.column("doc_id")], ["file", "ordinal", "doc_id"])
                ordinal += len(batch)

    source.mapInArrow(write, f"file string, ordinal long, doc_id {id_type}").write.parquet(f"{folder}/order")
    return documents.sparkSession.read.parquet(f"{folder}/order")


def list_flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, bytes) of the flat files in ``folder``; their content isn't read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(folder)
            .select("path", F.col("length").alias("bytes")))


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document in ``files`` (path, bytes): path, ordinal, start, n_tokens and closed.

    A document's tokens include its separator. Ids behind a file's last
    separator are a last document that isn't ``closed``. Empty files have none.
    """
    block_bytes -= block_bytes % width
    cut = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(block_bytes).cast("long")))
    blocks = files.where("bytes > 0").select("path", "bytes", cut.alias("begin"))

    def search(batches):
        for batch in batches:
            for path, size, begin in zip(*(column.to_pylist() for column in batch.columns)):
                store, name = shared_store(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(block_bytes, size - begin), begin), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + begin // width + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([begin]), pa.array([size // width]), pa.array([len(ends)]),
                     pa.array([ends[-1] if len(ends) else 0], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "begin", "file_ids", "n", "last", "ends"])

    found = cut_lineage(blocks.repartition("path", "begin").mapInArrow(
        search, "path string, begin long, file_ids long, n long, last long, ends array<long>"), "token-blocks")
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("path", "begin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ordinal"),
                        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("carried"))
    closed = (found.join(scan, ["path", "begin"])
              .select("path", "ordinal", "carried", "ends", F.posexplode("ends").alias("k", "end"))
              .select("path", (F.col("ordinal") + F.col("k")).alias("ordinal"),
                      F.when(F.col("k") == 0, F.col("carried")).otherwise(F.get("ends", F.col("k") - 1)).alias("start"), "end",
                      F.lit(True).alias("closed")))
    rest = (found.groupBy("path").agg(F.sum("n").alias("ordinal"), F.max("last").alias("start"), F.max("file_ids").alias("end"))
            .where("start < end").withColumn("closed", F.lit(False)))
    return closed.unionByName(rest).select("path", "ordinal", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "closed")
