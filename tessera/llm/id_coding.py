"""Token-id files in a byte-aligned code of frequency ranks.

The more frequent an id, the smaller its rank, and a rank takes one to four
bytes. The lengths stand apart from the data, four to a control byte, so numpy
decodes whole blocks with one table lookup instead of a branch per id. A file is
a row of blocks; each holds whole documents, in ascending order of their ids.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tessera.llm.files import shared_store
from tessera.session import cut_lineage

BLOCK_HEADER = struct.Struct("<4sIQQ")  # magic, documents, token ids, data bytes
MAGIC = b"TIDS"
BLOCK_IDS = 1 << 20
NULL_DOC = np.iinfo(np.int64).min
#: For each control byte, the lengths of its four ranks.
LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3).astype(np.uint8) + np.uint8(1)
#: Which of its four bytes a rank of each length takes, as one number that is read as four booleans.
TAKEN = np.array([0, 0x01, 0x0101, 0x010101, 0x01010101], "<u4")


# ---------------------------------------------------------------- code

def encode_ranks(ranks: np.ndarray, counts: np.ndarray) -> list[tuple[bytes, bytes]]:
    """(control bytes, data bytes) of documents of ``counts`` unsigned 32-bit ranks each."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = -(-counts // 4)
    control = np.zeros(int(quads.sum()) * 4, np.uint8)
    control[np.arange(len(ranks)) + np.repeat(np.cumsum(4 * quads - counts) - (4 * quads - counts), counts)] = extra
    control = control[::4] | control[1::4] << 2 | control[2::4] << 4 | control[3::4] << 6
    data = ranks.view(np.uint8)[TAKEN[1:][extra].view(bool)]
    sizes = np.r_[0, np.cumsum(extra, dtype=np.int64) + np.arange(1, len(ranks) + 1)]
    data_ends, control_ends = sizes[np.r_[0, np.cumsum(counts)]].tolist(), np.r_[0, np.cumsum(quads)].tolist()
    control, data = control.tobytes(), data.tobytes()
    return [(control[a:b], data[c:d]) for a, b, c, d in zip(control_ends, control_ends[1:], data_ends, data_ends[1:])]


def decode_ranks(control: bytes, data: bytes, counts: np.ndarray) -> np.ndarray:
    """The ranks of documents of ``counts`` ranks each; every document has control bytes of its own."""
    slots = -(-counts // 4) * 4
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)
    place = np.arange(len(lengths)) - np.repeat(np.cumsum(slots) - slots, slots)
    lengths = lengths[place < np.repeat(counts, slots)]
    octets = np.zeros(4 * len(lengths), np.uint8)
    octets[TAKEN[lengths].view(bool)] = np.frombuffer(data, np.uint8)
    return octets.view("<u4")


# ---------------------------------------------------------------- ranks

def frequency_ranks(documents: DataFrame, ids: str = "ids") -> np.ndarray:
    """All ids that occur in ``documents``, most frequent first; ties by id.

    ``ids`` holds little-endian unsigned 32-bit ids. At most one number per
    entry of the tokenizer's vocabulary comes to the driver.
    """
    def count(batches):
        total = np.zeros(0, np.int64)  # one number per entry of the vocabulary, sent once per task
        for batch in batches:
            n = np.bincount(np.frombuffer(b"".join(filter(None, batch.column(0).to_pylist())), "<u4"), minlength=len(total))
            n[:len(total)] += total
            total = n
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    counts = documents.select(ids).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


# ---------------------------------------------------------------- files

def write_id_files(documents: DataFrame, folder: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Write all ids to files in ``folder``, a shared folder, in ascending order of ``doc_id``.

    Returns the list of files, stored as ``<folder>/files``: number (their
    order), path and n_ids. The ranks stand in ``<folder>/ranks``. Documents
    without a ``doc_id`` come first; those that share one stay next to each
    other; null ``ids`` are none.
    """
    spark = documents.sparkSession
    by_rank = frequency_ranks(documents, ids)
    store, path = shared_store(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/ranks") as out:
        out.write(by_rank.astype("<u4").tobytes())
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    sent = spark.sparkContext.broadcast(rank_of)  # a number per entry of the vocabulary

    @F.arrow_udf(BinaryType())
    def coded(column: pa.Array) -> pa.Array:
        out: list[bytes] = []
        for low in range(0, len(column), 500):  # bounds the memory
            docs = [data or b"" for data in column.slice(low, 500).to_pylist()]
            counts = np.array([len(data) // 4 for data in docs], np.int64)
            pairs = encode_ranks(sent.value[np.frombuffer(b"".join(docs), "<u4")], counts)
            out += [struct.pack("<Q", n) + control + data for n, (control, data) in zip(counts.tolist(), pairs)]
        return pa.array(out, pa.binary())

    def write(batches):
        target, path = shared_store(folder)
        name = f"{uuid.uuid4().hex}.ids"  # a repeated task writes a file of its own; the list names the good one
        held, held_ids, total = [], 0, 0
        with target.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for key, data in zip(*(column.to_pylist() for column in batch.columns)):
                    n, = struct.unpack_from("<Q", data)
                    held.append((NULL_DOC if key is None else key, n, data[8:8 + -(-n // 4)], data[8 + -(-n // 4):]))
                    held_ids += n
                    if held_ids >= BLOCK_IDS:
                        out.write(_block(held))
                        total, held, held_ids = total + held_ids, [], 0
            if held:
                out.write(_block(held))
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()),
                                          pa.array([f"{folder}/{name}"]), pa.array([total + held_ids], pa.int64())],
                                         ["number", "path", "n_ids"])

    key = F.col(doc_id).cast("long")
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [k / n_parts for k in range(1, n_parts)] or [0.5]
    # Own bounds: repartitionByRange would encode everything once more just to sample the ids.
    bounds = documents.select(F.percentile_approx(key, steps, 100 * n_parts)).first()[0] or []
    part = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound < F.col("doc_id")))
    rows = documents.select(key.alias("doc_id"), coded.asNondeterministic()(ids).alias("coded"))
    ordered = (rows.repartitionById(len(steps) + 1, F.when(F.col("doc_id").isNull(), 0).otherwise(part))
               .sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, "number long, path string, n_ids long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def _block(held: list[tuple]) -> bytes:
    """Documents as one block: header, document ids, their counts, control bytes, data bytes.

    Each document begins with a control byte of its own.
    """
    docs, counts, control, data = zip(*held)
    data = b"".join(data)
    return b"".join([BLOCK_HEADER.pack(MAGIC, len(docs), sum(counts), len(data)), np.array(docs, "<i8").tobytes(),
                     np.array(counts, "<u8").tobytes(), *control, data])


def _read_blocks(file, by_rank: np.ndarray):
    """(document ids, counts, token ids) of each block of an open file."""
    while header := file.read(BLOCK_HEADER.size):
        magic, n_docs, _, data_bytes = BLOCK_HEADER.unpack(header)
        if magic != MAGIC:
            raise ValueError("not a block of token ids")
        docs = np.frombuffer(file.read(8 * n_docs), "<i8")
        counts = np.frombuffer(file.read(8 * n_docs), "<u8").astype(np.int64)
        control = file.read(int((-(-counts // 4)).sum()))
        yield docs, counts, by_rank[decode_ranks(control, file.read(data_bytes), counts)]


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files of ``folder``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    files = spark.read.parquet(f"{folder}/files")  # a row per file
    before = F.sum("n_ids").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    files = cut_lineage(files.select("path", F.coalesce(before, F.lit(0)).alias("start")), "id-files")

    def read(batches):
        store, path = shared_store(folder)
        with store.open_input_file(f"{path}/ranks") as file:
            by_rank = np.frombuffer(file.read(), "<u4")
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                store, path = shared_store(name)
                with store.open_input_stream(path) as file:
                    for docs, counts, ids in _read_blocks(file, by_rank):
                        ends = np.cumsum(counts)
                        offsets = pa.py_buffer((4 * np.r_[0, ends]).astype(np.int32))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(docs, mask=docs == NULL_DOC), pa.array(start + ends - counts), pa.array(counts),
                             pa.Array.from_buffers(pa.binary(), len(docs), [None, offsets, pa.py_buffer(ids.astype("<u4"))])],
                            ["doc_id", "start", "n_tokens", "ids"])
                        start += int(ends[-1])

    n_files = max(1, files.count())
    return files.repartition(n_files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
