"""Reversible removal of lines that many documents share.

The exact record is a table of holders: which document holds which line key.
Adding documents appends rows to it and deleting documents removes theirs, so
a line that falls below the limit again comes back. From it follow the
reference counts: the keys that enough documents hold, each with the document
that may keep it. Cuckoo filters over those keys, one per shard of the key
space, tell in memory which holders are worth an exact lookup.

The three tables make a ``LineIndex``, which ``write_index`` keeps between runs.
``update_index`` works on the keys of the added and deleted documents only: it
counts these anew, and inserts or deletes in its shard's filter each key that
became shared or ceased to be.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tessera.llm.common import free_name, utf8
from tessera.session import cut_lineage

MIN_CHARS = 40
MIN_DOCS = 5
SHARD_KEYS = 1 << 18
#: Filters up to this size in all are sent to every executor; beyond it the holders go to their shard's filter.
MAX_FILTER_BYTES = 64 << 20
#: Copies of each filter among which the holders of one shard are spread then, as one line may be in most documents.
SPREAD = 16


# ---------------------------------------------------------------- line keys

def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit hash of the stripped, lower-cased line; None below ``min_chars`` code points."""
    line = line.strip().lower()  # bytes: ASCII white space and letters only
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _keys_udf(min_chars: int):
    @F.arrow_udf(ArrayType(BinaryType()))
    def keys(texts: pa.Array) -> pa.Array:
        found = [{line_key(line, min_chars) for line in text.split(b"\n")} - {None} for text in texts.to_pylist()]
        return pa.array([list(keys) for keys in found], pa.list_(pa.binary()))
    return keys.asNondeterministic()


def line_holders(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 min_chars: int = MIN_CHARS) -> DataFrame:
    """The holders table of ``docs``: (key, doc_id), once per document and key."""
    keyed = docs.select(F.col(doc_id).alias("doc_id"), _keys_udf(min_chars)(utf8(text)).alias("keys"))
    return keyed.select(F.explode("keys").alias("key"), "doc_id")


def delete_documents(holders: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Holders after the deletion of the documents listed in ``doc_ids``."""
    gone = doc_ids.select(F.col(doc_ids.columns[0]).alias("doc_id")).distinct()
    return holders.join(gone, "doc_id", "left_anti").select("key", "doc_id")


def reference_counts(holders: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Keys held by ``min_docs`` documents or more: key, n_docs and the largest doc_id as keeper."""
    return (holders.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("n_docs") >= min_docs))


# ---------------------------------------------------------------- cuckoo filters

class CuckooFilter:
    """Approximate set of 128-bit keys with deletion: 16-bit tags, four to a bucket.

    A key in the set is always found; another one is taken for a member about
    once in 8,000 times. A key inserted twice has to be deleted twice.
    """

    SLOTS = 4

    def __init__(self, n_keys: int = 0, table: bytes | None = None):
        if table is not None:
            self.table = np.frombuffer(table, np.uint16).reshape(-1, self.SLOTS).copy()
        else:
            n_buckets = 1 << max(1, int(np.ceil(np.log2(max(1, n_keys) / (0.9 * self.SLOTS)))))
            self.table = np.zeros((n_buckets, self.SLOTS), np.uint16)

    def _places(self, keys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        tags = (parts[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)  # zero marks a free slot
        first = (parts[:, 0] % np.uint64(len(self.table))).astype(np.int64)
        return tags, first, self._other(first, tags)

    def _other(self, bucket, tag):
        """The second bucket of a tag; of the second bucket, the first."""
        return bucket ^ (np.int64(0x5BD1E995) * tag & np.int64(len(self.table) - 1))

    def contains(self, keys) -> np.ndarray:
        """For each key, whether it may be in the set."""
        if not len(keys):
            return np.zeros(0, bool)
        tags, first, second = self._places(keys)
        return (self.table[first] == tags[:, None]).any(1) | (self.table[second] == tags[:, None]).any(1)

    def insert(self, keys) -> None:
        """Add all keys; raises OverflowError and changes nothing when they don't fit."""
        keys = list(keys)
        if not keys:
            return
        before = self.table.copy()
        for tag, *buckets in zip(*(column.tolist() for column in self._places(keys))):
            bucket = next((b for b in buckets if not self.table[b].all()), None)
            for kick in range(500):
                if bucket is not None and not self.table[bucket].all():
                    self.table[bucket, int(np.argmin(self.table[bucket]))] = tag
                    break
                bucket = buckets[0] if bucket is None else bucket
                slot = kick % self.SLOTS
                tag, self.table[bucket, slot] = int(self.table[bucket, slot]), tag
                bucket = int(self._other(bucket, tag))
            else:
                self.table = before
                raise OverflowError("the cuckoo filter is full: build it anew for more keys")

    def delete(self, keys) -> None:
        """Take out one copy of each key; keys that were never inserted must not be given."""
        for tag, *buckets in zip(*(column.tolist() for column in self._places(keys))) if len(keys) else ():
            for bucket in buckets:
                slots = np.flatnonzero(self.table[bucket] == tag)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break


def build_filters(counts: DataFrame, n_shards: int) -> DataFrame:
    """One cuckoo filter per shard of the keys in ``counts``: (shard, table)."""
    def build(group):
        keys = group["key"].tolist()
        room = len(keys)
        while True:
            built = CuckooFilter(room)
            try:
                built.insert(keys)
            except OverflowError:
                room *= 2
            else:
                return _filter_row(group["shard"][0], built)

    return (counts.select("key", _shard(n_shards).alias("shard"))
            .groupBy("shard").applyInPandas(build, "shard int, table binary"))


def _filter_row(shard, built: CuckooFilter) -> pd.DataFrame:
    return pd.DataFrame({"shard": [int(shard)], "table": [built.table.tobytes()]})


def _shard(n_shards: int):
    """Shard number of a key, from its last two bytes."""
    tail = F.conv(F.hex(F.substring("key", 15, 2)), 16, 10).cast("int")
    return tail % n_shards


def likely_members(holders: DataFrame, filters: dict[int, bytes], n_shards: int) -> DataFrame:
    """Holders whose key one of the filters knows; keys outside all filters drop out."""
    sent = holders.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("boolean")
    def known(keys: pa.Array) -> pa.Array:
        keys = np.array(keys.to_pylist(), dtype=object)
        if not len(keys):
            return pa.array([], pa.bool_())
        shards = np.fromiter((int.from_bytes(k[14:], "big") % n_shards for k in keys), np.int64, len(keys))
        found = np.zeros(len(keys), bool)
        for shard in np.unique(shards):
            if shard in sent.value:
                own = shards == shard
                found[own] = CuckooFilter(table=sent.value[shard]).contains(keys[own].tolist())
        return pa.array(found)

    return holders.where(known("key"))


def likely_members_by_shard(holders: DataFrame, filters: DataFrame, n_shards: int) -> DataFrame:
    """``likely_members`` for filters of any size: each task reads a filter, then the holders of its shard, in batches."""
    place = ["shard", "copy"]
    rows = holders.select(_shard(n_shards).alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("copy"),
                          "key", "doc_id", F.lit(None).cast("binary").alias("table"))
    copies = filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("copy"), "table")
    ordered = (rows.unionByName(copies, allowMissingColumns=True).repartition(*place)
               .sortWithinPartitions(*place, F.col("table").isNull()))

    def known(batches):
        current, shard = None, None
        for batch in batches:
            tables = batch.column("table")
            shards = batch.column("shard").to_numpy()
            begins = np.flatnonzero(tables.is_valid().to_numpy(zero_copy_only=False))
            found = np.zeros(len(batch), bool)
            for begin, end in zip([-1, *begins], [*begins, len(batch)]):
                if begin >= 0:
                    current, shard = CuckooFilter(table=tables[int(begin)].as_py()), shards[begin]
                own = begin + 1 + np.flatnonzero(shards[begin + 1:end] == shard)  # the others' shards have no filter
                if len(own):
                    found[own] = current.contains(batch.column("key").take(pa.array(own)).to_pylist())
            yield batch.select(["key", "doc_id"]).filter(pa.array(found))

    return ordered.mapInArrow(known, holders.select("key", "doc_id").schema)


# ---------------------------------------------------------------- index kept between runs

@dataclass(frozen=True)
class LineIndex:
    """Who holds which key, the counts and keepers of the shared keys, and a filter for each shard of these."""

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int
    min_docs: int


def build_index(holders: DataFrame, min_docs: int = MIN_DOCS, shard_keys: int = SHARD_KEYS) -> LineIndex:
    """The index of ``holders``, with about ``shard_keys`` shared keys to a filter."""
    counts = cut_lineage(reference_counts(holders, min_docs), "line-counts")
    n_shards = -(-counts.count() // shard_keys) or 1
    return LineIndex(holders, counts, cut_lineage(build_filters(counts, n_shards), "line-filters"), n_shards, min_docs)


def update_index(index: LineIndex, added: DataFrame | None = None, deleted: DataFrame | None = None) -> LineIndex:
    """The index after the documents listed in ``deleted`` went and the holders ``added`` (see ``line_holders``) came.

    A changed document is deleted and added in one call. The number of shards
    stays, so build the index anew once it has grown many times over.
    """
    holders, touched = index.holders, index.holders.select("key").limit(0)
    if deleted is not None:
        gone = deleted.select(F.col(deleted.columns[0]).alias("doc_id"))
        touched = holders.join(gone, "doc_id", "left_semi").select("key")
        holders = cut_lineage(delete_documents(holders, deleted), "line-holders")
    if added is not None:
        added = cut_lineage(added, "added-holders")
        touched = touched.unionByName(added.select("key"))
        holders = holders.unionByName(added)
    touched = cut_lineage(touched.distinct(), "touched-keys")
    before = index.counts.join(touched, "key", "left_semi")
    after = cut_lineage(reference_counts(holders.join(touched, "key", "left_semi"), index.min_docs), "touched-counts")
    counts = cut_lineage(index.counts.join(touched, "key", "left_anti").unionByName(after), "line-counts")
    changes = (before.join(after, "key", "left_anti").select("key", F.lit(False).alias("shared"))
               .unionByName(after.join(before, "key", "left_anti").select("key", F.lit(True).alias("shared"))))
    return LineIndex(holders, counts, _update_filters(index, changes, counts), index.n_shards, index.min_docs)


def _update_filters(index: LineIndex, changes: DataFrame, counts: DataFrame) -> DataFrame:
    """The filters after ``changes`` (key, shared); one that is full is built anew from the shard's ``counts``."""
    def change(stored: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        if not len(keys):
            return stored
        shard = int(keys["shard"][0])
        if not len(stored):
            return pd.DataFrame({"shard": [shard], "table": [None]})
        own = CuckooFilter(table=stored["table"][0])
        own.delete(keys["key"][~keys["shared"]].tolist())
        try:
            own.insert(keys["key"][keys["shared"]].tolist())
        except OverflowError:
            return pd.DataFrame({"shard": [shard], "table": [None]})
        return _filter_row(shard, own)

    sharded = changes.select("key", "shared", _shard(index.n_shards).alias("shard"))
    updated = cut_lineage(index.filters.groupBy("shard").cogroup(sharded.groupBy("shard"))
                          .applyInPandas(change, "shard int, table binary"), "line-filters")
    full = updated.where("table IS NULL").select("shard")
    again = counts.withColumn("shard", _shard(index.n_shards)).join(full, "shard", "left_semi")
    return cut_lineage(updated.where("table IS NOT NULL").unionByName(build_filters(again, index.n_shards)), "line-filters")


def write_index(index: LineIndex, folder: str) -> None:
    """Store the index in a new ``folder``."""
    for name in ("holders", "counts", "filters"):
        getattr(index, name).write.parquet(f"{folder}/{name}")
    settings = index.holders.sparkSession.createDataFrame([(index.n_shards, index.min_docs)], "n_shards int, min_docs int")
    settings.write.parquet(f"{folder}/settings")


def read_index(spark: SparkSession, folder: str) -> LineIndex:
    """The index that ``write_index`` stored in ``folder``."""
    tables = [spark.read.parquet(f"{folder}/{name}") for name in ("holders", "counts", "filters")]
    return LineIndex(*tables, *spark.read.parquet(f"{folder}/settings").select("n_shards", "min_docs").first())


# ---------------------------------------------------------------- removal

def lines_to_drop(index: LineIndex, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """(doc_id, keys) of the documents that lose lines: all shared keys that they aren't the keeper of."""
    if (index.filters.agg(F.sum(F.length("table"))).first()[0] or 0) <= max_filter_bytes:
        filters = {r["shard"]: bytes(r["table"]) for r in index.filters.toLocalIterator()}
        suspects = likely_members(index.holders, filters, index.n_shards)
    else:
        suspects = likely_members_by_shard(index.holders, index.filters, index.n_shards)
    return (suspects.join(index.counts.select("key", "keeper"), "key")
            .where(F.col("doc_id") < F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))


_KEPT = StructType([StructField("text", StringType()), StructField("n_lines", LongType()),
                    StructField("n_dropped", LongType())])


def _strip_udf(min_chars: int):
    @F.arrow_udf(_KEPT)
    def strip(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for text, keys in zip(texts.to_pylist(), dropped.to_pylist()):
            lines = text.split(b"\n")
            keys = set(keys or ())
            kept = [line for line in lines if line_key(line, min_chars) not in keys] if keys else lines
            out.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        columns = list(zip(*out)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.binary()).cast(pa.string()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.int64())], ["text", "n_lines", "n_dropped"])
    return strip.asNondeterministic()


def drop_shared_lines(docs: DataFrame, index: LineIndex | None = None, doc_id: str = "doc_id",
                      text: str = "text", into: str = "lines", min_chars: int = MIN_CHARS,
                      min_docs: int = MIN_DOCS) -> DataFrame:
    """Add the struct ``into``: the text without its shared lines, n_lines before and n_dropped.

    A line of ``min_chars`` code points or more that ``min_docs`` documents
    hold stays only in the document with the largest ``doc_id``. ``index`` is
    the one kept from earlier runs, these documents included, with its own
    ``min_docs``; by default it is made from ``docs``. Null and empty texts are one empty line. Rows
    without a ``doc_id`` count as documents but keep all their lines; rows
    that share a ``doc_id`` are treated alike.
    """
    if index is None:
        index = build_index(cut_lineage(line_holders(docs, doc_id, text, min_chars), "line-holders"), min_docs)
    own_id, own_keys = free_name(docs, "losing_id"), free_name(docs, "losing_keys")
    losing = lines_to_drop(index).withColumnsRenamed({"doc_id": own_id, "keys": own_keys})
    return (docs.join(losing, F.col(doc_id) == F.col(own_id), "left")
            .withColumn(into, _strip_udf(min_chars)(utf8(text), F.col(own_keys)))
            .drop(own_id, own_keys))
