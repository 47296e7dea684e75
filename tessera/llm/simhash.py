"""Near-duplicate documents by SimHash fingerprints, compared in bit slices.

A fingerprint takes the majority of each bit over the hashes of a text's word
shingles. To find fingerprints within a few bits of each other, their 64 bits
are cut into blocks; two fingerprints within the radius agree on all blocks
but ``radius`` of them, so they meet in the bucket of one such choice. A bucket
leaves at most 16 bits free and so never holds more than 65,536 different
fingerprints, however large a group of near copies is. Within buckets,
fingerprints are stored as vertical bit planes, 64 to a machine word, and
carry-save counters add up the differing bits of all of them at once.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.common import free_name, utf8
from tessera.operators.graph import connected_components
from tessera.session import cut_lineage

SHINGLE_WORDS = 3
RADIUS = 2
FREE_BITS = 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


# ---------------------------------------------------------------- fingerprints

def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased text's word shingles (XXH64, seed 42), as an unsigned number.

    A text of fewer words is one shingle; a text of none has fingerprint zero.
    """
    found = text.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprint_udf(words: int):
    @F.arrow_udf(LongType())
    def prints(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text, words) for text in texts.to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))
    return prints.asNondeterministic()


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint's 64 bits as a signed long."""
    return docs.select(F.col(doc_id).alias("doc_id"), _fingerprint_udf(words)(utf8(text)).alias("fingerprint"))


# ---------------------------------------------------------------- bit-sliced comparison

def _planes(lanes: np.ndarray) -> np.ndarray:
    """Bit planes of (n, 64) fingerprints: row b holds bit b of each block's 64 lanes."""
    bits = np.unpackbits(lanes.view(np.uint8).reshape(len(lanes), 64, 8), axis=2, bitorder="little")
    packed = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)[:, :, 0]


def _beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose vertical counter exceeds ``radius``."""
    more, same = over.copy(), ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            same &= counters[k]
        else:
            more |= same & counters[k]
            same &= ~counters[k]
    return more


def _within(planes: np.ndarray, queries: np.ndarray, shut: np.ndarray, radius: int) -> np.ndarray:
    """Per block, the lanes within ``radius`` bits of the block's query; ``shut`` lanes never are.

    Blocks are left out of the remaining planes once all their lanes are too far.
    """
    alive, result = np.arange(len(queries)), np.zeros(len(queries), np.uint64)
    over = shut.copy()
    counters = [np.zeros(len(queries), np.uint64) for _ in range(radius.bit_length())]
    for b in range(64):
        carry = planes[b, alive] ^ (np.uint64(0) - (queries[alive] >> np.uint64(b) & np.uint64(1)))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if b % 8 == 7:
            open_ = _beyond(counters, over, radius) != ALL
            if not open_.all():
                alive, over, counters = alive[open_], over[open_], [c[open_] for c in counters]
                if not len(alive):
                    break
    result[alive] = ~_beyond(counters, over, radius)
    return result


def _forest(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` items, the smallest item that the links reach from it."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def bucket_links(bucket: np.ndarray, values: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of the same bucket whose fingerprints differ in ``radius`` bits or fewer.

    ``bucket`` holds equal numbers next to each other. Returned are row pairs
    that connect the same rows as all such links do, at most one per row.
    """
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(bucket)])
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 1]
    links = [(np.zeros(0, np.int64),) * 2]
    for low in range(0, len(order), 4096):  # bounds the memory of the planes
        own_starts, own_sizes = starts[order[low:low + 4096]], sizes[order[low:low + 4096]]
        n_blocks = -(-own_sizes // 64)
        group = np.repeat(np.arange(len(own_starts)), n_blocks)
        block = np.arange(len(group)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
        lane = block[:, None] * 64 + np.arange(64)
        filled = lane < own_sizes[group][:, None]
        planes = _planes(values[np.where(filled, own_starts[group][:, None] + lane, 0)])
        free = ~np.packbits(filled, axis=1, bitorder="little").view(np.uint64)[:, 0]
        for t in range(own_sizes[0] - 1):  # groups shrink from left to right
            n = np.searchsorted(-own_sizes[group], -t - 1)
            done = np.clip(t + 1 - 64 * block[:n], 0, 64)  # lanes up to the query's own
            shut = free[:n] | np.where(done >= 64, ALL, (np.uint64(1) << (done % 64).astype(np.uint64)) - np.uint64(1))
            near = _within(planes[:, :n], values[own_starts[group[:n]] + t], shut, radius)
            if (hit := np.flatnonzero(near)).size:
                at, bit = np.nonzero(np.unpackbits(near[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                first = own_starts[group[hit[at]]]
                links.append((first + t, first + block[hit[at]] * 64 + bit))
    left, right = map(np.concatenate, zip(*links))
    label = _forest(left, right, len(bucket))
    child = np.flatnonzero(label != np.arange(len(bucket)))
    return child, label[child]


def _bucket_masks(radius: int) -> list[int]:
    """For each choice of ``radius`` blocks, the mask of all other bits, as a signed long."""
    n_blocks = -(-64 * radius // FREE_BITS) or 1
    edges = [64 * k // n_blocks for k in range(n_blocks + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [(1 << 64) - 1 - sum(free) for free in combinations(blocks, radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (src, dst) that connect all ``nodes`` within ``radius`` bits of each other.

    ``nodes`` has one row per different fingerprint: (id, fingerprint).
    """
    choices = F.array(*[F.struct(F.lit(k).cast("short").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                        for k, mask in enumerate(_bucket_masks(radius))])
    rows = (nodes.select("id", "fingerprint", F.explode(choices).alias("bucket"))
            .select("id", "fingerprint", "bucket.*")
            .repartition("choice", "bits").sortWithinPartitions("choice", "bits"))

    def compare(batches):
        held = None  # the last bucket may go on in the next batch
        for batch in batches:
            table = pa.table(batch)
            held = table if held is None else pa.concat_tables([held, table])
            choice, bits = held["choice"].to_numpy(), held["bits"].to_numpy()
            last = int(np.argmax((choice == choice[-1]) & (bits == bits[-1]))) if len(choice) else 0
            if last:
                yield links_of(held.slice(0, last))
                held = held.slice(last).combine_chunks()
        if held is not None and len(held):
            yield links_of(held)

    def links_of(table):
        choice, bits, ids = (table[c].to_numpy() for c in ("choice", "bits", "id"))
        changes = np.r_[False, (choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])]
        left, right = bucket_links(np.cumsum(changes), table["fingerprint"].to_numpy().view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], ["src", "dst"])

    return rows.mapInArrow(compare, "src bigint, dst bigint")


# ---------------------------------------------------------------- groups

def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that links reach, over fingerprints
    that differ in ``radius`` bits or fewer. Texts without words have
    fingerprint zero and are linked like any other. Documents without a doc_id
    get the component of their fingerprint, or null if no other document has it.
    """
    prints = cut_lineage(fingerprints(docs, doc_id, text, words), "fingerprints")
    nodes = cut_lineage(prints.where("doc_id is not null").groupBy("fingerprint")
                        .agg(F.min("doc_id").cast("long").alias("id")), "fingerprint-nodes")
    labels = cut_lineage(connected_components(nodes, near_links(nodes, radius))
                         .select("fingerprint", F.col("cid").alias("component_id")), "fingerprint-groups")
    return prints.join(labels, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents with the smallest ``doc_id`` of their group, columns as given.

    Rows without a ``doc_id`` stay; rows that share one stay or go together.
    """
    own = free_name(docs, "surplus_id")
    surplus = (near_duplicate_groups(docs, doc_id, text, words, radius)
               .where("doc_id <> component_id").select(F.col("doc_id").alias(own)).distinct())
    return docs.join(surplus, F.col(doc_id) == F.col(own), "left_anti")
