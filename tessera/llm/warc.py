"""Web archives as seekable Zstandard bundles.

A bundle is a .warc.zst file of independent frames, each with some records,
and a seek table behind them (a skippable frame, in the public seekable
format), so ordinary readers see one WARC file and ours can start at any frame.
An index table maps each record to its frame and its place within it. Payloads
that occur more than once are stored once; the other records revisit them.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import struct
import uuid

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import free_name, utf8
from tessera.llm.files import shared_store
from tessera.session import cut_lineage

#: Magic numbers of the seekable Zstandard format.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"


# ---------------------------------------------------------------- records

def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(record_id: str) -> str:
    return f"<urn:record:{record_id}>"


def _record_id(uri: str | None) -> str | None:
    return uri[len("<urn:record:"):-1] or None if uri else None


def make_record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the record ``refers_to`` without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _uri(record_id or ""),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if url is not None:  # white space and control characters would break the header
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _uri(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Fields of the header block at ``start`` and the position behind it."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode("utf-8").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def parse_records(data: bytes):
    """(record_id, record_type, url, refers_to, payload, payload_bytes, payload_digest) of each record in a frame.

    A revisit has no payload, but its length and digest. Raises ValueError when
    a stored payload doesn't have its digest.
    """
    at = 0
    while at < len(data):
        fields, block = _headers(data, at)
        end = block + int(fields["Content-Length"])
        http, body = _headers(data, block)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = data[body:end] if fields["WARC-Type"] == "response" else None
        if payload is not None and (len(payload) != int(http["Content-Length"]) or payload_digest(payload) != digest):
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        yield (_record_id(fields["WARC-Record-ID"]), fields["WARC-Type"], fields.get("WARC-Target-URI"),
               _record_id(fields.get("WARC-Refers-To")), payload, int(http["Content-Length"]), digest)
        at = end + 4


# ---------------------------------------------------------------- bundles

def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (compressed, plain) sizes."""
    entries = b"".join(struct.pack("<II", *frame) for frame in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def read_seek_table(file, size: int) -> list[tuple[int, int]]:
    """(start, compressed size) of each frame of an open bundle."""
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    frames, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)):
        frames.append((start, packed))
        start += packed
    return frames


class _BundleWriter:
    """Writes the records of one task into bundles and tells where each went."""

    def __init__(self, folder: str, frame_bytes: int, bundle_bytes: int):
        self.store, self.path = shared_store(folder)
        self.folder, self.frame_bytes, self.bundle_bytes = folder, frame_bytes, bundle_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.file, self.held, self.held_bytes = None, [], 0

    def add(self, record_id: str | None, record: bytes) -> list[tuple]:
        """Index rows of the frame that this record completes, if any."""
        self.held.append((record_id, record))
        self.held_bytes += len(record)
        return self.end_frame() if self.held_bytes >= self.frame_bytes else []

    def end_frame(self) -> list[tuple]:
        if not self.held:
            return []
        if self.file is None:  # a repeated task writes files of its own, and the index names only the good ones
            self.name, self.frames, self.start = f"{uuid.uuid4().hex}.warc.zst", [], 0
            self.file = self.store.open_output_stream(f"{self.path}/{self.name}", compression=None)
        plain = b"".join(record for _, record in self.held)
        packed = self.compressor.compress(plain)
        self.file.write(packed)
        rows, at = [], 0
        for record_id, record in self.held:
            rows.append((record_id, f"{self.folder}/{self.name}", self.start, len(packed), at, len(record)))
            at += len(record)
        self.frames.append((len(packed), len(plain)))
        self.start += len(packed)
        self.held, self.held_bytes = [], 0
        if self.start >= self.bundle_bytes:
            self.close()
        return rows

    def close(self) -> None:
        if self.file is not None:
            self.file.write(seek_table(self.frames))
            self.file.close()
            self.file = None


def with_revisits(pages: DataFrame, page_id: str, payload: str, into: str, min_bytes: int = 0) -> DataFrame:
    """Add ``into``: the id of the record to revisit, null for records that store their payload.

    Of the pages with equal payloads of ``min_bytes`` or more, the one with the
    largest id stores it. Pages without an id never do if another page has one.
    """
    key = F.struct(F.sha1(utf8(payload)), F.octet_length(utf8(payload)))
    groups = (pages.select(F.col(page_id).alias("page_id"), key.alias("payload"))
              .where(F.col("payload.col2") >= min_bytes)
              .groupBy("payload").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
              .where("n > 1 and stored is not null"))
    own = {"payload": free_name(pages, "same_payload"), "stored": free_name(pages, "stored_page")}
    repeated = cut_lineage(groups.drop("n"), "repeated-payloads").withColumnsRenamed(own)
    stored = F.col(own["stored"])
    return (pages.join(repeated, key == F.col(own["payload"]), "left")
            .withColumn(into, F.when(~F.col(page_id).eqNullSafe(stored), stored)).drop(*own.values()))


def write_bundles(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                  min_revisit_bytes: int = 0, frame_bytes: int = 1 << 20, bundle_bytes: int = 256 << 20,
                  date: str | None = None) -> DataFrame:
    """Write one record per page to bundles in ``folder``, a shared folder, and return their index.

    The index (INDEX) is stored as ``<folder>/index``; only bundles that it
    names count. Payloads are the text in UTF-8; null is an empty payload.
    Record ids are the page ids as text; a null id is an empty one.
    """
    date = date or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    refers = free_name(pages, "refers_to")
    rows = with_revisits(pages, page_id, payload, refers, min_revisit_bytes).select(
        F.col(page_id).cast("string"), F.col(url).cast("string"), utf8(payload), F.col(refers).cast("string"))
    rows = rows.toDF("record_id", "url", "payload", "refers_to")
    store, path = shared_store(folder)
    store.create_dir(path, recursive=True)

    def write(batches):
        writer = _BundleWriter(folder, frame_bytes, bundle_bytes)
        names = [part.split()[0] for part in INDEX.split(", ")]
        types = [pa.string(), pa.string(), *[pa.int64()] * 4]

        def batch_of(index):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), types)], names)

        for batch in batches:
            index = []
            for record_id, address, content, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                index += writer.add(record_id, make_record(record_id, address, content, refers_to, date))
            if index:
                yield batch_of(index)
        if index := writer.end_frame():
            yield batch_of(index)
        writer.close()

    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


# ---------------------------------------------------------------- reading

_RECORD = ("record_id string, record_type string, url string, refers_to string, payload binary, "
           "payload_bytes long, payload_digest string")
_RECORD_TYPES = [*[pa.string()] * 4, pa.binary(), pa.int64(), pa.string()]


def _record_batch(records: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in _RECORD.split(", ")]
    columns = zip(*records) if records else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RECORD_TYPES)], names)


def read_bundles(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the bundles that ``write_bundles`` left in ``folder``; payload is null for revisits.

    The bundles' own seek tables say where frames begin, so frames of one
    bundle are read by many tasks. Without ``payloads``, they're checked but not returned.
    """
    bundles = spark.read.parquet(f"{folder}/index").select("bundle").distinct()

    def frames(batches):
        for batch in batches:
            for bundle in batch.column("bundle").to_pylist():
                store, path = shared_store(bundle)
                with store.open_input_file(path) as file:
                    found = read_seek_table(file, file.size())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bundle] * len(found)), *(pa.array(c, pa.int64()) for c in zip(*found))],
                    ["bundle", "start", "size"])

    def records(batches):
        for batch in batches:
            for bundle, start, size in zip(*(column.to_pylist() for column in batch.columns)):
                store, path = shared_store(bundle)
                with store.open_input_file(path) as file:
                    plain = zstandard.ZstdDecompressor().decompressobj().decompress(file.read_at(size, start))
                yield _record_batch([r if payloads else (*r[:4], None, *r[5:]) for r in parse_records(plain)])

    listed = bundles.mapInArrow(frames, "bundle string, start long, size long")
    return listed.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(records, _RECORD)


def read_records(index: DataFrame) -> DataFrame:
    """The records of some rows of a bundle index, each read from its frame alone."""
    def records(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = shared_store(row["bundle"])
                with store.open_input_file(path) as file:
                    packed = file.read_at(row["frame_bytes"], row["frame_start"])
                plain = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
                yield _record_batch(list(parse_records(plain[row["record_start"]:row["record_start"] + row["record_bytes"]])))

    return index.mapInArrow(records, _RECORD)
