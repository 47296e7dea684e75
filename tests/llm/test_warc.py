"""Web archives: a round trip of odd pages, and reading single records."""

from __future__ import annotations

import base64
import hashlib

import zstandard
from helpers import odd_documents

from tessera.llm import queries, warc
from tessera.llm.files import shared_store
from tessera.session import scratch_path


def expected(pages, min_bytes=0):
    payloads = {}
    for key, html in pages:
        payloads.setdefault((html or "").encode(), []).append(key)
    for payload, keys in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for key in keys:
            refers = max(keys) if len(payload) >= min_bytes and key != max(keys) else None
            yield key, len(payload), digest, "response" if refers is None else "revisit", refers


def test_query_reads_back_what_it_wrote(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        pages = [(r["page_id"], r["html"]) for r in spark.read.parquet(f"{tables}/pages.parquet").collect()]
        assert {tuple(r) for r in queries.archived_pages(spark, tables).collect()} == set(expected(pages))


def test_small_frames_and_single_records(spark):
    pages = [(k, f"http://example.org/a b\r\n{k}" if k % 3 else None, "same" if k % 4 == 0 else f"page ñ {k} " * k) for k in range(60)]
    folder = scratch_path(spark, "test-archive")
    df = spark.createDataFrame(pages, "page_id int, url string, html string").repartition(2)
    index = warc.write_bundles(df, folder, min_revisit_bytes=5, frame_bytes=2000, bundle_bytes=3000)
    assert index.select("bundle").distinct().count() > 2
    records = {int(r["record_id"]): r for r in warc.read_bundles(spark, folder).collect()}
    assert {k: bytes(r["payload"]).decode() for k, r in records.items()} == {k: html for k, _, html in pages}
    assert records[1]["url"] == "http://example.org/a%20b%0D%0A1" and records[3]["url"] is None
    chosen = warc.read_records(index.where("record_id in ('7', '8')")).collect()
    assert sorted(chosen) == sorted([records[7], records[8]])
    store, path = shared_store(index.first()["bundle"])  # ordinary readers pass over the seek table
    with store.open_input_stream(path, compression=None) as file, zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True) as plain:
        assert plain.read().count(b"WARC/1.1\r\n") > 1


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    def archive(df):
        folder = scratch_path(spark, "test-archive")
        warc.write_bundles(df.withColumnRenamed("leaks", "refers_to"), folder, page_id="doc_id", url="source", payload="text")
        return warc.read_bundles(spark, folder)
    rows = archive(odd_docs).collect()
    assert len(rows) == len(odd_documents())
    assert sum(r["record_type"] == "revisit" for r in rows) == 2  # null texts revisit the empty one; equal rows both stay
    assert archive(no_docs).count() == 0
