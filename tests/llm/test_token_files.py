"""Token files: exact round trips, and counts across block boundaries."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import id_coding, queries, token_files
from tessera.llm.common import default_tokenizer
from tessera.llm.files import shared_store
from tessera.llm.tokens import TextEncoder
from tessera.session import scratch_path


def binary(ids):
    return np.array(ids, "<u4").tobytes()


def test_code_round_trip_at_all_lengths():
    rng = random.Random(1)
    for _ in range(200):
        docs = [[rng.getrandbits(rng.choice([1, 8, 9, 16, 17, 24, 25, 32])) for _ in range(rng.randint(0, 9))] for _ in range(rng.randint(0, 5))]
        counts = np.array([len(d) for d in docs], np.int64)
        coded = id_coding.encode_ranks(np.array([i for d in docs for i in d], np.uint32), counts)
        ranks = id_coding.decode_ranks(b"".join(c for c, _ in coded), b"".join(d for _, d in coded), counts)
        assert ranks.tolist() == [i for d in docs for i in d]
    (control, data), = id_coding.encode_ranks(np.array([0, 255, 256, 65536, 2 ** 24], np.uint32), np.array([5]))
    assert (len(control), len(data)) == (2, 11)


def test_frequent_ids_get_small_ranks(spark):
    docs = spark.createDataFrame([(1, binary([9, 9, 7])), (2, binary([9, 300, 7])), (3, None)], "doc_id int, ids binary")
    assert id_coding.frequency_ranks(docs).tolist() == [9, 7, 300]


def test_id_file_query(spark, small_dir, odd_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for tables in (small_dir, odd_dir):
        start, expected = 0, set()
        for r in sorted(spark.read.parquet(f"{tables}/documents.parquet").collect()):
            ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
            expected.add((r["doc_id"], start, len(ids), zlib.crc32(binary(ids))))
            start += len(ids)
        assert {tuple(r) for r in queries.token_id_files(spark, tables).collect()} == expected


def test_token_count_query(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    found = {r["doc_id"]: r["n_tokens"] for r in queries.token_counts(spark, tiny_dir).collect()}
    assert found == {k: len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for k, text in docs.items()}


def test_separator_scan_over_small_blocks(spark):
    rng = random.Random(2)
    folder = scratch_path(spark, "test-tokens")
    store, path = shared_store(folder)
    store.create_dir(path, recursive=True)
    expected = set()
    for name in "abcd":
        ids = [rng.choice([9, 9, 1, 2, 3, 4, 5]) if name != "a" else 1 for _ in range(rng.randint(50, 90))] if name != "d" else []
        with store.open_output_stream(f"{path}/{name}.tokens") as out:
            out.write(np.array(ids, "<u2").tobytes())
        start = ordinal = 0
        for end in [k + 1 for k, i in enumerate(ids) if i == 9] + [len(ids)]:
            if end > start:
                expected.add((name, ordinal, start, end - start, ids[end - 1] == 9))
                start, ordinal = end, ordinal + 1
    files = token_files.list_flat_files(spark, folder)
    for block in (2, 7, 16, 1000):
        rows = token_files.count_tokens(files, 9, block_bytes=block).collect()
        assert {(r["path"][-8], *r[1:]) for r in rows} == expected and len(rows) == len(expected)


def test_odd_and_empty_tables(spark):
    rows = [(None, binary([5])), (None, None), (2, b""), (1, binary([70_000] * 9)), (1, binary([70_000] * 9)), (-3, binary([5, 6]))]
    docs = spark.createDataFrame(rows, "doc_id long, ids binary")
    for df in (docs, docs.limit(0)):
        folder = scratch_path(spark, "test-ids")
        id_coding.write_id_files(df, folder)
        back = id_coding.read_id_files(spark, folder).sort("start", "n_tokens").collect()
        assert sorted((str(r["doc_id"]), bytes(r["ids"])) for r in back) == sorted((str(k), v or b"") for k, v in df.collect())
        assert [r["doc_id"] for r in back if r["n_tokens"]] == ([None, -3, 1, 1] if back else [])
        flat = scratch_path(spark, "test-flat")
        assert token_files.write_flat_files(df, flat, width=4).count() == df.count()
        assert token_files.count_tokens(token_files.list_flat_files(spark, flat), 5, width=4).where("closed").count() == (2 if back else 0)
    with pytest.raises(Exception, match="doesn't fit"):
        token_files.write_flat_files(docs, scratch_path(spark, "test-flat"), width=2)


def test_plain_words_take_the_short_way_to_the_same_ids(monkeypatch):
    """Pieces of words, marks and line breaks match the library without being split by it; others still go through it."""
    rng = random.Random(6)
    words = ["tree", "Ünder", "ñandú", "à", "Straße", "Ωμέγα", "лес", "2019", "İ", "x" * 400]
    plain = ["\n".join(rng.choice(words) + rng.choice(["", ",", "...", "?!"]) for _ in range(rng.randint(1, 3))) for _ in range(600)]
    odd = ["a1", "²", "don't", "it's,", "a\n\nb", "在", "e\N{COMBINING ACUTE ACCENT}", "a.b", "<|endoftext|>", "\N{MICRO SIGN}", "a\tb", "Ġ", "Ċ", "_"]
    library, encoder = Tokenizer.from_file(default_tokenizer()), TextEncoder(default_tokenizer())
    split_by_library = []
    encode_each = encoder._encode_each

    def watched(texts, tokenizer=None):
        if tokenizer is None:
            split_by_library.extend(texts)
        return encode_each(texts, tokenizer)

    monkeypatch.setattr(encoder, "_encode_each", watched)
    for pieces in (plain, plain[:300] + odd * 3 + plain[300:]):
        text = "start " + " ".join(pieces)
        assert encoder.encode(pa.array([text]))[0].tolist() == library.encode(text, add_special_tokens=False).ids
        if pieces is plain:
            assert split_by_library == ["start"]
