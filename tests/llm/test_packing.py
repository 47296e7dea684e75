"""Packing: every id in one piece, all limits kept, little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm import queries
from tessera.llm.common import default_tokenizer
from tessera.llm.packing import Limits, pack
from tessera.llm.tokens import TextEncoder


def check_pieces(pieces, documents, limits, prompts=None):
    """Pieces as (id, start, length, ids, sequence, offset); documents as id to ids."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for key, start, length, ids, sequence, offset in pieces:
        assert length == len(ids) > 0
        by_doc[key].append((start, ids))
        bearing = max(0, start + length - max(start, (prompts or {}).get(key, 0)))
        by_sequence[sequence].append((offset, length, bearing))
    assert {k: [i for _, ids in sorted(v) for i in ids] for k, v in by_doc.items()} == {k: v for k, v in documents.items() if v}
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, *_ in parts] == [sum(n for _, n, _ in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n, _ in parts) <= limits.tokens and len(parts) <= limits.segments
        assert sum(b for *_, b in parts) <= limits.loss_tokens
    return [sum(n for _, n, _ in parts) for parts in by_sequence.values()]


def test_limits_hold_for_instruction_examples(spark):
    rng = random.Random(1)
    documents = {k: [rng.randint(0, 9) for _ in range(rng.choice([0, 1, 5, 30, 90, 700]))] for k in range(600)}
    prompts = {k: rng.randint(0, len(v) + 2) for k, v in documents.items()}
    rows = [(k, np.array(v, "<u4").tobytes(), prompts[k]) for k, v in documents.items()]
    examples = spark.createDataFrame(rows, "doc_id int, ids binary, prompt int").repartition(3)
    limits = Limits(tokens=100, segments=6, loss_tokens=60)
    pieces = [(r["doc_id"], r["start"], r["length"], np.frombuffer(r["ids"], "<u4").tolist(), r["sequence_id"], r["offset"])
              for r in pack(examples, limits, prompt_tokens="prompt").collect()]
    check_pieces(pieces, documents, limits, prompts)


def test_query_packs_whole_documents_with_little_padding(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    ids = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1] for r in docs}
    rows = queries.packed_documents(spark, tiny_dir).collect()
    for r in rows:
        own = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
    pieces = [(r["doc_id"], r["start"], r["length"], ids[r["doc_id"]][r["start"]:r["start"] + r["length"]],
               r["sequence_id"], r["offset"]) for r in rows]
    sizes = check_pieces(pieces, ids, Limits())
    padding = sum(0 if n & n - 1 == 0 else 2048 - n for n in sizes)
    assert padding <= 0.001 * sum(sizes)


def test_odd_examples(spark, no_docs):
    rows = [(None, b"\1\0\0\0"), (None, b"\2\0\0\0"), (1, None), (2, b""), (3, b"\3\0\0\0" * 5000), (3, b"\3\0\0\0")]
    out = pack(spark.createDataFrame(rows, "doc_id int, ids binary"))
    assert out.groupBy("doc_id").agg({"length": "sum"}).sort("doc_id").collect() == [(None, 2), (3, 5001)]
    assert pack(no_docs.selectExpr("doc_id", "cast(text as binary) ids")).count() == 0


def test_encoder_equals_the_tokenizer():
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "a", "the", "s.", "B,|", "'s", "'", "12", "é", "<|endoftext|>", "<|", "!", "\x1c", "\xa0",
             " ", "日本", "\r\n", "\0", "　", "̈", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, bounds = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
