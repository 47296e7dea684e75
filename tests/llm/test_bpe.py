"""Streaming BPE: against the tokenizers library, for whole texts and for tiny windows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import bpe, queries
from tessera.llm.common import default_tokenizer, word_tokenizer

PARTS = ["a", "th", "er", "ing", "Straße", "é", "e\N{COMBINING ACUTE ACCENT}", "\N{GREEK CAPITAL LETTER SIGMA}", "İ", "在", "😀", " ",
         "  ", "\n", "\t", "'s", "'", "!?", "<|endoftext|>", "12", "٩", "\x1c", "\x85", "\N{IDEOGRAPHIC SPACE}", "\N{KELVIN SIGN}"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_tokenizer())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(0, 50))) for _ in range(1500)]
    long_words = ["".join(rng.choices(["a", "th", "er", "ing", "n", "s", "tion"], k=4000)) for _ in range(5)]
    return ["", " ", "\n\n", *mixed, *long_words, "a" * 5001, "haha" * 900, "!" * 3000]


def test_ids_match_the_library(library, texts):
    encoder = bpe.StreamEncoder(word_tokenizer())
    assert encoder.encode(pa.array(texts)).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


def test_a_long_word_needs_only_a_small_window(library):
    """The window covers a small part of the word, so most tokens are emitted before the word's end is seen."""
    encoder = bpe.StreamEncoder(word_tokenizer())
    word = "".join(random.Random(8).choices("abcdehinorst", k=20 * encoder.window))
    assert encoder.encode_words([word])[0].tolist() == library.encode(word, add_special_tokens=False).ids


def test_lookahead_of_a_chain_of_merges():
    """With cd before bc before ab, a "d" at the end turns a|bc into ab|cd: three letters change."""
    a, b, c, d = map(ord, "abcd")
    lengths = [1] * bpe.BASE + [2] * 3
    assert bpe.sufficient_lookahead([(c, d), (b, c), (a, b)], lengths) == 3
    assert bpe.sufficient_lookahead([(a, b), (b, c), (c, d)], lengths) == 1


@pytest.mark.parametrize("tokenizer_file", [word_tokenizer, default_tokenizer])
def test_decoding_matches_the_library(tokenizer_file, texts, monkeypatch):
    """With and without a byte-level decoder; random ids end inside characters, and blocks are small."""
    monkeypatch.setattr(bpe.StreamDecoder, "BLOCK", 7)
    library, decoder, rng = Tokenizer.from_file(tokenizer_file()), bpe.StreamDecoder(tokenizer_file()), random.Random(2)
    for ids in [library.encode(t, add_special_tokens=False).ids for t in texts[:300]] + [
            [rng.randrange(260) if rng.random() < .5 else rng.randrange(50_500) for _ in range(40)] for _ in range(300)]:
        assert decoder.decode(np.array(ids, np.int32)) == library.decode(ids, skip_special_tokens=False)


def test_odd_documents(spark, odd_docs, no_docs, library):
    coded = bpe.decode_ids(bpe.encode_texts(odd_docs, word_tokenizer()), word_tokenizer())
    assert coded.columns == [*odd_docs.columns, "ids", "decoded"]
    rows = coded.collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(no_docs, word_tokenizer()).count() == 0


def test_report_of_a_table(spark, tiny_dir, library):
    documents = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).collect()}
    rows = queries.token_round_trip(spark, tiny_dir).collect()
    assert len(rows) == len(documents)
    for row in rows:
        ids = library.encode(documents[row["doc_id"]], add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
