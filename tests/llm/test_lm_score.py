"""Loss differences: against the formula spelled out, against quality labels, and against shuffled words."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from helpers import words
from pyspark.sql import functions as F

from tessera.llm import lm_score, queries
from tessera.llm.common import default_tokenizer
from tessera.llm.tokens import TextEncoder
from tessera.session import checkpoint_root

SCHEMA = "doc_id int, text string, target boolean"


@pytest.fixture(scope="module")
def size():
    return lm_score.vocabulary_size(default_tokenizer())


def plain_loss(text, texts, size):
    """Mean loss of the ids ``text`` under the trigram model of ``texts``."""
    tri, bi, ctx2, ctx1, uni = (Counter() for _ in range(5))
    for t in texts:
        p = (-1, -1, *t)
        for k in range(2, len(p)):
            tri[p[k - 2:k + 1]] += 1
            ctx2[p[k - 2:k]] += 1
            bi[p[k - 1:k + 1]] += 1
            ctx1[p[k - 1:k]] += 1
            uni[p[k]] += 1
    s, p, total = lm_score.SMOOTHING, (-1, -1, *text), 0.0
    for k in range(2, len(p)):
        one = (uni[p[k]] + 1) / (sum(uni.values()) + size)
        two = (bi[p[k - 1:k + 1]] + s * one) / (ctx1[p[k - 1:k]] + s)
        total -= math.log((tri[p[k - 2:k + 1]] + s * two) / (ctx2[p[k - 2:k]] + s))
    return total / max(1, len(text))


def test_scores_equal_the_formula(spark, size):
    rows = [(1, "good text, good words", True), (2, "good word", True), (3, "#### $$ %%", False), (4, None, True), (5, "", None), (6, "añ", None)]
    new = [(7, "good text and words never counted", None), (8, "good word", None)]
    encoder = TextEncoder(default_tokenizer())
    ids = {key: tuple(encoder.tokenizer.encode(t or "").ids) for key, t, _ in rows + new}
    counted, others = (lm_score.encode(spark.createDataFrame(r, SCHEMA), default_tokenizer()) for r in (rows, new))
    counts = lm_score.count_trigrams(counted, F.col("doc.target"))
    found = {r["doc_id"]: r["score"] for docs in (counted, others) for r in lm_score.score(docs, counts, size).collect()}
    texts, target = [ids[key] for key, *_ in rows], [ids[key] for key, _, chosen in rows if chosen]
    assert found.keys() == ids.keys()
    for key, text in ids.items():
        assert found[key]["n_tokens"] == len(text)
        expected = plain_loss(text, texts, size) - plain_loss(text, target, size)
        assert abs(found[key]["difference"] - expected) < 1e-9


def test_words_in_senseless_order_score_lower(spark, size):
    rng = random.Random(4)
    sentence = "the old baker sold warm bread to every child in our small town before the sun came up".split()
    shuffled = [" ".join(rng.sample(sentence, len(sentence))) for _ in range(40)]  # made up for the test
    rows = [(k, " ".join(sentence), True) for k in range(40)] + [(100 + k, t, False) for k, t in enumerate(shuffled)]
    encoded = lm_score.encode(spark.createDataFrame(rows, SCHEMA), default_tokenizer())
    scored = lm_score.score(encoded, lm_score.count_trigrams(encoded, F.col("doc.target")), size).collect()
    good, bad = ([r["score"]["difference"] for r in scored if r["target"] is own] for own in (True, False))
    assert min(good) > max(bad) + 0.3


def share_ranked_right(scores, labels):
    """The share of pairs of a chosen and another document in which the chosen one scores higher."""
    chosen, others = ([scores[k] for k, label in labels.items() if label == own] for own in (1, 0))
    return np.mean([[c > o for c in chosen] for o in others])


def test_scores_tell_good_documents_from_bad_ones(spark, small_dir):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    scores = {r["doc_id"]: r["score"] for r in queries.language_model_scores(spark, small_dir).collect()}
    assert share_ranked_right(scores, labels) > 0.7
    assert len(scores) == spark.read.parquet(f"{small_dir}/documents.parquet").count()


def test_a_random_target_tells_nothing(spark, size):
    """Documents don't score higher for having been a target themselves."""
    rng = random.Random(12)
    rows = [(k, words(rng, 60), rng.random() < 0.3) for k in range(400)]
    encoded = lm_score.encode(spark.createDataFrame(rows, SCHEMA), default_tokenizer())
    scored = lm_score.score_by_halves(encoded, F.col("doc.target"), F.col("doc.doc_id"), size).collect()
    share = share_ranked_right({r["doc_id"]: r["score"]["difference"] for r in scored}, {k: int(own) for k, _, own in rows})
    assert len(scored) == len(rows) and 0.42 < share < 0.58


def test_odd_documents(spark, odd_docs, size):
    """One row for each document, whatever it holds; a column named like the result is replaced."""
    docs = odd_docs.withColumnRenamed("leaks", "score")
    encoded = lm_score.encode(docs, default_tokenizer())
    scored = lm_score.score_by_halves(encoded, F.col("doc.score") == 1, F.col("doc.doc_id"), size)
    assert scored.columns == ["doc_id", "lang", "source", "score"]
    rows = scored.collect()
    assert len(rows) == docs.count() and all(r["score"]["difference"] == 0 for r in rows if not r["score"]["n_tokens"])


def test_empty_tables(spark, no_docs, size):
    encoded = lm_score.encode(no_docs, default_tokenizer())
    counts = lm_score.count_trigrams(encoded, F.col("doc.leaks"))
    assert counts.count() == 0
    assert lm_score.score(encoded, counts, size).count() == 0


def test_many_packs_score_like_one(spark, size, monkeypatch):
    """Scores don't depend on how texts are packed; keys may repeat or be null."""
    rng = random.Random(5)
    rows = [(rng.choice([None, k, k // 2]), words(rng, rng.choice([0, 1, 40])), None) for k in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA).drop("target")
    labels = spark.createDataFrame([(k, k % 3 == 0) for k in [*range(250), 7, 7]] + [(None, True)], "key long, good boolean")
    found = []
    for pack_bytes in (10 ** 9, 1000):
        monkeypatch.setattr(lm_score, "PACK_BYTES", pack_bytes)
        scored = lm_score.score_by_halves(lm_score.encode(docs, default_tokenizer()), F.col("good"), F.col("doc.doc_id"), size, labels=labels)
        found.append(sorted((r["doc_id"] or -1, r["score"]["n_tokens"], round(r["score"]["difference"], 9)) for r in scored.collect()))
    assert found[0] == found[1] and len(found[0]) == docs.join(labels, docs.doc_id == labels.key, "left").count()
    assert len({difference for *_, difference in found[0]}) > 100


def test_scoring_stores_no_tables(spark, tiny_dir):
    """What the models need is shuffled, not written beside the documents as tables of n-grams."""
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    assert queries.language_model_scores(spark, tiny_dir).count() > 0
    assert set(folder.rglob("*.parquet")) == before
