"""Ranked search: against the scores of all documents for all queries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from helpers import words

from tessera.llm import lexical, queries


def terms(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top):
    """(item, rank, document, score) by scoring every document for every item."""
    counts = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n_terms = sum(c.total() for _, c in counts)
    holders = Counter(word for _, c in counts for word in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            penalty = 75 + 25 * c.total() * len(counts) // n_terms
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 12 * penalty)) for w in terms(text) if c[w])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, *_, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_same_ranks_as_scoring_everything(spark, monkeypatch):
    """Small blocks and few results, so that most documents are never taken up; copies tie."""
    monkeypatch.setattr(lexical, "_BLOCK_BATCHES", 1)
    rng = random.Random(6)
    common = words(rng, 12).split()
    docs = [(k, " ".join(rng.choices(common, k=rng.randint(0, 30))) + " " + words(rng, 5)) for k in range(400)]
    docs += [(k + 400, text) for k, text in docs[:60]] + [(None, docs[0][1]), (900, None), (901, ""), (902, "... ?!")]
    items = [(k, " ".join(rng.choices(common, k=4)) + " " + rng.choice(docs[:400])[1]) for k in range(30)]
    items += [(30, None), (31, "..."), (32, "nowhere"), (33, "ka ka KA"), (33, "lo")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_ranking(docs, items, 3)
    assert found(lexical.search(table, asked, top=3)) == expected
    assert found(lexical.search(table, asked, top=3, terms_at_once=50)) == expected


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("a", "this made-up LINE"), (None, "one a")], "item_id string, text string")
    assert found(lexical.search(odd_docs, items)) == plain_ranking(
        [(r["doc_id"], r["text"]) for r in odd_docs.collect()], [("a", "this made-up LINE"), (None, "one a")], 20)
    assert found(lexical.search(no_docs, items)) == []
    assert found(lexical.search(odd_docs, items.limit(0))) == []


def test_report_of_a_table(spark, tiny_dir):
    documents = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{tiny_dir}/benchmark.parquet").select("item_id", "text").collect()
    assert found(queries.ranked_documents(spark, tiny_dir)) == plain_ranking(documents, items, 20)
