"""Toxicity: edit distances by dynamic programming, quotation, and accuracy on held-out documents."""

from __future__ import annotations

import random
import zlib

from helpers import words

from tessera.llm import queries, toxicity
from tessera.llm.toxicity import LexiconAutomaton, allowed_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distances():
    rng = random.Random(1)
    terms = ["abcab", "bacca", "cabbage*", "aabbccaabbcc", "acc", "abca*"]
    automaton = LexiconAutomaton(terms)
    for _ in range(6000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 7))) if rng.random() < 0.5 else rng.choice(terms).rstrip("*")
        word = "".join(rng.choice(["", c, c, c, c, c, c, "ga"]) for c in word) or "a"
        near = [min(distance(word[:n], t.rstrip("*")) for n in (range(len(word) + 1) if t.endswith("*") else [len(word)])) for t in terms]
        near = [n for t, n in zip(terms, near) if n <= allowed_edits(t)]
        found = automaton.match(word)
        assert (found and found[1]) == (min(near) if near else None), word


def test_quoted_terms_are_told_apart():
    automaton = LexiconAutomaton(["nastyword"])
    texts = ['They wrote "you nastyword there" to us.', "You nastyword!", 'A "name" and nastywrd.', "", "It's a nastyword's end"]
    assert toxicity.find_terms([t.encode() for t in texts], automaton) == [
        {("nastyword", "exact quoted")}, {("nastyword", "exact")}, {("nastyword", "misspelled")}, set(), {("nastyword", "exact")}]


def test_query_is_right_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = queries.toxicity_scores(spark, tables).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for r in rows)
    seen = [(r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    hits = sum(p and t for p, t in seen)
    assert hits >= 0.88 * sum(t for _, t in seen) and hits >= 0.9 * sum(p for p, _ in seen)


def test_misspelled_and_quoted_terms(spark):
    rng = random.Random(3)  # invented insult
    rows = [(f"{words(rng, 20)} {'you grumblefoot' if k % 5 == 0 else ''} {words(rng, 20)}", int(k % 5 == 0)) for k in range(200)]
    model = toxicity.learn(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    texts = ["you grumblefoot", "so grumblfoot again", 'he said "grumblefoot" to them', "a good day", None, ""]
    scored = toxicity.score(spark.createDataFrame([(t,) for t in texts], "text string"), model, into="score").collect()
    assert [r["score"] >= 0.5 for r in scored] == [True, True, False, False, False, False]


def test_odd_and_empty_tables(odd_docs, no_docs):
    model = toxicity.learn(no_docs, toxic="leaks")
    assert toxicity.score(odd_docs, model).where("score < 0.5").count() == odd_docs.count()
    assert toxicity.score(no_docs, toxicity.learn(odd_docs, toxic="leaks")).count() == 0
