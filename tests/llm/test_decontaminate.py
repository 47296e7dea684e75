"""Benchmark passages: against a search of every window in every document."""

from __future__ import annotations

import hashlib
import random
import re

from tessera.llm import decontaminate, queries
from tessera.llm.decontaminate import ItemAutomaton, text_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(doc, items, window):
    """Hit words and items with occurring windows, by comparing all windows at all places."""
    hit, found = set(), set()
    for item, words in items:
        size = min(window, len(words))
        windows = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if size else set()
        for k in range(len(doc) - size + 1 if size else 0):
            if tuple(doc[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(item)
    return hit, found


def test_automaton_equals_comparison_of_all_windows():
    rng = random.Random(3)
    for _ in range(400):
        window = rng.randint(2, 5)
        items = [(str(k), [rng.choice("abc") for _ in range(rng.randint(0, 9))]) for k in range(rng.randint(0, 5))]
        doc = [rng.choice("abcx") for _ in range(rng.randint(0, 40))]
        automaton = ItemAutomaton([(i, [w.encode() for w in ws]) for i, ws in items], window)
        spans, found = automaton.find([w.encode() for w in doc])
        assert ({w for a, b in spans for w in range(a, b + 1)}, found) == brute(doc, items, window)


def test_words_are_runs_outside_ascii_punctuation():
    text = "It's Ärger\x00 12_a b–c ÑU\x7fz"
    assert [w.decode() for w in text_words(text.encode())] == plain_words(text)


def test_query_equals_brute_force(spark, tiny_dir):
    docs = {r["doc_id"]: plain_words(r["text"]) for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    items = [(str(r["item_id"]), plain_words(r["text"])) for r in spark.read.parquet(f"{tiny_dir}/benchmark.parquet").collect()]
    rows = queries.contaminated_documents(spark, tiny_dir).collect()
    assert len(rows) == len(docs)
    for row in rows:
        hit, found = brute(docs[row["doc_id"]], items, 10)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(row) == (row["doc_id"], len(docs[row["doc_id"]]), len(hit), len(found), digest, bool(hit))


def test_several_automata_give_the_same_leaks(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{tiny_dir}/benchmark.parquet")
    one, many = (sorted(map(str, decontaminate.find_leaks(docs, items, shard_words=n).select("doc_id", "leaks").collect()))
                 for n in (250_000, 300))
    assert one == many


def test_removal_leaves_no_passage_and_clean_texts_alone(spark, odd_docs):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = spark.createDataFrame([(1, passage), (2, None), (2, "")], "item_id int, text string")
    split = passage.replace(" iota", f" {passage} iota")  # cutting the inner one joins the outer one
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(100, f"Before it. {passage.upper()}! After it, more words follow here and there to the end of it all.", "en", "a", 0),
         (101, passage, "en", "a", 0), (102, f"{'some other words ' * 20}{split} end", "en", "a", 0)], odd_docs.schema))
    out = decontaminate.remove_leaks(docs, items)
    assert out.columns == docs.columns
    kept = {r["doc_id"]: r["text"] for r in out.where("doc_id >= 100").collect()}
    assert kept[100] == "Before it. ! After it, more words follow here and there to the end of it all."
    assert 101 not in kept and "alpha" not in kept[102] and "kappa" not in kept[102]
    assert out.where("doc_id < 100 or doc_id is null").exceptAll(odd_docs).isEmpty()
    assert out.where("doc_id < 100 or doc_id is null").count() == odd_docs.count()


def test_removal_with_several_automata_gives_the_same_texts(spark, odd_docs):
    one, two = ([f"{name}{k}" for k in range(12)] for name in ("one", "two"))
    filler = [f"other{k}" for k in range(16)]
    overlap = one[6:] + [f"more{k}" for k in range(6)]  # shares words with the first item's end
    items = spark.createDataFrame([(k, " ".join(ws)) for k, ws in enumerate((one, two, overlap))], "item_id int, text string")
    texts = {100: one + filler + two,  # each item covers 30 %, both together 60 %
             101: filler * 3 + one + overlap[6:] + filler,  # cutting one item alone splits the other's passage
             102: filler * 4 + one[:6] + two + one[6:],  # cutting one item joins the other
             103: filler}
    docs = odd_docs.unionByName(spark.createDataFrame([(k, " ".join(ws), "en", "a", 0) for k, ws in texts.items()], odd_docs.schema))
    whole, parts = (decontaminate.remove_leaks(docs, items, shard_words=n) for n in (250_000, 12))
    assert parts.columns == docs.columns
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))
    kept = {r["doc_id"]: r["text"].split() for r in parts.where("doc_id >= 100").collect()}
    assert kept == {101: filler * 4, 102: filler * 4, 103: filler}


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(None, "one"), (3, None)], "item_id int, text string")
    found = decontaminate.find_leaks(odd_docs, items, into="found").where("found.n_hit > 0").collect()
    assert [(r["doc_id"], r["found"]["items"]) for r in found] == [(6, [""]), (6, [""])]
    assert decontaminate.find_leaks(no_docs, items).count() == 0
    assert decontaminate.find_leaks(odd_docs, items.limit(0)).where("leaks.n_hit > 0").count() == 0
