"""Quality rules: measures against plain counting, limits against junk in several groups."""

from __future__ import annotations

import random
import re

from helpers import words

from tessera.llm import quality, queries


def plain_measures(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:k] for k, line in enumerate(lines))
    windows = [tuple(found[k:k + 8]) for k in range(len(found) - 7)]
    covered = {w for k, window in enumerate(windows) if windows.count(window) > 1 for w in range(k, k + 8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), dup, len(covered), sum(a == b for a, b in zip(found, found[1:]))


def test_measures_equal_plain_counting():
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice(["a ", "b ", "é#", "\n", " ", " ", "<", "\x0b", "a b c d e f g h "]) for _ in range(rng.randint(0, 40)))
        assert quality.measure_text(text.encode()) == plain_measures(text)


def test_query_follows_base_rules_and_labels(spark, small_dir):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    rows = queries.document_quality(spark, small_dir).collect()
    assert len(rows) == len(docs)
    for r in rows[::10]:
        n, chars, symbols, _, dup, repeated, echoes = plain_measures(docs[r["doc_id"]])
        assert tuple(r)[1:8] == (n, chars, symbols, dup, repeated, echoes, n < 20 or 100 * repeated > 30 * n)
    sound = [(r["kept"], labels[r["doc_id"]]) for r in rows if r["doc_id"] in labels and not r["base_failed"]]
    assert not any(r["kept"] for r in rows if r["base_failed"])
    assert all(kept for kept, good in sound if good)
    assert sum(not kept for kept, good in sound if not good) >= 0.9 * sum(not good for _, good in sound)


def test_limits_adapt_to_each_source(spark):
    rng = random.Random(2)
    plain = [(k, words(rng, 60), "en", "news") for k in range(300)]
    markup = [(1000 + k, "# ".join(words(rng, 60).split(" ")), "en", "code") for k in range(300)]  # usual there
    few = [(2000, words(rng, 60), "en", "rare"), (2001, "# ".join(words(rng, 60).split(" ")), "xx", None)]
    docs = spark.createDataFrame([*plain, *markup, *few, (3000, markup[0][1], "en", "news")],
                                 "doc_id int, text string, lang string, source string")
    measured = quality.measure(docs)
    judged = quality.judge(measured, quality.group_limits(measured)).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {3000}
    assert len(judged) == docs.count()


def test_limits_reject_words_in_a_row_and_repeated_lines(spark):
    rng = random.Random(3)
    rows = [(k, words(rng, 60)) for k in range(300)]
    rows.append((1000, " ".join(f"{w} " * 5 for w in words(rng, 15).split(" "))))  # made up, like all texts here
    rows.append((1001, "\n".join(f"menu\n{words(rng, 9)}" for _ in range(10))))
    rows.append((1002, "\n".join([*(words(rng, 9) for _ in range(8)), "menu", "menu"])))
    measured = quality.measure(spark.createDataFrame([(*row, "en", "news") for row in rows], "doc_id int, text string, lang string, source string"))
    assert measured.where(quality.base_failed()).isEmpty()
    judged = quality.judge(measured, quality.group_limits(measured)).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {1000, 1001}


def test_odd_and_empty_tables(odd_docs, no_docs):
    measured = quality.measure(odd_docs, into="leaks")  # replaces the column of that name
    judged = quality.judge(measured, quality.group_limits(measured, quality="leaks"), quality="leaks")
    assert judged.count() == odd_docs.count()
    assert {r["doc_id"] for r in judged.where("kept").collect()} == {None, 4, 5, *range(10, 18)}
    measured = quality.measure(no_docs)
    assert quality.judge(measured, quality.group_limits(measured)).count() == 0
