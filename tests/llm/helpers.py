"""Rows that the corpus tests share."""

from __future__ import annotations

import random

LETTERS = ["ka", "lo", "mi", "ran", "tu", "es", "ñu", "Po"]


def words(rng: random.Random, n: int) -> str:
    """``n`` invented words."""
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 4))) for _ in range(n))


def odd_documents() -> list[tuple]:
    """(doc_id, text, lang, source, leaks): null, empty, blank, long and repeated texts, null ids; invented."""
    rng = random.Random(5)
    long_text = words(rng, 30_000)
    line = "This made-up line stands in many of the documents, word for word."
    rows = [(None, words(rng, 50), "en", "a", 1), (None, None, None, None, None), (1, None, "en", "a", 1), (2, "", "en", None, 2),
            (3, " \n\t \n", None, "a", 3), (4, long_text, "en", "a", 4), (5, long_text + " end", "en", "a", 5),
            (6, "one", "en", "a", None), (6, "one", "en", "a", None), (7, "a  b\n\n c <|endoftext|>", "de", "b", 7)]
    return rows + [(k, f"{words(rng, 40)}\n  {line.upper()} \n{words(rng, 30)}", "en", "b", k) for k in range(10, 18)]


ODD_SCHEMA = "doc_id bigint, text string, lang string, source string, leaks int"
