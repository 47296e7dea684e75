"""Finding and removing passages of benchmark items in training documents.

The items' words go into one generalised suffix automaton. A document's words
stream through it once; the automaton tracks the longest item passage that
ends at each word, so overlapping and shifted matches cost nothing extra.
The automaton's size is bounded: items beyond ``SHARD_WORDS`` words go into
further automata, and the documents are matched against one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from tessera.llm.common import free_name, utf8
from tessera.session import cut_lineage

WINDOW = 10
SHARD_WORDS = 250_000

_WORD = re.compile(rb"[0-9a-zA-Z\x80-\xff]+")
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                  for b in range(256))


def text_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(_TO_WORDS).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    A window is any run of ``window`` words of an item; a shorter item is one
    window as a whole.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.numbers: dict[bytes, int] = {}
        coded = [(item, [self.numbers.setdefault(w, len(self.numbers)) for w in words])
                 for item, words in items if words]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.least = min((len(codes) for _, codes in coded), default=0)
        self.least = min(self.least, window)
        self._name_windows(coded)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """The state for only those passages of ``target`` that extend ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code, self.next[last][code])
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code, self.next[last][code])
        return new

    def _name_windows(self, coded) -> None:
        """Note which items own each window, and which state stands for the window in a longer match."""
        by_length = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        self.window_of = [0] * len(self.length)
        for state in by_length:
            up = self.link[state]
            self.window_of[state] = self.window_of[up] if self.length[up] >= self.window else state
        self.owners: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        for item, codes in coded:
            state = 0
            for k, code in enumerate(codes, 1):
                state = self.next[state][code]
                if k >= self.window:
                    self.owners.setdefault(self.window_of[state], set()).add(item)
            if len(codes) < self.window:
                self.whole.setdefault(state, set()).add(item)
        self.whole_above = [0] * len(self.length)  # nearest short item that ends a match of this state
        for state in by_length:
            self.whole_above[state] = state if state in self.whole else self.whole_above[self.link[state]]

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans [first, last] of words inside windows, apart from each other, and the items they come from."""
        if not self.least or len(words) < self.least:
            return [], set()
        codes = np.fromiter((self.numbers.get(w, -1) for w in words), np.int64, len(words))
        breaks = np.flatnonzero(np.r_[True, codes < 0, True])  # an unknown word ends every match
        runs = np.flatnonzero(np.diff(breaks) > self.least)
        spans: list[list[int]] = []
        items: set[str] = set()
        for start, end in zip(breaks[runs].tolist(), (breaks[runs + 1] - 1).tolist()):
            self._find_in(codes[start:end].tolist(), start, spans, items)
        return spans, items

    def _find_in(self, codes: list[int], offset: int, spans: list[list[int]], items: set[str]) -> None:
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for at, code in enumerate(codes, offset):
            while code not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state][code]
            matched += 1
            longest = 0
            if matched >= self.window:
                longest = matched
                items |= self.owners[self.window_of[state]]
            if self.whole:
                short = self.whole_above[state if matched == length[state] else link[state]]
                while short > 0:
                    longest = max(longest, length[short])
                    items |= self.whole[short]
                    short = self.whole_above[link[short]]
            if longest:
                first = at - longest + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append([first, at])


def item_shards(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW,
                shard_words: int = SHARD_WORDS) -> Iterator[ItemAutomaton]:
    """Automata of at most ``shard_words`` words each that together hold every window of ``items``.

    Items arrive on the driver a partition at a time; a longer item is cut into
    pieces that overlap by a window less one word. A null id reads as "".
    """
    shard, size = [], 0
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), utf8(text).alias("text"))
    for row in rows.toLocalIterator():
        words = text_words(bytes(row["text"]))
        for start in range(0, max(1, len(words) - window + 1), shard_words):
            piece = words[start:start + shard_words + window - 1]
            if shard and size + len(piece) > shard_words:
                yield ItemAutomaton(shard, window)
                shard, size = [], 0
            shard.append((row["item"], piece))
            size += len(piece)
    yield ItemAutomaton(shard, window)


_LEAKS = StructType([
    StructField("n_words", LongType()), StructField("n_hit", LongType()),
    StructField("spans", ArrayType(ArrayType(LongType()))), StructField("items", ArrayType(StringType()))])


def _joined(spans: list[list[int]]) -> list[list[int]]:
    """The same words as sorted spans that don't touch."""
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def _leaks_udf(sent):
    @F.arrow_udf(_LEAKS)
    def leaks(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, earlier in zip(texts.to_pylist(), before.to_pylist()):
            words = text_words(text)
            spans, items = sent.value.find(words)
            if earlier:
                spans, items = _joined(spans + earlier["spans"]), items | set(earlier["items"])
            rows.append({"n_words": len(words), "n_hit": sum(b - a + 1 for a, b in spans),
                         "spans": spans, "items": sorted(items)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                         ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))]))
    return leaks.asNondeterministic()


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", into: str = "leaks", window: int = WINDOW,
               shard_words: int = SHARD_WORDS) -> DataFrame:
    """Add the struct ``into``: n_words, n_hit, spans [first, last] of hit words, and the items found.

    A word is hit if it lies in an occurrence of ``window`` consecutive item
    words, or of a whole shorter item. Null texts and items have no words.
    """
    sc = docs.sparkSession.sparkContext
    found = docs.withColumn(into, F.lit(None).cast(_LEAKS))
    for n, automaton in enumerate(item_shards(items, item_id, item_text, window, shard_words)):
        if n:  # one automaton at a time in the executors' memory
            found = cut_lineage(found, "leaks")
        found = found.withColumn(into, _leaks_udf(sc.broadcast(automaton))(utf8(text), F.col(into)))
    return found


def _cut(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words in ``spans``."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at:places[first][0]])
        at = places[last][1]
    return b"".join([*kept, text[at:]])


def _without(text: bytes, automaton: ItemAutomaton) -> tuple[bytes, float]:
    """The text without its hit words, and the share of words that were hit at first."""
    share = None
    while True:
        words = text_words(text)
        spans, _ = automaton.find(words)
        if share is None:
            share = sum(b - a + 1 for a, b in spans) / max(1, len(words))
        if not spans:
            return text, share
        text = _cut(text, spans)  # what then meets may match anew, hence the loop


def _clean_udf(sent, max_coverage: float):
    @F.arrow_udf(StructType([StructField("text", StringType()), StructField("keep", BooleanType())]))
    def clean(texts: pa.Array) -> pa.Array:
        rows = [_without(t, sent.value) if t is not None else (None, 0.0) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in rows], pa.binary()).cast(pa.string()),
             pa.array([share <= max_coverage for _, share in rows], pa.bool_())], ["text", "keep"])
    return clean.asNondeterministic()


@F.arrow_udf(StringType())
def _cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([_cut(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.binary()).cast(pa.string())


def remove_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, max_coverage: float = 0.5,
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """Documents without benchmark passages, columns as given.

    Passages of ``window`` words or more (or whole shorter items) are cut out
    of the text; a document of which they cover more than the share
    ``max_coverage`` goes as a whole. Other texts, null ones too, stay as they are.
    """
    shards = item_shards(items, item_id, item_text, window, shard_words)
    automaton = next(shards)
    if next(shards, None) is None:
        own = free_name(docs, "cleaned")
        clean = _clean_udf(docs.sparkSession.sparkContext.broadcast(automaton), max_coverage)
        cleaned = docs.withColumn(own, clean(F.col(text).cast("string").cast("binary")))
        return cleaned.where(F.col(own)["keep"]).withColumn(text, F.col(own)["text"]).drop(own)
    del automaton
    own = free_name(docs, "leaks")
    leaks = F.col(own)

    def matched(texts: DataFrame) -> DataFrame:
        return cut_lineage(find_leaks(texts, items, text, item_id, item_text, own, window, shard_words), "decontaminated")

    # All automata see the same text before anything is judged or cut.
    found = matched(docs.withColumn(text, F.col(text).cast("string")))
    found = found.where(leaks["n_hit"] / F.greatest(leaks["n_words"], F.lit(1)) <= max_coverage)
    clean = found.where(leaks["n_hit"] == 0)
    while not (hit := found.where(leaks["n_hit"] > 0)).isEmpty():  # what meets after a cut may match anew
        found = matched(hit.withColumn(text, _cut_spans(F.col(text).cast("binary"), leaks["spans"])).drop(own))
        clean = clean.unionByName(found.where(leaks["n_hit"] == 0))
    return clean.drop(own)
