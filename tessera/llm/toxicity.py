"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word beginnings that toxic documents use far more
often than others. It is kept as a trie, and a Levenshtein automaton runs over
the trie, so each word is compared with all terms at once and most words are
given up after a few letters. Around each match, a window of the text is looked
at: terms inside quotation marks are counted apart from terms used as abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from tessera.llm.common import stored_compactly, utf8
from tessera.llm.decontaminate import text_words

#: At most about so many labelled documents are learned from; rows are chosen by a hash of their id.
MAX_TRAINING_DOCS = 20_000
MIN_TOXIC_DOCS = 5
TERMS_PER_DOC = 2
#: A term is taken up when toxic documents use it this many times as often as others, by logarithm.
MIN_LOG_ODDS = 3.0
PREFIX_LENGTHS = range(4, 9)
WINDOW_CHARS = 60
_OPEN, _CLOSE = "\"“„«‘'", "\"”“»’'"


# ---------------------------------------------------------------- lexicon automaton

def allowed_edits(term: str) -> int:
    """Inserted, missing or wrong letters with which a term still counts; none in mere beginnings of words."""
    return 0 if len(term) < 5 or term.endswith("*") else 1 if len(term) < 10 else 2


class LexiconAutomaton:
    """Finds the lexicon term nearest to a word. A term that ends in * matches any ending.

    States are sets of (trie node, edits so far), made when a word first needs them.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.edits = [0]  # most edits that a term below the node allows
        for term in terms:
            word, node, allowed = term.rstrip("*"), 0, allowed_edits(term)
            for letter in word:
                self.edits[node] = max(self.edits[node], allowed)
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.edits.append(0)
                node = self.children[node][letter]
            self.edits[node] = max(self.edits[node], allowed)
            if self.term[node] is None or term.endswith("*"):
                self.term[node] = term
        self.start = self._closed({0: 0})
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.verdicts: dict[tuple[frozenset, bool], tuple[str, int] | None] = {}

    def _closed(self, nodes: dict[int, int]) -> frozenset:
        """The state with all nodes that left-out letters reach as well."""
        open_ = list(nodes.items())
        while open_:
            node, edits = open_.pop()
            for child in self.children[node].values():
                if edits < self.edits[child] and edits + 1 < nodes.get(child, 9):
                    nodes[child] = edits + 1
                    open_.append((child, edits + 1))
        return frozenset(nodes.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        nodes: dict[int, int] = {}
        for node, edits in state:
            reached = [(node, edits + 1)] + [(child, edits + (own != letter)) for own, child in self.children[node].items()]
            for target, spent in reached:
                if spent <= self.edits[target] and spent < nodes.get(target, 9):
                    nodes[target] = spent
        return self._closed(nodes)

    def _verdict(self, state: frozenset, ended: bool) -> tuple[str, int] | None:
        """The nearest term that the state completes; before the word's end, only terms with any ending."""
        found = [(edits, term) for node, edits in state
                 if (term := self.term[node]) and (ended or term.endswith("*")) and edits <= allowed_edits(term)]
        return min(found)[::-1] if found else None

    def match(self, word: str) -> tuple[str, int] | None:
        """(term, edits) of the nearest term, or None."""
        state, best = self.start, None
        for at, letter in enumerate(word, 1):
            steps = self.steps.setdefault(state, {})
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if not state:
                break
            key = state, at == len(word)
            if key not in self.verdicts:
                self.verdicts[key] = self._verdict(*key)
            found = self.verdicts[key]
            if found and (best is None or found[1] < best[1]):
                best = found
        return best


# ---------------------------------------------------------------- matches in their context

def is_quoted(text: str, start: int, end: int) -> bool:
    """True if a quotation mark opens shortly before the word and one closes shortly behind it."""
    before, after = text[max(0, start - WINDOW_CHARS):start], text[end:end + WINDOW_CHARS]
    opened = re.search(rf"(?:^|\s)[{_OPEN}][^{_OPEN}{_CLOSE}\n]*$", before)
    return bool(opened and re.search(rf"^[^{_OPEN}{_CLOSE}\n]*[{_CLOSE}](?:\W|$)", after))


def find_terms(texts: list[bytes], automaton: LexiconAutomaton) -> list[set[tuple[str, str]]]:
    """For each text, the matched terms, each with its kind: exact or misspelled, and quoted if always in quotes."""
    words = [set(text_words(text)) for text in texts]
    matched = {word: found for word in set().union(*words) if (found := automaton.match(word.decode("utf-8", "replace")))}
    out = []
    for text, own in zip(texts, words):
        terms = set()
        if hits := own & matched.keys():
            plain = text.decode("utf-8", "replace")
            for word in hits:
                term, edits = matched[word]
                places = re.finditer(rf"(?<![^\W_]){re.escape(word.decode('utf-8', 'replace'))}(?![^\W_])", plain, re.IGNORECASE)
                quotes = [is_quoted(plain, *m.span()) for m in places]
                kind = ("misspelled" if edits else "exact") + (" quoted" if quotes and all(quotes) else "")
                terms.add((term, kind))
        out.append(terms)
    return out


# ---------------------------------------------------------------- learning

@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon with the log-odds of each (term, kind), and of texts with and without any match."""

    automaton: LexiconAutomaton
    weights: dict[tuple[str, str], float]
    with_match: float
    without_match: float

    def probability(self, terms: set[tuple[str, str]]) -> float:
        """Probability that a text with these matches is toxic."""
        if not terms:
            return 1 / (1 + math.exp(-self.without_match))
        odds = self.with_match + max(self.weights.get(t, 0.0) for t in terms)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _counted_terms(docs: DataFrame, terms_of, least: int = 1) -> Counter:
    """Terms of ``least`` documents or more, with their number; ``terms_of`` maps texts to sets of terms."""
    def count(batches):
        for batch in batches:
            counts = Counter(term for terms in terms_of(batch.column(0).to_pylist()) for term in terms)
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                             ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return Counter({r["term"]: r["n"] for r in counted.where(F.col("n") >= least).toLocalIterator()})


def _words_and_beginnings(texts: list[bytes]):
    for text in texts:
        words = {w.decode("utf-8", "replace") for w in text_words(text) if not w.isdigit()}
        yield words | {w[:n] + "*" for w in words for n in PREFIX_LENGTHS if len(w) >= n}


def choose_lexicon(toxic_docs: list[set[str]], clean: Counter) -> list[str]:
    """Terms that explain the toxic documents, given as sets of terms, with few others.

    Each one in turn occurs in the most toxic documents that lack ``TERMS_PER_DOC``
    chosen terms, less the clean ones that have it. So few of the other words
    of a toxic text get in, however many copies of it there are.
    """
    lexicon, left = [], [(terms, TERMS_PER_DOC) for terms in toxic_docs]
    while gains := Counter(term for terms, _ in left for term in terms):
        best = max(gains, key=lambda t: (gains[t] - clean[t], not t.endswith("*"), len(t), t))
        if gains[best] - clean[best] < MIN_TOXIC_DOCS:
            break
        lexicon.append(best)
        word = best.rstrip("*")
        same = {t for t in gains if t.startswith(word) or word.startswith(t.rstrip("*"))}
        left = [(terms - same, lacking - (best in terms)) for terms, lacking in left if lacking > (best in terms)]
    return lexicon


def learn(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """A model from documents with a 0/1 label. Equal texts count once; null labels don't count."""
    docs = stored_compactly(labelled.where(F.col(toxic).isNotNull()).select(
        utf8(text).alias("text"), (F.col(toxic) == 1).alias("toxic")).distinct(), "labelled-texts")
    bad, good = docs.where("toxic"), docs.where("not toxic")
    n_toxic, n_clean = bad.count(), good.count()

    def odds(t, c):
        return math.log((t + 0.5) / (n_toxic + 1)) - math.log((c + 0.5) / (n_clean + 1))

    candidates = _counted_terms(bad, _words_and_beginnings, MIN_TOXIC_DOCS)
    known = set(candidates)
    usual = _counted_terms(good, lambda texts: (terms & known for terms in _words_and_beginnings(texts)))
    telling = {t for t in known if len(t) >= 4 and odds(candidates[t], usual[t]) >= MIN_LOG_ODDS}

    @F.arrow_udf(ArrayType(StringType()))
    def telling_terms(texts: pa.Array) -> pa.Array:
        return pa.array([list(terms & telling) for terms in _words_and_beginnings(texts.to_pylist())], pa.list_(pa.string()))

    toxic_docs = [set(r["terms"]) for r in bad.select(telling_terms("text").alias("terms")).toLocalIterator()]
    automaton = LexiconAutomaton(choose_lexicon(toxic_docs, usual))

    def matches(texts):
        for terms in find_terms(texts, automaton):
            yield {f"{term}|{kind}" for term, kind in terms} | ({"any"} if terms else set())

    in_toxic, in_clean = _counted_terms(bad, matches), _counted_terms(good, matches)

    prior = math.log((n_toxic + 0.5) / (n_clean + 0.5))
    weights = {tuple(key.rsplit("|", 1)): odds(in_toxic[key], in_clean[key]) for key in {*in_toxic, *in_clean} - {"any"}}
    for term, kind in list(weights):
        if kind == "exact":  # misspelled terms that no labelled text has nearly count in full; quoted ones tell nothing
            weights.setdefault((term, "misspelled"), 0.7 * weights[term, kind])
    missed = math.log((n_toxic - in_toxic["any"] + 0.5) / (n_clean - in_clean["any"] + 0.5))
    return ToxicityModel(automaton, weights, prior, min(missed, -0.1))


def training_rows(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Labelled documents outside the held-out fifth, about ``max_docs`` of them at most: text, toxic."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, max_docs / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add ``into``: the probability that the text is toxic. Null and empty texts have no terms."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training rows

    @F.arrow_udf(DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.probability(t) for t in find_terms(texts.to_pylist(), sent.value.automaton)], pa.float64())

    return docs.withColumn(into, scores.asNondeterministic()(utf8(text)))
