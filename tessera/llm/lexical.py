"""Ranked lexical search: the best documents for each query, over whole texts.

Documents are read once; of each, only the counts of terms that occur in the
queries are kept. Tasks then score their documents block by block, one term at
a time and the rarest first. Once the terms that are left cannot lift a new
document to the score of the k-th best, no further document is taken up, and
those already taken up are scored to the end. Scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored_compactly, utf8
from tessera.llm.decontaminate import text_words

TOP = 20
#: Queries with more terms than this together are answered in several passes over the documents.
TERMS_AT_ONCE = 250_000
_BLOCK_BATCHES = 10


class QueryBlock:
    """Queries that are answered together: their ids and texts, and a number for each different term."""

    def __init__(self, queries: list[tuple[object, list[bytes]]]):
        self.numbers: dict[bytes, int] = {}
        self.ids = [query for query, _ in queries]
        self.terms = [[self.numbers.setdefault(word, len(self.numbers)) for word in words] for _, words in queries]


def query_blocks(queries: DataFrame, query_id: str, text: str, terms_at_once: int = TERMS_AT_ONCE) -> Iterator[QueryBlock]:
    """All queries in blocks of bounded size; they reach the driver a partition at a time."""
    block, size = [], 0
    for row in queries.select(F.col(query_id).alias("query"), utf8(text).alias("text")).toLocalIterator():
        words = text_words(bytes(row["text"]))
        if block and size + len(words) > terms_at_once:
            yield QueryBlock(block)
            block, size = [], 0
        block.append((row["query"], words))
        size += len(words)
    yield QueryBlock(block)


def _count_terms(docs: DataFrame, numbers: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """(doc_id, n, terms, counts): the length of each document with terms, and how often it holds each query term."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)
    lists = pa.list_(pa.int32())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.get
        for batch in batches:
            lengths, terms, counts = [], [], []
            for value in batch.column("text"):
                words = text_words(value.as_py())
                codes = np.fromiter((number(word, -1) for word in words), np.int32, len(words))
                found, times = np.unique(codes[codes >= 0], return_counts=True)
                lengths.append(len(words))
                terms.append(found)
                counts.append(times.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, lists),
                                              pa.array(counts, lists)], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(text).alias("text"))
    counted = texts.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")
    return stored_compactly(counted.where("n > 0"), "term-counts")


class Scorer:
    """Scores blocks of documents for every query of a block, remembering each query's k-th best score so far."""

    def __init__(self, terms: list[list[int]], holders: np.ndarray, n_docs: int, n_terms: int, top: int):
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for held in holders], np.int64)
        self.n_docs, self.n_terms, self.top = n_docs, n_terms, top
        self.queries = []  # each query's different terms, rarest first, and how often it names them
        for query in terms:
            different, times = np.unique(np.array(query, np.int64), return_counts=True)
            order = np.argsort(holders[different], kind="stable")
            self.queries.append((different[order], times[order]))
        self.best = [np.zeros(0, np.int64) for _ in terms]

    def _postings(self, lengths: np.ndarray, terms: pa.ListArray, counts: pa.ListArray) -> None:
        """Sort the block's term counts by term, with what each adds to a document's score."""
        document = np.repeat(np.arange(len(lengths)), np.diff(terms.offsets.to_numpy()))
        number, times = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        penalty = 75 + 25 * lengths * self.n_docs // self.n_terms
        gain = self.weights[number] * (1_000_000_000 * times // (1000 * times + 12 * penalty[document]))
        order = np.argsort(number, kind="stable")
        self.documents, self.gains = document[order], gain[order]
        self.bounds = np.searchsorted(number[order], np.arange(len(self.weights) + 1))
        self.most = np.zeros(len(self.weights), np.int64)
        np.maximum.at(self.most, number, gain)

    def score(self, lengths: np.ndarray, terms: pa.ListArray, counts: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, documents, scores) of the block's documents that may be among the query's best."""
        self._postings(lengths, terms, counts)
        for query, (numbers, times) in enumerate(self.queries):
            scores = np.zeros(len(lengths), np.int64)
            left = np.cumsum((self.most[numbers] * times)[::-1])[::-1]  # the most that this term and the rest can add
            least = self._kth(self.best[query])
            for term, repeats, reachable in zip(numbers.tolist(), times.tolist(), left.tolist()):
                places = slice(self.bounds[term], self.bounds[term + 1])
                found, gains = self.documents[places], self.gains[places] * repeats
                if reachable >= least:
                    least = max(least, self._kth(scores))
                if reachable < least:  # too late for a new document
                    known = scores[found] > 0
                    found, gains = found[known], gains[known]
                scores[found] += gains
            chosen = np.flatnonzero(scores >= max(1, least))
            if len(chosen):
                self.best[query] = np.sort(np.r_[self.best[query], scores[chosen]])[-self.top:]
                yield query, chosen, scores[chosen]

    def _kth(self, scores: np.ndarray) -> int:
        """The k-th best score, or 0 while there are fewer."""
        return int(np.partition(scores, -self.top)[-self.top]) if len(scores) >= self.top else 0


def _search_block(counted: DataFrame, block: QueryBlock, top: int) -> DataFrame:
    """(query, doc_id, score): every task's best documents for each query, by its position in the block."""
    sc = counted.sparkSession.sparkContext
    total = counted.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    holders = np.zeros(len(block.numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a query term
        holders[row["term"]] = row["count"]
    sent = sc.broadcast((block.terms, holders, total["docs"], total["terms"], top))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*sent.value)
        while some := list(islice(batches, _BLOCK_BATCHES)):
            rows = pa.Table.from_batches(some).combine_chunks()
            if not len(rows):
                continue
            ids, terms, counts = (rows.column(name).chunk(0) for name in ("doc_id", "terms", "counts"))
            for query, found, scores in scorer.score(rows.column("n").to_numpy(), terms, counts):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query)), ids.take(pa.array(found)),
                                                  pa.array(scores)], ["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text", terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each query that score above 0.

    Terms are lower-cased runs of ASCII letters, digits and all non-ASCII
    characters. Equal scores rank by ascending document id, null last. Null
    texts have no terms: such a document is never found, such a query finds
    nothing. Queries that share an id are ranked each on its own, and so are
    documents. The first column has the name of ``query_id``.
    """
    spark = docs.sparkSession
    kind = queries.schema[query_id].dataType
    results = spark.createDataFrame([], f"`{query_id}` {kind.simpleString()}, rank int, doc_id long, score long")
    for block in query_blocks(queries, query_id, query_text, terms_at_once):
        names = spark.createDataFrame(list(enumerate(block.ids)), f"number long, name {kind.simpleString()}")
        found = _search_block(_count_terms(docs, block.numbers, doc_id, text), block, top)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        best = found.withColumn("rank", rank).where(F.col("rank") <= top).join(names, F.col("query") == F.col("number"))
        results = results.unionByName(best.select(F.col("name").alias(query_id), "rank", "doc_id", "score"))
    return results
