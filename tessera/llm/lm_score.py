"""Scoring texts by the difference of two language models' losses.

One model learns from chosen target documents, the other from all documents.
Both are trigram models over the same vocabulary, the ids of one tokenizer, so
no text has unknown tokens. The mean difference per token tells how much more a
text resembles the target.

Texts are scored in packs of a few million tokens. A pack asks once for each of
its different n-grams. Questions and counts meet in shares of all n-grams, and
the answers go back to the pack. So what is shuffled grows with the corpus, and no
task holds all counts.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tessera.llm.common import stored_compactly
from tessera.llm.tokens import encode_documents
from tessera.session import cut_lineage

#: An n-gram's code holds so many bits for each token, the last token in the lowest ones.
BITS = 21
#: Stands twice before each text; no tokenizer has that many tokens.
START = 2 ** BITS - 1
#: How many observations the next shorter context is worth.
SMOOTHING = 20.0
#: Stands in a code for any token at its place; no tokenizer has that many tokens either.
ANY = START - 1
_ANYTHING = ANY << 2 * BITS | ANY << BITS | ANY
_FIRST, _MIDDLE, _LAST = START << 2 * BITS, START << BITS, START
#: What is kept of a trigram to find the counts that its probability needs: each n-gram, then its context.
KEPT = (_FIRST | _MIDDLE | _LAST, _FIRST | _MIDDLE, _MIDDLE | _LAST, _MIDDLE, _LAST, 0)
#: About how many bytes of text share a pack; there are as many shares of n-grams as packs.
PACK_BYTES = 6_000_000
#: Texts of a pack that are looked at together.
SLICE = 500
#: N-grams of one pack and one share: their codes, and two counts of each, in target texts and in all texts.
#: Packs with even numbers are scored with the counts of those with odd numbers, and the other way round.
GRAMS = pa.schema({"share": pa.int32(), "pack": pa.int64(), "n": pa.int32(), "codes": pa.binary(), "counts": pa.binary()})
GRAMS_DDL = "share int, pack long, n int, codes binary, counts binary"


def vocabulary_size(tokenizer_file: str) -> int:
    """One more than the highest token id of the tokenizer."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    return 1 + max([*content["model"]["vocab"].values(), *(t["id"] for t in content.get("added_tokens", []))])


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", stored: bool = True) -> DataFrame:
    """(row, doc, ids): a number for each row, its other columns as a struct, and its text's token ids.

    They are stored, unless they will be used only once.
    """
    others = [F.col(c) for c in docs.columns if c != text]
    numbered = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("doc")).alias("key"), text)
    coded = encode_documents(numbered, tokenizer_file, end_id=0, plain_specials=True, doc_id="key", text=text)
    ids = F.expr("substring(ids, 1, length(ids) - 4)")  # without the end id
    encoded = coded.select("doc_id.row", "doc_id.doc", ids.alias("ids"))
    return stored_compactly(encoded, "encoded-texts") if stored else encoded


def trigram_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The code of the trigram that ends at each token, each text begun anew, and the number of each one's text."""
    start = np.array([START, START], "<u4").tobytes()
    data = np.frombuffer(start + start.join(texts), "<u4").astype(np.int64)
    codes = data[:-2] << 2 * BITS | data[1:-1] << BITS | data[2:]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
    begin = np.cumsum(sizes + 2) - sizes - 2
    inside = np.ones(len(codes), bool)
    inside[(begin[1:, None] - np.array([1, 2])).ravel()] = False  # codes that end in what parts two texts
    return codes[inside], np.repeat(np.arange(len(texts)), sizes)


def count_trigrams(encoded: DataFrame, target: Column) -> DataFrame:
    """(code, target, background), stored: how often each trigram occurs in target texts and in all texts."""
    def count(batches):
        for batch in batches:
            for chosen in (False, True):
                texts = batch.filter(pc.equal(batch.column("target"), chosen)).column("ids").to_pylist()
                if texts:
                    found, n = np.unique(trigram_codes(texts)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n * chosen), pa.array(n)],
                                                     ["code", "target", "background"])

    rows = encoded.select("ids", F.coalesce(target.cast("boolean"), F.lit(False)).alias("target"))
    counts = rows.mapInArrow(count, "code long, target long, background long").groupBy("code")
    return cut_lineage(counts.agg(F.sum("target").alias("target"), F.sum("background").alias("background")), "trigram-counts")


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed: first the low bytes of all, then the next ones."""
    return pa.compress(np.ascontiguousarray(numbers.reshape(-1, 1).view(np.uint8).T), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _needed(trigrams: np.ndarray, shares: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All n-grams that the probabilities of ``trigrams`` need, share by share.

    Returns their codes, how many each share has, and for each entry of KEPT
    the trigrams' places among them.
    """
    found = [np.unique(trigrams & kept | _ANYTHING & ~kept, return_inverse=True) for kept in KEPT]
    codes = np.concatenate([f[0] for f in found])
    # Neighbouring codes mostly stay together: they compress better.
    share = ((codes >> 12).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(shares)
    order = np.argsort(share, kind="stable")
    place = np.empty(len(codes), np.int64)
    place[order] = np.arange(len(codes))
    begin = np.cumsum([0] + [len(f[0]) for f in found])
    return codes[order], np.bincount(share.astype(np.int64), minlength=shares), [place[b + f[1]] for b, f in zip(begin, found)]


def _gram_rows(pack: int, trigrams: np.ndarray, counts: np.ndarray, shares: int) -> pa.RecordBatch:
    """GRAMS of the trigrams and of all that their probabilities need."""
    codes, sizes, places = _needed(trigrams, shares)
    sums = np.stack([sum(np.bincount(place, count, len(codes)) for place in places) for count in counts]).astype(np.int64)
    ends = np.cumsum(sizes)
    rows = [(share, pack, high - low, _packed(np.diff(codes[low:high], prepend=0)), _packed(sums[:, low:high]))
            for share, (low, high) in enumerate(zip(ends - sizes, ends)) if high > low]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), GRAMS.types)], schema=GRAMS)


def _questions(texts: DataFrame, shares: int, learn: bool) -> DataFrame:
    """GRAMS of each pack of texts, with their counts where models ``learn`` from these texts."""
    def ask(pack: pa.Table) -> pa.Table:
        found = []
        for chosen in (True, False):
            ids = pack.column("ids").filter(pc.equal(pack.column("target"), chosen))
            for low in range(0, len(ids), SLICE):
                trigrams, n = np.unique(trigram_codes(ids.slice(low, SLICE).to_pylist())[0], return_counts=True)
                found.append((trigrams, n * (chosen and learn), n * learn))
        trigrams, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        if not len(trigrams):
            return GRAMS.empty_table()
        counts = np.stack([np.bincount(place, np.concatenate([f[k] for f in found])) for k in (1, 2)])
        return pa.Table.from_batches([_gram_rows(pack.column("pack")[0].as_py(), trigrams, counts, shares)])

    return texts.groupBy("pack").applyInArrow(ask, GRAMS_DDL)


def _known(counts: DataFrame, shares: int) -> DataFrame:
    """GRAMS of pack -1, which only tells: counts of trigrams that the packs with even numbers are scored with."""
    def known(batches):
        for batch in batches:
            if len(batch):
                codes, target, background = (batch.column(c).to_numpy() for c in ("code", "target", "background"))
                yield _gram_rows(-1, codes, np.stack([target, background]), shares)

    return counts.select("code", "target", "background").mapInArrow(known, GRAMS_DDL)


def _answer(rows: pa.Table) -> pa.Table:
    """The rows of one share that come from texts, with the sums over all packs of the other kind as counts, without codes."""
    sizes, packs = rows.column("n").to_pylist(), rows.column("pack").to_pylist()
    codes = np.concatenate([np.cumsum(_unpacked(c, n)) for c, n in zip(rows.column("codes").to_pylist(), sizes)])
    known, place = np.unique(codes, return_inverse=True)
    places = np.split(place, np.cumsum(sizes)[:-1])
    sums = np.zeros((2, 2, len(known)), np.int64)
    for pack, n, own, counts in zip(packs, sizes, places, rows.column("counts").to_pylist()):
        sums[pack % 2][:, own] += _unpacked(counts, 2 * n).reshape(2, n)  # a row has each n-gram once
    answers = [(share, pack, n, None, _packed(sums[1 - pack % 2][:, own]))
               for share, pack, n, own in zip(rows.column("share").to_pylist(), packs, sizes, places) if pack >= 0]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*answers), GRAMS.types)], schema=GRAMS) if answers else GRAMS.empty_table()


def _differences(trigrams: np.ndarray, answers: pa.Table, shares: int, vocabulary: int) -> np.ndarray:
    """Loss of the background model minus loss of the target model at each trigram's last token."""
    _, sizes, places = _needed(trigrams, shares)
    answers = answers.sort_by("share")
    found = answers.column("n").to_pylist()
    if found != sizes[sizes > 0].tolist():
        raise RuntimeError("the answers don't belong to the n-grams of this pack")
    counts = np.concatenate([_unpacked(c, 2 * n).reshape(2, n) for c, n in zip(answers.column("counts").to_pylist(), found)], axis=1)
    three, after_two, two, after_one, one, total = (counts[:, place] for place in places)
    p = (one + 1) / (total + vocabulary)
    p = (two + SMOOTHING * p) / (after_one + SMOOTHING)
    p = np.log((three + SMOOTHING * p) / (after_two + SMOOTHING))
    return p[0] - p[1]


def _scored(texts: DataFrame, grams: DataFrame, shares: int, vocabulary: int, into: str) -> DataFrame:
    """The documents' columns and their scores, by the counts in ``grams``."""
    doc = texts.schema["doc"]

    def score_pack(pack: pa.Table, answers: pa.Table) -> pa.Table:
        slices = []
        for low in range(0, len(pack), SLICE):
            codes, text = trigram_codes(pack.column("ids").slice(low, SLICE).to_pylist())
            slices.append((*np.unique(codes, return_inverse=True), low + text))
        # With counts, numpy sorts the codes; without, it hashes them, which takes far longer here.
        trigrams, _ = np.unique(np.concatenate([s[0] for s in slices]), return_counts=True)
        total = np.zeros(len(pack))
        if len(trigrams):
            found = _differences(trigrams, answers, shares, vocabulary)
            for own, place, text in slices:
                total += np.bincount(text, found[np.searchsorted(trigrams, own)][place], len(pack))
        n_tokens = sum(np.bincount(text, minlength=len(pack)) for *_, text in slices)
        return pa.table({"doc": pack.column("doc"), "n_tokens": n_tokens, "difference": total / np.maximum(n_tokens, 1)})

    answers = grams.groupBy("share").applyInArrow(_answer, GRAMS_DDL)
    scored = texts.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
        score_pack, StructType([doc, StructField("n_tokens", LongType()), StructField("difference", DoubleType())]))
    kept = [F.col("doc")[c].alias(c) for c in doc.dataType.names if c.lower() != into.lower()]
    return scored.select(*kept, F.struct("n_tokens", "difference").alias(into))


def _size(encoded: DataFrame) -> int:
    return encoded.agg(F.sum(F.length("ids"))).first()[0] or 0


def score(encoded: DataFrame, counts: DataFrame, vocabulary: int, into: str = "score") -> DataFrame:
    """The documents' columns without the text, and the struct ``into``: n_tokens and the mean loss difference per token.

    Null and empty texts have 0 of both. A column that is already named
    ``into`` is replaced. Documents that were counted themselves look more
    familiar than others: score them with the counts of others, as
    ``score_by_halves`` does.
    """
    packs = 1 + _size(encoded) // PACK_BYTES
    shares = packs + 8 * counts.count() // PACK_BYTES
    texts = encoded.select((2 * F.pmod(F.xxhash64("row"), F.lit(packs))).alias("pack"), "doc", "ids", F.lit(False).alias("target"))
    return _scored(texts, _questions(texts, shares, learn=False).unionByName(_known(counts, shares)), shares, vocabulary, into)


def _size(encoded: DataFrame) -> int:
    return encoded.agg(F.sum(F.length("ids"))).first()[0] or 0


def score_by_halves(encoded: DataFrame, target: Column, key: Column, vocabulary: int, into: str = "score",
                    size: int | None = None, labels: DataFrame | None = None) -> DataFrame:
    """``score`` of every document by models that learned from the other half of them, never from the document itself.

    A hash of ``key`` decides on the half, so documents with the same key stay
    together. ``target`` tells the target documents; null counts as no. It may
    use the columns of ``labels``, which are joined to the documents where their
    column ``key`` equals ``key``. With ``size``, about how many bytes of text
    there are, ``encoded`` is used only once.
    """
    packs = 1 + (_size(encoded) if size is None else size) // (2 * PACK_BYTES)
    number = F.pmod(F.xxhash64(key), F.lit(2 * packs))  # even in one half, odd in the other
    spread = F.pmod(F.xxhash64(F.lit(None).cast("int")), F.lit(2)) + 2 * F.pmod(F.xxhash64("ids"), F.lit(packs))
    texts = encoded.select(F.when(key.isNull(), spread).otherwise(number).alias("pack"), key.alias("key"), "doc", "ids").repartition("pack")
    if labels is not None:
        # Both sides lie by pack already: the join need not shuffle the texts again.
        encoded.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        same_key = F.col("key").cast(texts.schema["key"].dataType)
        known = labels.withColumn("key", same_key).withColumn("pack", F.pmod(F.xxhash64("key"), F.lit(2 * packs))).repartition("pack")
        texts = texts.join(known.hint("merge"), ["pack", "key"], "left")
    texts = texts.select("pack", "doc", "ids", F.coalesce(target.cast("boolean"), F.lit(False)).alias("target"))
    return _scored(texts, _questions(texts, 2 * packs, learn=True), 2 * packs, vocabulary, into)
