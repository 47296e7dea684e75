"""Quality rules whose limits adapt to each language and source.

Every document is measured once. The measures of each (language, source)
group go into KLL quantile sketches; sketches merge, so a small group borrows
those of its whole language, and a small language those of the whole corpus.
A document is rejected when one of its measures lies far outside the middle
half of its group. Two fixed base rules come first: too few words, and too
much of the text inside repeated word windows. Repeated windows have no limit
by group besides, since clean documents come close to the fixed one.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.common import free_name, utf8

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Least spread that a group is granted for each measure, in the measure's own
#: unit, so that a group of near-identical documents doesn't reject the next one.
MIN_SPREAD = {"word_length": 0.2, "symbol_rate": 0.04, "dup_line_rate": 0.06, "echo_rate": 0.04}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echo_words")


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words covered by windows of ``width`` words that occur at least twice, the first included."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolling = np.zeros(n, np.uint64)
    for k in range(width):
        rolling = rolling * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    rolling.sort()
    if not (rolling[1:] == rolling[:-1]).any():  # equal windows have equal hashes
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    span = 1
    while span < width:  # codes number the distinct windows of ``span`` words exactly
        step = min(span, width - span)
        pairs = codes[:-step] * (codes.max() + 1) + codes[step:]
        codes = np.unique(pairs, return_inverse=True)[1]
        span += step
    twice = np.bincount(codes)[codes] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k:k + n] |= twice
    return int(covered.sum())


def measure_text(text: bytes) -> tuple[int, ...]:
    """The values of MEASURES for one UTF-8 text."""
    words = text.split()  # bytes split at ASCII white space only
    lines = text.split(b"\n")
    worded = [line for line in lines if line.strip()] if len(lines) > 1 else []
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines),
            len(worded) - len(set(worded)), repeated_window_words(words),
            sum(map(eq, words, words[1:])))  # words equal to the one before


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    rows = [measure_text(text) for text in texts.to_pylist()]
    columns = zip(*rows) if rows else [[]] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def measure(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the struct ``into`` with each document's MEASURES; null text has no words."""
    return docs.withColumn(into, _measures.asNondeterministic()(utf8(text)))


def _rates(quality: str) -> dict[str, Column]:
    q = F.col(quality)
    per_word = F.greatest(q["n_words"], F.lit(1))
    return {"word_length": q["word_chars"] / per_word,
            "symbol_rate": q["n_symbols"] / per_word,
            "dup_line_rate": q["n_dup_lines"] / F.greatest(q["n_lines"], F.lit(1)),
            "echo_rate": q["n_echo_words"] / per_word}


def base_failed(quality: str = "quality") -> Column:
    """True for texts of too few words, or with too many words in repeated windows."""
    q = F.col(quality)
    return (q["n_words"] < MIN_WORDS) | (
        100 * q["n_repeat_words"] > MAX_REPEAT_PERCENT * q["n_words"])


def group_limits(measured: DataFrame, lang: str = "lang", source: str = "source",
                 quality: str = "quality", min_docs: int = 200, spreads: float = 6.0) -> DataFrame:
    """One row per (language, source): the lowest and highest accepted value of each rate.

    The limits lie ``spreads`` times the quartile range outside the quartiles.
    Groups of fewer than ``min_docs`` documents take the merged sketches of
    their language; languages of fewer take those of all documents. Documents
    that fail the base rules don't count. A null language or source is a group
    of its own. Columns: lang, source, limits (map of rate to struct<low, high>).
    """
    rates = _rates(quality)
    sound = measured.where(~base_failed(quality))
    groups = (sound.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
              .agg(F.count(F.lit(1)).alias("n"),
                   *[F.kll_sketch_agg_double(c.cast("double")).alias(k) for k, c in rates.items()]))

    def merged(keys: list[str], prefix: str) -> DataFrame:
        return groups.groupBy(*keys).agg(
            F.sum("n").alias(f"{prefix}_n"),
            *[F.kll_merge_agg_double(k).alias(f"{prefix}_{k}") for k in rates])

    by_lang = merged(["lang"], "lang").withColumnRenamed("lang", "of_lang")
    overall = merged([], "all")
    wide = (groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
            .join(F.broadcast(overall)))  # a single row
    limits = []
    for k in rates:
        sketch = (F.when(F.col("n") >= min_docs, F.col(k))
                  .when(F.col("lang_n") >= min_docs, F.col(f"lang_{k}")).otherwise(F.col(f"all_{k}")))
        low = F.kll_sketch_get_quantile_double(sketch, F.lit(0.25))
        high = F.kll_sketch_get_quantile_double(sketch, F.lit(0.75))
        room = spreads * F.greatest(high - low, F.lit(MIN_SPREAD[k]))
        limits += [F.lit(k), F.struct((low - room).alias("low"), (high + room).alias("high"))]
    return wide.select("lang", "source", F.create_map(*limits).alias("limits"))


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source",
          quality: str = "quality", into: str = "kept") -> DataFrame:
    """Add the boolean ``into``: passes the base rules and all limits of its group.

    ``limits`` is what ``group_limits`` returned for the same documents. Groups
    without a document that passes the base rules have no limits, and need none.
    """
    own = {c: free_name(measured, f"limit_{c}") for c in ("lang", "source", "limits")}
    joined = measured.join(
        limits.withColumnsRenamed(own),
        F.col(lang).eqNullSafe(F.col(own["lang"])) & F.col(source).eqNullSafe(F.col(own["source"])), "left")
    inside = F.lit(True)
    for k, rate in _rates(quality).items():
        bounds = F.col(own["limits"])[k]
        inside = inside & rate.between(bounds["low"], bounds["high"])
    verdict = ~base_failed(quality) & F.coalesce(inside, F.lit(False))
    return joined.withColumn(into, verdict).drop(*own.values())
