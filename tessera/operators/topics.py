"""Topic baskets from citation records, and their counts and pairs.

A basket is the ordered list of major descriptor names of one well-formed
record. Baskets are not deduplicated: a repeated topic counts each time, and
records delivered twice count twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.sources.xml_records import first_element_integer, marked_texts, texts_of, well_formed_cause

MAJOR_DESCRIPTOR_TEXTS = '//DescriptorName[@MajorTopicYN="Y"]//text()'


def screen_records(records: DataFrame) -> DataFrame:
    """Add ``pmid`` and ``cause`` (null for a well-formed record)."""
    return records.withColumn("pmid", first_element_integer(F.col("xml"), "PMID")) \
                  .withColumn("cause", well_formed_cause(F.col("xml")))


def with_baskets(screened: DataFrame) -> DataFrame:
    """Records with their basket: file_id, ordinal, pmid, topics, cause, xml.

    ``topics`` holds the whole text of every major descriptor, nested markup
    included, at any depth and in document order. A malformed record has no
    topics but its cause, and is the only one to keep its xml; it is not
    searched, so it never stops the job.
    """
    good = F.col("cause").isNull()
    texts = marked_texts(F.col("xml"), ["DescriptorName"], MAJOR_DESCRIPTOR_TEXTS)
    return screened.select("file_id", "ordinal", "pmid", F.when(good, texts_of(texts, "DescriptorName")).alias("topics"),
                           "cause", F.when(~good, F.col("xml")).alias("xml"))


def major_topics(parsed: DataFrame) -> DataFrame:
    """Baskets of the well-formed records: file_id, ordinal, pmid, topics."""
    return parsed.where("cause is null").select("file_id", "ordinal", "pmid", "topics")


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Quarantine of the records that are not well-formed XML."""
    return parsed.where("cause is not null").select("file_id", "ordinal", "pmid", "cause", "xml")


def explode_topics(baskets: DataFrame) -> DataFrame:
    """One row per topic occurrence: file_id, ordinal, topic."""
    return baskets.select("file_id", "ordinal", F.explode("topics").alias("topic"))


def _pair_struct(a: Column, b: Column) -> Column:
    return F.struct(a.alias("topic_a"), b.alias("topic_b"))


def basket_pairs(topics: Column, distinct: bool = False) -> Column:
    """The unordered pairs of one basket as an array of (topic_a, topic_b).

    The basket is sorted by code point. With ``distinct=False`` (the default,
    matching 2-combinations of the sorted list) every two different values
    give one pair and every value present at least twice gives a self-pair.
    With ``distinct=True`` the basket is a set and self-pairs never occur.
    Each basket yields each pair at most once.
    """
    uniq = F.array_distinct(F.array_sort(topics))
    cross = F.flatten(F.transform(uniq, lambda x, i: F.transform(
        F.slice(uniq, i + 2, F.greatest(F.size(uniq) - i - 1, F.lit(0))),
        lambda y: _pair_struct(x, y))))
    if distinct:
        return cross
    repeated = F.filter(uniq, lambda x: F.size(F.filter(topics, lambda t: t == x)) > 1)
    return F.concat(F.transform(repeated, lambda x: _pair_struct(x, x)), cross)


def topic_pairs(baskets: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per pair per basket: file_id, ordinal, topic_a <= topic_b."""
    return baskets.select("file_id", "ordinal",
                          F.inline(basket_pairs(F.col("topics"), distinct)))


def topic_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences per topic, most frequent first (ties by topic)."""
    return (occurrences.groupBy("topic").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc("topic")))


def count_distribution(counts: DataFrame, k: int = 10) -> DataFrame:
    """How many topics share each count; the ``k`` commonest counts."""
    return (counts.groupBy("cnt").agg(F.count(F.lit(1)).alias("dist"))
            .orderBy(F.desc("dist"), F.asc("cnt")).limit(k))


def cooccurrence_counts(pairs: DataFrame) -> DataFrame:
    """Baskets per topic pair: topic_a, topic_b, cnt."""
    return pairs.groupBy("topic_a", "topic_b").agg(F.count(F.lit(1)).alias("cnt"))


def top_pairs(cooccurrences: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs with a 1-based rank; ties by name."""
    top = cooccurrences.orderBy(F.desc("cnt"), F.asc("topic_a"), F.asc("topic_b")).limit(k)
    order = Window.orderBy(F.desc("cnt"), F.asc("topic_a"), F.asc("topic_b"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "topic_a", "topic_b", "cnt")


def search_topics(counts: DataFrame, needle: str) -> DataFrame:
    """Topic counts whose topic contains ``needle``, case-sensitively."""
    return counts.filter(F.contains(F.col("topic"), F.lit(needle))).select("topic", "cnt")


def corpus_summary(baskets: DataFrame, malformed: DataFrame, counts: DataFrame,
                   cooccurrences: DataFrame) -> DataFrame:
    """One row: records (baskets, empty ones included), malformed, topics, pairs."""
    return baskets.agg(F.count(F.lit(1)).alias("records")).select(
        "records",
        malformed.agg(F.count(F.lit(1))).scalar().alias("malformed"),
        counts.agg(F.count(F.lit(1))).scalar().alias("topics"),
        cooccurrences.agg(F.count(F.lit(1))).scalar().alias("pairs"))
