"""A typed catalogue of articles from citation records, one row per article in its latest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.topics import MAJOR_DESCRIPTOR_TEXTS
from tessera.sources.xml_records import marked_texts, texts_of

_ELEMENTS = ["ArticleTitle", "Title", "Year", "Month", "Day", "Author", "LastName", "ForeName", "DescriptorName"]
_TEXTS = " | ".join([
    "(//ArticleTitle)[1]//text()", "(//Journal/Title)[1]//text()", "(//DateCreated)[1]/*//text()",
    "//Author/text()[1]", "//Author/LastName//text()", "//Author/ForeName//text()", MAJOR_DESCRIPTOR_TEXTS])


def pmid_version(xml: Column) -> Column:
    """The integer Version attribute of the first PMID element, else 1."""
    attributes = F.regexp_extract(xml, r"<PMID(\s[^>]*)?>", 1)
    version = F.regexp_extract(attributes, r"""\sVersion\s*=\s*["']([^"']*)["']""", 1)
    return F.coalesce(version.try_cast("int"), F.lit(1))


def _authors(texts: Column) -> Column:
    """(last_name, fore_name) per author: the names that stand between an author's mark and the next one's."""
    places = F.transform(texts, lambda piece, k: F.when(piece.startswith("Author;"), k + 1))
    starts = F.array_compact(places)

    def author(start: Column, k: Column) -> Column:
        own = F.slice(texts, start, F.coalesce(F.get(starts, k + 1), F.size(texts) + 1) - start)
        return F.struct(F.get(texts_of(own, "LastName"), 0).alias("last_name"), F.get(texts_of(own, "ForeName"), 0).alias("fore_name"))

    return F.transform(starts, author)


def read_articles(screened: DataFrame) -> DataFrame:
    """Typed fields of well-formed records with a pmid; for the others only their ``cause`` and ``xml``.

    Texts include nested markup's text, with entities decoded and otherwise
    unchanged. Missing fields and impossible dates are null.
    """
    cause = F.coalesce("cause", F.when(F.col("pmid").isNull(), F.lit("the record has no PMID")))
    judged = screened.withColumn("cause", cause)
    good = F.col("cause").isNull()
    read = judged.withColumn("texts", F.when(good, marked_texts(F.col("xml"), _ELEMENTS, _TEXTS)))
    # Where the texts begin: a step of its own, so that the record is searched once and not once per field.
    texts = F.col("texts")

    def first(element: str) -> Column:
        return F.get(texts_of(texts, element), 0)

    created = F.concat(first("Year"), F.lit("-"), first("Month"), F.lit("-"), first("Day")).try_cast("date")
    return read.select("file_id", "ordinal", "pmid", pmid_version(F.col("xml")).alias("version"),
                       first("ArticleTitle").alias("title"), first("Title").alias("journal"), created.alias("created"),
                       _authors(texts).alias("authors"), texts_of(texts, "DescriptorName").alias("topics"), "cause",
                       F.when(~good, F.col("xml")).alias("xml"))


def latest_versions(articles: DataFrame) -> DataFrame:
    """One row per pmid: of all its records the one with the highest version, then file_id, then ordinal."""
    fields = ["version", "title", "journal", "created", "authors", "topics"]
    newest = F.max_by(F.struct(*fields), F.struct("version", "file_id", "ordinal")).alias("newest")
    return articles.where("cause is null").groupBy("pmid").agg(newest).select("pmid", "newest.*")


def topic_trends(catalogue: DataFrame) -> DataFrame:
    """How each topic's share of the articles changes over the years.

    One row per topic: topic, articles, first_year, last_year, peak_year (its
    highest share, the earliest among equals) and slope, the least-squares slope
    of share against year over all years with articles, null if there is only
    one. Articles without a date are left out; repeats within one count once.
    """
    dated = catalogue.where("created is not null").select(F.year("created").alias("year"), F.array_distinct("topics").alias("topics"))
    years = dated.groupBy("year").agg(F.count(F.lit(1)).alias("all_articles"))
    found = dated.select("year", F.explode("topics").alias("topic")).groupBy("topic", "year").agg(F.count(F.lit(1)).alias("n"))
    # The line through all years: those without the topic have share 0 and add nothing to the sum.
    spread = years.agg(F.avg("year").alias("mean"), (F.var_pop("year") * F.count(F.lit(1))).alias("squares"))
    shares = found.join(F.broadcast(years), "year").crossJoin(F.broadcast(spread)).withColumn(  # one row a year, and one row
        "share", F.col("n") / F.col("all_articles"))
    slope = F.try_divide(F.sum((F.col("year") - F.col("mean")) * F.col("share")), F.first("squares"))
    return shares.groupBy("topic").agg(
        F.sum("n").alias("articles"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.max_by("year", F.struct("share", -F.col("year"))).alias("peak_year"), slope.alias("slope"))
