"""Texts of whole XML elements, and the article catalogue; all records are made up for the test."""

from __future__ import annotations

import datetime

import numpy as np

from tessera.operators import citations, topics
from tessera.plans import topic_network
from tessera.sources.xml_records import split_records


def record(pmid="1", body="", version=' Version="1"'):
    return f'<MedlineCitation Owner="X"><PMID{version}>{pmid}</PMID>{body}</MedlineCitation>'


def descriptors(*inner):
    return "".join(f'<DescriptorName UI="D1" MajorTopicYN="Y">{text}</DescriptorName>' for text in inner)


def stored(spark, folder, files):
    rows = [(n, f"f{n}.xml", f"<MedlineCitationSet>{''.join(records)}</MedlineCitationSet>") for n, records in files]
    spark.createDataFrame(rows, "file_id BIGINT, file_name STRING, content STRING").write.parquet(f"{folder}/medline_files.parquet")
    return str(folder)


def test_whole_text_of_a_descriptor(spark, tmp_path):
    """Nested markup, CDATA, comments, empty elements, character references and blanks all count as written."""
    inner = ["foo <i>bar</i> baz", "<i>all</i>", "a<![CDATA[b & <c>]]>d", "<![CDATA[x]]>", "", " one &amp; t&#233;n ", "p<!-- no -->q", "a;b #1"]
    body = descriptors(*inner) + '<DescriptorName MajorTopicYN="Y" UI="a>b/"/><DescriptorName MajorTopicYN="N">minor</DescriptorName>'
    body += '<Keyword MajorTopicYN="Y">key</Keyword><a><b><DescriptorName MajorTopicYN=\'Y\' >deep</DescriptorName></b></a>'
    tables = stored(spark, tmp_path, [(1, [record(body=body), record("2"), record("3", descriptors("R & D"))])])
    found = {r["pmid"]: r["topics"] for r in topic_network.major_topics(spark, tables, f"{tmp_path}/out").collect()}
    assert found == {2: [], 1: ["foo bar baz", "all", "ab & <c>d", "x", "", " one & tén ", "pq", "a;b #1", "", "deep"]}
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert [(r["file_id"], r["ordinal"], r["pmid"]) for r in quarantine] == [(1, 3, 3)] and quarantine[0]["cause"]


ARTICLE = """<DateCreated><Year>2018</Year><Month>{month}</Month><Day>12</Day></DateCreated><Article><Journal><ISSN>1</ISSN>
<Title>Journal of <b>Old</b> Things</Title></Journal><ArticleTitle> {title}</ArticleTitle><AuthorList>
<Author ValidYN="Y"><LastName>Straße</LastName><ForeName>A. &amp; B.</ForeName><Initials>A</Initials></Author>
<Author><ForeName>Only</ForeName></Author><Author><CollectiveName>Group</CollectiveName></Author>
<Author><LastName>Last</LastName></Author></AuthorList></Article>"""


def test_catalogue_keeps_the_latest_version(spark, tmp_path):
    first = record("7", ARTICLE.format(month="01", title="Old <i>title</i>") + descriptors("t"))
    newer = record("7", ARTICLE.format(month="02", title="New") + descriptors("u", "v"), ' Version="2"')
    late = record("7", ARTICLE.format(month="03", title="Late"))
    repeated = [record("8", "<ArticleTitle/>", ""), record("8", "<Title>no journal</Title>", ' Version="x"')]
    bad_day = record("9", ARTICLE.format(month="13", title="x"))
    files = [(1, [first, *repeated]), (2, [newer, bad_day]), (2, [newer, bad_day]), (3, [late, record("none"), record("5", "a & b")])]
    tables = stored(spark, tmp_path, files)
    rows = {r["pmid"]: r for r in topic_network.citation_catalogue(spark, tables, f"{tmp_path}/out").collect()}
    authors = [("Straße", "A. & B."), (None, "Only"), (None, None), ("Last", None)]
    assert tuple(rows[7]) == (7, 2, " New", "Journal of Old Things", datetime.date(2018, 2, 12), authors, ["u", "v"])
    assert tuple(rows[8]) == (8, 1, None, None, None, [], [])
    assert rows[9]["created"] is None and rows[9]["title"] == " x" and set(rows) == {7, 8, 9}
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine").orderBy("ordinal").collect()
    assert [(r["file_id"], r["ordinal"], r["pmid"]) for r in quarantine] == [(3, 2, None), (3, 3, 5)]
    assert all(r["cause"] for r in quarantine)
    again = topic_network.citation_catalogue(spark, tables, f"{tmp_path}/out")
    assert again.count() == 3 and again.schema.simpleString() == (
        "struct<pmid:bigint,version:int,title:string,journal:string,created:date,"
        "authors:array<struct<last_name:string,fore_name:string>>,topics:array<string>>")


def test_pairs_and_counts_of_baskets(spark):
    """A repeated topic counts each time and pairs with itself once."""
    content = record("1", descriptors("b", "a", "a")) + record("2", descriptors("a", "b")) + record("3") + record("4", descriptors("C"))
    files = spark.createDataFrame([(1, "f", content)], "file_id BIGINT, file_name STRING, content STRING")
    baskets = topics.major_topics(topics.with_baskets(topics.screen_records(split_records(files))))
    found = topics.explode_topics(baskets)
    counts = topics.topic_counts(found)
    assert [tuple(r) for r in counts.collect()] == [("a", 3), ("b", 2), ("C", 1)]
    assert [tuple(r) for r in topics.count_distribution(counts).collect()] == [(1, 1), (2, 1), (3, 1)]
    pairs = topics.topic_pairs(baskets)
    assert sorted(tuple(r) for r in pairs.collect()) == [(1, 1, "a", "a"), (1, 1, "a", "b"), (1, 2, "a", "b")]
    together = topics.cooccurrence_counts(pairs)
    assert [tuple(r) for r in topics.top_pairs(together).collect()] == [(1, "a", "b", 2), (2, "a", "a", 1)]
    assert tuple(topics.corpus_summary(baskets, baskets.limit(0), counts, together).first()) == (4, 0, 3, 2)


def test_trends_match_a_fitted_line(spark):
    """Shares by year, with years in which a topic is missing; against numpy's fit."""
    day = datetime.date
    rows = [(day(2000, 1, 1), ["a", "b", "a"]), (day(2000, 5, 1), ["a"]), (day(2001, 1, 1), ["a", "c"]), (day(2005, 1, 1), ["b", "a"]),
            (day(2005, 2, 1), ["a"]), (day(2005, 3, 1), ["a", "b"]), (day(2006, 1, 1), ["a"]), (None, ["lost"]), (day(2006, 1, 1), ["a"])]
    found = {r["topic"]: tuple(r)[1:] for r in citations.topic_trends(spark.createDataFrame(rows, "created date, topics array<string>")).collect()}
    years = [2000, 2001, 2005, 2006]
    shares = {"a": [1, 1, 1, 1], "b": [1 / 2, 0, 2 / 3, 0], "c": [0, 1, 0, 0]}
    assert {t: r[:4] for t, r in found.items()} == {"a": (8, 2000, 2006, 2000), "b": (3, 2000, 2005, 2005), "c": (1, 2001, 2001, 2001)}
    assert all(abs(found[t][4] - np.polyfit(years, share, 1)[0]) < 1e-12 for t, share in shares.items())
    single = citations.topic_trends(spark.createDataFrame(rows[:2], "created date, topics array<string>")).collect()
    assert {r["slope"] for r in single} == {None}
