"""The citation job: XML files to a major-topic co-occurrence graph and its measures.

Every function here takes ``(spark, tables_dir)``, reads the ``medline_files``
table (file_id, file_name, content: one XML file per row) and returns a
DataFrame. ``TopicNetwork`` wires the stages together once so a report can
reuse them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import citations, graph, topics
from tessera.session import cut_lineage, job_folder, scratch_path
from tessera.sources.xml_records import first_element_integer, split_records
from tessera.tables import read_table

EDGE_THRESHOLD = 19.5
PATH_SOURCE_FRACTION = 0.02
PATH_SOURCE_SEED = 1729


class TopicNetwork:
    """Lazily built stages of the citation job over one files table."""

    def __init__(self, files: DataFrame, threshold: float = EDGE_THRESHOLD):
        self.files = files
        self.threshold = threshold

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kw) -> "TopicNetwork":
        return cls(read_table(spark, tables_dir, "medline_files"), **kw)

    @cached_property
    def records(self) -> DataFrame:
        recs = split_records(self.files)
        # A few large file rows would leave parsing to a few tasks; spread the
        # records when the file scan gives fewer tasks than there are cores.
        spark = self.files.sparkSession
        if self.files.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
            recs = recs.repartition("file_id", "ordinal")
        return recs.select("file_id", "file_name", "ordinal",
                           first_element_integer(F.col("xml"), "PMID").alias("pmid"), "xml")

    @cached_property
    def screened(self) -> DataFrame:
        return topics.screen_records(self.records.drop("pmid"))

    @cached_property
    def parsed(self) -> DataFrame:
        """Baskets and quarantined records, parsed once and stored.

        XML parsing is the costly step; every later stage reads this
        table (a few columns per record) instead.
        """
        return cut_lineage(topics.with_baskets(self.screened))

    @cached_property
    def baskets(self) -> DataFrame:
        return topics.major_topics(self.parsed)

    @cached_property
    def malformed(self) -> DataFrame:
        return topics.malformed_records(self.parsed)

    @cached_property
    def occurrences(self) -> DataFrame:
        return topics.explode_topics(self.baskets)

    @cached_property
    def pairs(self) -> DataFrame:
        return topics.topic_pairs(self.baskets)

    @cached_property
    def counts(self) -> DataFrame:
        return topics.topic_counts(self.occurrences)

    @cached_property
    def cooccurrences(self) -> DataFrame:
        """Counted once and stored: the graph, the summary and the top pairs read it."""
        return cut_lineage(topics.cooccurrence_counts(self.pairs), "cooccurrences")

    @cached_property
    def summary(self) -> DataFrame:
        return topics.corpus_summary(self.baskets, self.malformed, self.counts, self.cooccurrences)

    @cached_property
    def vertices(self) -> DataFrame:
        return cut_lineage(graph.topic_vertices(self.counts))

    @cached_property
    def edges(self) -> DataFrame:
        return cut_lineage(graph.topic_edges(self.cooccurrences))

    @cached_property
    def components(self) -> DataFrame:
        return graph.connected_components(self.vertices.select("id", "topic"), self.edges)

    @cached_property
    def degrees(self) -> DataFrame:
        return graph.vertex_degrees(self.edges)

    @cached_property
    def triplets(self) -> DataFrame:
        return graph.edge_triplets(self.edges, self.vertices)

    @cached_property
    def scored(self) -> DataFrame:
        total = self.baskets.agg(F.count(F.lit(1))).scalar()
        return graph.edge_chi_square(self.triplets, total)

    @cached_property
    def significant(self) -> DataFrame:
        return cut_lineage(graph.significant_edges(self.scored, self.threshold))

    @cached_property
    def significant_components(self) -> DataFrame:
        return graph.connected_components(self.vertices.select("id", "topic"), self.significant)

    @cached_property
    def significant_degrees(self) -> DataFrame:
        return graph.vertex_degrees(self.significant)

    @cached_property
    def triangles(self) -> DataFrame:
        return graph.triangle_counts(self.vertices, self.significant)

    @cached_property
    def local_clustering(self) -> DataFrame:
        return graph.local_clustering(self.significant_degrees, self.triangles)

    @cached_property
    def avg_clustering(self) -> DataFrame:
        return graph.average_clustering(self.local_clustering, self.vertices)

    def sources(self, fraction: float = PATH_SOURCE_FRACTION, seed: int = PATH_SOURCE_SEED) -> DataFrame:
        return graph.sample_vertices(self.vertices, fraction, seed)

    def paths(self, fraction: float = PATH_SOURCE_FRACTION, seed: int = PATH_SOURCE_SEED, packed: bool = False) -> DataFrame:
        return graph.shortest_paths(self.sources(fraction, seed), self.significant, packed=packed)

    def path_lengths(self, fraction: float = PATH_SOURCE_FRACTION, seed: int = PATH_SOURCE_SEED) -> DataFrame:
        return graph.path_length_histogram(graph.path_pairs(self.paths(fraction, seed, packed=True)))


def _net(spark: SparkSession, tables_dir: str) -> TopicNetwork:
    return TopicNetwork.from_tables(spark, tables_dir)


def xml_record_scan(spark, tables_dir) -> DataFrame:
    """One row per citation record span: file_id, file_name, ordinal, pmid, xml."""
    return _net(spark, tables_dir).records


def major_topics(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Major descriptor names per well-formed record; malformed ones are kept under ``out_dir``/quarantine."""
    net = _net(spark, tables_dir)
    net.malformed.write.mode("overwrite").parquet(f"{out_dir or job_folder(spark, 'major_topics')}/quarantine")
    return net.baskets


def citation_catalogue(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """One typed row per article in its latest version, from base and update files.

    Writes ``out_dir``/catalogue, and the records that are malformed or have no
    pmid to ``out_dir``/quarantine with file_id, ordinal and cause; both replace
    an earlier run's. Returns the written catalogue.
    """
    out = out_dir or job_folder(spark, "citation_catalogue")
    articles = cut_lineage(citations.read_articles(_net(spark, tables_dir).screened), "articles")
    topics.malformed_records(articles).write.mode("overwrite").parquet(f"{out}/quarantine")
    citations.latest_versions(articles).write.mode("overwrite").parquet(f"{out}/catalogue")
    return spark.read.parquet(f"{out}/catalogue")


def topic_trend_report(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """How each major topic's share of the literature rises or falls over the years.

    Writes the article catalogue and its quarantine to ``out_dir`` on the way.
    """
    return citations.topic_trends(citation_catalogue(spark, tables_dir, out_dir or job_folder(spark, "topic_trend_report")))


def malformed_records(spark, tables_dir) -> DataFrame:
    """The quarantined records: file_id, ordinal, pmid, cause, xml."""
    return _net(spark, tables_dir).malformed


def topic_explode(spark, tables_dir) -> DataFrame:
    """One row per major topic occurrence."""
    return _net(spark, tables_dir).occurrences


def topic_pairs(spark, tables_dir) -> DataFrame:
    """Unordered topic pairs of each basket."""
    return _net(spark, tables_dir).pairs


def topic_search(spark, tables_dir, needle: str = "ampylobacter") -> DataFrame:
    """Topic counts of topics containing ``needle`` (case-sensitive, literal)."""
    return topics.search_topics(_net(spark, tables_dir).counts, needle)


def topic_counts(spark, tables_dir) -> DataFrame:
    """Occurrences per topic, most frequent first."""
    return _net(spark, tables_dir).counts


def topic_count_distribution(spark, tables_dir) -> DataFrame:
    """The ten commonest occurrence counts and how many topics have each."""
    return topics.count_distribution(_net(spark, tables_dir).counts)


def cooccurrence_counts(spark, tables_dir) -> DataFrame:
    """Baskets per topic pair."""
    return _net(spark, tables_dir).cooccurrences


def corpus_summary(spark, tables_dir) -> DataFrame:
    """records, malformed, topics, pairs."""
    return _net(spark, tables_dir).summary


def top_cooccurrences(spark, tables_dir, k: int = 10) -> DataFrame:
    """The k most frequent topic pairs, ranked."""
    return topics.top_pairs(_net(spark, tables_dir).cooccurrences, k)


def graph_vertices(spark, tables_dir) -> DataFrame:
    """id, topic, cnt per distinct topic."""
    return _net(spark, tables_dir).vertices


def graph_edges(spark, tables_dir) -> DataFrame:
    """src, dst, cnt per co-occurring pair."""
    return _net(spark, tables_dir).edges


def connected_components(spark, tables_dir) -> DataFrame:
    """id, topic, cid: smallest vertex id of the vertex's component."""
    return _net(spark, tables_dir).components.select("id", "topic", "cid")


def component_sizes(spark, tables_dir) -> DataFrame:
    """cid, size, largest component first."""
    return graph.component_sizes(_net(spark, tables_dir).components)


def topic_components(spark, tables_dir) -> DataFrame:
    """topic, cid."""
    return _net(spark, tables_dir).components.select("topic", "cid")


def component_members(spark, tables_dir, cid: int | None = None) -> DataFrame:
    """Topics of one component (default: the largest, smallest cid on ties)."""
    net = _net(spark, tables_dir)
    comps = net.components
    if cid is None:
        chosen = graph.component_sizes(comps).limit(1).select("cid").scalar()
    else:
        chosen = F.lit(cid).cast("bigint")
    return comps.filter(F.col("cid") == chosen).select("topic", "id")


def vertex_degrees(spark, tables_dir) -> DataFrame:
    """id, degree."""
    return _net(spark, tables_dir).degrees


def degree_stats(spark, tables_dir) -> DataFrame:
    """count, mean, stddev (population), max, min of the degrees."""
    return graph.summary_stats(_net(spark, tables_dir).degrees, "degree", integral=True)


def topic_degrees(spark, tables_dir) -> DataFrame:
    """topic, degree."""
    net = _net(spark, tables_dir)
    return graph.named_degrees(net.degrees, net.vertices)


def top_degree_topics(spark, tables_dir, k: int = 10) -> DataFrame:
    """The k topics with the most neighbours, ranked."""
    return graph.ranked(topic_degrees(spark, tables_dir), k, [F.desc("degree"), F.asc("topic")])


def edge_triplets(spark, tables_dir) -> DataFrame:
    """src, dst, cnt, src_cnt, dst_cnt."""
    return _net(spark, tables_dir).triplets


def edge_chi_square(spark, tables_dir) -> DataFrame:
    """src, dst, cnt, chi."""
    return _net(spark, tables_dir).scored


def chi_square_stats(spark, tables_dir) -> DataFrame:
    """count, mean, stddev (population), max, min of the edge scores."""
    return graph.summary_stats(_net(spark, tables_dir).scored, "chi")


def significant_subgraph(spark, tables_dir, threshold: float = EDGE_THRESHOLD) -> DataFrame:
    """Edges scoring strictly above the threshold."""
    return TopicNetwork.from_tables(spark, tables_dir, threshold=threshold).significant


def significant_components(spark, tables_dir) -> DataFrame:
    """cid, size of the components of the pruned graph."""
    return graph.component_sizes(_net(spark, tables_dir).significant_components)


def significant_degrees(spark, tables_dir) -> DataFrame:
    """topic, degree in the pruned graph, highest first."""
    net = _net(spark, tables_dir)
    return graph.named_degrees(net.significant_degrees, net.vertices).orderBy(
        F.desc("degree"), F.asc("topic"))


def triangle_counts(spark, tables_dir) -> DataFrame:
    """id, triangles in the pruned graph."""
    return _net(spark, tables_dir).triangles


def local_clustering(spark, tables_dir) -> DataFrame:
    """id, degree, triangles, coefficient."""
    return _net(spark, tables_dir).local_clustering


def avg_clustering(spark, tables_dir) -> DataFrame:
    """avg_connected, avg_all."""
    return _net(spark, tables_dir).avg_clustering


def sample_vertices(spark, tables_dir, fraction: float = PATH_SOURCE_FRACTION,
                    seed: int = PATH_SOURCE_SEED) -> DataFrame:
    """id, topic of the sampled path sources."""
    return _net(spark, tables_dir).sources(fraction, seed)


def sampled_shortest_paths(spark, tables_dir, fraction: float = PATH_SOURCE_FRACTION,
                           seed: int = PATH_SOURCE_SEED) -> DataFrame:
    """source, id, dist over the pruned graph."""
    return _net(spark, tables_dir).paths(fraction, seed)


def topic_network_report(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """The whole citation job summarised in one row.

    Topic counts, top pairs, component sizes, path-length figures and malformed
    records are written to ``out_dir`` on the way, each as a Parquet table (by
    default in a new folder under the checkpoint folder).
    """
    net = _net(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "topic-network")
    for name, output in _side_outputs(net).items():
        output.write.parquet(f"{out_dir}/{name}")
    return _report_row(net)


def _report_row(net: TopicNetwork) -> DataFrame:
    sizes = graph.component_sizes(net.components)
    deg = graph.summary_stats(net.degrees, "degree", integral=True)
    sig_sizes = graph.component_sizes(net.significant_components)
    count = lambda df: df.agg(F.count(F.lit(1))).scalar()
    return net.summary.select(
        "records", "malformed", "topics", "pairs",
        count(sizes).alias("components"),
        sizes.agg(F.max("size")).scalar().alias("largest_component"),
        deg.select("mean").scalar().alias("degree_mean"),
        deg.select("stddev").scalar().alias("degree_stddev"),
        deg.select("max").scalar().alias("degree_max"),
        count(net.significant).alias("significant_edges"),
        count(sig_sizes).alias("significant_components"),
        net.avg_clustering.select("avg_connected").scalar().alias("avg_clustering"))


def _side_outputs(net: TopicNetwork) -> dict[str, DataFrame]:
    """The tables that the citation job leaves beside its report, by name."""
    lengths = cut_lineage(net.path_lengths(), "path-lengths")
    return {
        "malformed": net.malformed,
        "topic_counts": net.counts,
        "top_cooccurrences": topics.top_pairs(net.cooccurrences),
        "component_sizes": graph.component_sizes(net.components),
        "significant_component_sizes": graph.component_sizes(net.significant_components),
        "path_length_stats": _path_length_stats(lengths),
        "path_length_histogram": lengths,
    }


def _path_length_stats(lengths: DataFrame) -> DataFrame:
    return graph.summary_stats(lengths.filter(F.col("dist") > 0), "dist", times="pairs")


def path_length_stats(spark, tables_dir, fraction: float = PATH_SOURCE_FRACTION, seed: int = PATH_SOURCE_SEED) -> DataFrame:
    """count, mean, stddev, max and min of the distances between sampled topics and those they reach."""
    return _path_length_stats(_net(spark, tables_dir).path_lengths(fraction, seed))


def path_length_histogram(spark, tables_dir, fraction: float = PATH_SOURCE_FRACTION,
                          seed: int = PATH_SOURCE_SEED) -> DataFrame:
    """dist, pairs: how many topic pairs lie at each distance, from sampled topics to all they reach."""
    return _net(spark, tables_dir).path_lengths(fraction, seed)
