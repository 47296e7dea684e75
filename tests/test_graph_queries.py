"""Every topic and graph query over one small, made-up corpus, against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict, deque
from itertools import combinations
from statistics import fmean, pstdev

import pytest

from tessera.operators import graph
from tessera.plans import topic_network as tn
from tessera.session import cut_lineage

THRESHOLD = 19.5


def vertex(topic):
    return int.from_bytes(hashlib.md5(topic.encode()).digest()[:8], "little", signed=True)


def made_up_baskets():
    """Topics in rings, where neighbours go together, some links between rings, repeated topics, and records without any."""
    rng = random.Random(21)
    fields = [[f"{name}{k}" for k in range(size)] for name, size in [("é", 14), ("b", 9), ("c", 2), ("d", 12)]]
    baskets = [[] for _ in range(60)] + [["alone"], ["alone"]]
    for _ in range(260):
        field = rng.choice(fields)
        start = rng.randrange(len(field))
        basket = [field[(start + k) % len(field)] for k in range(rng.randint(1, 4))]
        baskets.append(basket + (rng.choices(fields[0], k=1) if rng.random() < 0.05 else []))
    return baskets


class Plain:
    """The whole citation job in plain Python."""

    def __init__(self, baskets):
        self.total = len(baskets)
        self.counts = Counter(t for b in baskets for t in b)
        self.pairs = Counter(p for b in baskets for p in {*combinations(sorted(set(b)), 2), *((t, t) for t in b if b.count(t) > 1)})
        self.id = {t: vertex(t) for t in self.counts}
        self.name = {i: t for t, i in self.id.items()}
        self.edges = {tuple(sorted((self.id[a], self.id[b]))): n for (a, b), n in self.pairs.items()}
        self.chi = {e: self.score(n, *(self.counts[self.name[v]] for v in e)) for e, n in self.edges.items()}
        self.pruned = {e for e, chi in self.chi.items() if chi > THRESHOLD}

    def score(self, both, a, b):
        t = self.total
        return t * (abs(both * t - a * b) - t / 2) ** 2 / (a * (t - a) * b * (t - b))

    def neighbours(self, edges):
        near = defaultdict(set)
        for a, b in edges:
            if a != b:
                near[a].add(b)
                near[b].add(a)
        return near

    def distances(self, edges):
        near, found = self.neighbours(edges), {}
        for source in self.name:
            found[source, source], queue = 0, deque([source])
            while queue:
                at = queue.popleft()
                for other in near[at]:
                    if (source, other) not in found:
                        found[source, other] = found[source, at] + 1
                        queue.append(other)
        return found

    def components(self, edges):
        reached = self.distances(edges)
        return {v: min(b for a, b in reached if a == v) for v in self.name}

    def degrees(self, edges):
        return Counter(v for e in edges for v in e)

    def triangles(self):
        near = self.neighbours(self.pruned)
        return {v: sum(b in near[a] for a, b in combinations(near[v], 2)) for v in self.name}

    def clustering(self):
        triangles = self.triangles()
        return {v: triangles[v] / (d * (d - 1) / 2) if d > 1 else 0.0 for v, d in self.degrees(self.pruned).items()}


@pytest.fixture(scope="module")
def plain():
    return Plain(made_up_baskets())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    records = ["".join(f'<DescriptorName MajorTopicYN="Y">{t}</DescriptorName>' for t in basket) for basket in made_up_baskets()]
    texts = [f'<MedlineCitation A="1"><PMID>{k}</PMID>{body}</MedlineCitation>' for k, body in enumerate(records)]
    files = [(n, f"f{n}", "".join(texts[n::4])) for n in range(4)]
    folder = str(tmp_path_factory.mktemp("citations"))
    spark.createDataFrame(files, "file_id BIGINT, file_name STRING, content STRING").write.parquet(f"{folder}/medline_files.parquet")
    return folder


def rows(df):
    """All rows with numbers rounded, in the order given."""
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]


def sizes(labels):
    return sorted(Counter(labels.values()).items(), key=lambda r: (-r[1], r[0]))


def stats(values):
    return len(values), round(fmean(values), 6), round(pstdev(values), 6), round(max(values), 6), round(min(values), 6)


def test_counts_and_pairs(spark, tables, plain):
    by_count = sorted(plain.counts.items(), key=lambda r: (-r[1], r[0]))
    assert rows(tn.topic_counts(spark, tables)) == by_count
    assert Counter(r[2] for r in rows(tn.topic_explode(spark, tables))) == plain.counts
    assert Counter(r[2:] for r in rows(tn.topic_pairs(spark, tables))) == plain.pairs
    assert {r[:2]: r[2] for r in rows(tn.cooccurrence_counts(spark, tables))} == plain.pairs
    top = sorted(plain.pairs.items(), key=lambda r: (-r[1], r[0]))[:10]
    assert rows(tn.top_cooccurrences(spark, tables)) == [(k, *pair, n) for k, (pair, n) in enumerate(top, 1)]
    shared = sorted(Counter(plain.counts.values()).items(), key=lambda r: (-r[1], r[0]))[:10]
    assert rows(tn.topic_count_distribution(spark, tables)) == shared
    assert rows(tn.corpus_summary(spark, tables)) == [(plain.total, 0, len(plain.counts), len(plain.pairs))]


def test_vertices_and_edges(spark, tables, plain):
    assert vertex("a") == -6289574019528802036 and vertex("é") == -5572115130754409114
    assert sorted(rows(tn.graph_vertices(spark, tables))) == sorted((i, t, plain.counts[t]) for t, i in plain.id.items())
    assert {r[:2]: r[2] for r in rows(tn.graph_edges(spark, tables))} == plain.edges
    ends = {(*e, n, *(plain.counts[plain.name[v]] for v in e)) for e, n in plain.edges.items()}
    assert set(rows(tn.edge_triplets(spark, tables))) == ends


def test_components(spark, tables, plain):
    labels = plain.components(plain.edges)
    assert {r[0]: r[2] for r in rows(tn.connected_components(spark, tables))} == labels
    assert rows(tn.component_sizes(spark, tables)) == sizes(labels)
    assert dict(rows(tn.topic_components(spark, tables))) == {plain.name[v]: c for v, c in labels.items()}
    largest = sizes(labels)[0][0]
    assert {r[-1] if isinstance(r[-1], str) else r[0] for r in rows(tn.component_members(spark, tables))} == {
        plain.name[v] for v, c in labels.items() if c == largest}
    assert rows(tn.significant_components(spark, tables)) == sizes(plain.components(plain.pruned))


def test_degrees(spark, tables, plain):
    degrees = plain.degrees(plain.edges)
    assert dict(rows(tn.vertex_degrees(spark, tables))) == degrees
    assert rows(tn.degree_stats(spark, tables)) == [stats(list(degrees.values()))]
    named = sorted(((plain.name[v], d) for v, d in degrees.items()), key=lambda r: (-r[1], r[0]))
    assert sorted(rows(tn.topic_degrees(spark, tables))) == sorted(named)
    assert rows(tn.top_degree_topics(spark, tables)) == [(k, *r) for k, r in enumerate(named[:10], 1)]
    pruned = sorted(((plain.name[v], d) for v, d in plain.degrees(plain.pruned).items()), key=lambda r: (-r[1], r[0]))
    assert rows(tn.significant_degrees(spark, tables)) == pruned


def test_scores_and_pruning(spark, tables, plain):
    assert 10 < len(plain.pruned) < len(plain.edges)
    assert {r[:2]: r[3] for r in rows(tn.edge_chi_square(spark, tables))} == {e: round(c, 6) for e, c in plain.chi.items()}
    assert rows(tn.chi_square_stats(spark, tables)) == [stats(list(plain.chi.values()))]
    assert {r[:2] for r in rows(tn.significant_subgraph(spark, tables))} == plain.pruned


def test_triangles_and_clustering(spark, tables, plain):
    triangles, clustering = plain.triangles(), plain.clustering()
    assert sum(triangles.values()) > 0 and dict(rows(tn.triangle_counts(spark, tables))) == triangles
    degrees = plain.degrees(plain.pruned)
    assert set(rows(tn.local_clustering(spark, tables))) == {(v, degrees[v], triangles[v], round(c, 6)) for v, c in clustering.items()}
    total = sum(clustering.values())
    assert rows(tn.avg_clustering(spark, tables)) == [(round(total / len(clustering), 6), round(total / len(plain.name), 6))]


def test_clustering_of_a_known_graph(spark):
    """A triangle with a tail, a single link, and a vertex without any."""
    names = {n: k for k, n in enumerate("abcdefg")}
    vertices = spark.createDataFrame([(k,) for k in names.values()], "id long")
    edges = spark.createDataFrame([(names[a], names[b]) for a, b in ["ab", "ac", "bc", "cd", "ef"]], "src long, dst long")
    local = graph.local_clustering(graph.vertex_degrees(edges), graph.triangle_counts(vertices, edges))
    assert rows(graph.average_clustering(local, vertices)) == [(0.388889, 0.333333)]


def test_paths_from_every_topic(spark, tables, plain):
    distances = plain.distances(plain.pruned)
    assert {r[:2]: r[2] for r in rows(tn.sampled_shortest_paths(spark, tables, fraction=1.0))} == distances
    pairs = {(min(p), max(p)): d for p, d in distances.items()}
    assert rows(tn.path_length_stats(spark, tables, fraction=1.0)) == [stats([d for d in pairs.values() if d])]
    assert rows(tn.path_length_histogram(spark, tables, fraction=1.0)) == sorted(Counter(pairs.values()).items())


def test_sample_of_vertices(spark):
    """Repeatable, without repeats, and of about the size asked for."""
    vertices = spark.range(20_000).selectExpr("id", "cast(id as string) topic")
    first, again = ({r[0] for r in rows(graph.sample_vertices(v, 0.02, 1729))} for v in (vertices, vertices.repartition(7)))
    assert first == again and abs(len(first) - 400) < 4 * (400 * 0.98) ** 0.5 + 1
    assert first != {r[0] for r in rows(graph.sample_vertices(vertices, 0.02, 1))}


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def complete_graph(spark, n):
    vertices = spark.range(n).selectExpr("id", "string(id) AS topic")
    return vertices, vertices.selectExpr("id AS src").crossJoin(vertices.selectExpr("id AS dst")).where("src < dst")


def test_sources_share_the_stored_frontiers(spark, monkeypatch):
    stored = []

    def counted(df, name="stage"):
        kept = cut_lineage(df, name)
        stored.append(kept.count() if "nbr" not in kept.columns else 0)
        return kept

    monkeypatch.setattr(graph, "cut_lineage", counted)
    paths = graph.shortest_paths(*complete_graph(spark, 70))
    assert Counter(r.dist for r in paths.collect()) == {0: 70, 1: 70 * 69}
    assert sum(stored) < 70 * 69 / 10


def test_pairs_of_two_sources_count_once_without_comparing_all_rows(spark):
    vertices, edges = complete_graph(spark, 9)
    pairs = graph.path_pairs(graph.shortest_paths(vertices.where("id IN (2, 5)"), edges))
    assert sorted(tuple(r) for r in pairs.collect()) == sorted(
        [(2, 2, 0), (5, 5, 0), (2, 5, 1)] + [(min(s, v), max(s, v), 1) for s in (2, 5) for v in range(9) if v not in (2, 5)])
    assert "Aggregate [a#" not in optimized_plan(pairs)


def test_path_lengths_are_counted_without_listing_the_pairs(spark):
    vertices, edges = complete_graph(spark, 70)
    edges = edges.where("dst < 69 OR src = 0")  # the last vertex hangs on the first alone
    packed = graph.path_pairs(graph.shortest_paths(vertices, edges, packed=True))
    listed = graph.path_pairs(graph.shortest_paths(vertices, edges))
    expected = [(0, 70), (1, 69 * 68 // 2 + 1), (2, 68)]
    assert [[tuple(r) for r in graph.path_length_histogram(pairs).collect()] for pairs in (packed, listed)] == [expected] * 2
    assert packed.count() < listed.count() / 5


def test_pair_counts_are_computed_once(spark, tables):
    assert "Aggregate" not in optimized_plan(tn.TopicNetwork.from_tables(spark, tables).cooccurrences)


def test_report_and_its_side_outputs(spark, tables, plain, tmp_path):
    labels, pruned, degrees = plain.components(plain.edges), plain.components(plain.pruned), list(plain.degrees(plain.edges).values())
    clustering = plain.clustering()
    report = tn.topic_network_report(spark, tables, str(tmp_path / "out"))
    count, mean, deviation, most, _ = stats(degrees)
    assert rows(report) == [(plain.total, 0, len(plain.counts), len(plain.pairs), len(set(labels.values())), sizes(labels)[0][1], mean,
                             deviation, most, len(plain.pruned), len(set(pruned.values())), round(fmean(clustering.values()), 6))]

    def side(name):
        return rows(spark.read.parquet(f"{tmp_path}/out/{name}"))

    assert side("malformed") == [] and dict(side("topic_counts")) == plain.counts
    assert sorted(side("component_sizes")) == sorted(sizes(labels))
    assert sorted(side("significant_component_sizes")) == sorted(sizes(pruned))
    assert len(side("top_cooccurrences")) == 10 and len(side("path_length_stats")) == 1
    assert all(dist >= 0 and n > 0 for dist, n in side("path_length_histogram"))
