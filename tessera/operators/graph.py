"""Graph analytics on DataFrames: vertices(id, ...) and edges(src, dst, ...).

Each undirected edge is stored once with ``src <= dst``. Iterative algorithms
run a driver loop whose state lives in checkpointed DataFrames; the driver
only sees the counters that decide when to stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_vertex_id
from tessera.session import cut_lineage


# ---------------------------------------------------------------- building

def topic_vertices(counts: DataFrame) -> DataFrame:
    """One vertex per topic: id (hashed), topic, cnt."""
    return counts.select(md5_vertex_id(F.col("topic")).alias("id"), "topic", "cnt")


def topic_edges(cooccurrences: DataFrame) -> DataFrame:
    """One weighted edge per pair, endpoints ordered by signed id.

    Ids are computed from the topic strings, so no join against the vertex
    table is needed.
    """
    a = md5_vertex_id(F.col("topic_a"))
    b = md5_vertex_id(F.col("topic_b"))
    return cooccurrences.select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"), "cnt")


def _links(edges: DataFrame) -> DataFrame:
    """Distinct undirected links (u < v) without self-loops."""
    return (edges.filter(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
            .distinct())


# ---------------------------------------------------------------- components

def _large_star(links: DataFrame) -> DataFrame:
    sym = links.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        links.select(F.col("v").alias("a"), F.col("u").alias("b")))
    lowest = sym.groupBy("a").agg(F.min("b").alias("mb")).select(
        "a", F.least("a", "mb").alias("m"))
    moved = sym.join(lowest, "a").filter(F.col("b") > F.col("a"))
    return moved.select(F.least("b", "m").alias("u"), F.greatest("b", "m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("v").agg(F.min("u").alias("m"))
    moved = links.join(lowest, "v").filter(F.col("u") != F.col("m")).select(
        F.col("m").alias("u"), F.col("u").alias("v"))
    return moved.unionByName(lowest.select(F.col("m").alias("u"), "v")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    roles = links.select(F.col("u").alias("n"), F.lit(1).alias("parent"), F.lit(0).alias("child")) \
        .unionByName(links.select(F.col("v").alias("n"), F.lit(0).alias("parent"), F.lit(1).alias("child")))
    bad = roles.groupBy("n").agg(F.max("parent").alias("p"), F.sum("child").alias("c")) \
        .filter(((F.col("p") == 1) & (F.col("c") > 0)) | (F.col("c") > 1))
    return bad.isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest signed id of its component.

    Alternating large-star and small-star rounds (Kiveris et al., SoCC 2014)
    until every component is a star around its minimum; that takes a
    logarithmic number of rounds even on long chains. Each round is cut with a
    checkpoint. Reaching ``max_rounds`` raises instead of returning partial
    labels. Returns the vertex columns plus ``cid``.
    """
    links = cut_lineage(_links(edges))
    rounds = 0
    while not _is_star_forest(links):
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        links = cut_lineage(_small_star(_large_star(links)))
    parent = links.select(F.col("v").alias("id"), F.col("u").alias("cid"))
    return vertices.join(parent, "id", "left").withColumn("cid", F.coalesce("cid", "id"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Vertices per component, largest first, then by cid."""
    return (components.groupBy("cid").agg(F.count(F.lit(1)).alias("size"))
            .orderBy(F.desc("size"), F.asc("cid")))


# ---------------------------------------------------------------- degrees

def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Incident edges per vertex; a self-loop counts twice; no row for degree 0."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("degree")))


def summary_stats(df: DataFrame, column: str, integral: bool = False, times: str | None = None) -> DataFrame:
    """count, mean, population stddev, max and min of ``column`` in one row.

    With ``times``, a whole ``column`` counts as often in each row as that column says.
    """
    c = F.col(column)
    if times:
        n, total, squares = (F.sum((F.col(times) * x).cast("decimal(38,0)")) for x in (F.lit(1), c, c * c))
        count = F.coalesce(n, F.lit(0)).cast("bigint")
        spread = F.sqrt((squares.cast("double") - total.cast("double") * total.cast("double") / n.cast("double")) / n.cast("double"))
        return df.agg(count.alias("count"), (total.cast("double") / n.cast("double")).alias("mean"), spread.alias("stddev"),
                      F.max(c).alias("max"), F.min(c).alias("min"))
    mx, mn = F.max(c), F.min(c)
    if integral:
        mx, mn = mx.cast("int"), mn.cast("int")
    return df.agg(F.count(c).alias("count"), F.avg(c).cast("double").alias("mean"),
                  F.stddev_pop(c).cast("double").alias("stddev"), mx.alias("max"), mn.alias("min"))


def named_degrees(degrees: DataFrame, vertices: DataFrame) -> DataFrame:
    """Degrees with topic names: topic, degree."""
    return degrees.join(vertices.select("id", "topic"), "id").select("topic", "degree")


def ranked(df: DataFrame, k: int, order) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank`` column first."""
    from pyspark.sql.window import Window
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


# ---------------------------------------------------------------- chi-square

def edge_triplets(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges with both endpoints' occurrence counts: src_cnt, dst_cnt."""
    counts = vertices.select("id", "cnt")
    s = counts.select(F.col("id").alias("src"), F.col("cnt").alias("src_cnt"))
    d = counts.select(F.col("id").alias("dst"), F.col("cnt").alias("dst_cnt"))
    return edges.join(s, "src").join(d, "dst").select("src", "dst", "cnt", "src_cnt", "dst_cnt")


def _ieee_divide(num: Column, den: Column) -> Column:
    """num / den with IEEE results for a zero divisor (ANSI mode would raise)."""
    return (F.when(den != 0, num / den)
            .when(num > 0, F.lit(float("inf")))
            .when(num < 0, F.lit(float("-inf")))
            .otherwise(F.lit(float("nan"))))


def chi_square_score(yy: Column, ya: Column, yb: Column, total: Column) -> Column:
    """Continuity-corrected 2x2 chi-square of a pair, computed in doubles.

    ``T * (|YY*T - YA*YB| - T/2)^2 / (YA*(T-YA)*YB*(T-YB))``; the correction
    is not clamped at zero.
    """
    yy, ya, yb, t = (c.cast("double") for c in (yy, ya, yb, total))
    num = t * F.pow(F.abs(yy * t - ya * yb) - t / 2, 2)
    den = ya * (t - ya) * yb * (t - yb)
    return _ieee_divide(num, den)


def edge_chi_square(triplets: DataFrame, total: Column) -> DataFrame:
    """src, dst, cnt and chi for each edge; ``total`` is the record count T."""
    return triplets.select("src", "dst", "cnt",
                           chi_square_score(F.col("cnt"), F.col("src_cnt"), F.col("dst_cnt"), total)
                           .alias("chi"))


def significant_edges(scored: DataFrame, threshold: float = 19.5) -> DataFrame:
    """Edges scoring strictly above ``threshold`` (NaN fails, +Infinity passes)."""
    chi = F.col("chi")
    return scored.filter(~F.isnan(chi) & (chi > F.lit(threshold)))


# ---------------------------------------------------------------- triangles

def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex (0 when none); self-loops ignored.

    Edges are oriented from the endpoint of lower (degree, id) to the higher
    one, so each vertex's out-list has O(sqrt(m)) entries and wedges stay
    bounded even around hubs (Suri and Vassilvitskii, WWW 2011). Each
    triangle is found once, at its lowest-ranked corner.
    """
    links = _links(edges)
    deg = links.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("d"))
    du = deg.select(F.col("id").alias("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("id").alias("v"), F.col("d").alias("dv"))
    lw = links.join(du, "u").join(dv, "v")
    u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    out = lw.select(F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("lo"),
                    F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("hi"))
    a = out.select(F.col("lo"), F.col("hi").alias("x"))
    b = out.select(F.col("lo"), F.col("hi").alias("y"))
    wedges = a.join(b, "lo").filter(F.col("x") < F.col("y"))
    closing = links.select(F.col("u").alias("p"), F.col("v").alias("q"))
    closed = wedges.join(closing, (F.col("x") == F.col("p")) & (F.col("y") == F.col("q")), "left_semi")
    corners = closed.select(F.explode(F.array("lo", "x", "y")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles"))
    return vertices.select("id").join(corners, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def local_clustering(degrees: DataFrame, triangles: DataFrame) -> DataFrame:
    """t / (d(d-1)/2) per vertex of degree >= 1; 0 when d = 1."""
    d = F.col("degree").cast("double")
    coeff = F.when(F.col("degree") <= 1, F.lit(0.0)).otherwise(
        F.col("triangles").cast("double") / (d * (d - 1) / 2))
    return degrees.join(triangles, "id").select("id", "degree", "triangles", coeff.alias("coefficient"))


def average_clustering(local: DataFrame, vertices: DataFrame) -> DataFrame:
    """Mean coefficient over connected vertices and over all vertices."""
    n_all = vertices.agg(F.count(F.lit(1))).scalar()
    return local.agg(F.sum("coefficient").alias("s"), F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_connected"),
        F.when(n_all > 0, F.coalesce(F.col("s"), F.lit(0.0)) / n_all).alias("avg_all"))


# ---------------------------------------------------------------- paths

def sample_vertices(vertices: DataFrame, fraction: float = 0.02, seed: int = 1729) -> DataFrame:
    """Bernoulli sample: keep a vertex when a seeded hash of its id is below ``fraction``.

    The decision depends only on (seed, id), so it is repeatable whatever the
    partitioning, and each vertex is kept independently.
    """
    u = F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return vertices.filter(u < F.lit(fraction)).select("id", "topic")


def shortest_paths(sources: DataFrame, edges: DataFrame, max_rounds: int | None = None, packed: bool = False) -> DataFrame:
    """Hop distances from every source to every vertex it reaches.

    Breadth-first search from all sources at once (Then et al., VLDB 2014): 64
    sources share a row per vertex, one bit each, so an edge is followed once for
    all of them. In an undirected graph a neighbour of the distance-d frontier
    lies at d-1, d or d+1, so each new frontier only has to be checked against
    the two previous ones. Each frontier is checkpointed; the loop ends when a
    frontier is empty and raises if ``max_rounds`` is reached first. Returns
    source, id, dist; if ``packed``, the rows as they are: id, dist and bits, one
    for each source at that distance.
    """
    links = _links(edges)
    adj = cut_lineage(links.select(F.col("u").alias("id"), F.col("v").alias("nbr")).unionByName(
        links.select(F.col("v").alias("id"), F.col("u").alias("nbr"))))
    numbered = cut_lineage(sources.select("id").distinct().withColumn("n", F.monotonically_increasing_id()))
    start = frontier = numbered.selectExpr("id", "n div 64 AS word", "shiftleft(1L, int(n % 64)) AS bits")
    members = frontier.groupBy("word").agg(F.collect_list(F.struct(F.col("id").alias("source"), "bits")).alias("members"))
    previous = frontier.limit(0)
    levels = []
    while True:
        if max_rounds is not None and len(levels) >= max_rounds:
            raise RuntimeError(f"shortest paths did not finish in {max_rounds} rounds")
        stepped = frontier.join(adj, "id").select(F.col("nbr").alias("id"), "word", "bits", F.lit(0).cast("bigint").alias("seen"))
        known = frontier.unionByName(previous).select("id", "word", F.lit(0).cast("bigint").alias("bits"), F.col("bits").alias("seen"))
        reached = cut_lineage(stepped.unionByName(known).groupBy("id", "word")
                              .agg(F.bit_or("bits").alias("bits"), F.bit_or("seen").alias("seen"))
                              .selectExpr("id", "word", "bits & ~seen AS bits").where("bits != 0"))
        if reached.isEmpty():
            break
        levels.append(reached.withColumn("dist", F.lit(len(levels) + 1)))
        previous, frontier = frontier, reached
    if packed:
        return reduce(DataFrame.unionByName, levels, start.withColumn("dist", F.lit(0))).select("id", "dist", "bits")
    out = numbered.select(F.col("id").alias("source"), "id", F.lit(0).alias("dist"))
    if levels:
        rows = reduce(DataFrame.unionByName, levels).join(members, "word").select("id", "dist", "bits", F.explode("members").alias("m"))
        out = out.unionByName(rows.where(F.col("bits").bitwiseAND(F.col("m.bits")) != 0).select("m.source", "id", "dist"))
    return out


def path_pairs(paths: DataFrame) -> DataFrame:
    """Distinct (a, b, dist) with a <= b, as the sampled path table.

    Only a pair of two sources has two rows in ``paths``; the one from its lower end is kept.
    Packed paths stay packed: dist and halves, two for each pair, of which a pair
    of two sources has one at either end.
    """
    ends = paths.where("dist = 0").select("id", F.lit(True).alias("is_source"))
    if "bits" in paths.columns:
        halves = F.when(F.col("is_source") & (F.col("dist") > 0), 1).otherwise(2) * F.bit_count("bits").cast("bigint")
        return paths.join(ends, "id", "left").select("dist", halves.alias("halves"))
    return (paths.join(ends, "id", "left").where(F.col("is_source").isNull() | (F.col("source") <= F.col("id")))
            .select(F.least("source", "id").alias("a"), F.greatest("source", "id").alias("b"), "dist"))


def path_length_histogram(pairs: DataFrame) -> DataFrame:
    """Pairs per distance, 0 included, ascending."""
    n = F.shiftright(F.sum("halves"), 1) if "halves" in pairs.columns else F.count(F.lit(1))
    return pairs.groupBy("dist").agg(n.alias("pairs")).orderBy("dist")
