"""GeoJSON geometries as Spark columns, planar measures and point-in-zone lookup.

A geometry is held as ``parts``: ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>, nesting
part, ring, vertex, [x, y]. A Polygon is one part whose first ring is the
outer ring and the rest holes; a MultiPolygon has one part per polygon; a
Point is one part of one ring of one vertex; a LineString one part of one
ring; multi-points and multi-lines have one part per member. Parsing goes
through Spark's VARIANT type, so JSON is read once per row on the JVM and
every measure is a higher-order function over these arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

SRID_WGS84 = 4326

# Member types a geometry (not a GeometryCollection) may have, with the
# nesting depth of their coordinates.
COORDINATE_DEPTH = {"Point": 1, "LineString": 2, "MultiPoint": 2, "Polygon": 3,
                    "MultiLineString": 3, "MultiPolygon": 4}

_DOUBLE_ARRAYS = {1: "array<double>", 2: "array<array<double>>",
                  3: "array<array<array<double>>>", 4: "array<array<array<array<double>>>>"}


def parse_geojson(text: Column) -> Column:
    """The JSON text as a VARIANT, null when it is null or not valid JSON."""
    return F.try_parse_json(text)


def geometry_type(geom: Column) -> Column:
    """The ``type`` member of a parsed geometry object."""
    return F.try_variant_get(geom, "$.type", "string")


def _coords(geom: Column, depth: int) -> Column:
    return F.try_variant_get(geom, "$.coordinates", _DOUBLE_ARRAYS[depth])


def _xy(vertex: Column) -> Column:
    return F.slice(vertex, 1, 2)


def _ring(ring: Column) -> Column:
    return F.transform(ring, _xy)


def geometry_parts(geom: Column) -> Column:
    """Normalised ``parts`` of a parsed non-collection geometry; third coordinates dropped.

    Null when the type is not one of COORDINATE_DEPTH, or the coordinates are
    missing, of another depth, or empty at any level (a ring or a vertex
    with fewer than two numbers included).
    """
    t = geometry_type(geom)
    point, line, poly, multi = _coords(geom, 1), _coords(geom, 2), _coords(geom, 3), _coords(geom, 4)
    parts = (F.when(t == "Point", F.array(F.array(F.array(_xy(point)))))
             .when(t == "LineString", F.array(F.array(_ring(line))))
             .when(t == "MultiPoint", F.transform(line, lambda p: F.array(F.array(_xy(p)))))
             .when(t == "Polygon", F.array(F.transform(poly, _ring)))
             .when(t == "MultiLineString", F.transform(poly, lambda ln: F.array(_ring(ln))))
             .when(t == "MultiPolygon", F.transform(multi, lambda pg: F.transform(pg, _ring))))
    return F.when(_non_empty(parts), parts)


def _non_empty(parts: Column) -> Column:
    def ring_ok(r):
        return (F.size(r) > 0) & F.forall(
            r, lambda v: (F.size(v) == 2) & v[0].isNotNull() & v[1].isNotNull())
    return (F.size(parts) > 0) & F.forall(
        parts, lambda p: (F.size(p) > 0) & F.forall(p, ring_ok))


def vertex_count(parts: Column) -> Column:
    """Number of coordinate positions, closing positions of rings included."""
    return F.aggregate(F.flatten(parts), F.lit(0), lambda acc, r: acc + F.size(r))


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of a ring (closing position included or not).

    Positions count from the ring's first one: products of whole coordinates
    would lose the digits that a small ring's area is made of.
    """
    n = F.size(ring)

    def cross(i):
        here, there = ring[i], F.element_at(ring, (i + 1) % n + 1)
        return ((here[0] - ring[0][0]) * (there[1] - ring[0][1])) - ((there[0] - ring[0][0]) * (here[1] - ring[0][1]))

    twice = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), lambda acc, i: acc + cross(i))
    return F.when(n > 0, F.abs(twice) / 2.0).otherwise(F.lit(0.0))


def polygonal_area(parts: Column) -> Column:
    """Sum over parts of outer-ring area minus hole areas (parts that overlap count twice)."""
    def part_area(p):
        holes = F.aggregate(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), F.lit(0.0),
                            lambda acc, r: acc + ring_area(r))
        return ring_area(p[0]) - holes
    return F.aggregate(parts, F.lit(0.0), lambda acc, p: acc + part_area(p))


def area(geom_type: Column, parts: Column) -> Column:
    """Planar area: polygonal area for (Multi)Polygons, zero for points and lines."""
    return F.when(geom_type.isin("Polygon", "MultiPolygon"), polygonal_area(parts)).otherwise(0.0)


def bounding_box(parts: Column) -> list[Column]:
    """xmin, ymin, xmax, ymax over every vertex."""
    vs = F.flatten(F.flatten(parts))
    xs = F.transform(vs, lambda v: v[0])
    ys = F.transform(vs, lambda v: v[1])
    return [F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax")]


def geometry_json(geom_type: Column, parts: Column) -> Column:
    """GeoJSON text of a normalised geometry (the inverse of ``geometry_parts``)."""
    coords = (F.when(geom_type == "Point", F.to_json(parts[0][0][0]))
              .when(geom_type == "LineString", F.to_json(parts[0][0]))
              .when(geom_type == "MultiPoint", F.to_json(F.transform(parts, lambda p: p[0][0])))
              .when(geom_type == "Polygon", F.to_json(parts[0]))
              .when(geom_type == "MultiLineString", F.to_json(F.transform(parts, lambda p: p[0])))
              .otherwise(F.to_json(parts)))
    return F.concat(F.lit('{"type":"'), geom_type, F.lit('","coordinates":'), coords, F.lit("}"))


# ---------------------------------------------------------------------------
# Point-in-zone lookup
# ---------------------------------------------------------------------------

def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per ring edge of every zone: rank, borough, part, x1, y1, x2, y2.

    ``zones`` has rank (lower wins), borough and parts. The edge after the
    last vertex goes back to the first, so unclosed rings are closed too.
    """
    rings = (zones.select("rank", "borough", F.posexplode("parts").alias("part", "rings"))
             .select("rank", "borough", "part", F.explode("rings").alias("ring")))
    n = F.size("ring")
    return (rings.select("rank", "borough", "part", "ring",
                         F.explode(F.sequence(F.lit(0), n - 1)).alias("i"))
            .select("rank", "borough", "part",
                    F.col("ring")[F.col("i")][0].alias("x1"), F.col("ring")[F.col("i")][1].alias("y1"),
                    F.element_at("ring", (F.col("i") + 1) % n + 1)[0].alias("x2"),
                    F.element_at("ring", (F.col("i") + 1) % n + 1)[1].alias("y2")))


class ZoneIndex:
    """Horizontal-strip index over the zone edges for point-in-polygon lookup.

    The zones' latitude range is cut into ``n_strips`` strips, and each strip
    row lists the edges whose latitude range meets it. A point joins to its
    strip and is tested against that strip's edges only: it lies strictly
    inside a zone part when a ray to +x crosses the part's rings an odd
    number of times and it is on none of the zone's edges. The first zone in
    rank order that holds the point gives its borough.

    The strip table grows with the zone map, never with the points; it is
    broadcast only while its edge entries stay under ``broadcast_limit``,
    and joined by shuffle otherwise.
    """

    def __init__(self, zones: DataFrame, n_strips: int = 4096, broadcast_limit: int = 5_000_000):
        edges = zone_edges(zones)
        lo_y, hi_y = edges.agg(F.min(F.least("y1", "y2")), F.max(F.greatest("y1", "y2"))).first()
        self.y0 = float(lo_y) if lo_y is not None else 0.0
        span = (float(hi_y) - self.y0) if hi_y is not None else 0.0
        self.height = span / n_strips if span > 0 else 1.0
        entries = edges.select(
            F.struct("rank", "borough", "part", "x1", "y1", "x2", "y2").alias("e"),
            F.explode(F.sequence(self._strip(F.least("y1", "y2")),
                                 self._strip(F.greatest("y1", "y2")))).alias("strip"))
        # Built once from the zone map and kept, so every lookup reads the stored table.
        self.strips = cut_lineage(entries.groupBy("strip").agg(F.collect_list("e").alias("edges")))
        n_entries = self.strips.agg(F.sum(F.size("edges"))).first()[0] or 0
        self.broadcast = n_entries <= broadcast_limit

    def _strip(self, y: Column) -> Column:
        return F.floor((y - F.lit(self.y0)) / F.lit(self.height)).cast("bigint")

    def label(self, points: DataFrame, x: str, y: str, out: str, missing: str = "NA") -> DataFrame:
        """Add column ``out``: borough of the first zone strictly holding (x, y), else ``missing``."""
        strips = self.strips.withColumnRenamed("strip", f"_{out}_strip").withColumnRenamed("edges", f"_{out}_edges")
        if self.broadcast:
            strips = F.broadcast(strips)
        keyed = points.withColumn(f"_{out}_key", self._strip(F.col(y)))
        joined = keyed.join(strips, keyed[f"_{out}_key"] == strips[f"_{out}_strip"], "left")
        borough = _first_holder(F.col(f"_{out}_edges"), F.col(x), F.col(y))
        at_origin = (F.col(x) == 0) & (F.col(y) == 0)
        label = F.when(at_origin, F.lit(missing)).otherwise(F.coalesce(borough, F.lit(missing)))
        return joined.withColumn(out, label).drop(f"_{out}_key", f"_{out}_strip", f"_{out}_edges")


def _first_holder(edges: Column, x: Column, y: Column) -> Column:
    """Borough of the lowest-ranked zone strictly holding (x, y) among ``edges``; null if none."""
    def cross(e):
        # > 0 when (x, y) is left of the edge directed from (x1, y1) to (x2, y2).
        return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])

    def on_edge(e):
        return ((cross(e) == 0)
                & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
                & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"])))

    def crosses_ray(e):
        upward = (e["y1"] <= y) & (e["y2"] > y) & (cross(e) > 0)
        downward = (e["y2"] <= y) & (e["y1"] > y) & (cross(e) < 0)
        return upward | downward

    # One pass over the strip's edges keeps the few that matter to this point.
    hits = F.filter(edges, lambda e: crosses_ray(e) | on_edge(e))
    on_ranks = F.transform(F.filter(hits, on_edge), lambda e: e["rank"])
    keys = F.transform(F.filter(hits, crosses_ray),
                       lambda e: F.struct(e["rank"].alias("rank"), e["part"].alias("part"),
                                          e["borough"].alias("borough")))
    holding = F.filter(F.array_distinct(keys),
                       lambda k: (F.size(F.filter(keys, lambda q: q == k)) % 2 == 1)
                       & ~F.array_contains(on_ranks, k["rank"]))
    return F.array_min(holding)["borough"]
