"""Geometries as well-known text, for comparisons with the JTS library on Spark's class path."""

from __future__ import annotations


def wkt(shape) -> str:
    """The text of (type, parts)."""
    kind, parts = shape

    def ring(positions):
        return "(" + ", ".join(f"{x} {y}" for x, y in positions) + ")"

    if kind in ("Point", "LineString"):
        return kind + ring(parts[0][0])
    if kind in ("MultiPoint", "MultiLineString"):
        return f"{kind}({', '.join(ring(part[0]) for part in parts)})"
    polygons = ", ".join("(" + ", ".join(map(ring, part)) + ")" for part in parts)
    return kind + (f"({polygons})" if kind == "MultiPolygon" else polygons)
