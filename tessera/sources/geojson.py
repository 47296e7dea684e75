"""Reading GeoJSON Features and geometries stored as JSON text, and writing them back.

Features come one per row (position in the FeatureCollection, Feature text);
shapes one geometry per row. Parsing uses Spark's VARIANT type, so a feature
is parsed once and its members are read with typed paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import geometry as geo


def _require(cond, message: str):
    return F.when(~cond, F.raise_error(F.lit(message)))


def scan_features(features: DataFrame, pos: str = "pos", text: str = "feature") -> DataFrame:
    """One row per Feature: pos, v (the parsed Feature), id_json, property_keys,
    geometry_type, parts and vertex_count.

    A Feature without a properties object or a geometry fails the job.
    """
    v = F.parse_json(F.col(text))
    parsed = features.select(F.col(pos).alias("pos"), v.alias("v"))
    props = F.try_variant_get("v", "$.properties", "map<string,variant>")
    geom = F.try_variant_get("v", "$.geometry", "variant")
    # Both checks sit inside an output column, so column pruning cannot drop them.
    checks = F.coalesce(
        _require(props.isNotNull(), "feature without a properties object"),
        _require(geom.isNotNull() & ~F.is_variant_null(geom), "feature without a geometry")).cast("string")
    parts = geo.geometry_parts(geom)
    return parsed.select(
        "pos", "v",
        F.to_json(F.try_variant_get("v", "$.id", "variant")).alias("id_json"),
        F.sort_array(F.map_keys(props)).alias("property_keys"),
        F.coalesce(checks, geo.geometry_type(geom)).alias("geometry_type"),
        parts.alias("parts"),
        geo.vertex_count(parts).alias("vertex_count"))


def _typed_property(name: str, sql_type: str, json_type: str, required: bool):
    value = F.variant_get("v", f"$.properties.{name}", "variant")
    kind = F.schema_of_variant(value)
    ok = kind.isin(*json_type.split("|"))
    if required:
        guard = _require(value.isNotNull() & ok, f"property {name} missing or not of type {json_type}")
    else:
        guard = _require(value.isNull() | F.is_variant_null(value) | ok, f"property {name} not of type {json_type}")
    return F.coalesce(guard.cast(sql_type), F.try_variant_get("v", f"$.properties.{name}", sql_type))


def zone_properties(scanned: DataFrame) -> DataFrame:
    """pos, borough_code (required integer), borough (required string), revision (optional integer)."""
    return scanned.select(
        "pos",
        _typed_property("boroughCode", "int", "BIGINT", True).alias("borough_code"),
        _typed_property("borough", "string", "STRING", True).alias("borough"),
        _typed_property("revision", "int", "BIGINT", False).alias("revision"))


def feature_json(scanned: DataFrame) -> DataFrame:
    """pos and feature_json: the Feature rebuilt from its parts, id only when present."""
    props = F.to_json(F.variant_get("v", "$.properties", "variant"))
    gjson = geo.geometry_json(F.col("geometry_type"), F.col("parts"))
    body = F.concat(F.lit('{"type":"Feature",'),
                    F.when(F.col("id_json").isNotNull(), F.concat(F.lit('"id":'), F.col("id_json"), F.lit(",")))
                    .otherwise(F.lit("")),
                    F.lit('"properties":'), props, F.lit(',"geometry":'), gjson, F.lit("}"))
    return scanned.select("pos", body.alias("feature_json"))


def load_geometries(shapes: DataFrame, id_col: str = "shape_id", text: str = "geometry") -> DataFrame:
    """Parse geometry text: every row with shape_id, layer, type, parts and cause.

    ``cause`` is null for a valid non-collection geometry; collections carry
    the type ``GeometryCollection`` and the cause ``collection``.
    """
    v = geo.parse_geojson(F.col(text))
    t = geo.geometry_type(v)
    parts = geo.geometry_parts(v)
    cause = (F.when(F.col(text).isNull(), F.lit("null geometry"))
             .when(v.isNull(), F.lit("unparseable JSON"))
             .when(t == "GeometryCollection", F.lit("collection"))
             .when(t.isNull() | ~t.isin(*geo.COORDINATE_DEPTH), F.lit("unknown geometry type"))
             .when(parts.isNull(), F.lit("empty or malformed coordinates")))
    return shapes.select(F.col(id_col).alias("shape_id"), *[c for c in shapes.columns if c not in (id_col, text)],
                         t.alias("type"), parts.alias("parts"), cause.alias("cause"), v.alias("v"))


# A number outside strings, and all that stands between it and the number before.
_NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*)'


def collection_members(shapes: DataFrame, id_col: str = "shape_id", text: str = "geometry") -> DataFrame:
    """One row per member of each GeometryCollection: shape_id, pos, type, geometry.

    ``geometry`` is the member's JSON text without the white space between its
    parts; numbers stay as they were written.
    """
    collections = shapes.filter(geo.geometry_type(geo.parse_geojson(F.col(text))) == "GeometryCollection")
    # Spark rewrites numbers when it takes JSON apart, but not texts: numbers go through as marked texts.
    marked = F.regexp_replace(text, _NEXT_NUMBER, '$1"<number>$2"')
    members = F.from_json(marked, "geometries array<string>")["geometries"]
    coll = collections.select(F.col(id_col).alias("shape_id"), F.posexplode(members).alias("pos", "member"))
    return coll.select("shape_id", F.col("pos").cast("int").alias("pos"), F.get_json_object("member", "$.type").alias("type"),
                       F.regexp_replace("member", '"<number>([0-9.eE+-]+)"', "$1").alias("geometry"))
