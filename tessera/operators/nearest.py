"""The nearest of many places for every point, exactly and without comparing all pairs.

Points and places are gathered in grid cells about as many as there are
places. For whole cells of points, a search through ever smaller boxes of
places drops every box that cannot hold the nearest place of any point in the
cell; only the places left are compared with the points themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Distances this close to the smallest count as equal to it.
TIE = 1e-12
_FAR_CELL = 2**40  # cells beyond this number are gathered at the edge; boxes are always drawn around their real content


def _box(x: str, y: str) -> list[Column]:
    return [F.min(x).alias("xmin"), F.min(y).alias("ymin"), F.max(x).alias("xmax"), F.max(y).alias("ymax")]


def _cell(value: str, origin: float, size: float) -> Column:
    steps = (F.col(value) - origin) / size
    return F.floor(F.greatest(F.least(steps, F.lit(float(_FAR_CELL))), F.lit(-float(_FAR_CELL))))


def _parent() -> list[Column]:
    """The cell that holds this one, four times as wide and high."""
    return [F.shiftright(c, 2).alias(f"up_{c}") for c in ("cx", "cy")]


def _nearest_boxes(around: DataFrame, boxes: list[DataFrame]) -> DataFrame:
    """(qx, qy, cx, cy): the smallest boxes of places that can hold the nearest place of a point in cell (qx, qy)."""
    low_x, low_y = (F.greatest(F.lit(0.0), F.col(f"{a}min") - F.col(f"q{a}max"), F.col(f"q{a}min") - F.col(f"{a}max")) for a in "xy")
    high_x, high_y = (F.greatest(F.col(f"{a}max") - F.col(f"q{a}min"), F.col(f"q{a}max") - F.col(f"{a}min")) for a in "xy")
    found = around.withColumns({"up_cx": F.lit(0).cast("long"), "up_cy": F.lit(0).cast("long")})
    for level in reversed(boxes):
        pairs = found.join(level, ["up_cx", "up_cy"]).withColumn("least", F.hypot(low_x, low_y))
        surely_within = F.min(F.hypot(high_x, high_y)).over(Window.partitionBy("qx", "qy"))
        near = pairs.withColumn("reach", surely_within).where(F.col("least") <= F.col("reach") * (1 + 1e-9) + TIE)
        found = cut_lineage(near.select(*around.columns, F.col("cx").alias("up_cx"), F.col("cy").alias("up_cy")), "near-boxes")
    return found.select("qx", "qy", F.col("up_cx").alias("cx"), F.col("up_cy").alias("cy"))


def nearest_places(points: DataFrame, places: DataFrame, place_id: str = "place_id") -> DataFrame:
    """(x, y, ``place_id``, distance) for every different point: the nearest place, the smallest id among equally near ones.

    Both inputs have coordinates x and y. Distances are planar, in coordinate
    units, and have no limit. Without places there are no rows.
    """
    spots = cut_lineage(places.groupBy("x", "y").agg(F.min(place_id).alias(place_id)), "places")
    extent = spots.agg(F.count(F.lit(1)).alias("n"), *_box("x", "y")).first()
    width = max(extent["xmax"] - extent["xmin"], extent["ymax"] - extent["ymin"]) if extent["n"] else 0.0
    size = width / math.sqrt(extent["n"]) if width else 1.0
    x0, y0 = (extent["xmin"], extent["ymin"]) if extent["n"] else (0.0, 0.0)

    celled = cut_lineage(spots.withColumns({"cx": _cell("x", x0, size), "cy": _cell("y", y0, size)}), "place-cells")
    boxes = [celled.groupBy("cx", "cy").agg(*_box("x", "y")).select("*", *_parent())]
    for _ in range(math.ceil(math.log(math.sqrt(extent["n"] or 1) + 2, 4)) - 1):
        boxes.append(boxes[-1].groupBy(F.col("up_cx").alias("cx"), F.col("up_cy").alias("cy")).agg(
            F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
        ).select("*", *_parent()))

    asked = cut_lineage(points.select("x", "y").distinct().withColumns(
        {"qx": _cell("x", x0, size), "qy": _cell("y", y0, size)}), "points")
    around = asked.groupBy("qx", "qy").agg(*[c.alias(name) for c, name in zip(_box("x", "y"), ["qxmin", "qymin", "qxmax", "qymax"])])
    near = _nearest_boxes(around, boxes).join(celled.select("cx", "cy", F.col("x").alias("px"), F.col("y").alias("py"), place_id),
                                              ["cx", "cy"])
    compared = asked.join(near, ["qx", "qy"]).withColumn("distance", F.hypot(F.col("x") - F.col("px"), F.col("y") - F.col("py")))
    least = F.min("distance").over(Window.partitionBy("x", "y"))
    nearest = compared.withColumn("least", least).where(F.col("distance") - F.col("least") < TIE)
    best = F.min(F.struct(place_id, "distance")).alias("best")
    return nearest.groupBy("x", "y").agg(best).select("x", "y", "best.*")
