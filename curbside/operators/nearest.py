"""The nearest zone of points that lie in none.

Zone edges and points meet in grid cells.  A point first looks at the edges in its own
cell and the eight around it.  What it finds there is final if nothing outside can
be nearer; otherwise the point goes on to a grid of wider cells.  Most points end in the first
grid, and the last one is as wide as the earth, so every point ends somewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.sizing import broadcast_if_small
from curbside.operators.spatial import cell_size
from curbside.session import work_dir
from curbside.sources.export import materialize

METRES_PER_DEGREE = 111_320.0
# Zones that are this much farther than the nearest one count as equally near.
EQUALLY_NEAR = 1.0
WIDER, WHOLE_EARTH = 8.0, 720.0


def zone_edges(zones: DataFrame, layer: str) -> DataFrame:
    """Every edge of every ring of a layer: zone_id, ax, ay, bx, by."""
    rings = zones.where(F.col("layer") == layer).select("zone_id", F.explode("rings").alias("ring"))
    edges = F.transform(F.sequence(F.lit(0), F.size("ring") - 1), lambda i: F.struct(F.col("ring")[i].alias("a"), F.col("ring")[(i + 1) % F.size("ring")].alias("b")))
    ends = rings.where(F.size("ring") > 0).select("zone_id", F.explode(edges).alias("e"))
    return ends.select("zone_id", *[F.col(f"e.{end}.{c}").alias(f"{end}{c}") for end in "ab" for c in "xy"])


def metres_to_edge() -> Column:
    """Flat distance from (latitude, longitude) to the edge from (ax, ay) to (bx, by)."""
    east = F.lit(METRES_PER_DEGREE) * F.cos(F.radians("latitude"))
    north = F.lit(METRES_PER_DEGREE)
    ax, ay = (F.col("ax") - F.col("longitude")) * east, (F.col("ay") - F.col("latitude")) * north
    dx, dy = (F.col("bx") - F.col("ax")) * east, (F.col("by") - F.col("ay")) * north
    along = F.coalesce(F.try_divide(-(ax * dx + ay * dy), dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(ax + along * dx, ay + along * dy)


def _cells(low: Column, high: Column, cell: float) -> Column:
    return F.explode(F.sequence(F.floor(low / cell), F.floor(high / cell)))


def nearest_zones(points: DataFrame, zones: DataFrame, layer: str = "zip") -> DataFrame:
    """For distinct ``points`` (latitude, longitude): nearest_zone and distance_m.

    Without any zone in the layer, no point has a row.
    """
    edges, cell = zone_edges(zones, layer), cell_size(zones, (layer,))
    folder, found = work_dir(points.sparkSession, "nearest_zones"), []
    while True:
        at_x = edges.select("*", _cells(F.least("ax", "bx"), F.greatest("ax", "bx"), cell).alias("cx"))
        placed = broadcast_if_small(at_x.select("*", _cells(F.least("ay", "by"), F.greatest("ay", "by"), cell).alias("cy")))
        x, y = F.col("longitude"), F.col("latitude")
        around = points.select(x, y, _cells(x - cell, x + cell, cell).alias("cx")).select("*", _cells(y - cell, y + cell, cell).alias("cy"))
        per_zone = around.join(placed, ["cx", "cy"]).groupBy("latitude", "longitude", "zone_id").agg(F.min(metres_to_edge()).alias("metres"))
        # One entry per zone near the point.
        near = per_zone.groupBy("latitude", "longitude").agg(F.min("metres").alias("distance_m"), F.collect_list(F.struct("zone_id", "metres")).alias("zones"))
        equal = F.filter("zones", lambda z: z["metres"] <= F.col("distance_m") + EQUALLY_NEAR)
        near = near.withColumn("nearest_zone", F.array_min(F.transform(equal, lambda z: z["zone_id"]))).drop("zones")
        if cell >= WHOLE_EARTH:
            found.append(near)
            break
        covered = F.lit(METRES_PER_DEGREE * cell) * F.cos(F.radians("latitude"))
        final = materialize(near.where(F.col("distance_m") + EQUALLY_NEAR <= covered), f"{folder}/cell={len(found)}")
        found.append(final)
        points = materialize(points.join(final, ["latitude", "longitude"], "left_anti"), f"{folder}/left={len(found)}")
        if points.isEmpty():
            break
        cell = min(cell * WIDER, WHOLE_EARTH)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def fill_nearest_zip(outside: DataFrame, zones: DataFrame, limit_m: float = 2000.0) -> DataFrame:
    """ZIPs of requests whose point lies in no ZIP zone: a given one stays, else the nearest within ``limit_m`` metres.

    ``outside`` has service_request_number, latitude, longitude and zip_code;
    points that are no place on earth are left out.
    """
    real = outside.where("abs(latitude) <= 90 and abs(longitude) <= 180")
    near = nearest_zones(real.select("latitude", "longitude").distinct(), zones)
    given, close = F.col("zip_before").isNotNull(), F.col("distance_m") <= limit_m
    joined = real.withColumnRenamed("zip_code", "zip_before").join(broadcast_if_small(near), ["latitude", "longitude"], "left")
    return joined.select(
        "service_request_number",
        "latitude",
        "longitude",
        "zip_before",
        F.col("nearest_zone").alias("nearest_zip"),
        "distance_m",
        F.when(given, F.col("zip_before")).when(close, F.col("nearest_zone")).alias("zip"),
        F.when(given, "given").when(close, "nearest").otherwise("missing").alias("zip_source"),
    )
