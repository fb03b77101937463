"""Point-in-polygon enrichment: ZIP, council district and precinct from boundaries.

Spark has no spatial index, so the boundary table is turned into a grid
lookup: one row per grid cell holding every polygon whose bounding box
touches the cell.  Each point computes its one cell and joins that lookup
on the cell key.  A cell that no edge of a polygon reaches lies wholly inside
or outside it, which the lookup says; only in the others is containment
tested for each point, with higher-order functions.

Because every point matches exactly one lookup row, the join never
multiplies rows and needs no row identity or join-back.  The lookup is
broadcast after a size check (the join then runs map-side, immune to a hot
coordinate); above the bound it is a shuffled join on the cell key, which
AQE's skew handling splits when one cell holds many points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.geometry import edge_in_box_sql, on_edge_sql, polygon_contains_sql

# Bounds on the grid cell size in degrees when it is derived from the data.
MIN_CELL_DEGREES = 0.0005
MAX_CELL_DEGREES = 1.0
# Bound on the broadcast lookup, counted in stored vertices (16 bytes each,
# plus object overhead once deserialised on an executor).
DEFAULT_MAX_BROADCAST_VERTICES = 2_000_000

# Cells are made smaller than their first size, so that few are cut by an edge,
# as long as there are at most so many.
CELL_PARTS, MAX_CELLS = (16, 8, 4, 2), 100_000

_CX, _CY, _CANDS = "_cell_x", "_cell_y", "_candidates"


def cell_size(zones: DataFrame, layers: tuple[str, ...]) -> float:
    """Grid cell size: half the median polygon extent, within fixed bounds.

    Cells near the typical polygon size keep each polygon in a handful of
    cells (little replication) and each cell to a handful of candidates.
    """
    outline = F.col("rings")[0]
    xs = F.transform(outline, lambda p: p["x"])
    ys = F.transform(outline, lambda p: p["y"])
    extent = F.greatest(F.array_max(xs) - F.array_min(xs), F.array_max(ys) - F.array_min(ys))
    median = (
        zones.where(F.col("layer").isin(*layers))
        .agg(F.percentile_approx(extent, 0.5, 1000))
        .first()[0]
    )
    if not median:
        return MAX_CELL_DEGREES
    return float(min(MAX_CELL_DEGREES, max(MIN_CELL_DEGREES, median / 2)))


def lookup_cell_size(zones: DataFrame, layers: tuple[str, ...], max_vertices: int) -> float:
    """Grid cell size for the lookup: the smallest part of ``cell_size`` with a bounded number of cells and stored vertices."""
    coarse = cell_size(zones, layers)
    outline = F.col("rings")[0]
    xs = F.transform(outline, lambda p: p["x"])
    ys = F.transform(outline, lambda p: p["y"])
    boxes = zones.where(F.col("layer").isin(*layers)).select(
        (F.array_max(xs) - F.array_min(xs)).alias("w"),
        (F.array_max(ys) - F.array_min(ys)).alias("h"),
        F.size(F.flatten("rings")).alias("v"),
    )
    n, area, sides, vertices, cut = boxes.agg(
        F.count("w"), F.sum(F.expr("w * h")), F.sum(F.expr("w + h")), F.sum("v"), F.sum(F.expr("v * (w + h)"))
    ).first()
    for parts in CELL_PARTS if n else ():
        cell = coarse / parts
        if area / cell**2 + sides / cell + n <= MAX_CELLS and 4 * (cut / cell + vertices) <= max_vertices:
            return cell
    return coarse


def zone_lookup(zones: DataFrame, layers: tuple[str, ...], cell: float) -> DataFrame:
    """Grid lookup: (_cell_x, _cell_y) -> array of candidate polygons of ``layers``.

    ``whole`` marks those that contain the whole cell; they are stored without rings.
    """
    outline = F.col("rings")[0]
    xs = F.transform(outline, lambda p: p["x"])
    ys = F.transform(outline, lambda p: p["y"])
    boxed = zones.where(F.col("layer").isin(*layers)).select(
        "layer",
        "zone_id",
        "rings",
        F.array_min(xs).alias("minx"),
        F.array_max(xs).alias("maxx"),
        F.array_min(ys).alias("miny"),
        F.array_max(ys).alias("maxy"),
    )
    step = F.lit(cell)
    cells = boxed.select(
        "*",
        F.explode(
            F.sequence(F.floor(F.col("minx") / step), F.floor(F.col("maxx") / step))
        ).alias(_CX),
    ).select(
        "*",
        F.explode(
            F.sequence(F.floor(F.col("miny") / step), F.floor(F.col("maxy") / step))
        ).alias(_CY),
    )
    # A little more than the cell, as the cell of a point is rounded.
    reach = {side: f"(({name} + {end}) * {cell!r}D)" for side, name, end in (
        ("x0", _CX, "-1e-6D"), ("x1", _CX, "1.000001D"), ("y0", _CY, "-1e-6D"), ("y1", _CY, "1.000001D")
    )}
    cut = cells.withColumn("cut", F.expr(edge_in_box_sql("rings", **reach)))
    middle = [f"(({name} + 0.5D) * {cell!r}D)" for name in (_CX, _CY)]
    cut = cut.withColumn("whole", F.expr(f"NOT cut AND {polygon_contains_sql('rings', *middle)}")).where("cut OR whole")
    stored = F.when(F.col("cut"), F.col("rings")).otherwise(F.slice("rings", 1, 0)).alias("rings")
    return cut.groupBy(_CX, _CY).agg(
        F.collect_list(
            F.struct("layer", "zone_id", stored, "minx", "maxx", "miny", "maxy", "whole")
        ).alias(_CANDS)
    )


def _lookup_side(lookup: DataFrame, max_vertices: int) -> DataFrame:
    stored = lookup.select(
        F.aggregate(
            F.col(_CANDS),
            F.lit(0).cast("long"),
            lambda acc, c: acc + F.size(F.flatten(c["rings"])).cast("long"),
        ).alias("v")
    ).agg(F.coalesce(F.sum("v"), F.lit(0))).first()[0]
    return F.broadcast(lookup) if stored <= max_vertices else lookup


def containing_zones(layer: str, px: str, py: str, edges: bool = False) -> Column:
    """The zone_ids of ``layer`` among the candidates that contain the point, or with ``edges`` touch it."""
    box = (
        f"{px} >= c.minx AND {px} <= c.maxx "
        f"AND {py} >= c.miny AND {py} <= c.maxy"
    )
    inside = polygon_contains_sql("c.rings", px, py)
    if edges:
        inside = f"({inside} OR {on_edge_sql('c.rings', px, py)})"
    return F.expr(f"transform(filter({_CANDS}, c -> c.layer = '{layer}' AND (c.whole OR ({box} AND {inside}))), c -> c.zone_id)")


def locate(
    df: DataFrame,
    zones: DataFrame,
    layers: tuple[str, ...],
    lat: str = "latitude",
    lon: str = "longitude",
    when: Column | None = None,
    cell: float | None = None,
    max_broadcast_vertices: int = DEFAULT_MAX_BROADCAST_VERTICES,
    every: bool = False,
    edges: bool = False,
) -> DataFrame:
    """Add ``<layer>_zone`` for each layer: the containing zone_id, the smallest if there are several, or null.

    With ``every``, add ``<layer>_zones`` instead: all containing zone_ids.
    A point on an edge is in one of the zones that share it; with ``edges``, in all of them.

    Only rows with both coordinates (and ``when``, if given) look up a
    cell; the others join nothing and get nulls.  Row count is unchanged.
    ``cell`` (degrees) defaults to a size derived from the polygons.
    """
    if cell is None:
        cell = lookup_cell_size(zones, layers, max_broadcast_vertices)
    lookup = _lookup_side(zone_lookup(zones, layers, cell), max_broadcast_vertices)
    has_point = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    if when is not None:
        has_point = has_point & when
    step = F.lit(cell)
    keyed = df.withColumns(
        {
            _CX: F.when(has_point, F.floor(F.col(lon) / step)),
            _CY: F.when(has_point, F.floor(F.col(lat) / step)),
        }
    )
    joined = keyed.join(lookup, [_CX, _CY], "left")
    # Refer to the coordinates by name inside the lambdas.
    px, py = f"`{lon}`", f"`{lat}`"
    found = {layer: containing_zones(layer, px, py, edges) for layer in layers}
    if every:
        out = joined.withColumns({f"{layer}_zones": zones_ for layer, zones_ in found.items()})
    else:
        out = joined.withColumns({f"{layer}_zone": F.array_min(zones_) for layer, zones_ in found.items()})
    return out.drop(_CX, _CY, _CANDS)


def impute_zip(clean: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Cleaned rows plus ``zip_before``, ``zip`` and ``zip_source``.

    A non-null cleaned ZIP stays ('given'); otherwise the ZIP polygon that
    contains the point ('imputed', smallest zone_id if several); else null
    ('missing').  No row is dropped.
    """
    needs = F.col("zip_code").isNull()
    located = locate(clean, zones, ("zip",), when=needs, **kw)
    zone = F.col("zip_zone")
    return located.withColumns(
        {
            "zip_before": F.col("zip_code"),
            "zip": F.coalesce(F.col("zip_code"), zone),
            "zip_source": F.when(F.col("zip_code").isNotNull(), "given")
            .when(zone.isNotNull(), "imputed")
            .otherwise("missing"),
        }
    ).drop("zip_zone")


def zip_imputation(clean: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """The ZIP imputation report: one row per cleaned row."""
    return impute_zip(clean, zones, **kw).select(
        "service_request_number", "latitude", "longitude", "zip_before", "zip", "zip_source"
    )


def impute_district_precinct(clean_unfilled: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Fill missing council district and precinct from their boundary layers.

    ``clean_unfilled`` is the cleaned table before placeholders replace
    nulls, so a missing precinct is still null here.
    """
    needs = F.col("council_district").isNull() | F.col("police_precinct").isNull()
    located = locate(clean_unfilled, zones, ("council_district", "police_precinct"), when=needs, **kw)
    dz = F.col("council_district_zone").try_cast("double")
    district_zone = F.when(dz == F.floor(dz), dz.try_cast("long"))
    pz = F.col("police_precinct_zone")

    def source(given: Column, zone: Column) -> Column:
        return F.when(given.isNotNull(), "given").when(zone.isNotNull(), "imputed").otherwise("missing")

    filled = {
        "council_district": F.coalesce(F.col("council_district"), district_zone),
        "district_source": source(F.col("council_district"), district_zone),
        "police_precinct": F.coalesce(F.col("police_precinct"), pz),
        "precinct_source": source(F.col("police_precinct"), pz),
    }
    return located.withColumns(filled).drop("council_district_zone", "police_precinct_zone")


def points_outside_zones(clean: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Rows with valid coordinates that no ZIP polygon contains."""
    located = locate(clean, zones, ("zip",), **kw)
    return located.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("zip_zone").isNull()
    ).select("service_request_number", "latitude", "longitude", "zip_code")


def zip_conflicts(clean: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Rows whose stated ZIP is none of the ZIP polygons that contain their point, with the smallest of those.

    Where polygons overlap, any of them confirms the stated ZIP.  Points
    outside all polygons say nothing about it and are left out.
    """
    stated = clean.where("zip_code is not null and latitude is not null and longitude is not null")
    inside = F.col("zip_zones")
    located = locate(stated, zones, ("zip",), every=True, **kw)
    # Most rows agree, and then the zones are looked for only once.
    return located.where(~F.array_contains(inside, F.col("zip_code")) & (F.size(inside) > 0)).select(
        "service_request_number", "latitude", "longitude", "zip_code", F.array_min(inside).alias("zip_containing")
    )


def zip_completeness(imputed: DataFrame) -> DataFrame:
    """ZIP completeness before and after imputation, in one aggregate."""
    src = F.col("zip_source")
    figures = imputed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(src == "given").alias("given"),
        F.count_if(src == "imputed").alias("imputed"),
        F.count_if(src == "missing").alias("missing"),
        F.count_if(
            (src == "missing") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        ).alias("missing_with_coordinates"),
    )
    rows = F.col("rows")
    return figures.select(
        "rows",
        "given",
        "imputed",
        "missing",
        F.try_divide(F.col("given") * F.lit(100.0), rows).alias("pct_before"),
        F.try_divide((F.col("given") + F.col("imputed")) * F.lit(100.0), rows).alias("pct_after"),
        "missing_with_coordinates",
    )
