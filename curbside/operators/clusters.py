"""Repeat dump-site clusters: connected components of grid-adjacent location keys.

Coordinate location keys ('lat,lon' at 4 decimals) sit on a grid of
0.0001-degree cells; two keys are adjacent when their cells differ by at
most one step in each direction.  Clusters are the connected components of
that relation.

The grid is cut into tiles of bounded size.  Keys that are linked within a tile are
joined there, each tile on its own, and stand for one site from then on.  Only cells at
the border of a tile can link sites of different tiles, so the graph of sites is a small part of
the graph of keys.

Its edges come from an equi-join of each border cell's nine neighbour cells against the
border cells, so a cell meets at most eight neighbours (no all-pairs step).
Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
every round is a few joins and aggregations, the rounds needed grow with
the logarithm of the component size rather than its diameter, and the edge
table is checkpointed each round to cut the lineage.  Vertex ids are the key
texts, so each component converges to a star around its smallest key,
which becomes the cluster id.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.keys import grid_cell
from curbside.session import work_dir
from curbside.sources.export import materialize

# Cells along each side of a tile, which one task holds at a time.
TILE = 256


def coordinate_cells(fact: DataFrame) -> DataFrame:
    """Distinct coordinate keys with their integer grid cells and request counts.

    Coordinate keys are the keys of rows with both coordinates; an address never
    equals one.  A key's cell is its latitude and longitude times 10,000, rounded, which equals
    the cleaned coordinates scaled and rounded half to even, so the cell
    comes from the numbers rather than from parsing the key text.
    """
    counts = fact.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("requests"), F.first(grid_cell(F.col("latitude"))).alias("cy"), F.first(grid_cell(F.col("longitude"))).alias("cx")
    )
    # Written before it is filtered: a filter would move into the scan and clean every coordinate again for itself.
    counts = materialize(counts, work_dir(fact.sparkSession, "coordinate_cells"))
    return counts.where("cy is not null and cx is not null").select(F.col("location_key").alias("key"), "cy", "cx", "requests")


def smallest_linked(cy: np.ndarray, cx: np.ndarray) -> np.ndarray:
    """For each of the cells of one tile: the first of those that it is linked to, itself included."""
    code = (cy % TILE) * (TILE + 1) + cx % TILE  # one empty column parts the rows
    codes, first, cell = np.unique(code, return_index=True, return_inverse=True)
    at = np.full((TILE + 1) * (TILE + 1) + 1, -1)
    at[codes] = first
    near = [(first, at[codes + step]) for step in (1, TILE, TILE + 1, TILE + 2)]
    a, b = (np.concatenate(ends) for ends in zip(*near))
    a, b = a[b >= 0], b[b >= 0]
    root = np.arange(len(cy))
    # Each round, every root with a smaller neighbour joins one, which leaves at most half of them.
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root[first[cell]]


def tile_sites(cells: DataFrame) -> DataFrame:
    """``cells`` with the ``site`` of each key: the smallest key that it is linked to within its tile."""

    def label(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("key", ignore_index=True)
        return tile.assign(site=tile["key"].to_numpy()[smallest_linked(tile["cy"].to_numpy(), tile["cx"].to_numpy())])

    tile = [F.expr(f"{c} - pmod({c}, {TILE})") for c in ("cy", "cx")]
    return cells.groupBy(*tile).applyInPandas(label, "key string, cy long, cx long, requests long, site string")


def adjacency(cells: DataFrame) -> DataFrame:
    """Undirected edges (src < dst) between keys in neighbouring cells."""
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    probes = cells.select(F.col("key").alias("src"), "cy", "cx", F.explode(offsets).alias("o")).select(
        "src", (F.col("cy") + F.col("o.dy")).alias("ny"), (F.col("cx") + F.col("o.dx")).alias("nx")
    )
    targets = cells.select(F.col("key").alias("dst"), F.col("cy").alias("ny"), F.col("cx").alias("nx"))
    edges = probes.join(targets, ["ny", "nx"]).where(F.col("src") < F.col("dst"))
    return edges.select("src", "dst").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from its larger end u to its smaller end v.
    oriented = edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(m, "u")
    to_min = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = joined.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return (
        to_min.unionByName(centre)
        .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest vertex.

    Edges are stored smaller end first, so that holds exactly when no vertex
    is both a centre (src) and a leaf (dst) and no leaf has two centres.
    """
    ends = edges.select(F.col("src").alias("v"), F.lit(1).alias("as_src"), F.lit(0).alias("as_dst")).unionByName(
        edges.select(F.col("dst").alias("v"), F.lit(0).alias("as_src"), F.lit(1).alias("as_dst"))
    )
    per_vertex = ends.groupBy("v").agg(F.max("as_src").alias("s"), F.sum("as_dst").alias("d"))
    bad = per_vertex.where(((F.col("s") == 1) & (F.col("d") > 0)) | (F.col("d") > 1))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex with an edge; component = smallest vertex.

    Each round's edge table is written to the shared work folder, which cuts
    the lineage (a lost executor replays one round, not all of them).
    """
    base = work_dir(edges.sparkSession, "connected_components")
    current = materialize(edges, f"{base}/round=0")
    for round_no in itertools.count(1):
        current = materialize(_small_star(_large_star(current)), f"{base}/round={round_no}")
        if _is_star_forest(current):
            break
    members = current.select(F.col("dst").alias("vertex"), F.col("src").alias("component"))
    centres = current.select(F.col("src").alias("vertex"), F.col("src").alias("component")).distinct()
    return members.unionByName(centres)


def repeat_site_clusters(fact: DataFrame) -> DataFrame:
    """Clusters of two or more adjacent coordinate keys with their request totals."""
    cells = materialize(tile_sites(coordinate_cells(fact)), work_dir(fact.sparkSession, "tile_sites"))
    border = cells.where(" or ".join(f"pmod({c}, {TILE}) in (0, {TILE - 1})" for c in ("cy", "cx")))
    components = connected_components(adjacency(border.select(F.col("site").alias("key"), "cy", "cx")))
    sites = cells.groupBy("site").agg(F.count(F.lit(1)).alias("n_keys"), F.sum("requests").alias("requests"))
    joined = sites.join(components.withColumnRenamed("vertex", "site"), "site", "left")
    return joined.groupBy(F.coalesce("component", "site").alias("cluster_id")).agg(
        F.sum("n_keys").alias("n_keys"), F.sum("requests").cast("long").alias("requests")
    ).where(F.col("n_keys") >= 2)
