"""Polygon containment as Spark SQL higher-order-function expressions.

Rings are ``array<struct<x double, y double>>`` with x = longitude and
y = latitude; a polygon is ``array<ring>`` whose first ring is the outline
and whose later rings are holes.  Containment uses the even-odd crossing
rule with half-open edges, so a point on an edge shared by two polygons is
claimed by exactly one of them.
"""

from __future__ import annotations


def ring_contains_sql(ring: str, px: str, py: str, i: str = "i", acc: str = "acc") -> str:
    """SQL: true when point (px, py) is inside ``ring`` (crossing count is odd).

    Works for closed rings (last vertex repeats the first) and open ones, as
    the edge after the last vertex wraps to the first.
    """
    a = f"{ring}[{i}]"
    b = f"{ring}[({i} + 1) % size({ring})]"
    crosses = (
        f"CASE WHEN ({a}.y > {py}) != ({b}.y > {py}) "
        f"THEN {px} < ({b}.x - {a}.x) * ({py} - {a}.y) / ({b}.y - {a}.y) + {a}.x "
        f"ELSE false END"
    )
    return (
        f"(aggregate(sequence(0, size({ring}) - 1), 0, ({acc}, {i}) -> "
        f"{acc} + CASE WHEN {crosses} THEN 1 ELSE 0 END) % 2 = 1)"
    )


def polygon_contains_sql(rings: str, px: str, py: str) -> str:
    """SQL: inside the outline ``rings[0]`` and inside none of the holes."""
    outline = ring_contains_sql(f"{rings}[0]", px, py, "i0", "a0")
    hole = ring_contains_sql("h", px, py, "i1", "a1")
    holes = f"slice({rings}, 2, size({rings}) - 1)"
    return f"(size({rings}) > 0 AND {outline} AND NOT exists({holes}, h -> {hole}))"


def on_edge_sql(rings: str, px: str, py: str) -> str:
    """SQL: the point lies exactly on an edge of one of ``rings``."""
    a, b = "r[k]", "r[(k + 1) % size(r)]"
    within = " AND ".join(f"{p} BETWEEN least({a}.{c}, {b}.{c}) AND greatest({a}.{c}, {b}.{c})" for p, c in ((px, "x"), (py, "y")))
    level = f"({b}.x - {a}.x) * ({py} - {a}.y) = ({b}.y - {a}.y) * ({px} - {a}.x)"
    return f"exists({rings}, r -> exists(sequence(0, size(r) - 1), k -> {within} AND {level}))"


def edge_in_box_sql(rings: str, x0: str, x1: str, y0: str, y1: str) -> str:
    """SQL: the bounding box of an edge of ``rings`` meets the given box.  If none does, the box is wholly inside or outside."""
    a, b = "r[k]", "r[(k + 1) % size(r)]"
    meets = " AND ".join(
        f"least({a}.{c}, {b}.{c}) <= {high} AND greatest({a}.{c}, {b}.{c}) >= {low}" for c, low, high in (("x", x0, x1), ("y", y0, y1))
    )
    return f"exists({rings}, r -> size(r) > 0 AND exists(sequence(0, size(r) - 1), k -> {meets}))"
