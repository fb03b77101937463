"""Point-in-polygon enrichment: holes, shared edges, overlaps, brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from curbside.operators import spatial
from curbside.plans import common

ZONE_SCHEMA = "boundary_id long, layer string, zone_id string, rings array<array<struct<x: double, y: double>>>"


def square(x0, y0, size):
    return [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]


def ring(points):
    return [{"x": x, "y": y} for x, y in points]


def zones(spark):
    rows = [
        # A with a hole filled by the enclave C; B shares A's right edge.
        (1, "zip", "99101", [ring(square(0.0, 0.0, 1.0)), ring(square(0.25, 0.25, 0.5))]),
        (2, "zip", "99102", [ring(square(1.0, 0.0, 1.0))]),
        (3, "zip", "99103", [ring(square(0.3, 0.3, 0.2))]),
        # A second, detached part of 99102, and a sliver overlapping A and B.
        (4, "zip", "99102", [ring(square(5.0, 5.0, 1.0))]),
        (5, "zip", "99100", [ring(square(0.9, 0.9, 0.2))]),
    ]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def locate(spark, points):
    df = spark.createDataFrame(points, "id int, latitude double, longitude double")
    out = spatial.locate(df, zones(spark), ("zip",), cell=0.37)
    return {r["id"]: r["zip_zone"] for r in out.collect()}


def test_hole_enclave_outside_and_parts(spark):
    got = locate(
        spark,
        [
            (1, 0.1, 0.1),  # in A outside the hole
            (2, 0.3, 0.3),  # in the hole: not A; the edge of enclave C (its lower-left corner)
            (3, 0.4, 0.4),  # inside the enclave
            (4, 0.6, 0.6),  # in the hole, outside the enclave
            (5, 5.5, 5.5),  # detached part of 99102
            (6, 3.0, 3.0),  # nowhere
            (7, None, 0.5),  # no point
        ],
    )
    assert got[1] == "99101"
    assert got[3] == "99103"
    assert got[4] is None
    assert got[5] == "99102"
    assert got[6] is None and got[7] is None


def test_shared_edge_gets_exactly_one_zone(spark):
    got = locate(spark, [(1, 0.5, 1.0), (2, 0.25, 1.0)])
    assert got[1] in ("99101", "99102") and got[2] in ("99101", "99102")


def test_overlap_takes_smallest_zone_id(spark):
    assert locate(spark, [(1, 0.95, 0.95)])[1] == "99100"


def test_cells_without_edges_need_no_test(spark):
    lookup = spatial.zone_lookup(zones(spark), ("zip",), 0.07).selectExpr("_cell_x", "_cell_y", "inline(_candidates)").collect()
    whole = {(r["_cell_x"], r["_cell_y"]): r["zone_id"] for r in lookup if r["whole"]}
    # In A; in the enclave; in the hole but outside the enclave; cut by the outline.
    assert whole[1, 1] == "99101" and whole[5, 5] == "99103" and (9, 9) not in whole and (0, 0) not in whole
    assert all(r["whole"] == (not r["rings"]) for r in lookup)
    points = [(i, (i % 40) * 0.0301, (i // 40) * 0.0507) for i in range(1600)]
    df = spark.createDataFrame(points, "id int, latitude double, longitude double")
    fine, coarse = ({tuple(r) for r in spatial.locate(df, zones(spark), ("zip",), cell=c).collect()} for c in (0.07, 3.0))
    assert fine == coarse


def test_impute_zip_keeps_given_and_rows(spark):
    df = spark.createDataFrame(
        [("a", "99999", 0.1, 0.1), ("b", None, 0.1, 0.1), ("c", None, 3.0, 3.0), ("d", None, None, None)],
        "service_request_number string, zip_code string, latitude double, longitude double",
    )
    out = {r["service_request_number"]: (r["zip"], r["zip_source"]) for r in spatial.impute_zip(df, zones(spark)).collect()}
    assert out == {
        "a": ("99999", "given"),
        "b": ("99101", "imputed"),
        "c": (None, "missing"),
        "d": (None, "missing"),
    }


def inside(ring_, px, py):
    n, hits = len(ring_), 0
    for i in range(n):
        a, b = ring_[i], ring_[(i + 1) % n]
        if (a["y"] > py) != (b["y"] > py) and px < (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]:
            hits += 1
    return hits % 2 == 1


def test_matches_brute_force_on_stored_boundaries(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    z = common.zones(spark, data_dir)
    clean = common.cleaned(spark, data_dir).where(F.col("latitude").isNotNull())
    located = spatial.locate(clean, z, ("zip", "council_district", "police_precinct")).collect()
    polygons = [r.asDict(recursive=True) for r in z.collect()]
    for r in located:
        for layer in ("zip", "council_district", "police_precinct"):
            hits = [
                p["zone_id"]
                for p in polygons
                if p["layer"] == layer
                and inside(p["rings"][0], r["longitude"], r["latitude"])
                and not any(inside(h, r["longitude"], r["latitude"]) for h in p["rings"][1:])
            ]
            assert r[f"{layer}_zone"] == (min(hits) if hits else None)


def test_spatial_join_is_broadcast_without_cartesian(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    out = spatial.impute_zip(common.cleaned(spark, data_dir), common.zones(spark, data_dir))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
