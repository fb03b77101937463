"""Approximate aggregates against exact answers; site clusters against union-find."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from curbside.operators import clusters, sketches
from curbside.operators.star import with_keys
from curbside.plans import common


def test_distinct_locations_within_five_percent(spark, data_root):
    keyed = with_keys(common.enriched(spark, f"{data_root}/sf0.01")).withColumn("created_date", F.to_date("created_ts"))
    approx = {(r["zip"], r["year_month"]): r for r in sketches.approx_distinct_locations(keyed).collect()}
    exact = (
        keyed.where(F.col("created_date").isNotNull())
        .groupBy("zip", F.date_format("created_date", "yyyy-MM").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("location_key").alias("d"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[(r["zip"], r["year_month"])]
        assert got["requests"] == r["n"]
        assert abs(got["distinct_locations"] - r["d"]) <= 0.05 * r["d"]


def test_heavy_hitters_bounds(spark, data_root):
    fact = with_keys(common.cleaned(spark, f"{data_root}/sf0.01"))
    n = fact.count()
    got = {r["location_key"]: r["est_requests"] for r in sketches.heavy_hitters(fact).collect()}
    exact = {r[0]: r[1] for r in fact.where(F.col("location_key").isNotNull()).groupBy("location_key").count().collect()}
    assert len(got) <= 20
    for k, c in exact.items():
        if c > 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def union_find_clusters(keys_counts):
    parent = {k: k for k in keys_counts}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    cells = {}
    for k in keys_counts:
        lat, lon = k.split(",")
        cells[(round(float(lat) * 10000), round(float(lon) * 10000))] = k
    for (y, x), k in cells.items():
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                other = cells.get((y + dy, x + dx))
                if other and other != k:
                    a, b = find(k), find(other)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    groups = {}
    for k in keys_counts:
        groups.setdefault(find(k), []).append(k)
    return {
        min(ks): (len(ks), sum(keys_counts[x] for x in ks)) for ks in groups.values() if len(ks) >= 2
    }


def test_site_clusters_match_union_find(spark, data_root):
    fact = with_keys(common.cleaned(spark, f"{data_root}/sf0.01"))
    coords = fact.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    counts = {r[0]: r[1] for r in coords.groupBy("location_key").count().collect()}
    expected = union_find_clusters(counts)
    got = {r["cluster_id"]: (r["n_keys"], r["requests"]) for r in clusters.repeat_site_clusters(fact).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # A 200-key diagonal chain: one cluster, found in a few rounds.
    rows = [(45 + i / 10000, -121 - i / 10000) for i in range(200)]
    fact = with_keys(
        spark.createDataFrame(rows, "latitude double, longitude double").withColumns(
            {"location": F.lit("x"), "violation_location": F.lit("Alley"), "dump_description": F.lit("Tires")}
        )
    )
    keys = [r[0] for r in fact.select("location_key").collect()]
    got = clusters.repeat_site_clusters(fact).collect()
    assert len(got) == 1 and got[0]["n_keys"] == 200 and got[0]["cluster_id"] == min(keys)


def test_only_tile_borders_reach_the_graph(spark, monkeypatch):
    """Two chains, one within a tile of the grid and one across a corner of four tiles."""
    whole, edges = clusters.connected_components, []
    monkeypatch.setattr(clusters, "connected_components", lambda df: edges.append(df.count()) or whole(df))
    tile = clusters.TILE
    cells = [(10 * tile + 5, 10 * tile + 5 + i) for i in range(100)] + [(20 * tile + i, 20 * tile - i) for i in range(-50, 50)]
    rows = [(f"{y / 10_000},{x / 10_000}", y / 10_000, x / 10_000) for y, x in cells]
    got = clusters.repeat_site_clusters(spark.createDataFrame(rows, "location_key string, latitude double, longitude double")).collect()
    assert sorted(map(tuple, got)) == sorted((min(r[0] for r in part), 100, 100) for part in (rows[:100], rows[100:]))
    assert len(edges) == 1 and 0 < edges[0] <= 4
