"""Nearest zones, hot spots, addresses and site periods, against searches over everything.  All rows are made up."""

from __future__ import annotations

import math
import random
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import functions as F

from curbside.operators import address_match, hotspots, nearest, site_periods
from curbside.operators.star import with_keys
from curbside.plans import common, places


def square(zone, x, y, side, layer="zip"):
    ring = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    return (layer, zone, [[{"x": float(a), "y": float(b)} for a, b in ring]])


ZONES = "layer string, zone_id string, rings array<array<struct<x: double, y: double>>>"


def distance(lat, lon, rings):
    east, best = 111_320 * math.cos(math.radians(lat)), math.inf
    for ring in rings:
        for a, b in zip(ring, ring[1:] + ring[:1]):
            ax, ay, bx, by = (a["x"] - lon) * east, (a["y"] - lat) * 111_320, (b["x"] - lon) * east, (b["y"] - lat) * 111_320
            dx, dy = bx - ax, by - ay
            t = 0 if dx == dy == 0 else min(1, max(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))
            best = min(best, math.hypot(ax + t * dx, ay + t * dy))
    return best


def test_nearest_zone_equals_search_over_all(spark):
    rng = random.Random(3)
    zones = [square(f"9{i:04d}", rng.uniform(-122, -121), rng.uniform(45, 46), rng.uniform(0.001, 0.05)) for i in range(40)]
    # Two zones equally near, an enclosed one, and another layer that must not count.
    zones += [square("z2", -120.0, 45.0, 0.01), square("z1", -119.98, 45.0, 0.01), square("d", -130, 10, 1, "council_district")]
    points = [(rng.uniform(44.9, 46.1), rng.uniform(-122.2, -120.8)) for _ in range(120)]
    points += [(45.005, -119.985), (0.0, 0.0), (-89.9, 179.0), (90.0, -180.0), (91.0, 5.0), (45.0, 181.0)]
    rows = [(f"r{i}", lat, lon, "98000" if i % 9 == 0 else None) for i, (lat, lon) in enumerate(points)] + [("r0", *points[0], "98000")]
    table = spark.createDataFrame(rows, "service_request_number string, latitude double, longitude double, zip_code string")
    got = nearest.fill_nearest_zip(table, spark.createDataFrame(zones, ZONES), limit_m=3000).collect()
    assert len(got) == len(rows) - 2
    for r in got:
        by_zone = {z: distance(r["latitude"], r["longitude"], rings) for layer, z, rings in zones if layer == "zip"}
        least = min(by_zone.values())
        assert math.isclose(r["distance_m"], least, rel_tol=1e-9, abs_tol=1e-6)
        assert r["nearest_zip"] == min(z for z, d in by_zone.items() if d <= least + 1)
        want = (r["zip_before"], "given") if r["zip_before"] else (r["nearest_zip"], "nearest") if least <= 3000 else (None, "missing")
        assert (r["zip"], r["zip_source"]) == want


def site_rows(spark, sites):
    """Cleaned requests at (latitude, longitude) pairs, with their keys."""
    rows = [(f"r{i}", lat, lon, "1 MAIN ST", "Alley", "Garbage") for i, (lat, lon) in enumerate(sites)]
    return with_keys(spark.createDataFrame(rows, "id string, latitude double, longitude double, location string, violation_location string, dump_description string"))


def test_hot_spots_equal_formula(spark):
    rng = random.Random(5)
    even = [(45 + i * 0.005 + rng.random() * 0.004, -122 + j * 0.005 + rng.random() * 0.004) for i in range(24) for j in range(24) for _ in range(3)]
    crowd = [(45.06 + rng.random() * 0.01, -121.94 + rng.random() * 0.01) for _ in range(150)]
    busy = [(45.03, -121.9)] * 500  # one address with very many requests
    zones = spark.createDataFrame([square("1", -122, 45, 0.125, "council_district")], ZONES)
    got = hotspots.significant_hot_spots(site_rows(spark, even + crowd + busy + [(47.0, -121.9)]), zones).collect()
    sites = {(round(a * 10_000), round(b * 10_000)) for a, b in even + crowd + busy}
    cells = {}
    for y, x in sites:
        if 450_000 <= y <= 451_250 and -1_220_000 <= x <= -1_218_750:
            cells[y // 50, x // 50] = cells.get((y // 50, x // 50), 0) + 1
    n, m = len(cells), sum(cells.values()) / len(cells)
    s = math.sqrt(sum((c - m) ** 2 for c in cells.values()) / n)
    assert {(r["cell_y"], r["cell_x"]): r["sites"] for r in got} == cells
    for r in got:
        near = [cells[k] for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (k := (r["cell_y"] + dy, r["cell_x"] + dx)) in cells]
        z = (sum(near) - m * len(near)) / (s * math.sqrt((n * len(near) - len(near) ** 2) / (n - 1)))
        p = 2 * NormalDist().cdf(-abs(z))
        assert math.isclose(r["z"], z, rel_tol=1e-9, abs_tol=1e-9)
        assert r["verdict"] == ("none" if p * n >= 0.05 else "hot" if z > 0 else "cold")
    hot = {(r["cell_y"], r["cell_x"]) for r in got if r["verdict"] == "hot"}
    assert hot and all(9010 <= y <= 9017 and -24390 <= x <= -24384 for y, x in hot)


def test_undefined_statistic_and_no_sites(spark):
    zones = spark.createDataFrame([square("1", -122, 45, 0.125, "council_district")], ZONES)
    one = hotspots.significant_hot_spots(site_rows(spark, [(45.01, -121.99)]), zones).collect()
    assert [(r["sites"], r["z"], r["verdict"]) for r in one] == [(1, None, "none")]
    assert hotspots.significant_hot_spots(site_rows(spark, [(10.0, 10.0)]), zones).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_streets_equal_all_pairs(spark):
    rng = random.Random(8)
    names = ["PINEHURST", "MAPLE", "OAK", "HARBOR", "HARBOUR", "ELM", "LAKESIDE"]
    known = sorted({f"{rng.choice([12, 120, 7])} {rng.choice(['N', 'S'])} {rng.choice(names)} {rng.choice(['ST', 'AVE'])}" for _ in range(60)} | {"A", "AB", "ABC"})

    def misspell(text):
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(text))
            text = rng.choice([text[:i] + text[i + 1 :], text[:i] + "Q" + text[i:], text[:i] + "X" + text[i + 1 :]]) or "Z"
        return text

    sought = sorted({misspell(rng.choice(known)) for _ in range(250)})
    frames = [spark.createDataFrame([(s,) for s in side], "street string") for side in (sought, known)]
    got = {(r["street"], r["match"], r["edits"]) for r in address_match.similar_streets(*frames).collect()}

    def fixed(s):
        return "".join(c for c in s if c.isdigit()), [w for w in s.split(" ") if len(w) <= 2]

    want = set()
    for s in sought:
        near = [(edits(s, k), k) for k in known if fixed(s) == fixed(k)]
        want |= {(s, k, e) for e, k in near if e <= 2 and e == min(near)[0]}
    assert got == want and len(want) > 50


def test_cut_streets_are_not_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(address_match, "materialize", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    streets = spark.createDataFrame([("12 PINE ST",), ("12 PINEY ST",)], "street string")
    address_match.similar_streets(streets, streets)
    assert plans and "Broadcast" not in plans[0]


def test_places_by_address(spark):
    def request(i, street, district, precinct, placed):
        return (i, street and f"{street}, PORT ALDER", 45.5 if placed else None, -121.7, district, precinct)

    rows = [request(f"a{i}", "12 PINEHURST ST", 3, "west", True) for i in range(9)] + [request("a9", "12 PINEHURST ST", 4, "Unknown", True)]
    rows += [request("b1", "5 OAKLAND AVE", 1, "EAST", True), request("b2", "5 OAKLAND AVE", 2, "EAST", True)]
    rows += [
        request("q1", "12 PINHURST ST", None, "Unknown", False), request("q2", "12 PINHURST ST", 7, "North", False), request("q3", "5 oakland ave", None, None, False),
        request("q4", "13 PINEHURST ST", None, None, False), request("q5", None, None, None, False), request("q5", None, None, None, False), request("q6", "Unknown", 2, None, False),
    ]
    table = spark.createDataFrame(rows, "service_request_number string, location string, latitude double, longitude double, council_district long, police_precinct string")
    assert sorted(map(tuple, address_match.match_places(table).collect()), key=str) == sorted(
        [("q1", 1, 3, "WEST"), ("q2", 1, 7, "NORTH"), ("q3", 0, None, "EAST"), ("q4", None, None, None), ("q5", None, None, None), ("q5", None, None, None), ("q6", None, 2, None)], key=str
    )


def test_site_periods_within_error(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.01"
    keyed = common.keyed(spark, data_dir).select(F.year("created_ts").alias("y"), "location_key").distinct().collect()
    used = {}
    for r in keyed:
        if r["y"] and r["location_key"] and r["location_key"] != "UNKNOWN":
            used.setdefault(r["y"], set()).add(r["location_key"])
    for log_entries in (site_periods.LOG_ENTRIES, 11):  # exact, and estimated
        monkeypatch.setattr(site_periods, "LOG_ENTRIES", log_entries)
        got = {(r["year_a"], r["year_b"]): r for r in places.site_overlap_periods(spark, data_dir).collect()}
        assert set(got) == set(combinations(sorted(used), 2))
        for (a, b), r in got.items():
            for name, exact in (("in_both", used[a] & used[b]), ("only_a", used[a] - used[b]), ("only_b", used[b] - used[a])):
                bound = 0 if log_entries > 11 else 0.1 * len(used[a] | used[b])
                assert abs(r[name] - len(exact)) <= bound
