"""Measure rules on small stars built in the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from curbside.operators import analyses, measures
from curbside.operators.reporting import ATTRIBUTES, ReportingStar, calendar_dimension

WIDE = (
    "ServiceRequestID string, CreatedDateOnly date, Hour int, RequestCount int, "
    "ZIPCode string, CouncilDistrict bigint, Region string, DumpType string, ViolationType string, "
    "TypeCategory string, LocationType string, LocationCategory string, Status string, "
    "StatusCategory string, IsClosed boolean, Source string, SourceCategory string"
)


def make_star(spark, rows, start="2021-01-01", end="2026-12-31"):
    """rows: dicts of wide-fact attributes; missing ones default sensibly."""
    defaults = {
        "ServiceRequestID": "x",
        "CreatedDateOnly": dt.date(2022, 1, 1),
        "Hour": 0,
        "RequestCount": 1,
        "ZIPCode": "99101",
        "CouncilDistrict": 1,
        "Region": "NORTH",
        "DumpType": "Garbage",
        "ViolationType": "General",
        "TypeCategory": "General",
        "LocationType": "Alley",
        "LocationCategory": "ROW",
        "Status": "Closed",
        "StatusCategory": "Closed",
        "IsClosed": True,
        "Source": "Web Form",
        "SourceCategory": "Digital",
    }
    names = [f.split()[0] for f in WIDE.split(", ")]
    data = [tuple({**defaults, **r}[n] for n in names) for r in rows]
    wide = spark.createDataFrame(data, WIDE)
    geo = wide.select("ZIPCode", "CouncilDistrict", "Region").distinct()
    empty = spark.createDataFrame([], "k int")
    assert set(ATTRIBUTES) <= set(wide.columns)
    return ReportingStar(
        calendar=calendar_dimension(spark, start, end),
        geography=geo,
        dump_type=empty,
        dump_location=empty,
        status=empty,
        source=empty,
        wide=wide,
    )


def in_year(year, n, **extra):
    return [{"CreatedDateOnly": dt.date(year, 3, 1), **extra} for _ in range(n)]


def test_change_ratio_examples(spark):
    df = spark.createDataFrame([(4, 9), (300, 250), (60, None), (None, 5)], "b long, c long")
    got = [r[0] for r in df.select(measures.change_ratio(F.col("b"), F.col("c"))).collect()]
    assert got[0] == 1.25 and abs(got[1] + 1 / 6) < 1e-12 and got[2] == -1.0 and got[3] is None


def test_period_change_and_baseline_flags(spark):
    rows = in_year(2022, 4) + in_year(2025, 9)
    r = measures.period_change(make_star(spark, rows)).first()
    assert (r["base"], r["current"], r["change"]) == (4, 9, 1.25)
    df = spark.createDataFrame([(50,), (49,), (None,)], "b long")
    assert [x[0] for x in df.select(measures.baseline_flag(F.col("b"))).collect()] == ["Yes", "No", "No"]


def test_zip_rank_dense_and_eligibility(spark):
    rows = []
    # Eligible ZIPs with changes 0.5, 0.5, -0.2; an ineligible one with 1.25.
    for z, b, c in (("a", 60, 90), ("b", 80, 120), ("c", 50, 40), ("d", 4, 9)):
        rows += in_year(2022, b, ZIPCode=z) + in_year(2025, c, ZIPCode=z)
    got = {r["zip"]: r["rank"] for r in measures.zip_change_rank(make_star(spark, rows)).collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": None}


def test_ytd_repeats_quiet_days_and_restarts(spark):
    rows = [{"CreatedDateOnly": dt.date(2021, 12, 30)}] * 2 + [{"CreatedDateOnly": dt.date(2022, 1, 1)}]
    star = make_star(spark, rows, "2021-12-29", "2022-01-02")
    got = {r["Date"]: r["ytd"] for r in measures.requests_ytd(star).collect()}
    assert got[dt.date(2021, 12, 29)] is None
    assert got[dt.date(2021, 12, 30)] == 2 and got[dt.date(2021, 12, 31)] == 2
    assert got[dt.date(2022, 1, 1)] == 1 and got[dt.date(2022, 1, 2)] == 1


def test_ytd_never_falls_and_ends_at_year_total(spark, data_root):
    from curbside.plans import common

    star = common.star(spark, f"{data_root}/sf0.001")
    days = sorted(measures.requests_ytd(star).collect(), key=lambda r: r["Date"])
    totals = {}
    for r in star.wide.where(F.col("CreatedDateOnly").isNotNull()).groupBy(F.year("CreatedDateOnly")).count().collect():
        totals[r[0]] = r[1]
    last = {}
    for r in days:
        y = r["Date"].year
        if r["ytd"] is not None and y in last:
            assert r["ytd"] >= last[y]
        if r["ytd"] is not None:
            last[y] = r["ytd"]
    for y, n in totals.items():
        if y in last:
            assert last[y] == n


def test_closure_rate_counts_closed_duplicates(spark):
    rows = [
        {"Status": "Closed", "IsClosed": True},
        {"Status": "Duplicate (Closed)", "IsClosed": True, "StatusCategory": "Duplicate"},
        {"Status": "Duplicate (Open)", "IsClosed": False, "StatusCategory": "Duplicate"},
        {"Status": "Open", "IsClosed": False, "StatusCategory": "Open"},
    ]
    r = analyses.closure_rate(make_star(spark, rows)).first()
    assert r["closure_rate"] == 0.5
    assert analyses.open_backlog(make_star(spark, rows)).first()["open_requests"] == 1


def test_heatmap_fills_empty_slots(spark):
    rows = [{"CreatedDateOnly": dt.date(2024, 1, 5), "Hour": 0}] * 7 + [{"CreatedDateOnly": dt.date(2024, 1, 1), "Hour": 0}]
    grid = analyses.day_hour_heatmap(make_star(spark, rows)).collect()
    assert len(grid) == 168
    cells = {(r["weekday"], r["hour"]): r["requests"] for r in grid}
    assert cells[(5, 0)] == 7 and cells[(1, 0)] == 1 and cells[(2, 3)] == 0
    names = {r["weekday"]: r["weekday_name"] for r in grid}
    assert names[1] == "Monday" and names[7] == "Sunday"
    spikes = {(r["weekday"], r["hour"]): r for r in analyses.slot_spike_ratio(make_star(spark, rows)).collect()}
    assert spikes[(5, 0)]["comparable"] == 1 / 6 and spikes[(5, 0)]["ratio"] == 42.0
    assert spikes[(2, 3)]["ratio"] is None


def test_drilldown_levels_sum(spark, data_root):
    from curbside.plans import common

    star = common.star(spark, f"{data_root}/sf0.001")
    rows = analyses.geography_drilldown(star).collect()
    by_level = {}
    for r in rows:
        by_level[r["level"]] = by_level.get(r["level"], 0) + r["requests"]
    assert len({by_level[k] for k in (0, 1, 2, 3)}) == 1
    assert by_level[3] == star.wide.count()


def test_measure_filter_replaces_only_its_own_column(spark):
    rows = (
        in_year(2022, 5, Region="NORTH")
        + in_year(2022, 2, Region="SOUTH")
        + in_year(2024, 3, Region="NORTH")
        + in_year(2025, 4, Region="NORTH", ViolationType="Bulk Items")
        + in_year(2024, 1, Region="EAST")
    )
    star = make_star(spark, rows)
    out = measures.evaluate(
        star,
        ["total_requests", "requests_baseline_year", "bulk_item_requests", "period_change"],
        by=["Region"],
        where={"Year": lambda c: c == 2024, "ViolationType": lambda c: c != "Bulk Items"},
    )
    got = {r["Region"]: r.asDict() for r in out.collect()}
    # Regions with rows under both filters; the year total ignores the year filter.
    assert set(got) == {"NORTH", "EAST"}
    assert got["NORTH"]["total_requests"] == 3 and got["NORTH"]["requests_baseline_year"] == 5
    assert got["EAST"]["requests_baseline_year"] is None
    # The bulk measure ignores the filter on its own column but keeps the year filter.
    assert got["NORTH"]["bulk_item_requests"] is None
    assert got["NORTH"]["period_change"] == -1.0


def test_measure_without_grouping(spark):
    rows = in_year(2022, 4) + in_year(2025, 9)
    out = measures.evaluate(make_star(spark, rows), ["total_requests", "period_change"], where={"Year": lambda c: c == 2025})
    r = out.first()
    assert r["total_requests"] == 9 and r["period_change"] == 1.25
