"""Consistency rules, lasting shifts and CSV intake.  All rows are made up."""

from __future__ import annotations

import math
import random

import numpy as np

from curbside.operators import shifts
from curbside.operators.reporting import RequestTotals
from curbside.sources.intake import take_in


def slow_periods(series, shortest, penalty=3.0):
    """Every possible cut."""
    n = len(series)
    v = float(np.sum(np.diff(series) ** 2)) / (2 * (n - 1))

    def cuts(start):
        yield [start]
        for nxt in range(start + shortest, n - shortest + 1):
            for rest in cuts(nxt):
                yield [start, *rest]

    def cost(starts):
        parts = [series[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(float(((p - p.mean()) ** 2).sum()) for p in parts) + penalty * math.log(n) * v * (len(starts) - 1)

    return min(cuts(0), key=lambda s: (round(cost(s), 6), len(s), s))


def test_periods_equal_search_over_all_cuts():
    rng = np.random.default_rng(2)
    for n in (8, 9, 17, 23, 26):
        for series in (rng.poisson(5, n), np.concatenate([rng.poisson(3, n // 2), rng.poisson(20, n - n // 2)]), np.full(n, 4), np.arange(n) % 2):
            assert shifts.periods(series.astype(float), shortest=4) == slow_periods(series.astype(float), 4)


def test_planted_shift_is_found_and_seasons_are_not(spark):
    rng, rows = random.Random(1), []
    for week in range(260):
        day = np.datetime64("2021-01-04") + 7 * week
        summer = 5 * math.sin(week * 2 * math.pi / 52)
        rows.append((day.item(), "MOVED", int(100 + summer + rng.randrange(9)) - (60 if week >= 156 else 0)))
        rows.append((day.item(), "STEADY", int(50 + rng.randrange(9))))
    rows += [((np.datetime64("2021-01-04") + 7).item(), "ONCE", 1), (None, "UNDATED", 5)]
    wide = spark.createDataFrame(rows, "CreatedDateOnly date, Region string, RequestCount long")
    got = {}
    for r in shifts.lasting_volume_shifts(RequestTotals(calendar=None, wide=wide)).collect():
        got.setdefault(r["region"], []).append(r)
    assert set(got) == {"MOVED", "STEADY", "ONCE"}
    assert len(got["STEADY"]) == len(got["ONCE"]) == 1 and got["STEADY"][0]["change"] is None and got["ONCE"][0]["weeks"] == 260
    first, second = sorted(got["MOVED"], key=lambda r: r["period_start"])
    assert str(second["period_start"]) == "2024-01-01" and (first["weeks"], second["weeks"]) == (156, 104)
    assert math.isclose(second["change"], second["mean_requests"] - first["mean_requests"]) and second["change"] < -50


def test_intake_parts_good_from_broken_records(spark, tmp_path):
    # Deliberately broken records, made up for the test.
    good = ['1,"a, ""b""\nc\\",x', "2,,", '3," padded ","\\"', "-4,d,e"]
    bad = {"5,f": "too_few_fields", '6,"g,\nh",i,': "too_many_fields", "id?,j,k": "bad_row_id", ",l,m": "bad_row_id", "99999999999999999999,n,o": "bad_row_id"}
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "one.csv").write_text("\n".join(["row,text,more", *good[:2], *list(bad)[:3]]) + "\n")
    (folder / "two.csv").write_text("\r\n".join(["row,text,more", *good[2:], *list(bad)[3:]]))
    accepted, rejected = take_in(spark, str(folder), ["row", "text", "more"], "row", str(tmp_path / "out"))
    assert sorted(map(tuple, accepted.collect()), key=str) == sorted([(1, 'a, "b"\nc\\', "x"), (2, None, None), (3, " padded ", "\\"), (-4, "d", "e")], key=str)
    assert {r["record"]: r["reason"] for r in rejected.collect()} == bad
    assert {r["text"] for r in rejected.collect()} == {"f", "g,\nh", "j", "l", "n"}
