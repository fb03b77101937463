"""Jobs without a fixed output: scorecard, forecast, anomalies, dashboard extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from curbside.operators import forecast
from curbside.plans import common, reporting
from curbside.sources.export import latest_run
from test_measures import make_star


def test_anomaly_flags_injected_spike(spark):
    days = [dt.date(2022, 1, 3) + dt.timedelta(days=i) for i in range(70)]
    rows = [{"CreatedDateOnly": d, "Region": "NORTH"} for d in days for _ in range(5)]
    spike = dt.date(2022, 2, 2)
    rows += [{"CreatedDateOnly": spike, "Region": "NORTH"} for _ in range(40)]
    flagged = forecast.volume_anomaly_days(make_star(spark, rows)).collect()
    assert [(r["date"], r["region"]) for r in flagged] == [(spike, "NORTH")]
    assert flagged[0]["requests"] == 45 and flagged[0]["expected"] == 5.0


def test_forecast_beats_zero_on_held_out_weeks(spark, data_root):
    star = common.star(spark, f"{data_root}/sf0.01")
    cutoff = dt.date(2025, 6, 2)
    fc = forecast.volume_forecast(star, horizon=8, as_of=cutoff)
    actual = (
        star.wide.where(F.col("CreatedDateOnly") >= F.lit(cutoff))
        .groupBy(F.col("Region").alias("region"), F.date_trunc("week", "CreatedDateOnly").cast("date").alias("week_start"))
        .count()
    )
    joined = fc.join(actual, ["region", "week_start"], "left").fillna(0, ["count"]).collect()
    assert len(joined) == 8 * len({r["region"] for r in joined})
    assert {r["week_start"] for r in joined} == {cutoff + dt.timedelta(weeks=i) for i in range(8)}
    err = sum(abs(r["forecast"] - r["count"]) for r in joined)
    zero = sum(r["count"] for r in joined)
    assert err < 0.6 * zero


def test_dashboard_extract_round_trip(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    written = {(r["page"], r["table_name"]): r["rows"] for r in reporting.dashboard_extract(spark, data_dir, scratch_dir).collect()}
    assert len(written) == sum(len(t) for t in reporting.DASHBOARD_PAGES.values())
    first = latest_run(spark, scratch_dir)
    back = spark.read.parquet(f"{first}/temporal/day_hour_heatmap")
    direct = reporting.day_hour_heatmap(spark, data_dir)
    assert back.count() == written[("temporal", "day_hour_heatmap")] == 168
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
    summary = spark.read.parquet(f"{first}/executive/executive_summary").first()
    assert summary == reporting.executive_summary(spark, data_dir).first()
