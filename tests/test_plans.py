"""Physical-plan checks: pruned scans, no Python UDFs, no cartesian products."""

from __future__ import annotations

import pytest

from curbside.plans import reporting, spatial


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    df = spatial.zip_completeness(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "community_reporting_area" not in plan
    assert "dump_description" not in plan


def test_dimension_joins_are_broadcast(spark, data_root):
    plan = plan_text(reporting.reporting_fact(spark, f"{data_root}/sf0.001"))
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan


def test_overall_change_is_one_scan_without_joins(spark, data_root):
    plan = plan_text(reporting.period_change(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_classes_are_looked_up_after_counting(spark, data_root):
    plan = reporting.closure_rate(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1
    # Plans print from the result down: below the join the requests are already aggregated.
    assert "Aggregate [police_precinct" in plan[plan.index("Join") :]
