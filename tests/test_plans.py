"""Physical plan checks for the flagship feature query."""

from __future__ import annotations

from crease.plans import tables


def test_feature_plan_reads_balls_at_most_once_and_has_no_nested_loops(spark, sf001):
    df = tables.features_query(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    ball_scans = [line for line in plan.split("\n") if "FileScan" in line and "deliveries" in line]
    assert len(ball_scans) <= 1
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_balls_are_shuffled_once_for_sums_per_match(spark, sf001):
    plan = tables.deliveries_per_match(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
