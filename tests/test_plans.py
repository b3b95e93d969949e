"""Plan checks: report views stay on the JVM, never build cartesian products and never
run a window without partition keys."""

from __future__ import annotations

import os

from feedwatch import catalog

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def test_report_plans(spark, data_root):
    names = catalog.register(spark, os.path.join(data_root, "sf0.001"),
                             as_of="2024-04-01 00:20:00")
    for name in names:
        df = spark.table(name)
        plan = df._jdf.queryExecution().executedPlan().toString()
        for op in FORBIDDEN:
            assert op not in plan, (name, op)
        for line in plan.splitlines():
            if line.strip().lstrip("+-:* ").startswith("Window ["):
                # Window [functions], [partition keys], [order]; without partition
                # keys the middle group is missing.
                assert line.count("], [") >= 2 and "], [], [" not in line, (name, line)


def test_scans_are_pruned_and_filtered(spark, data_root):
    catalog.register(spark, os.path.join(data_root, "sf0.001"))
    plan = spark.table("vw_trip_delay_by_route")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<route_id:string,arrival_delay_seconds:int," \
           "departure_delay_seconds:int>" in plan
    plan = spark.table("vw_poll_health_score")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(source_name,rail_api)" in plan
