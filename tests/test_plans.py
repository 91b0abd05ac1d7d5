"""Physical plans of the batch jobs: no Python evaluation, no cartesian
products or nested-loop joins, and scans read only the columns they need."""

import pytest

from hatchery.plans import dispatch, records, reports, state

JOBS = {
    **{n: getattr(state, n) for n in ["current_orders", "current_couriers", "current_routes", "dedupe_order_log", "late_order_events"]},
    **{
        n: getattr(reports, n)
        for n in [
            "fulfilment", "fulfilment_report", "undelivered_report", "courier_assignment_report", "status_history",
            "delivered_per_courier_report", "delivery_duration_report", "event_sequences", "factory_batches", "stage_durations",
        ]
    },
    **{n: getattr(dispatch, n) for n in ["route_lookup", "unroutable_orders", "free_couriers", "location_load", "admit_orders"]},
    **{
        n: getattr(records, n)
        for n in ["decode_orders", "decode_couriers", "decode_routes", "current_orders_from_records", "encode_order_records", "fulfilment_changelog"]
    },
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm(spark, sf0001, name):
    plan = JOBS[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_are_pruned(spark, sf0001):
    plan = reports.fulfilment(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,order_id:string,status:string>" in plan
    plan = reports.delivered_per_courier_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,Delivered)" in plan
