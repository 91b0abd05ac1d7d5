"""Each report and state job equals its reference SQL, on the regular tables
and on the small copy with nulls, repeats and repeated keys."""

import pytest

from hatchery.plans import reports, state
from tests.oracle import assert_same

CASES = {
    "current_orders": (state.current_orders, state.CURRENT_ORDERS_SQL),
    "current_couriers": (state.current_couriers, state.CURRENT_COURIERS_SQL),
    "current_routes": (state.current_routes, state.CURRENT_ROUTES_SQL),
    "dedupe_order_log": (state.dedupe_order_log, state.DEDUPED_ORDER_LOG_SQL),
    "timeline": (state.timeline, state.TIMELINE_SQL),
    "late_order_events": (state.late_order_events, state.LATE_ORDER_EVENTS_SQL),
    "courier_count": (reports.courier_count, reports.COURIER_COUNT_SQL),
    "events_per_order": (reports.events_per_order, reports.EVENTS_PER_ORDER_SQL),
    "events_per_status": (reports.events_per_status, reports.EVENTS_PER_STATUS_SQL),
    "fulfilment": (reports.fulfilment, reports.FULFILMENT_SQL),
    "status_history": (reports.status_history, reports.STATUS_HISTORY_SQL),
    "delivery_time_range": (reports.delivery_time_range, reports.DELIVERY_TIME_RANGE_SQL),
    "couriers_by_location": (reports.couriers_by_location, reports.COURIERS_BY_LOCATION_SQL),
    "courier_assignment_report": (reports.courier_assignment_report, reports.COURIER_ASSIGNMENT_SQL),
    "courier_assignment_raw_groups": (reports.courier_assignment_raw_groups, reports.COURIER_ASSIGNMENT_RAW_GROUPS_SQL),
    "delivered_per_courier_report": (reports.delivered_per_courier_report, reports.DELIVERED_PER_COURIER_SQL),
    "delivery_duration_report": (reports.delivery_duration_report, reports.DELIVERY_DURATION_SQL),
    "delivery_duration_matches_15m": (reports.delivery_duration_matches_15m, reports.DELIVERY_MATCHES_15M_SQL),
    "event_sequences": (reports.event_sequences, reports.EVENT_SEQUENCES_SQL),
    "factory_batches": (reports.factory_batches, reports.FACTORY_BATCHES_SQL),
    "delivery_batches": (reports.delivery_batches, reports.DELIVERY_BATCHES_SQL),
    "stage_durations": (reports.stage_durations, reports.STAGE_DURATIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), odd, sql)
