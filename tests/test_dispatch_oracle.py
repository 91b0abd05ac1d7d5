"""The dispatch round and its parts equal their reference SQL."""

import pytest

from hatchery.plans import dispatch
from tests.oracle import assert_same

CASES = {
    "route_lookup": (dispatch.route_lookup, dispatch.ROUTE_LOOKUP_SQL),
    "unroutable_orders": (dispatch.unroutable_orders, dispatch.UNROUTABLE_ORDERS_SQL),
    "free_couriers": (dispatch.free_couriers, dispatch.FREE_COURIERS_SQL),
    "location_load": (dispatch.location_load, dispatch.LOCATION_LOAD_SQL),
    "admit_orders": (dispatch.admit_orders, dispatch.ADMIT_ORDERS_SQL),
    "dispatch_shipped": (dispatch.dispatch_shipped, dispatch.DISPATCH_SHIPPED_SQL),
    "dispatch_pending": (dispatch.dispatch_pending, dispatch.DISPATCH_PENDING_SQL),
    "dispatch_allocations": (dispatch.dispatch_allocations, dispatch.DISPATCH_ALLOCATIONS_SQL),
    "dispatch_load": (dispatch.dispatch_load, dispatch.DISPATCH_LOAD_SQL),
    "release_due": (dispatch.release_due, dispatch.RELEASE_DUE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), odd, sql)
